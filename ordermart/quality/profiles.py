"""Feed profiling metrics, each computed in a single scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from ordermart.functions import any_of
from ordermart.functions.money import MONEY, TOTAL
from ordermart.operators.constraints import column_violation_conditions
from ordermart.operators.relational import union_all
from ordermart.schemas import Table
from ordermart.sources.inputs import Tables

# 2**14 HyperLogLog registers: at most 16 KB per column, for a standard error of 0.8%.
_SKETCH_BITS = 14

# Maps each column rule to the output column that counts the rows violating it.
VIOLATION_COUNT_COLUMNS = {
    "required": "null_rows",
    "width": "wide_rows",
    "time": "bad_time_rows",
}


def control_totals(feeds: Tables) -> DataFrame:
    """Return each column's row count, null count and ``total`` of values or string lengths, for reconciliation."""
    return _aggregate_per_column(
        feeds, total=f"CAST(coalesce(sum({{size}}), 0) AS {TOTAL})"
    )


def column_profile(feeds: Tables) -> DataFrame:
    """Return each column's row count, null count, range of values or string lengths, and distinct count.

    The distinct count is approximate; all other metrics are exact.
    """
    sketch = f"hll_sketch_agg(if({{name}} IS NULL, NULL, xxhash64({{name}})), {_SKETCH_BITS})"
    return _aggregate_per_column(
        feeds,
        low=f"CAST(min({{size}}) AS {MONEY})",
        high=f"CAST(max({{size}}) AS {MONEY})",
        distinct_estimate=f"hll_sketch_estimate({sketch})",
    )


def count_invalid_rows(feed: Table, df: DataFrame) -> DataFrame:
    """Return a single row with the feed's ``row_count`` and the number of rows violating each type of column rule."""
    conditions = column_violation_conditions(feed.required, feed.widths, feed.times)
    counts = [
        count_if(
            any_of(
                cond for (_, rule_name), cond in conditions.items() if rule_name == rule
            )
        ).alias(name)
        for rule, name in VIOLATION_COUNT_COLUMNS.items()
    ]
    return df.agg(count("*").alias("row_count"), *counts)


def _aggregate_per_column(feeds: Tables, **metrics: str) -> DataFrame:
    """Return one row of metrics per feed column.

    Each metric is a SQL aggregate template over the column's ``{name}`` or ``{size}`` (its value or string length).
    """
    metrics = {
        "column_name": "'{name}'",
        "row_count": "count(*)",
        "null_count": "count(*) - count({name})",
        **metrics,
    }
    template = (
        "struct("
        + ", ".join(f"{aggregate} AS {alias}" for alias, aggregate in metrics.items())
        + ")"
    )

    def summarize(feed: Table) -> DataFrame:
        sizes = {
            field.name: f"length({field.name})" if field.is_text else field.name
            for field in feed.fields
        }
        summaries = ", ".join(
            template.format(name=name, size=size) for name, size in sizes.items()
        )
        return feeds[feed].selectExpr(
            f"'{feed.name}' AS feed", f"inline(array({summaries}))"
        )

    return union_all(map(summarize, feeds))
