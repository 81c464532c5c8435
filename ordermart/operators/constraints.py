"""Checks for constraints, which Parquet doesn't enforce. Each returns the violations; an empty result means valid."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnull, length, lit

from ordermart.functions import any_of
from ordermart.functions.times import is_bad_time
from ordermart.operators.relational import filter_not_null


def check_primary_key(
    df: DataFrame, key_cols: Sequence[str], row_weight: Column | None = None
) -> DataFrame:
    """Return duplicate keys with their row count ``n``. If given, ``row_weight`` is the count each row represents."""
    row_count = count("*") if row_weight is None else F.sum(row_weight)
    return df.groupBy(*key_cols).agg(row_count.alias("n")).filter(col("n") > 1)


def check_foreign_key(
    child: DataFrame,
    columns: Sequence[str],
    parent: DataFrame,
    parent_key: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return orphaned non-null foreign keys as ``column_name``, ``missing_value`` and row count ``n``.

    All columns that reference the same parent are checked together. Their values and the parent keys are
    counted in a single aggregation, which avoids a join that hot keys could skew. ``within`` lists additional
    columns that must match between child and parent; the result is also grouped by them.
    """
    references = child.unpivot(
        list(within), list(columns), "column_name", "missing_value"
    )
    values = filter_not_null(
        references.union(parent.select(*within, lit(None), parent_key)), "missing_value"
    )
    counts = [count_if(col("column_name") == name).alias(name) for name in columns]
    exists_in_parent = bool_or(isnull("column_name")).alias("_held")
    value_counts = values.groupBy(*within, "missing_value").agg(
        exists_in_parent, *counts
    )
    orphans = value_counts.filter("NOT _held").unpivot(
        [*within, "missing_value"], list(columns), "column_name", "n"
    )
    return orphans.filter("n > 0").select(*within, "column_name", "missing_value", "n")


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report columns that contain nulls, in the ``check_columns`` format."""
    # With this filter, Parquet null-count statistics let the scan skip row groups that have no nulls.
    return check_columns(df.filter(any_of(map(isnull, columns))), required=columns)


def check_width(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Report columns with strings that exceed their maximum length, in the ``check_columns`` format."""
    return check_columns(df, widths=widths)


def column_violation_conditions(
    required: Sequence[str] = (),
    widths: Mapping[str, int] | None = None,
    timestamp_cols: Sequence[str] = (),
) -> dict[tuple[str, str], Column]:
    """Build the violation predicate for each rule, keyed by column name and rule name."""
    return {
        **{(name, "required"): isnull(name) for name in required},
        **{
            (name, "width"): length(name) > width
            for name, width in (widths or {}).items()
        },
        **{(name, "time"): is_bad_time(name) for name in timestamp_cols},
    }


def check_columns(
    df: DataFrame,
    required: Sequence[str] = (),
    widths: Mapping[str, int] | None = None,
    timestamp_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the violation count ``n`` and smallest ``example`` value per ``column_name`` and violated ``rule``.

    All rules are checked in one scan, and only aggregates are shuffled.
    """
    conditions = column_violation_conditions(required, widths, timestamp_cols)
    flagged = df.withColumns(
        {f"_{rule}_{name}": condition for (name, rule), condition in conditions.items()}
    )
    violations_sql = ", ".join(
        f"if(_{rule}_{name}, named_struct('column_name', '{name}', 'rule', '{rule}', 'value', string({name})), NULL)"
        for name, rule in conditions
    )
    violations = filter_not_null(
        flagged.selectExpr(f"inline(array({violations_sql}))"), "rule"
    )
    return violations.groupBy("column_name", "rule").agg(
        count("*").alias("n"), F.min("value").alias("example")
    )
