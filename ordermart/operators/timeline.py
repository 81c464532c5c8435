"""Time series operators: distinct dates, gap filling and point-in-time joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lead,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from ordermart.functions import evaluate_once
from ordermart.functions.times import parse_date
from ordermart.operators.relational import filter_not_null, union_all
from ordermart.operators.windows import last_non_null, over_blocks


def union_dates(sources: Iterable[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Return the distinct dates of the columns' valid timestamps as ``full_date``, scanning each table once."""
    raw_timestamps = union_all(
        df.select(explode(array(*columns)).alias("text")) for df, columns in sources
    )
    dates = raw_timestamps.select(evaluate_once(parse_date("text")).alias("full_date"))
    return filter_not_null(dates, "full_date").distinct()


def fill_gaps(
    series: DataFrame,
    period_col: str,
    group: Sequence[str] = (),
    through: Column | None = None,
) -> DataFrame:
    """Add rows for missing values of the integer column ``period_col``, with every measure set to 0.

    Each group is filled from its first period to its last, or to ``through`` if given. The series must already
    be aggregated to one row per day or month, so that the date range bounds the rows per task.
    """
    measures = [
        name for name in series.columns if name != period_col and name not in group
    ]
    next_period = lead(period_col).over(Window.partitionBy(*group).orderBy(period_col))
    ranges = series.withColumn(
        "_until",
        coalesce(next_period - 1, col(period_col) if through is None else through),
    )
    periods = ranges.withColumn("_step", explode(sequence(period_col, "_until")))
    is_observed = col("_step") == col(period_col)
    filled_measures = [
        when(is_observed, col(name)).otherwise(0).alias(name) for name in measures
    ]
    return periods.select(*group, col("_step").alias(period_col), *filled_measures)


def day_block(timestamp_col: str) -> Column:
    """Return a per-day block ID for ``over_blocks``. Null timestamps sort before all dates."""
    return coalesce(unix_date(col(timestamp_col).cast("date")), lit(-(2**31)))


def join_as_of(
    df: DataFrame, changes: DataFrame, on: str, at: str, changed_at: str, out: str
) -> DataFrame:
    """Join each row to the latest change for its key at or before its timestamp, or null if there is none.

    ``out`` is a struct of the remaining columns of ``changes``, which must have at most one row per key and
    timestamp. A change with a null timestamp is effective from the start. Both inputs are unioned into one sorted
    timeline to avoid a range join, and hot keys are partitioned by day.
    """
    payload = struct(
        *(name for name in changes.columns if name not in (on, changed_at))
    )
    change_events = changes.select(
        on,
        col(changed_at).alias(at),
        payload.alias("_change"),
        lit(False).alias("_is_row"),
    )
    timeline = df.withColumn("_is_row", lit(True)).unionByName(
        change_events, allowMissingColumns=True
    )
    forward_filled = over_blocks(
        timeline,
        [on],
        [at, "_is_row"],
        day_block(at),
        **{out: last_non_null("_change")},
    )
    return forward_filled.filter("_is_row").select(*df.columns, out)
