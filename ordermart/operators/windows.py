"""Skew-resistant window functions for groups that may be too large for one task.

A standard window sends a whole group to one task. ``over_blocks`` splits each group into blocks of
consecutive rows and evaluates the window within each block. A second window, over one partial
aggregate per block, carries state across blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    last,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from ordermart.functions import ColumnOrName, any_of, as_column
from ordermart.functions.money import coalesce_zero
from ordermart.operators.relational import filter_not_null
from ordermart.sources.scratch import materialize


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function split into three steps for block-wise evaluation."""

    summarize: Callable[[Column], Column]
    """Computes a block's partial aggregate, given the rows' sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes a block's carry value from the partial aggregates and the window over a group's blocks."""
    finish: Callable[[Column, WindowSpec], Column]
    """Computes a row's result from the carry value and the window over a block's rows."""


def over_blocks(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    block: Column | None = None,
    **outputs: BlockWindowFunction,
) -> DataFrame:
    """Add a window column for each output, partitioned by ``group`` and sorted by ascending ``order``.

    ``block`` must be non-decreasing in the sort order, e.g. the date of a timestamp. If it is omitted,
    range partitioning samples the data to create evenly sized blocks, at the cost of materializing the
    rows once. As in a join, rows with a null group or block are dropped.
    """
    if block is None:
        partitioned_df = rows.repartitionByRange(*group, *order)
        rows = materialize(partitioned_df.withColumn("_block", spark_partition_id()))
    else:
        rows = rows.withColumn("_block", block)
    block_keys = [*group, "_block"]
    rows = filter_not_null(rows, *block_keys)
    functions = {f"_inherited_{name}": function for name, function in outputs.items()}

    partial_aggs = [
        function.summarize(struct(*order)).alias(name)
        for name, function in functions.items()
    ]
    group_window = Window.partitionBy(*group).orderBy("_block")
    carry_columns = {
        name: function.carry(col(name), group_window)
        for name, function in functions.items()
    }
    # Most groups fit in one block and have no carry value, which keeps this side of the join small.
    carry_df = (
        rows.groupBy(*block_keys)
        .agg(*partial_aggs)
        .withColumns(carry_columns)
        .filter(any_of(map(isnotnull, functions)))
    )

    block_window = Window.partitionBy(*block_keys).orderBy(*order)
    results = {
        name: function.finish(col(f"_inherited_{name}"), block_window)
        for name, function in outputs.items()
    }
    return (
        rows.join(carry_df, block_keys, "left")
        .withColumns(results)
        .drop("_block", *functions)
    )


def row_number() -> BlockWindowFunction:
    """Compute the 1-based row number within the group."""
    return BlockWindowFunction(
        summarize=lambda _: count("*"),
        carry=lambda counts, group_window: F.sum(counts).over(
            _preceding_frame(group_window)
        ),
        finish=lambda offset, rows: coalesce_zero(offset) + F.row_number().over(rows),
    )


def running_sum(amount: ColumnOrName) -> BlockWindowFunction:
    """Compute the cumulative sum of ``amount`` within the group, including the current row."""
    return BlockWindowFunction(
        summarize=lambda _: F.sum(amount),
        carry=lambda sums, group_window: F.sum(sums).over(
            _preceding_frame(group_window)
        ),
        finish=lambda offset, rows: coalesce_zero(offset)
        + coalesce_zero(F.sum(amount).over(_cumulative_frame(rows))),
    )


def group_sum(amount: ColumnOrName) -> BlockWindowFunction:
    """Compute the sum of ``amount`` over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return BlockWindowFunction(
        summarize=lambda _: F.sum(amount),
        carry=lambda sums, group_window: F.sum(sums).over(
            group_window.rowsBetween(*unbounded_frame)
        ),
        finish=lambda group_total, _: group_total,
    )


def lag(value: ColumnOrName) -> BlockWindowFunction:
    """Get ``value`` from the previous row, or null for the group's first row."""
    return _offset_function(value, max_by, F.lag)


def lead(value: ColumnOrName) -> BlockWindowFunction:
    """Get ``value`` from the next row, or null for the group's last row."""
    return _offset_function(value, min_by, F.lead)


def last_non_null(value: ColumnOrName) -> BlockWindowFunction:
    """Get the last non-null ``value`` up to and including the current row (forward fill)."""
    return BlockWindowFunction(
        summarize=lambda sort_key: max_by(value, when(isnotnull(value), sort_key)),
        carry=lambda values, group_window: last(values, ignorenulls=True).over(
            _preceding_frame(group_window)
        ),
        finish=lambda carry, rows: coalesce(
            last(value, ignorenulls=True).over(_cumulative_frame(rows)), carry
        ),
    )


def _offset_function(
    value: ColumnOrName, boundary_agg: Callable, offset_fn: Callable
) -> BlockWindowFunction:
    # Wrap the value in a struct to distinguish a null value from having no adjacent row in the block.
    value_struct = struct(as_column(value).alias("value"))
    return BlockWindowFunction(
        summarize=lambda sort_key: boundary_agg(value_struct, sort_key),
        carry=lambda boundary_values, group_window: offset_fn(boundary_values).over(
            group_window
        ),
        finish=lambda carry, rows: coalesce(offset_fn(value_struct).over(rows), carry)[
            "value"
        ],
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
