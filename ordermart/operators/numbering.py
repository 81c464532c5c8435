"""Gapless numbering for dimension rows, order lines and repeated rows, plus compact numeric ID mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from ordermart.operators.relational import distinct_rows
from ordermart.operators.windows import over_blocks, row_number, running_sum
from ordermart.sources.scratch import materialize

# Changing the number of buckets changes the surrogate key assignment.
KEY_BUCKETS = 4096
BLOCK_ROWS = 65536


def add_surrogate_key(
    df: DataFrame, key_col: str, after: int = 0, copies: str | None = None
) -> DataFrame:
    """Prepend a gapless surrogate key ``key_col`` to distinct rows, starting at ``after + 1``.

    Rows are bucketed by a content hash and numbered in bucket order. This balances the work and
    makes the keys deterministic regardless of partitioning or task retries.
    Duplicates must be pre-aggregated into one row, with their count in the column named by ``copies``.
    """
    data_cols = [name for name in df.columns if name != copies]
    bucket = pmod(xxhash64(*data_cols), lit(KEY_BUCKETS))
    if copies is None:
        numbered = over_blocks(df, [], data_cols, bucket, _number=row_number())
    else:
        cumulative = over_blocks(df, [], data_cols, bucket, _last=running_sum(copies))
        numbered = repeat_rows(cumulative, copies, "_copy").withColumn(
            "_number", col("_last") - col("_copy") + 1
        )
    return numbered.select((col("_number") + after).alias(key_col), *data_cols)


def build_id_mapping(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Map each distinct value to a numeric ID for cheaper shuffles, materialized to stay stable across retries."""
    return materialize(
        distinct_rows(df, column).withColumn(output_col, monotonically_increasing_id())
    )


def number_lines(
    df: DataFrame, parent_key: str, order_by: str, output_col: str
) -> DataFrame:
    """Number each parent's lines from 1, ordered by an integer column that is unique within the parent."""
    block = floor(col(order_by) / BLOCK_ROWS)
    return over_blocks(
        df, [parent_key], [order_by], block, **{output_col: row_number()}
    )


def repeat_rows(df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Repeat each distinct row ``count_col`` times, numbered from 1 in ``output_col``. A count below 1 drops the row.

    Large counts are split into chunks first, which the deduplication shuffle distributes across tasks.
    """
    num_copies = col(count_col).cast("long")
    chunks = df.filter(num_copies >= 1).withColumn(
        "_first", explode(sequence(lit(1), num_copies, lit(BLOCK_ROWS)))
    )
    copy_numbers = sequence(
        "_first", least(col("_first") + (BLOCK_ROWS - 1), num_copies)
    )
    return (
        chunks.distinct().withColumn(output_col, explode(copy_numbers)).drop("_first")
    )
