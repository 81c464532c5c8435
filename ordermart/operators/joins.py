"""Joins from fact tables to the dimension and parent rows they reference."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, greatest

from ordermart.functions.times import parse_date
from ordermart.operators.relational import filter_not_null
from ordermart.operators.sieves import bloom_prefilter


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join on a single key that may be arbitrarily skewed in ``df``.

    Spark broadcasts ``lookup_df`` if it is small enough, and otherwise AQE splits skewed partitions at run time.
    However, the skew join optimization requires a dedicated shuffle on both sides and no downstream operator
    that relies on the join's partitioning, so an adjacent ``groupBy`` on the same column would disable it.
    Joining on ``greatest(key, key)``, which equals the key, forces those shuffles.
    """
    lookup_df = lookup_df.withColumnRenamed(on, "_match")
    return df.join(
        lookup_df, greatest(on, on) == greatest("_match", "_match"), how
    ).drop("_match")


def lookup_key(
    df: DataFrame, dimension: DataFrame, on: str, surrogate_key: str
) -> DataFrame:
    """Add a dimension's surrogate key. Unmatched rows are dropped, and multiple matches produce one row each."""
    return lookup(df, dimension.select(on, surrogate_key), on)


def lookup_date(
    df: DataFrame, dim_date: DataFrame, timestamp_col: str, output_col: str
) -> DataFrame:
    """Add the date key for a required timestamp, dropping rows whose date is not in the dimension."""
    return _join_calendar(df, dim_date, timestamp_col, output_col, "inner")


def lookup_optional_date(
    df: DataFrame, dim_date: DataFrame, timestamp_col: str, output_col: str
) -> DataFrame:
    """Add the date key for an optional timestamp, or null if it is missing or its date is not in the dimension."""
    return _join_calendar(df, dim_date, timestamp_col, output_col, "left")


def join_dimensions(
    fact: DataFrame, join_path: Iterable[tuple[DataFrame, str]]
) -> DataFrame:
    """Join each dimension on its key, in order. A join key may come from a previously joined dimension."""
    for dimension, key in join_path:
        fact = lookup(fact, dimension, key)
    return fact


def join_order_header(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Add order header columns to items, payments or reviews, dropping rows with no matching order."""
    return lookup(lines, orders, "order_id")


def filter_by_keys(
    existing_df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Filter a large table to the rows whose key appears in ``keys_df``.

    If the keys are small enough, Spark broadcasts them and only scans the table. Otherwise, a Bloom filter
    removes most non-matching rows before the shuffle.
    """
    key_cols = list(key_cols)
    candidates = bloom_prefilter(existing_df, keys_df, key_cols)
    return candidates.join(
        keys_df.select(key_cols).distinct(), key_cols, "left_semi"
    ).select(existing_df.columns)


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return rows whose non-null key isn't in a much larger table. A plain anti join would shuffle all its keys."""
    df = filter_not_null(df, *key_cols)
    return df.join(
        filter_by_keys(existing_df.select(*key_cols), df, key_cols),
        list(key_cols),
        "left_anti",
    ).select(df.columns)


def _join_calendar(
    df: DataFrame, dim_date: DataFrame, timestamp_col: str, output_col: str, how: str
) -> DataFrame:
    # Valid timestamps span under 3.7 million days, so two narrow columns can be broadcast at any scale.
    date_keys = broadcast(
        dim_date.select(
            col("full_date").alias("_day"), col("date_key").alias(output_col)
        )
    )
    return df.join(date_keys, parse_date(timestamp_col) == col("_day"), how).drop(
        "_day"
    )
