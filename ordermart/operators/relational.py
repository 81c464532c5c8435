"""Projection, filter, aggregation and sorting helpers shared by loads and reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, isnotnull, struct

from ordermart.functions import ColumnOrName
from ordermart.functions.money import total


def select_and_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``mapping``, in order, and rename each to its mapped name."""
    return df.select(*mapping).toDF(*mapping.values())


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all the given columns are non-null."""
    return reduce(DataFrame.where, map(isnotnull, columns), df)


def distinct_rows(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the distinct combinations of the given columns, treating nulls as equal."""
    return df.select(*columns).distinct()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def sum_by(
    df: DataFrame, keys: Sequence[ColumnOrName], **amounts: ColumnOrName
) -> DataFrame:
    """Compute the exact sum of each amount per key, using its keyword as the output column name."""
    return df.groupBy(*keys).agg(
        *(total(amount).alias(name) for name, amount in amounts.items())
    )


def conditional_count(df: DataFrame, condition: Column) -> DataFrame:
    """Return one row with the ``total`` row count and the number of rows that ``matched`` the condition."""
    return df.agg(count("*").alias("total"), count_if(condition).alias("matched"))


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the first row per key, ordered by those columns with nulls first.

    Unlike a ranking window, this uses partial aggregation to reduce hot keys before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.min(struct(*columns)).alias("_row"))
        .select(*keys, "_row.*")
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the last row per key, ordered by those columns."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*columns)).alias("_row"))
        .select(*keys, "_row.*")
    )


def sort_by_period(df: DataFrame, *calendar_columns: str) -> DataFrame:
    """Sort rows chronologically by the given calendar columns."""
    return df.orderBy(*calendar_columns)


def top_k(df: DataFrame, measure: str, k: int, tie_break: str) -> DataFrame:
    """Return the top ``k`` rows by descending measure. Ties are broken by ``tie_break`` and never add extra rows."""
    return df.orderBy(desc(measure), tie_break).limit(k)
