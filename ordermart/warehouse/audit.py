"""Validation of tables against their declared primary key, foreign key, not-null and column width constraints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, get, lit, posexplode

from ordermart.operators.constraints import (
    check_foreign_key,
    check_not_null,
    check_primary_key,
    check_width,
)
from ordermart.operators.relational import union_all
from ordermart.operators.sieves import split_possible_duplicates
from ordermart.quality.checks import find_column_violations
from ordermart.schemas import Field, FieldType, Table
from ordermart.session import run_concurrently
from ordermart.sources.inputs import Tables


class ConstraintError(Exception):
    """Raised when rows violate declared constraints. The message has one line per violated constraint."""


def find_violations(star: Tables, table: Table, widths: bool = False) -> DataFrame:
    """Return one row per violated constraint: ``table_name``, ``column_name``, ``rule`` and row count ``n``."""
    violations = union_all(
        df.select("column_name", "rule", "n")
        for df in _run_constraint_checks(star, table, widths)
    )
    return violations.groupBy(
        lit(table.name).alias("table_name"), "column_name", "rule"
    ).agg(F.sum("n").alias("n"))


def validate_constraints(
    spark: SparkSession, star: Tables, tables: Iterable[Table], widths: bool = False
) -> None:
    """Raise ``ConstraintError`` if any table violates a constraint. ``star`` must also contain the parent tables."""
    violations = run_concurrently(
        spark, lambda table: find_violations(star, table, widths).collect(), tables
    )
    _raise_on_violations(row for rows in violations.values() for row in rows)


def validate_feed_columns(feeds: Tables) -> None:
    """Raise ``ConstraintError`` if a feed has a missing required value, an overlong string or an invalid timestamp."""
    _raise_on_violations(find_column_violations(feeds).drop("example").collect())


def validate_required_values(feeds: Tables) -> None:
    """Raise ``ConstraintError`` on nulls in required non-timestamp columns. A missing timestamp only rejects its row."""
    violations = union_all(
        check_not_null(
            df, [name for name in feed.required if name not in feed.times]
        ).select(lit(feed.name).alias("feed"), "column_name", "rule", "n")
        for feed, df in feeds.items()
    )
    _raise_on_violations(violations.collect())


def _raise_on_violations(violations: Iterable[Row]) -> None:
    messages = sorted(
        f"{table}.{column} {rule}: {n} rows" for table, column, rule, n in violations
    )
    if messages:
        raise ConstraintError("\n".join(messages))


def _run_constraint_checks(
    star: Tables, table: Table, widths: bool
) -> Iterator[DataFrame]:
    """Yield the violations from each check, with at least the columns ``column_name``, ``rule`` and ``n``."""
    df = star[table]
    key_label = ", ".join(table.key)
    # Shuffling a hash instead of the key is cheaper for string IDs, but not for numeric keys.
    has_id_key = any(
        field.kind is FieldType.ID for field in table.fields if field.name in table.key
    )
    duplicates = check_primary_key(
        split_possible_duplicates(df, table.key)[1] if has_id_key else df, table.key
    )
    yield duplicates.withColumns(
        {"column_name": lit(key_label), "rule": lit("primary_key")}
    )
    # Check string and numeric foreign keys separately to avoid shuffling numbers as strings.
    for is_text in (False, True):
        if foreign_keys := [
            field for field in table.fields if field.parent and field.is_text == is_text
        ]:
            yield _find_foreign_key_violations(df, foreign_keys, star).withColumn(
                "rule", lit("foreign_key")
            )
    yield check_not_null(df, table.required)
    if widths and table.widths:
        yield check_width(df, table.widths)


def _find_foreign_key_violations(
    df: DataFrame, foreign_keys: Sequence[Field], star: Tables
) -> DataFrame:
    """Return ``column_name`` and row count ``n`` for each orphaned foreign key value, scanning ``df`` once.

    Values are unpivoted by column ``position``. Parent keys are repeated for each position that references them.
    """

    def get_parent_keys(parent: Table) -> DataFrame:
        positions = [
            i for i, field in enumerate(foreign_keys) if field.parent == parent
        ]
        return (
            star[parent]
            .select(explode(lit(positions)), parent.key[0])
            .toDF("position", "value")
        )

    fk_cols = [field.name for field in foreign_keys]
    fk_values = df.select(posexplode(array(*fk_cols)).alias("position", "value"))
    parent_keys = union_all(
        map(get_parent_keys, dict.fromkeys(field.parent for field in foreign_keys))
    )
    orphans = check_foreign_key(
        fk_values, ["value"], parent_keys, "value", within=["position"]
    )
    return orphans.select(get(lit(fk_cols), "position").alias("column_name"), "n")
