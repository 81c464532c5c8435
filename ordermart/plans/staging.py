"""Load feeds into staging tables as is, with feed-level validation, or with line-level validation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ordermart.operators.relational import union_all
from ordermart.quality.profiles import VIOLATION_COUNT_COLUMNS, count_invalid_rows
from ordermart.schemas import (
    FEEDS,
    LANDING_LINES,
    Table,
    quarantine_table,
    staging_table,
)
from ordermart.session import run_concurrently
from ordermart.sources import landing
from ordermart.sources.csv_files import read_export
from ordermart.sources.database import Database
from ordermart.sources.inputs import Tables
from ordermart.sources.scratch import materialize


def reset_staging(database: Database, feeds: Iterable[Table] = FEEDS) -> None:
    """Truncate the staging tables, creating any that do not exist."""
    database.reset(map(staging_table, feeds))


def stage_feeds(feeds: Tables, database: Database) -> Tables:
    """Overwrite each feed's staging table and return the staged feeds."""
    return run_concurrently(
        database.spark,
        lambda feed: database.write_table(staging_table(feed), feeds[feed]),
        feeds,
    )


def stage_export(
    export_dir: str, database: Database, feeds: Iterable[Table] = FEEDS
) -> Tables:
    """Stage the CSV feeds in an export directory, failing on any record that does not match its schema."""
    return stage_feeds(read_export(database.spark, export_dir, feeds), database)


def stage_valid_feeds(feeds: Tables, database: Database) -> DataFrame:
    """Stage only the feeds with no column rule violations and return a validation summary per feed.

    A rejected feed's staging table is left unchanged.
    """

    def validate_and_stage(feed: Table) -> DataFrame:
        counts = count_invalid_rows(feed, feeds[feed]).first().asDict()
        is_valid = not any(counts[name] for name in VIOLATION_COUNT_COLUMNS.values())
        if is_valid:
            database.write_table(staging_table(feed), feeds[feed])
        return database.read_or_empty(staging_table(feed)).agg(
            lit(feed.name).alias("feed"),
            *(lit(count).cast("long").alias(name) for name, count in counts.items()),
            lit(is_valid).alias("accepted"),
            F.count("*").alias("staged_rows"),
        )

    return union_all(
        run_concurrently(database.spark, validate_and_stage, feeds).values()
    )


def stage_lines(
    lines: DataFrame,
    database: Database,
    feeds: Sequence[Table] = landing.DELIVERED_FEEDS,
    rules: Sequence[str] = landing.FIELD_RULES,
) -> DataFrame:
    """Overwrite the feeds' staging tables with valid lines and the quarantine table with invalid ones.

    Returns all lines with their classification from ``classify_lines``.
    """
    classified_df = materialize(landing.classify_lines(lines, feeds, rules))
    staging_tables = {
        staging_table(feed): landing.accepted_rows(classified_df, feed)
        for feed in feeds
    }
    database.write_all(
        {
            **staging_tables,
            quarantine_table(LANDING_LINES): landing.rejected_lines(classified_df),
        }
    )
    return classified_df
