"""Jobs that run a load plan on the tables in ``source_dir`` and report what was written to ``target_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermart.operators.relational import union_all
from ordermart.plans import full_load, staging, versioned_load
from ordermart.schemas import (
    HELD_ORDERS,
    LANDING_LINES,
    LANDING_PARENT_LINES,
    REVIEWS,
    STAR,
    VERSIONED_STAR,
)
from ordermart.sources import csv_files, landing
from ordermart.sources.database import Database
from ordermart.sources.inputs import read_feeds, read_input
from ordermart.sources.scratch import scratch_folder
from ordermart.warehouse.audit import find_violations
from ordermart.warehouse.totals import reconciliation, table_totals


def load_warehouse(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    empty_staging: bool = False,
) -> DataFrame:
    """Rebuild all seven dimensions and four facts, and return each table's row count, reject count and amount."""
    warehouse = Database(spark, target_dir)
    full_load.rebuild(read_feeds(spark, source_dir), warehouse, empty_staging)
    return table_totals(warehouse)


def reconcile_warehouse(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Reconcile fact row counts and amounts against the feeds, loading the warehouse first if it is missing."""
    feeds = read_feeds(spark, source_dir)
    warehouse = Database(spark, target_dir)
    if not any(map(warehouse.exists, STAR)):
        full_load.replace_tables(feeds, warehouse)
    return reconciliation(feeds, warehouse)


def audit_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dry-run a load and return its constraint violations, including string length violations."""
    draft_tables = full_load.build_warehouse(spark, read_feeds(spark, source_dir))
    return union_all(
        find_violations(draft_tables, table, widths=True) for table in STAR
    )


def load_versioned_warehouse(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from cleansed feeds, linking each sale to its customer and seller versions."""
    warehouse = Database(spark, target_dir)
    versioned_load.rebuild_versioned(
        read_feeds(spark, source_dir, versioned_load.INPUTS), warehouse
    )
    return table_totals(warehouse, [*VERSIONED_STAR, HELD_ORDERS])


def gate_feeds(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Stage the feeds that pass all column rules and report why the others were rejected."""
    return staging.stage_valid_feeds(
        read_feeds(spark, source_dir), Database(spark, target_dir)
    )


def ingest_landing_files(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Stage valid lines from raw landing files, quarantine invalid ones, and count both per file."""
    lines = staging.stage_lines(
        read_input(spark, source_dir, LANDING_LINES), Database(spark, target_dir)
    )
    return landing.outcome_counts(lines)


def ingest_parent_files(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Stage or quarantine each raw customer, seller and product line, and count both outcomes per file."""
    lines = read_input(spark, source_dir, LANDING_PARENT_LINES)
    return landing.outcome_counts(
        staging.stage_lines(lines, Database(spark, target_dir), landing.PARENT_FEEDS)
    )


def parse_review_lines(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Parse review lines that are valid CSV with a numeric score into typed rows, and quarantine the rest."""
    lines = read_input(spark, source_dir, LANDING_LINES).filter(
        col("feed") == REVIEWS.name
    )
    classified_df = staging.stage_lines(
        lines, Database(spark, target_dir), [REVIEWS], rules=["bad_number"]
    )
    return landing.accepted_rows(classified_df, REVIEWS, keep=LANDING_LINES.key)


def export_feeds_csv(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Export the eight feeds as CSV and read back the reviews, whose free text is the hardest to round-trip."""
    export_dir = target_dir or scratch_folder(spark)
    csv_files.write_export(spark, read_feeds(spark, source_dir), export_dir)
    return csv_files.read_feed(
        spark, REVIEWS, f"{export_dir}/{csv_files.FILE_NAMES[REVIEWS]}"
    )
