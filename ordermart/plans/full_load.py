"""Full warehouse rebuild: stage the feeds, then write, audit and publish the tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ordermart.analytics.headline import HeadlineMetrics, metrics_from_warehouse
from ordermart.plans.staging import reset_staging, stage_feeds
from ordermart.schemas import STAR
from ordermart.sources.csv_files import read_export
from ordermart.sources.database import Database
from ordermart.sources.inputs import Tables
from ordermart.warehouse.audit import validate_constraints
from ordermart.warehouse.star import draft_table, run_in_waves, load_tables


def build_warehouse(spark: SparkSession, feeds: Tables) -> Tables:
    """Build the eleven star schema tables and the fact quarantine tables in scratch storage."""
    return run_in_waves(spark, feeds, draft_table)


def rebuild(feeds: Tables, warehouse: Database, empty_staging: bool = False) -> Tables:
    """Stage the eight feeds, rebuild the warehouse from them and return the stored tables."""
    stored_tables = replace_tables(stage_feeds(feeds, warehouse), warehouse)
    if empty_staging:
        reset_staging(warehouse)
    return stored_tables


def replace_tables(staged_feeds: Tables, warehouse: Database) -> Tables:
    """Write all tables once to a draft location, audit them there and publish them.

    The existing tables are left unchanged if a write fails or the audit raises ``ConstraintError``.
    """
    with warehouse.drafts() as draft_db:
        tables = load_tables(staged_feeds, draft_db, *STAR)
        validate_constraints(warehouse.spark, tables, STAR)
        warehouse.switch_to(draft_db, [table.name for table in tables])
    return warehouse.read_all(tables)


def analyse_export(
    spark: SparkSession, csv_dir: str, target_dir: str | None = None
) -> HeadlineMetrics:
    """Create or replace a warehouse from a directory of CSV feeds and compute its headline metrics."""
    return metrics_from_warehouse(
        rebuild(read_export(spark, csv_dir), Database(spark, target_dir))
    )
