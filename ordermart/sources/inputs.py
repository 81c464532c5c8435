"""Readers for input tables stored at ``<source_dir>/<table name>.parquet``, as a file or a directory."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ordermart.schemas import FEEDS, Table

Tables = dict[Table, DataFrame]

FILES_PER_BATCH = 1000


def read_input(spark: SparkSession, source_dir: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(table.schema).parquet(f"{source_dir}/{table.name}.parquet")


def read_inputs(
    spark: SparkSession, source_dir: str, *tables: Table
) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_input(spark, source_dir, table) for table in tables]


def read_feeds(
    spark: SparkSession, source_dir: str, feeds: Iterable[Table] = FEEDS
) -> Tables:
    """Read the feeds of an export, keyed by table."""
    return {feed: read_input(spark, source_dir, feed) for feed in feeds}


def stream_files(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that picks up every new file, even one with an old modification time."""
    return spark.readStream.options(
        maxFilesPerTrigger=FILES_PER_BATCH, maxFileAge="36500d"
    )


def stream_input(spark: SparkSession, source_dir: str, table: Table) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    # The file source requires a directory unless the path is a glob pattern, which can also match a single file.
    return (
        stream_files(spark)
        .schema(table.schema)
        .parquet(f"{source_dir}/{table.name}[.]parquet")
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def with_missing_feeds(spark: SparkSession, feeds: Tables) -> Tables:
    """Return all eight feeds, using an empty DataFrame for any missing from the delivery."""
    return {
        feed: feeds[feed] if feed in feeds else empty_dataframe(spark, feed.schema)
        for feed in FEEDS
    }
