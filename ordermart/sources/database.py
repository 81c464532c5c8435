"""A database stored as a directory of Parquet tables."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ordermart.functions.times import date_from_key
from ordermart.schemas import SOURCE_DIGEST, Table
from ordermart.session import run_concurrently
from ordermart.sources import filesystem
from ordermart.sources.inputs import Tables, empty_dataframe
from ordermart.sources.scratch import COMPRESSION, scratch_folder

_MONTH_COLUMNS = "year int, month int"


class Database:
    """Tables stored at ``<location>/<table name>``, with dated tables partitioned as ``year=Y/month=M``.

    The files are the source of truth, so a database needs no metastore and can be reopened by any session.
    The location defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (location or scratch_folder(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, table: Table) -> bool:
        return filesystem.exists(self.spark, self.path(table.name))

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of a table. Rows appended later don't appear in the result."""
        return self._scan(table, table.schema).select(table.columns)

    def read_or_empty(self, table: Table) -> DataFrame:
        return (
            self.read(table)
            if self.exists(table)
            else empty_dataframe(self.spark, table.schema)
        )

    def read_all(self, tables: Iterable[Table]) -> Tables:
        return {table: self.read(table) for table in tables}

    def read_month(self, table: Table, year: int, month: int) -> DataFrame:
        """Read one monthly partition of a dated table. All other partitions are pruned."""
        partition_filter = (col("year") == year) & (col("month") == month)
        return (
            self._scan(table, table.schema)
            .filter(partition_filter)
            .select(table.columns)
        )

    def read_digests(self, fact: Table) -> DataFrame:
        """Read a fact table's keys, each with the digest of its source feed row."""
        schema = fact.schema.add(SOURCE_DIGEST, "long")
        fact_df = (
            self._scan(fact, schema)
            if self.exists(fact)
            else empty_dataframe(self.spark, schema)
        )
        return fact_df.select(*fact.key, SOURCE_DIGEST)

    def write_table(
        self, table: Table, df: DataFrame, mode: str = "overwrite"
    ) -> DataFrame:
        """Overwrite or append to a table using its declared schema, and return the stored table."""
        df = df.to(
            table.schema.add(SOURCE_DIGEST, "long")
            if SOURCE_DIGEST in df.columns
            else table.schema
        )
        writer = df.write
        if table.dated_by:
            date_col = date_from_key(table.dated_by)
            partition_cols = {"year": F.year(date_col), "month": F.month(date_col)}
            # Rebalance so that each task doesn't write a small file to every partition. This also splits large months.
            rebalanced = df.withColumns(partition_cols).hint(
                "rebalance", *partition_cols
            )
            writer = rebalanced.sortWithinPartitions(
                *partition_cols, table.dated_by
            ).write.partitionBy(*partition_cols)
        writer = writer.mode(mode).options(
            partitionOverwriteMode="static", compression=COMPRESSION
        )
        writer.parquet(self.path(table.name))
        return self.read(table)

    def write_all(self, tables: Tables, mode: str = "overwrite") -> Tables:
        """Write several tables concurrently and return the stored tables."""
        return run_concurrently(
            self.spark,
            lambda table: self.write_table(table, tables[table], mode),
            tables,
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a result table that has no ``Table`` definition, and return the stored table."""
        df.write.mode("overwrite").parquet(self.path(name), compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def reset(self, tables: Iterable[Table]) -> None:
        """Overwrite each table with an empty one that has its declared schema."""
        run_concurrently(
            self.spark,
            lambda table: self.save(
                table.name, empty_dataframe(self.spark, table.schema)
            ),
            tables,
        )

    def create_missing(self, tables: Iterable[Table]) -> None:
        """Create an empty table for each of ``tables`` that doesn't exist yet."""
        self.reset(table for table in tables if not self.exists(table))

    @contextmanager
    def drafts(self) -> Iterator[Database]:
        """Yield a staging database under ``_drafts`` for replacement tables, and delete it on exit."""
        staging_id = (
            f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex}"
        )
        staging = Database(self.spark, self.path(f"_drafts/{staging_id}"))
        try:
            yield staging
        finally:
            fs, path = filesystem.resolve(self.spark, staging.location)
            fs.delete(path, True)

    def switch_to(self, staging: Database, relative_paths: Iterable[str]) -> None:
        """Publish staged tables or partitions by renaming. If a rename fails, the earlier ones are rolled back.

        Previous versions are kept under ``_replaced`` for rollback. The owner is responsible for expiring them.
        """
        backup = self.path(f"_replaced/{staging.location.rpartition('/')[2]}")
        with ExitStack() as rollback:
            for name in relative_paths:
                for source, target in (
                    (self.path(name), f"{backup}/{name}"),
                    (staging.path(name), self.path(name)),
                ):
                    if filesystem.exists(self.spark, source):
                        filesystem.move(self.spark, source, target)
                        rollback.callback(filesystem.move, self.spark, target, source)
            rollback.pop_all()

    def replace_all(self, tables: Tables) -> Tables:
        """Like ``write_all``, but old tables stay readable, even as inputs to the new ones, until all are written."""
        with self.drafts() as staging:
            staging.write_all(tables)
            self.switch_to(staging, [table.name for table in tables])
        return self.read_all(tables)

    def register(self, namespace: str, tables: Iterable[Table]) -> None:
        """Register external tables as ``namespace.table``, replacing existing catalog entries. No data is modified.

        Register them again after a load so that the catalog picks up new files and partitions.
        """
        catalog = self.spark.catalog
        root = filesystem.qualify_path(self.spark, self.location)
        self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [namespace])
        for table in tables:
            qualified_name = f"{namespace}.{table.name}"
            if not self.exists(table):
                raise FileNotFoundError(f"No table {table.name} in {self.location}")
            if (
                catalog.tableExists(qualified_name)
                and catalog.getTable(qualified_name).tableType != "EXTERNAL"
            ):
                raise ValueError(
                    f"{qualified_name} holds data of its own, which replacing it would delete."
                )
            partition_clause = (
                f"PARTITIONED BY ({_MONTH_COLUMNS})" if table.dated_by else ""
            )
            ddl = f"CREATE TABLE IDENTIFIER(?) ({table.schema.toDDL()}) USING parquet {partition_clause} LOCATION ?"
            self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [qualified_name])
            self.spark.sql(ddl, [qualified_name, f"{root}/{table.name}"])
            if table.dated_by:
                catalog.recoverPartitions(qualified_name)

    def _scan(self, table: Table, schema: StructType) -> DataFrame:
        if table.dated_by:
            schema = schema.add("year", "integer").add("month", "integer")
        return self.spark.read.schema(schema).parquet(self.path(table.name))


def month_partition_path(table: Table, year: int, month: int) -> str:
    """Return the path of a monthly partition, relative to the database root."""
    return f"{table.name}/year={year}/month={month}"
