"""Incrementally updated tables on plain Parquet.

Each numbered batch writes its own partition directory and reads only earlier ones. Reruns are
therefore idempotent, and a partially written batch is invisible to readers until it is rerun.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from ordermart.sources import filesystem
from ordermart.sources.database import Database
from ordermart.sources.inputs import empty_dataframe
from ordermart.sources.scratch import materialize, temporary_results


class BatchTable:
    """A table partitioned as ``<name>/batch=<id>``. Pass ``before`` to read its state prior to that batch."""

    def __init__(self, database: Database, name: str, schema: StructType | str):
        self.spark = database.spark
        self.location = database.path(name)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batches(self, before: int | None = None) -> list[int]:
        """Return the IDs of the committed batches in ascending order."""
        markers = filesystem.matching_paths(
            self.spark, f"{self.location}/batch=*/_SUCCESS"
        )
        batch_ids = sorted(
            int(re.findall(r"batch=(\d+)", marker)[-1]) for marker in markers
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write one batch and return it as read back from storage."""
        writer = df.to(self.schema).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            self._folder(batch_id)
        )
        return self.rows_of([batch_id]).drop("batch")

    def all_rows(self, before: int | None = None) -> DataFrame:
        """Read all batches, including the ``batch`` column, treating the table as an append-only log."""
        return self.rows_of(self.batches(before))

    def last_batch(self, before: int | None = None) -> DataFrame:
        """Read the latest batch, treating the table as a series of snapshots."""
        # Streaming batch IDs are consecutive, so try the previous ID first to avoid listing all batches.
        if before and filesystem.exists(
            self.spark, f"{self._folder(before - 1)}/_SUCCESS"
        ):
            return self.rows_of([before - 1]).drop("batch")
        return self.rows_of(self.batches(before)[-1:]).drop("batch")

    def rows_of(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` column."""
        schema = StructType([*self.schema, StructField("batch", LongType())])
        if not batch_ids:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        return reader.parquet(*map(self._folder, batch_ids))

    def _folder(self, batch_id: int) -> str:
        return f"{self.location}/batch={batch_id}"


class RunningTotals:
    """A small table of running totals by key, incremented by each batch."""

    def __init__(
        self,
        database: Database,
        name: str,
        schema: StructType | str,
        key: Sequence[str],
    ):
        self.snapshots = BatchTable(database, name, schema)
        self.key = list(key)

    def read(self, before: int | None = None) -> DataFrame:
        return self.snapshots.last_batch(before)

    def add(self, batch_id: int, increments: DataFrame) -> DataFrame:
        """Add a batch's increments to the previous totals, and return the new totals."""
        sums = [
            F.sum(name).alias(name)
            for name in self.snapshots.schema.names
            if name not in self.key
        ]
        totals = (
            increments.unionByName(self.read(before=batch_id))
            .groupBy(self.key)
            .agg(*sums)
        )
        return self.snapshots.write(batch_id, totals)


class KeyedTable:
    """A large merge-on-read table with one row per key, where each batch writes only its changed rows.

    Every ``FULL_COPY_EVERY``-th batch writes a full snapshot instead, so reads can skip all earlier batches.
    """

    FULL_COPY_EVERY = 16

    def __init__(
        self,
        database: Database,
        name: str,
        schema: StructType | str,
        key: Sequence[str],
    ):
        self.log = BatchTable(database, name, schema)
        self.key = list(key)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row for each key."""
        batch_ids = self.log.batches(before)
        snapshot_id = max(
            (
                batch_id
                for batch_id in batch_ids
                if batch_id % self.FULL_COPY_EVERY == 0
            ),
            default=0,
        )
        active_ids = [batch_id for batch_id in batch_ids if batch_id >= snapshot_id]
        base = self.log.rows_of(active_ids[:1]).drop("batch")
        if len(active_ids) < 2:
            return base
        payload = struct(
            *(name for name in self.log.schema.names if name not in self.key)
        )
        latest = (
            self.log.rows_of(active_ids[1:])
            .groupBy(self.key)
            .agg(max_by(payload, "batch").alias("row"))
        )
        return self._overlay(base, latest.select(*self.key, "row.*"))

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``df``, which must have at most one row per key. ``batch_id`` defaults to the next batch."""
        batch_id = self.log.next_batch() if batch_id is None else batch_id
        with temporary_results(self.log.spark):
            if batch_id > 0 and batch_id % self.FULL_COPY_EVERY == 0:
                df = self._overlay(
                    self.read(before=batch_id), materialize(df.to(self.log.schema))
                )
            self.log.write(batch_id, df)

    def _overlay(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        return (
            base.join(changes, self.key, "left_anti")
            .unionByName(changes)
            .select(self.log.schema.names)
        )
