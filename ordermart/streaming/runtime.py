"""Helpers for starting streaming queries with checkpoints and state stored alongside their target tables."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordermart.session import configured, is_local
from ordermart.sources.database import Database
from ordermart.sources.scratch import materialize, temporary_results

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_SETTINGS = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

_start_lock = threading.Lock()


def start_stream(
    writer: DataStreamWriter, database: Database, name: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint for ``name`` if one exists.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it
    processes the available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A streaming query clones the session on startup, so the settings can be restored once it has started.
    with _start_lock, configured(database.spark, _state_settings(database.spark)):
        return (
            writer.option("checkpointLocation", database.path(f"_streams/{name}"))
            .trigger(**trigger)
            .start()
        )


def for_each_batch(
    df: DataFrame, handler: Callable[[DataFrame, int], None], mode: str = "append"
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch and its ID to ``handler``, for work beyond a simple write.

    The batch is materialized first, because committing state requires every row to be computed exactly
    once. Stateful streams disable adaptive query execution, so it is re-enabled for the handler, whose
    joins need it to handle skewed keys. Intermediate results are cleaned up after each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with configured(
            spark, {"spark.sql.adaptive.enabled": "true"}
        ), temporary_results(spark):
            handler(materialize(batch_df), batch_id)

    return df.writeStream.outputMode(mode).foreachBatch(process_batch)


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _state_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store defaults that apply unless the session overrides them.

    RocksDB keeps state on disk, so it can exceed the heap size. Each shuffle partition opens its own
    state store, so local mode uses one partition per core instead of Spark's default of 200.
    """
    settings = {} if spark.conf.get(STATE_STORE, None) else dict(ROCKSDB_STATE_SETTINGS)
    if is_local(spark) and not spark.conf.get(SHUFFLE_PARTITIONS, None):
        settings[SHUFFLE_PARTITIONS] = str(spark.sparkContext.defaultParallelism)
    return settings
