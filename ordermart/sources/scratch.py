"""Storage for intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from ordermart.session import is_local
from ordermart.sources import filesystem

# IDs repeat too rarely for Snappy to compress them, but Zstandard can exploit their small character set.
COMPRESSION = "zstd"

_cleanup: ContextVar[ExitStack] = ContextVar("cleanup")


def scratch_folder(spark: SparkSession) -> str:
    """A new location under ``spark.checkpoint.dir``.

    Where that is unset, a session that runs in one process gets a temporary folder. A cluster must name a shared one.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return (
        f"{(root or _get_process_temp_dir()).rstrip('/')}/ordermart-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, compression: str | None = COMPRESSION) -> DataFrame:
    """Compute a DataFrame once, write it to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. The Parquet copy also enables
    column pruning downstream and lets Spark choose join strategies from its actual size.
    """
    spark = rows.sparkSession
    location = scratch_folder(spark)
    rows.write.parquet(location, compression=compression)
    _cleanup.get(ExitStack()).callback(_remove_folder, spark, location)
    return spark.read.schema(rows.schema).parquet(location)


def cache(rows: DataFrame) -> DataFrame:
    """Persist a DataFrame until the enclosing ``temporary_results`` block exits. Lost partitions are recomputed."""
    _cleanup.get().callback(rows.unpersist)
    return rows.persist()


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, clean up only the results that ``materialize`` and ``cache`` created inside this block."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def keeping_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its final result and clean up its intermediate results."""

    @functools.wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with temporary_results(rows.sparkSession):
            return outer_context.run(materialize, operator(rows, *args, **kwargs))

    return wrapper


def _remove_folder(spark: SparkSession, own_folder: str) -> None:
    fs, path = filesystem.resolve(spark, own_folder)
    fs.delete(path, True)


@functools.cache
def _get_process_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="ordermart-")
