"""Helpers for building DataFrames, comparing results and tracking stage metrics."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession

from ordermart.schemas import FEEDS, Table
from ordermart.sources.inputs import Tables
from tests import shops


def create_df(spark: SparkSession, table: Table, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(shops.to_arrow_table(table, rows), table.schema)


def create_feed_dfs(spark: SparkSession, shop: shops.Shop) -> Tables:
    return {feed: create_df(spark, feed, shop[feed]) for feed in FEEDS if feed in shop}


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, sorted in ascending order with nulls first."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, float)
        ],
    )


def assert_matches_sql(rows: list[Row], sql: str, source_dir: str) -> None:
    """Assert that a job's rows match a DuckDB reference query, comparing only the query's columns."""
    with duckdb.connect() as connection:
        for table in shops.INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM '{source_dir}/{table.name}.parquet'"
            )
        result = connection.sql(sql)
        columns = result.columns
        expected = result.fetchall()
    actual = [tuple(row[name] for name in columns) for row in rows]
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_row_key_without_floats),
        sorted(expected, key=_row_key_without_floats),
    ):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def track_shuffled_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track the shuffle rows written per stage in a ``with`` block. The list is populated on exit."""
    return _track_stage_metric(spark, "shuffleWriteRecords")


def track_shuffled_bytes(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track the compressed shuffle bytes written per stage. See ``track_shuffled_rows``."""
    return _track_stage_metric(spark, "shuffleWriteBytes")


def track_scanned_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track the input rows read per stage. See ``track_shuffled_rows``."""
    return _track_stage_metric(spark, "inputRecords")


@contextmanager
def _track_stage_metric(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    values = []
    sc.setJobGroup(job_group, "measured")
    try:
        yield values
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    values += [
        getattr(store.lastStageAttempt(stage), metric)()
        for stage in stages
        if tracker.getStageInfo(stage)
    ]


def _row_key_without_floats(row: tuple) -> str:
    return repr([None if isinstance(value, float) else value for value in row])


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
