from __future__ import annotations

import os

import pytest

from ordermart.session import build_session
from ordermart.sources.database import Database
from tests import shops


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.buffer.pageSize": "2m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A time zone with daylight saving time exposes timestamps that aren't kept timezone-naive.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def source_dirs(data_dir, tmp_path_factory) -> dict[str, str]:
    """Return the directories of three input datasets: a realistic sample, edge cases and empty tables."""
    return {
        "sample": f"{data_dir}/sf0.01",
        "odd": shops.write(
            shops.generate_edge_case_shop(), tmp_path_factory.mktemp("odd")
        ),
        "empty": shops.write({}, tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def database(spark, tmp_path) -> Database:
    return Database(spark, str(tmp_path / "database"))
