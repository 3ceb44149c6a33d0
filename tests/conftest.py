from __future__ import annotations

import contextlib
import os

import pytest

from tests.awkward import write_edge_case_tables
from tillcast.session import SHARED_DIR_CONFIG_KEY, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving, to catch results that depend on the time zone.

    The session starts outside the repository so that, as on a cluster, workers cannot import the library from there.
    """
    tmp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Lisbon",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        SHARED_DIR_CONFIG_KEY: str(tmp_dir / "shared"),
    }
    with contextlib.chdir(tmp_dir):
        session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic shuffles and joins on large data."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    yield from _with_spark_conf(spark, conf)


@pytest.fixture
def small_pieces(spark):
    """Use small input partitions and Arrow batches so that small files are split up as large ones would be."""
    conf = {
        "spark.sql.files.maxPartitionBytes": "8k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    yield from _with_spark_conf(spark, conf)


def _with_spark_conf(spark, conf: dict[str, str]):
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key in conf:
        spark.conf.unset(key)
