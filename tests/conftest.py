"""Shared fixtures for Spark sessions and input data folders."""

import os
from pathlib import Path

import pytest

import ladlehouse
from ladlehouse.session import LOCAL_SETTINGS, build_session
from ladlehouse.warehouse.store import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables

# Trigger large-table code paths with a few hundred rows, and use a time zone with a DST gap.
STRESS_SETTINGS = {
    "spark.ladlehouse.hotKeyRows": "5",
    "spark.ladlehouse.blockRows": "100",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny stages, so the C2 JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": LOCAL_SETTINGS["spark.driver.extraJavaOptions"]
        + " -XX:TieredStopAtLevel=1",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.executorEnv.PYTHONPATH": str(Path(ladlehouse.__file__).parents[1]),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    session = spark.newSession()
    for name, value in STRESS_SETTINGS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_folder):
    return str(data_folder / "sf0.001")


@pytest.fixture(scope="session")
def medium_folder(data_folder):
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def large_folder(data_folder):
    return str(data_folder / "sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def strained_warehouse(strained_spark, tmp_path):
    return Warehouse(strained_spark, str(tmp_path / "warehouse"))
