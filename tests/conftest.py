"""Shared fixtures for Spark sessions and source data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from bouncebook.runtime.session import create_session
from tests.made_up import EdgeCaseLoanBook, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = create_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scattered_spark(spark: SparkSession) -> SparkSession:
    """Return a session that plans small tables like large ones.

    Automatic broadcast joins and partition coalescing are disabled, and the session time
    zone has a DST gap at midnight.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    return session


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return EdgeCaseLoanBook(seed=1).tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, awkward_tables: dict) -> str:
    return write_sources(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture(scope="session")
def database(spark: SparkSession) -> str:
    spark.sql("CREATE DATABASE published")
    return "published"
