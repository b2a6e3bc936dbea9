"""Shared fixtures: a local Spark session and test data locations."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.extracts import Extract
from tierline.session import build_session
from tierline.sources.tables import Sources

pytest.register_assert_rewrite("tests.support")


def pytest_addoption(parser):
    parser.addoption(
        "--extract",
        help="compare the queries with their SQL on this extract, not on a generated one",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Session tuned for small data. Its time zone has a DST gap at midnight, which must not affect any result."""
    session = build_session(
        "local[8]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_extracts() -> Path:
    """Return the directory containing the sample extracts sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sources_of(spark, tmp_path_factory) -> Callable[[Extract], Sources]:
    """Return a factory that writes an extract's current rows to a new directory and loads them as `Sources`."""
    return lambda extract: Sources.from_folder(
        spark, extract.write(tmp_path_factory.mktemp("extract"))
    )


@pytest.fixture
def location(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "published")
