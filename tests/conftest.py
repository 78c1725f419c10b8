"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from paperloom.operators import groups, joins
from paperloom.session import build_session
from paperloom.sources.lake import Lake
from tests.datasets import EdgeCaseTables, read_rows, write_dataset


def get_dataset_path(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the datasets sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "3",
        # A large UTC offset with daylight saving time exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Lets Python workers import the fetchers and models defined in tests.
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parent.parent),
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny queries, so favor fast JIT compilation over full optimization.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[3,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.scratch(spark)


@pytest.fixture(params=["no key is crowded", "some keys are crowded"])
def either_plan(request, monkeypatch) -> None:
    """Run a test twice: with the default plan and with the plan that operators use for skewed keys."""
    if request.param == "some keys are crowded":
        monkeypatch.setattr(groups, "CROWDED_ROWS", 16)
        monkeypatch.setattr(joins, "NEGLIGIBLE_BYTES", 0)


@pytest.fixture(scope="session")
def sample(spark, tmp_path_factory) -> str:
    """A dataset of realistic rows combined with edge cases."""
    source_dir = get_dataset_path("sf0.01")
    tables = {
        name: read_rows(source_dir, name) + edge_rows
        for name, edge_rows in EdgeCaseTables(seed=1).all().items()
    }
    return write_dataset(tmp_path_factory.mktemp("sample"), **tables)


@pytest.fixture(scope="session")
def large_sample() -> str:
    """A dataset large enough to measure the quality of approximations and trained models."""
    return str(get_dataset_path("sf0.1"))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))
