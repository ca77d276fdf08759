"""Shared fixtures for the Spark session and the sample data under TEST_DATA_DIR."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from loadloom.session import (
    BROADCAST_BYTES_KEY,
    ROWS_PER_TASK_KEY,
    build_session,
    settings,
)
from tests.support import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory) -> str:
    """Sample data with extra nulls, duplicates and skew (a third of the load in one block group)."""
    return write_edge_case_tables(sample_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    """Force large-input code paths on small inputs: shuffle joins, salting and multiple passes."""
    thresholds = {
        BROADCAST_BYTES_KEY: "0",
        ROWS_PER_TASK_KEY: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(
        spark, {**thresholds, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
