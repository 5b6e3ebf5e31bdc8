"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from ratinglake.operators.skew import HOT_KEY_ROWS_SETTING
from ratinglake.session import build_session
from ratinglake.sources.topics import BATCH_BYTES_SETTING
from tests.awkward import write_edge_case_dataset

pytest.register_assert_rewrite("tests.comparing")

# Force small datasets through the large-scale code paths, in a time zone with a fractional-hour UTC offset.
LARGE_CLUSTER_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "3",
    BATCH_BYTES_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "5",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@contextmanager
def large_cluster_settings(spark: SparkSession) -> Iterator[None]:
    original_settings = {
        name: spark.conf.get(name, None) for name in LARGE_CLUSTER_SETTINGS
    }
    for name, value in LARGE_CLUSTER_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with large_cluster_settings(spark):
        yield


@pytest.fixture(params=["small", "large"])
def at_both_sizes(request) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def losing_executors(spark, monkeypatch):
    """Simulate executor loss by dropping all cached blocks and shuffle outputs before each Parquet write."""
    spark_env = spark.sparkContext._jsc.sc().env()
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(*args, **kwargs):
        for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("empty"), empty=True)
