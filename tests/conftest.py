"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from functools import cache

import pytest
from pyspark.sql import DataFrameWriter

from holdfast.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables


def _data_folder(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def small_dir():
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    return write_edge_case_tables(small_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory):
    return write_empty_tables(small_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def result(spark):
    """``result(job, data_dir)`` returns job output as a pandas DataFrame, cached per test run."""
    return cache(lambda job, data_dir: job(spark, data_dir).toArrow().to_pandas())


@pytest.fixture
def configure(spark):
    """``configure({key: value})`` overrides Spark session settings for the current test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def written(monkeypatch):
    """Record the DataFrames written to Parquet during the test, in write order."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return written_dfs


@pytest.fixture
def as_if_huge(configure, monkeypatch):
    """Lower all size thresholds so that small tables exercise the large-table code paths."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    thresholds = {
        "operators.categories.COLLECTED_CATEGORIES": 10,
        "operators.joins.BROADCAST_ROWS": -1,
        "operators.joins.SPREAD": 20,
        "operators.neighbors.cells.SMALLEST_CELL": 16,
        "operators.neighbors.cells.SAMPLES_PER_CELL": 8,
        "operators.neighbors.cells.SAMPLE_NUMBERS": 500,
        "operators.neighbors.cells.TASK_NUMBERS": 1000,
        "operators.neighbors.blocks.TILE_NUMBERS": 1000,
        "operators.sampling.COPIES_AT_ONCE": 2,
        "models.examples.PARTITION_EXAMPLES": 300,
        "sources.tables.SPREAD_BELOW_BYTES_PER_CORE": 0,
    }
    for name, value in thresholds.items():
        monkeypatch.setattr(f"holdfast.{name}", value)
