"""Shared fixtures for the local Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.odd_tables import generate_edge_case_rows
from tests.support import LARGE_DATA_CONF, write_tables
from tests.worked_example import write_csv_inputs
from tierscope import RunConfig
from tierscope.session import build_session, spark_settings
from tierscope.storage import batches
from tierscope.storage.columnar import write_table


def sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "tierscope-tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "4",
            # Use a large UTC offset to catch jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Make Spark plan queries as it would for large inputs for the duration of a test."""
    with spark_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to a sample dataset large enough to evaluate sketches and models."""
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with nulls, duplicates, malformed text, ties and hot keys."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def config(tmp_path: Path) -> RunConfig:
    """Return the config for a national run on the worked example's CSV files, with nothing staged yet."""
    return write_csv_inputs(tmp_path)


@pytest.fixture
def stop_while_writing() -> Callable[[str], AbstractContextManager]:
    """Provide a context manager that interrupts the batch write matching a path suffix and expects the job to fail."""

    @contextmanager
    def interrupt_write(path_suffix: str) -> Iterator[None]:
        def write_or_fail(df: DataFrame, path: str) -> DataFrame:
            if path.endswith(path_suffix):
                df.write.option(
                    "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
                ).parquet(path)
                raise InterruptedError("stopped by the test")
            return write_table(df, path)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(batches, "write_table", write_or_fail)
            yield

    return interrupt_write
