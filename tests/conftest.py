from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from haulwatch.config import MAX_CLOCK_LEAD, StreamSettings
from haulwatch.session import build_session, session_options
from haulwatch.sources.lakehouse import Lakehouse
from haulwatch.streaming.runner import StreamRunner
from tests.builders import DataFrameFactory

pytest.register_assert_rewrite("tests.comparing")

TEST_OPTIONS = {
    "spark.sql.shuffle.partitions": "2",
    # A time zone with a fractional-hour UTC offset exposes any dependence on local time.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.driver.memory": "3g",
    # Test inputs are too small to benefit from the optimising JIT compiler.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", TEST_OPTIONS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and use enough shuffle partitions to split a skewed key."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_options(spark, options):
        yield


@pytest.fixture(scope="session")
def make(spark: SparkSession) -> DataFrameFactory:
    return DataFrameFactory(spark)


@pytest.fixture
def lake(spark: SparkSession) -> Lakehouse:
    return Lakehouse.scratch(spark)


@pytest.fixture
def runner(lake: Lakehouse) -> StreamRunner:
    """Return a runner whose streams drain their source and use the production state store."""
    return StreamRunner(lake, StreamSettings(drain=True, max_clock_lead=MAX_CLOCK_LEAD))
