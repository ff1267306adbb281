"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from weirstone.session import build_session
from weirstone.workspace import scratch_database

pytest.register_assert_rewrite("tests.support")

# Each example runs a Spark job, so property-based tests use a few examples with many rows each.
hypothesis.settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Compilation and file creation dominate the runtime of small jobs, so minimise both.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on these settings, so test with an unusual time zone and Spark's defaults.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    # Allow one retry per task, as is needed when an executor is lost.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def database(spark: SparkSession) -> str:
    return scratch_database(spark, "test")


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to run the tests that need the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request: pytest.FixtureRequest, data_root: Path) -> str:
    """Return the path to the small dataset or, if available, its variant with extra nulls and duplicates."""
    dataset_dir = data_root / request.param
    if request.param == "odd" and not dataset_dir.exists():
        pytest.skip(f"{dataset_dir} is not provided")
    return str(dataset_dir)


@pytest.fixture(scope="session")
def large_data_dir(data_root: Path) -> str:
    """Return the path to a dataset large enough to fit stable models."""
    return str(data_root / "sf0.1")
