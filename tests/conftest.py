import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import EdgeCaseSourceGenerator
from tests.support.tables import settings, write_source
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse

# Test tables are tiny, so per-task overhead and JVM warm-up dominate the run time.
SMALL_DATA_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.buffer.pageSize": "1m",
    "spark.default.parallelism": "2",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            **SMALL_DATA_SPARK_CONF,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return a source directory with realistic data."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a source directory with edge cases: nulls, ties, duplicates and corrupt files."""
    return write_source(
        tmp_path_factory.mktemp("awkward"), EdgeCaseSourceGenerator(seed=1).tables()
    )


@pytest.fixture(params=["sample", "awkward"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lasting(spark, tmp_path) -> Callable[..., str]:
    """Return a factory that creates a persistent warehouse from a source directory and returns its path."""

    def create_warehouse(source_dir: str | Path, **options) -> str:
        warehouse_dir = str(tmp_path / "warehouse")
        Warehouse.create(spark, warehouse_dir, str(source_dir), **options)
        return warehouse_dir

    return create_warehouse


@pytest.fixture
def many_partitions(spark):
    """Disable automatic broadcast joins and partition coalescing so small tables behave like large ones."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        yield
