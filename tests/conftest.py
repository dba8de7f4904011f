import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skytally.session import STARTUP_SETTINGS, temporary_settings
from skytally.sinks.folder import FolderStore
from skytally.streaming.runner import StreamRunner
from tests import odd_tables

SMALL_JOB_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.artifact.isolation.enabled": False,
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session with task retries, as on a cluster, and a non-UTC time zone, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config(map=STARTUP_SETTINGS | SMALL_JOB_SETTINGS)
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.getbasetemp() / "shared"))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.default.parallelism", "8")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.generate()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def runner(spark, tmp_path) -> StreamRunner:
    return StreamRunner(
        FolderStore(spark, str(tmp_path / "results")), str(tmp_path / "progress")
    )


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable automatic broadcast joins."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
