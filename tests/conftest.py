import os
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from chatdigest.sources import scratch
from tests import awkward, support

SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("chatdigest-tests")
        .config("spark.sql.shuffle.partitions", "8")
        # Use neither UTC nor the index's time zone, to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        # These settings only reduce the overhead of running many small jobs.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.extraJavaOptions", SHORT_RUN_JVM_OPTIONS)
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of the shared sample tables, at a scale factor large enough to train the models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables with many ties, nulls, duplicates and boundary values."""
    return support.write_dataset(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of a dataset in which every table is empty."""
    return support.write_dataset(tmp_path_factory.mktemp("empty"), stop_words=[])


@pytest.fixture
def work(tmp_path):
    """A new temporary directory as a string, for building paths."""
    return str(tmp_path)


@pytest.fixture
def as_if_large(spark):
    """Simulate large-table execution: disable automatic broadcast joins and partition coalescing, and shrink Arrow batches."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def stored_plans():
    """Capture the physical plans of all intermediate tables that the test writes."""
    plans = []
    original_write_table = scratch.write_table

    def capture_plan_and_write(df, path):
        plans.append(support.physical_plan(df))
        return original_write_table(df, path)

    with patch.object(scratch, "write_table", capture_plan_and_write):
        yield plans
