import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward_fleet import write_edge_case_fleet
from tests.faults import tiny_limits
from tests.tables import TableFactory, write_rows

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose any dependence on the session time zone.
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.default.parallelism", "3")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def sample_fleet() -> str:
    """Return a data folder with about thirty instances."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_fleet(tmp_path_factory) -> str:
    """Return a small data folder in which nearly every row is an edge case."""
    folder = tmp_path_factory.mktemp("awkward-fleet")
    write_edge_case_fleet(folder, seed=1)
    return str(folder)


@pytest.fixture
def make(spark, tmp_path_factory) -> TableFactory:
    return TableFactory(spark, tmp_path_factory)


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Return a function that writes the given tables to a new data folder and runs a query on it."""

    def run_query(query, **tables):
        folder = tmp_path_factory.mktemp("data")
        for name, rows in tables.items():
            write_rows(folder, name, rows)
        return query(spark, str(folder))

    return run_query


@pytest.fixture
def everything_is_hot():
    with tiny_limits():
        yield


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs with more tasks, no automatic broadcast joins and a skew threshold of a few kilobytes."""
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)
