"""Instance dependency queries that read from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.sources.tables import read_table
from fleetvitals.topology import dependencies


def shared_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of instances connected by shared client hosts, which should be migrated or patched together."""
    return dependencies.client_groups(read_table(spark, data_dir, "sheet_rows"))


def outage_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every instance that is low on disk space or depends on one that is, with the shortest path length."""
    return dependencies.exposed_to_full_disks(read_table(spark, data_dir, "sheet_rows"))


def dependency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each instance's criticality by how much of the fleet depends on it."""
    return dependencies.criticality(read_table(spark, data_dir, "sheet_rows"))
