"""Fleet health queries that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.health import (
    capacity,
    operations,
    profiles,
    scorecard,
    settings,
    waits,
)
from fleetvitals.ingest.exports import list_exports
from fleetvitals.sources.tables import read_table


def _load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_exports(read_table(spark, data_dir, "export_files"))


def _load_workbooks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "workbook_files"), read_table(
        spark, data_dir, "sheet_rows"
    )


def fleet_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the main report sections as one row of comparable metrics per workbook."""
    return scorecard.build_scorecards(*_load_workbooks(spark, data_dir))


def database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each database's share of CPU, I/O and buffer pool usage."""
    return scorecard.compute_load_shares(read_table(spark, data_dir, "sheet_rows"))


def volume_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each volume's free space and the space needed for the next autogrowth of its files."""
    return capacity.compute_volume_requirements(_load_exports(spark, data_dir))


def largest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest tables per instance, with their server and database."""
    return capacity.find_largest_tables(_load_exports(spark, data_dir))


def index_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexes to drop or rebuild, with their server and database."""
    return capacity.recommend_index_actions(_load_exports(spark, data_dir))


def setting_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configuration settings that differ from the fleet's most common value."""
    return settings.find_setting_outliers(read_table(spark, data_dir, "sheet_rows"))


def setting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settings that differ between each instance's new exports and its previous workbook."""
    return settings.find_changed_settings(
        _load_exports(spark, data_dir), *_load_workbooks(spark, data_dir)
    )


def overdue_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return databases with no full backup within seven days, or no required log backup within one day."""
    return operations.find_overdue_backups(*_load_workbooks(spark, data_dir))


def job_start_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start times shared by multiple scheduled jobs on the same instance."""
    return operations.find_simultaneous_jobs(read_table(spark, data_dir, "sheet_rows"))


def replica_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each secondary replica's lag behind its primary."""
    return operations.compute_replica_lag(read_table(spark, data_dir, "sheet_rows"))


def fleet_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's wait types with their workbook counts and cumulative share of wait time."""
    return waits.rank_waits(read_table(spark, data_dir, "sheet_rows"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and numeric counts, numeric range and maximum text length for every sheet column in the fleet."""
    return profiles.profile_columns(read_table(spark, data_dir, "sheet_rows"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every sheet column, to distinguish keys from categorical columns."""
    return profiles.estimate_cardinality(read_table(spark, data_dir, "sheet_rows"))
