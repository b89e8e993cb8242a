"""Forecasting, scoring and clustering queries over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.ingest.exports import check_exports, list_exports
from fleetvitals.models import (
    backup_duration,
    cpu_baseline,
    growth,
    missing_index,
    section_guess,
    wait_profiles,
)
from fleetvitals.sources.storage import materialize
from fleetvitals.sources.tables import read_repartitioned, read_table

TRAIN_BEFORE = date(2024, 5, 1)


def growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily growth rate and 90-day size forecast for each database file."""
    return growth.forecast_file_sizes(read_table(spark, data_dir, "file_io_stats"))


def cpu_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CPU readings far above the baseline from their server's first collection."""
    cpu_samples = read_table(spark, data_dir, "cpu_samples")
    return cpu_baseline.flag_anomalies(
        cpu_samples,
        materialize(cpu_baseline.learn_baselines(cpu_samples), "cpu-baselines"),
    )


def backup_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual duration of each backup after the training period."""
    return backup_duration.predict_backup_durations(
        read_table(spark, data_dir, "backup_sets"), TRAIN_BEFORE
    )


def missing_index_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of a missing index for each statement after the training period."""
    return missing_index.predict_missing_indexes(
        read_table(spark, data_dir, "query_stats"), TRAIN_BEFORE
    )


def wait_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group workbooks into four clusters with similar wait profiles."""
    return wait_profiles.cluster_workbooks(read_table(spark, data_dir, "sheet_rows"))


def section_from_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the section of each renamed export from its header."""
    return section_guess.predict_sections(
        check_exports(list_exports(read_repartitioned(spark, data_dir, "export_files")))
    )
