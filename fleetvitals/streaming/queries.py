"""Replay the tables of a data folder through the streaming jobs, each writing to a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.plans.specs import load_specs, get_sheet_names
from fleetvitals.sources.storage import create_scratch_folder
from fleetvitals.sources.tables import read_table
from fleetvitals.streaming.cpu import CpuAlerts, CpuWindows
from fleetvitals.streaming.exports import ExportIngestion, FileState, ReportReadiness
from fleetvitals.streaming.jobs import replay_table, estimate_state_partitions


def stream_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports in micro-batches and return the totals per instance and section."""
    job = ExportIngestion(spark, create_scratch_folder(spark, "export-ingestion"))
    return job.catch_up(replay_table(spark, data_dir, "export_files"))


def stream_file_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of changed files, accounting for late, duplicate and out-of-order change events."""
    job = FileState(
        spark,
        create_scratch_folder(spark, "file-state"),
        estimate_state_partitions(spark, data_dir, "export_changes"),
    )
    return job.catch_up(replay_table(spark, data_dir, "export_changes"))


def stream_report_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each instance had every section of the full report, or which sections are still missing."""
    required_sections = get_sheet_names(
        load_specs(read_table(spark, data_dir, "report_specs"), "full")
    )
    n_partitions = estimate_state_partitions(spark, data_dir, "export_files")
    job = ReportReadiness(
        spark,
        create_scratch_folder(spark, "report-readiness"),
        required_sections,
        n_partitions,
    )
    return job.catch_up(replay_table(spark, data_dir, "export_files"))


def stream_cpu_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CPU metrics per instance in 15-minute windows."""
    job = CpuWindows(spark, create_scratch_folder(spark, "cpu-windows"))
    return job.catch_up(replay_table(spark, data_dir, "cpu_samples"))


def stream_cpu_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's high-CPU episodes: at least five samples of 80% or more, at most two minutes apart."""
    job = CpuAlerts(spark, create_scratch_folder(spark, "cpu-alerts"))
    return job.catch_up(replay_table(spark, data_dir, "cpu_samples"))
