"""Queries over the historical collections in a data folder."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.functions.times import start_of_day
from fleetvitals.history import backups, cpu, files, index_advice, statements
from fleetvitals.history.backup_history import BackupHistory
from fleetvitals.history.collections import COLLECTION_KEY, TABLE_SOURCES, HistoryStore
from fleetvitals.sources.storage import create_scratch_folder
from fleetvitals.sources.tables import read_repartitioned, read_table

SECOND_LOAD_START_DATE = date(2024, 4, 1)


def exports_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the history tables, append new collections from the exports, and return the appended rows."""
    history = HistoryStore(spark, create_scratch_folder(spark, "history"))
    history.adopt(data_dir)
    history.load(read_repartitioned(spark, data_dir, "export_files"))
    tables = (
        history.table(name).withColumn("history_table", F.lit(name))
        for name in TABLE_SOURCES
    )
    rows = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
    lineage_columns = ["source_file_id", "record_no", "history_table", *COLLECTION_KEY]
    return rows.filter("source_file_id IS NOT NULL").select(
        *lineage_columns, *rows.drop(*lineage_columns).columns
    )


def io_latency_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's I/O activity and latency between collections, accounting for server restarts."""
    return files.compute_io_deltas(read_table(spark, data_dir, "file_io_stats"))


def storage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data and log storage by month, per instance and for the fleet."""
    return files.compute_monthly_storage(read_table(spark, data_dir, "file_io_stats"))


def costly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's ten costliest statements, ignoring differences in literals, case and whitespace."""
    return statements.find_costliest_statements(
        read_table(spark, data_dir, "query_stats")
    )


def statement_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statements whose cost per execution rose to at least twice their historical baseline."""
    return statements.find_regressions(
        read_repartitioned(spark, data_dir, "query_stats")
    )


def frequent_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statements that make up at least 0.5% of the fleet's costly ones, where one fix helps many servers."""
    frequent = statements.find_frequent_statements(
        read_repartitioned(spark, data_dir, "query_stats")
    )
    return frequent.withColumnsRenamed(
        {"n_rows": "approx_rows", "n_servers": "approx_servers"}
    )


def similar_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of statements that share at least 80% of their words and may benefit from the same tuning."""
    return statements.find_near_duplicates(
        read_repartitioned(spark, data_dir, "query_stats")
    )


def approx_elapsed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate fleet-wide elapsed time percentiles, by month and overall."""
    return statements.estimate_elapsed_quantiles(
        read_table(spark, data_dir, "query_stats")
    )


def index_advice_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance's top 50 missing indexes by total advantage across all collections."""
    return index_advice.find_top_indexes(read_table(spark, data_dir, "index_advice"))


def merged_index_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended indexes that are not covered by another recommended index."""
    return index_advice.merge_overlapping_indexes(
        read_table(spark, data_dir, "index_advice")
    )


def upsert_backup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backups from the earlier collections, upsert the later ones, and return the history."""
    backup_sets = read_table(spark, data_dir, "backup_sets")
    is_second_load = F.col("collected_at") >= start_of_day(SECOND_LOAD_START_DATE)
    history = BackupHistory(spark, create_scratch_folder(spark, "backup-history"))
    history.load(backup_sets.filter(~is_second_load))
    history.load(backup_sets.filter(is_second_load))
    return history.read()


def backup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a database went without a full backup for much longer than usual."""
    return backups.find_backup_gaps(read_table(spark, data_dir, "backup_sets"))


def backup_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of concurrent backups in each instance and the duration of their overlap."""
    return backups.compute_backup_concurrency(
        read_table(spark, data_dir, "backup_sets")
    )


def backup_to_data_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each backup's size with the size of its database's data files at the time."""
    backup_sets = read_table(spark, data_dir, "backup_sets")
    return backups.compare_backup_to_data_size(
        backup_sets, read_table(spark, data_dir, "file_io_stats")
    )


def cpu_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact CPU percentiles per instance, to identify overprovisioned and overloaded instances."""
    return cpu.compute_exact_percentiles(read_table(spark, data_dir, "cpu_samples"))


def cpu_during_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a server's CPU utilization during each backup with its baseline outside backups."""
    return cpu.compute_cpu_during_backups(
        read_table(spark, data_dir, "cpu_samples"),
        read_table(spark, data_dir, "backup_sets"),
    )
