"""Operational checks: overdue backups, simultaneous job starts and replica lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.times import (
    SECONDS_PER_DAY,
    decode_packed_timestamp,
    seconds_between,
)
from fleetvitals.functions.values import (
    to_big_integer,
    to_boolean,
    to_clock_time,
    to_integer,
)
from fleetvitals.operators.evaluation import compute_once
from fleetvitals.operators.lookups import lookup
from fleetvitals.operators.sheets import select_sheet_columns
from fleetvitals.sources.storage import materialize

# One digit below the maximum decimal precision, so subtracting two log sequence numbers (LSNs) cannot overflow.
_LOG_POSITION_DIGITS = 37

_FIRST_FOUR_DIGIT_YEAR = 1000


def find_overdue_backups(
    workbook_files: DataFrame,
    sheet_rows: DataFrame,
    max_full_age_seconds: int = 7 * SECONDS_PER_DAY,
    max_log_age_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Return full and log backups that were missing or too old as of the workbook's modification time.

    Log backups are only required under the 'FULL' recovery model.
    """

    def build_check(backup_kind: str, max_age_seconds: int, is_due: Column) -> Column:
        last_backup = to_clock_time(F.col(backup_kind)).alias("last_backup")
        return F.struct(
            F.lit(backup_kind).alias("backup_kind"),
            last_backup,
            F.lit(max_age_seconds).alias("limit"),
            is_due.alias("is_due"),
        )

    databases = select_sheet_columns(
        sheet_rows,
        "Last Backup By Database",
        database_name="Database",
        recovery_model="Recovery Model",
        full="Last Full Backup",
        log="Last Log Backup",
    )
    checks = F.array(
        build_check("full", max_full_age_seconds, F.lit(True)),
        build_check("log", max_log_age_seconds, F.col("recovery_model") == "FULL"),
    )
    return (
        databases.select("workbook_id", "row_no", "database_name", F.inline(checks))
        .filter("is_due")
        .join(workbook_files, "workbook_id")
        .withColumn(
            "age_seconds", seconds_between(F.col("last_backup"), F.col("modified_at"))
        )
        .filter(F.col("last_backup").isNull() | (F.col("age_seconds") > F.col("limit")))
        .select(
            "workbook_id",
            "row_no",
            "backup_kind",
            "database_name",
            "last_backup",
            "age_seconds",
        )
    )


def find_simultaneous_jobs(sheet_rows: DataFrame) -> DataFrame:
    """Return the scheduled start times shared by two or more distinct enabled jobs in a workbook."""
    jobs = select_sheet_columns(
        sheet_rows,
        "SQL Server Agent Jobs",
        job="Job Name",
        job_enabled="Job Enabled",
        schedule_enabled="Sched Enabled",
        day="next_run_date",
        time="next_run_time",
    )
    integer_cols = {
        name: to_integer(F.col(name))
        for name in ("job_enabled", "schedule_enabled", "day", "time")
    }
    enabled_jobs = jobs.withColumns(integer_cols).filter(
        "job_enabled = 1 AND schedule_enabled = 1"
    )
    return (
        compute_once(
            enabled_jobs, starts_at=decode_packed_timestamp(F.col("day"), F.col("time"))
        )
        .filter(F.year("starts_at") >= _FIRST_FOUR_DIGIT_YEAR)
        .select("workbook_id", "starts_at", "job")
        .dropna()
        .distinct()
        .groupBy("workbook_id", "starts_at")
        .agg(
            F.count("*").alias("n_jobs"),
            F.min("job").alias("first_job"),
            F.max("job").alias("last_job"),
        )
        .filter(F.col("n_jobs") > 1)
    )


def compute_replica_lag(sheet_rows: DataFrame) -> DataFrame:
    """Compute each secondary replica's lag behind its primary, as an exact LSN difference and in seconds."""
    database_key = ["workbook_id", "group_name", "database_name"]
    replicas = select_sheet_columns(
        sheet_rows,
        "AlwaysOn AG Status",
        group_name="AG Name",
        database_name="database_name",
        replica_name="replica_server_name",
        is_primary="is_primary_replica",
        position="last_hardened_lsn",
        committed_at="last_commit_time",
    ).withColumns(
        {
            "is_primary": to_boolean(F.col("is_primary")),
            "position": to_big_integer(F.col("position"), _LOG_POSITION_DIGITS),
            "committed_at": to_clock_time(F.col("committed_at")),
        }
    )
    replicas = materialize(replicas, "replicas")
    primaries = (
        replicas.filter("is_primary")
        .dropna(subset=database_key)
        .groupBy(*database_key)
        .agg(
            F.max("position").alias("primary_position"),
            F.max("committed_at").alias("primary_committed_at"),
        )
    )
    return (
        replicas.filter("NOT is_primary")
        .transform(lookup, primaries, database_key, "left")
        .select(
            "workbook_id",
            "row_no",
            "group_name",
            "database_name",
            "replica_name",
            (F.col("primary_position") - F.col("position")).alias("lsn_behind"),
            seconds_between(F.col("committed_at"), F.col("primary_committed_at")).alias(
                "seconds_behind"
            ),
        )
    )
