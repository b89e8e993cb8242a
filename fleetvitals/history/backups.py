"""Frequency, concurrency and size of full backups in ``backup_sets``. Duplicate records of a backup count once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.times import (
    SECONDS_PER_DAY,
    epoch_seconds,
    from_epoch_seconds,
    seconds_between,
)
from fleetvitals.operators.joins import as_of_join
from fleetvitals.operators.lookups import with_group_aggregates
from fleetvitals.operators.ordering import running_totals, with_previous
from fleetvitals.operators.slicing import slice_by_position, slice_by_time

DATABASE_KEY = ["server_name", "database_name"]
BACKUP_KEY = [*DATABASE_KEY, "finished_at"]

# Durations under 1 second or over a week are treated as measurement errors.
MAX_BACKUP_SECONDS = 7 * SECONDS_PER_DAY


def build_backup_intervals(backup_sets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per backup with a valid duration, as the half-open interval [``started_at``, ``finished_at``)."""
    return (
        backup_sets.dropna(subset=BACKUP_KEY)
        .filter(F.col("elapsed_sec").between(1, MAX_BACKUP_SECONDS))
        .groupBy(*keys)
        .agg(
            from_epoch_seconds(
                epoch_seconds(F.col("finished_at")) - F.max("elapsed_sec")
            ).alias("started_at")
        )
    )


def find_backup_gaps(backup_sets: DataFrame, factor: float = 1.5) -> DataFrame:
    """Return gaps between consecutive backups of a database that exceed ``factor`` times its median gap.

    The exact median stores a count per distinct gap length. Gaps sum to the total time span, so cardinality is low.
    """
    finish_times = backup_sets.select(
        *DATABASE_KEY, F.col("finished_at").alias("gap_end")
    ).dropna()
    slicing = slice_by_time(finish_times, DATABASE_KEY, "gap_end")
    start = F.col("gap_start")
    end = F.col("gap_end")
    gaps = with_previous(
        finish_times.distinct(), DATABASE_KEY, [end], slicing, "gap_start", end
    ).select(
        *DATABASE_KEY, start, end, seconds_between(start, end).alias("gap_seconds")
    )
    gaps_with_median = with_group_aggregates(
        gaps, DATABASE_KEY, usual_seconds=F.percentile("gap_seconds", 0.5)
    )
    return gaps_with_median.filter(
        F.col("gap_seconds") > factor * F.col("usual_seconds")
    )


def compute_backup_concurrency(backup_sets: DataFrame) -> DataFrame:
    """Compute each instance's peak backup concurrency and the time with at least one and at least two running.

    Uses a sweep line: starts and finishes become +1 and -1 events whose running total is the active backup count.
    """

    def build_event(time_col: str, delta: int) -> Column:
        return F.struct(
            epoch_seconds(F.col(time_col)).alias("second"), F.lit(delta).alias("change")
        )

    second = F.col("second")
    delta = F.col("change")
    running = F.col("running")
    slicing = slice_by_position(backup_sets, ["instance_name"], second)
    events = (
        build_backup_intervals(backup_sets, ["instance_name", *BACKUP_KEY])
        .select(
            "instance_name",
            F.inline(
                F.array(build_event("started_at", 1), build_event("finished_at", -1))
            ),
        )
        .groupBy("instance_name", "second")
        .agg(F.sum(delta).alias("change"), F.count_if(delta > 0).alias("n_started"))
    )

    def seconds_with_at_least(min_concurrency: int) -> Column:
        # The total duration of the qualifying intervals is the sum of their end times minus
        # the sum of their start times, so no lag or lead is needed.
        return F.sum(
            second
            * (
                (running - delta >= min_concurrency).cast("int")
                - (running >= min_concurrency).cast("int")
            )
        )

    return (
        running_totals(
            events, ["instance_name"], ["second"], slicing, {"running": delta}
        )
        .groupBy("instance_name")
        .agg(
            F.sum("n_started").alias("n_backups"),
            F.max(running).alias("peak_running"),
            from_epoch_seconds(F.min(F.struct(-running, second))["second"]).alias(
                "peak_at"
            ),
            seconds_with_at_least(1).alias("busy_seconds"),
            seconds_with_at_least(2).alias("overlap_seconds"),
        )
    )


def compare_backup_to_data_size(
    backup_sets: DataFrame, file_io_stats: DataFrame
) -> DataFrame:
    """Compare each backup's size with its database's total data file size as of the backup's finish time."""
    backups = (
        backup_sets.dropna(subset=BACKUP_KEY)
        .groupBy(*BACKUP_KEY)
        .agg(F.max("uncompressed_mb").alias("backup_mb"))
    )
    data_sizes = (
        file_io_stats.filter(F.col("type_desc") == "ROWS")
        .dropna(subset=[*DATABASE_KEY, "file_no", "size_mb"])
        .groupBy(*DATABASE_KEY, F.col("collected_at").alias("measured_at"), "file_no")
        .agg(F.max("size_mb").alias("size_mb"))
        .groupBy(*DATABASE_KEY, "measured_at")
        .agg(F.sum("size_mb").alias("data_mb"))
        .withColumn("finished_at", F.col("measured_at"))
    )
    slicing = slice_by_time(
        backup_sets.select(*DATABASE_KEY).union(file_io_stats.select(*DATABASE_KEY)),
        DATABASE_KEY,
        "finished_at",
    )
    fill_ratio = F.when(F.col("data_mb") > 0, F.col("backup_mb") / F.col("data_mb"))
    return as_of_join(
        backups, data_sizes, DATABASE_KEY, "finished_at", slicing
    ).withColumn("fill_ratio", fill_ratio)
