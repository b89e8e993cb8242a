"""CPU utilization over time, from ``cpu_samples``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.history.backups import BACKUP_KEY, build_backup_intervals
from fleetvitals.history.readings import (
    QUARTER_HOUR_SECONDS,
    reading_aggregates,
    deduplicate_readings,
    filter_valid_samples,
)
from fleetvitals.operators.joins import interval_join
from fleetvitals.sources.storage import materialize

_PERCENTILES = (50, 95, 99)


def compute_exact_percentiles(cpu_samples: DataFrame) -> DataFrame:
    """Compute the mean and nearest-rank percentiles of CPU utilization per instance.

    Readings are integer percentages, so an instance of any size reduces to a histogram of at most 101 rows.
    """
    samples = filter_valid_samples(cpu_samples)
    instance_window = Window.partitionBy("instance_name")
    cpu, count = F.col("sql_cpu"), F.col("count")

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("at_or_below") * 100 >= F.col("total") * percent, cpu)
        ).alias(f"p{percent}")

    cpu_stats = (
        deduplicate_readings(samples, "instance_name", "server_name")
        .groupBy("instance_name", "sql_cpu")
        .count()
        .withColumns(
            {
                "at_or_below": F.sum(count).over(instance_window.orderBy(cpu)),
                "total": F.sum(count).over(instance_window),
            }
        )
        .groupBy("instance_name")
        .agg(
            F.sum(count).alias("n_readings"),
            (F.sum(cpu * count) / F.sum(count)).alias("mean_cpu"),
            *map(percentile, _PERCENTILES),
        )
    )
    server_counts = samples.groupBy("instance_name").agg(
        F.count_distinct("server_name").alias("n_servers")
    )
    return server_counts.join(cpu_stats, "instance_name")


def compute_cpu_during_backups(
    cpu_samples: DataFrame, backup_sets: DataFrame
) -> DataFrame:
    """Compute CPU utilization during each backup, with the server's mean outside backups as a baseline."""
    readings = deduplicate_readings(filter_valid_samples(cpu_samples), "server_name")
    backup_intervals = build_backup_intervals(backup_sets, BACKUP_KEY)
    joined = interval_join(
        readings,
        backup_intervals,
        ["server_name"],
        "event_time",
        "started_at",
        "finished_at",
        QUARTER_HOUR_SECONDS,
    )
    summaries = materialize(
        joined.groupBy(*BACKUP_KEY).agg(*reading_aggregates()), "backup-cpu"
    )
    is_baseline = F.col("finished_at").isNull()
    baseline = summaries.filter(is_baseline).select(
        "server_name", F.col("mean_cpu").alias("quiet_cpu")
    )
    return summaries.filter(~is_baseline).join(baseline, "server_name", "left")
