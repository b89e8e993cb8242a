"""Forecast database file sizes using a linear growth trend per file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.times import SECONDS_PER_DAY, epoch_seconds
from fleetvitals.history.files import DATABASE_FILE_KEY

# Slopes below this magnitude, in MB per day, are floating-point noise and are treated as zero growth.
_FLAT_SLOPE_THRESHOLD = 1e-7


def forecast_file_sizes(
    file_io_stats: DataFrame, days_ahead: int = 90, min_points: int = 3
) -> DataFrame:
    """Fit a least-squares line to each file's size history and extrapolate ``days_ahead`` past its last observation."""
    points = (
        file_io_stats.dropna(subset=[*DATABASE_FILE_KEY, "size_mb"])
        .groupBy(
            *DATABASE_FILE_KEY, epoch_seconds(F.col("collected_at")).alias("second")
        )
        .agg(F.max("size_mb").alias("size_mb"))
    )
    mb_per_day = F.regr_slope("size_mb", "second") * SECONDS_PER_DAY
    days_from_mean = (F.max("second") - F.avg("second")) / SECONDS_PER_DAY + days_ahead
    return (
        points.groupBy(*DATABASE_FILE_KEY)
        .agg(
            F.count("*").alias("n_points"),
            F.max_by("size_mb", "second").alias("last_mb"),
            F.when(F.abs(mb_per_day) < _FLAT_SLOPE_THRESHOLD, 0.0)
            .otherwise(mb_per_day)
            .alias("mb_per_day"),
            (F.avg("size_mb") + mb_per_day * days_from_mean).alias("forecast_mb"),
        )
        .filter(F.col("n_points") >= min_points)
    )
