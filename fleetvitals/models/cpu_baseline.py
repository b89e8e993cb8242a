"""Compute per-server CPU baselines and detect anomalously high readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.history.readings import deduplicate_readings, filter_valid_samples
from fleetvitals.operators.lookups import lookup
from fleetvitals.sources.storage import materialize

# Scales a median absolute deviation to the standard deviation of normally distributed data.
_MAD_TO_SIGMA = 1.4826


def learn_baselines(cpu_samples: DataFrame, min_readings: int = 30) -> DataFrame:
    """Compute (server_name, trained_until, usual_cpu, spread) from the readings up to each server's first collection.

    The median and the median absolute deviation are exact. Both come from a histogram of at most 101 rows per server.
    """
    samples = filter_valid_samples(cpu_samples)
    cutoffs = materialize(
        samples.groupBy("server_name").agg(
            F.min("collected_at").alias("trained_until")
        ),
        "first-collections",
    )
    train_df = lookup(samples, cutoffs, ["server_name"]).filter(
        "event_time <= trained_until"
    )
    server_window = Window.partitionBy("server_name")
    mad = F.percentile(
        F.abs(F.col("sql_cpu") - F.col("usual_cpu")), 0.5, F.col("count")
    )
    return (
        deduplicate_readings(train_df, "server_name", "trained_until")
        .groupBy("server_name", "trained_until", "sql_cpu")
        .count()
        .withColumn(
            "usual_cpu",
            F.percentile("sql_cpu", 0.5, F.col("count")).over(server_window),
        )
        .groupBy("server_name", "trained_until", "usual_cpu")
        .agg(
            F.greatest(mad * _MAD_TO_SIGMA, F.lit(1.0)).alias("spread"),
            F.sum("count").alias("n_readings"),
        )
        .filter(F.col("n_readings") >= min_readings)
        .drop("n_readings")
    )


def flag_anomalies(
    cpu_samples: DataFrame, baselines: DataFrame, max_score: float = 6.0
) -> DataFrame:
    """Return readings after the training period whose robust z-score against the server's baseline exceeds ``max_score``."""
    score = (F.col("sql_cpu") - F.col("usual_cpu")) / F.col("spread")
    test_df = lookup(
        filter_valid_samples(cpu_samples), baselines, ["server_name"]
    ).filter("event_time > trained_until")
    # The score increases with sql_cpu, so it is safe to filter out normal samples before deduplicating.
    anomalies = test_df.filter(score > max_score)
    deduplicated = anomalies.groupBy(
        "server_name", "event_time", "usual_cpu", "spread"
    ).agg(F.max("sql_cpu").alias("sql_cpu"))
    return deduplicated.select(
        "server_name",
        "event_time",
        "sql_cpu",
        "usual_cpu",
        "spread",
        score.alias("score"),
    )
