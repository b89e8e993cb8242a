"""Deduplicate overlapping CPU samples to one reading per server and timestamp, keeping the maximum on conflict.

Samples are taken once a minute and form by far the largest table. Samples with the same 15-minute bucket and seconds
offset are *packed* (pivoted) into one row with a column per minute, so deduplication shuffles 1/15 of the rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.times import epoch_seconds, from_epoch_seconds

QUARTER_HOUR_SECONDS = 900

_MINUTE_COLUMNS = [f"minute_{minute}" for minute in range(QUARTER_HOUR_SECONDS // 60)]
PACKED_COLUMNS = ", ".join(
    ["origin bigint", *(f"{name} int" for name in _MINUTE_COLUMNS)]
)


def filter_valid_samples(cpu_samples: DataFrame) -> DataFrame:
    """Return the samples with a non-null timestamp and a CPU percentage between 0 and 100."""
    return cpu_samples.filter(
        F.col("event_time").isNotNull() & F.col("sql_cpu").between(0, 100)
    )


def deduplicate_readings(samples: DataFrame, *keys: str) -> DataFrame:
    """Return one row (``keys``, event_time, sql_cpu) per ``keys`` and timestamp."""
    return unpack(pack(samples, *keys), *keys)


def reading_aggregates() -> list[Column]:
    """Return the aggregate expressions ``n_readings``, ``mean_cpu`` and ``max_cpu``."""
    return [
        F.count("*").alias("n_readings"),
        F.avg("sql_cpu").alias("mean_cpu"),
        F.max("sql_cpu").alias("max_cpu"),
    ]


def pack(samples: DataFrame, *keys: str) -> DataFrame:
    """Pivot samples into packed rows. ``origin`` is the timestamp of the row's first minute, in epoch seconds."""
    event_seconds = epoch_seconds(F.col("event_time"))
    return (
        samples.withColumn(
            "minute", F.floor(F.pmod(event_seconds, F.lit(QUARTER_HOUR_SECONDS)) / 60)
        )
        .groupBy(*keys, (event_seconds - F.col("minute") * 60).alias("origin"))
        .agg(
            *(
                F.expr(f"max(if(minute = {minute}, sql_cpu, NULL)) AS {name}")
                for minute, name in enumerate(_MINUTE_COLUMNS)
            )
        )
    )


def merge_packed(packed: DataFrame, *keys: str) -> DataFrame:
    """Merge rows that were packed separately and may overlap."""
    return packed.groupBy(*keys, "origin").agg(
        *(F.expr(f"max({name}) AS {name}") for name in _MINUTE_COLUMNS)
    )


def unpack(packed: DataFrame, *keys: str) -> DataFrame:
    """Unpivot packed rows into one row (``keys``, event_time, sql_cpu) per reading."""
    return (
        packed.select(
            *keys,
            "origin",
            F.posexplode(F.array(*_MINUTE_COLUMNS)).alias("minute", "sql_cpu"),
        )
        .filter(F.col("sql_cpu").isNotNull())
        .select(
            *keys,
            from_epoch_seconds(F.col("origin") + F.col("minute") * 60).alias(
                "event_time"
            ),
            "sql_cpu",
        )
    )
