"""Salted, as-of and interval joins, for which Spark has no built-in operator."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.times import epoch_seconds
from fleetvitals.operators.lookups import lookup
from fleetvitals.operators.ordering import with_previous
from fleetvitals.operators.slicing import Slicing

OUTPUT_ROWS_PER_SALT = 500_000


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id_cols: Sequence[str]
) -> DataFrame:
    """Perform a many-to-many inner join, salting the keys that produce a large output.

    Adaptive query execution (AQE) detects skew in a join's input but not in its output. Here each key's salt count
    depends on its output size: ``left`` is salted by ``left_id_cols`` and ``right`` is replicated to every salt.
    """
    keys = list(keys)
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_row")).union(
        right.select(*keys, F.lit(False))
    )
    n_left = F.count_if("_is_row")
    n_right = F.count_if(~F.col("_is_row"))
    required_salts = F.least(F.ceil(n_left / OUTPUT_ROWS_PER_SALT * n_right), n_left)
    # There is at most one hot key per OUTPUT_ROWS_PER_SALT output rows, so broadcast them to avoid a shuffle.
    hot_keys = F.broadcast(
        tagged_keys.groupBy(*keys)
        .agg(required_salts.alias("_salts"))
        .filter(F.col("_salts") > 1)
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    salted_left = lookup(left, hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*left_id_cols), n_salts)
    )
    salted_right = lookup(right, hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_left.drop("_salts")
        .join(salted_right.drop("_salts"), [*keys, "_salt"])
        .drop("_salt")
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time: str,
    slicing: Slicing,
) -> DataFrame:
    """Left-join each event to the latest state with the same key at or before its ``time``.

    Both sides are unioned into one timeline per key, so no event is compared with more than one state.
    States must be unique per key and time.
    """
    state = F.struct(
        *(name for name in states.columns if name not in (*keys, time))
    ).alias("_state")
    timeline = events.unionByName(
        states.select(*keys, time, state), allowMissingColumns=True
    )
    is_event = F.col("_state").isNull()
    matched = with_previous(
        timeline, keys, [time, is_event], slicing, "_latest", F.col("_state")
    )
    return matched.filter(is_event).select(*events.columns, "_latest.*")


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time: str,
    start: str,
    end: str,
    bucket_seconds: int,
) -> DataFrame:
    """Left-join each point to the intervals [start, end) with the same key that contain it.

    Intervals are exploded into the time buckets they overlap, so only rows in the same bucket are compared.
    """

    def time_bucket(column: str) -> Column:
        return F.floor(epoch_seconds(F.col(column)) / bucket_seconds)

    left = points.withColumn("_bucket", time_bucket(time)).alias("point")
    right = intervals.withColumn(
        "_bucket", F.explode(F.sequence(time_bucket(start), time_bucket(end)))
    ).alias("interval")
    key_conditions = [
        F.col(f"point.{key}") == F.col(f"interval.{key}") for key in (*keys, "_bucket")
    ]
    joined = left.join(
        right,
        [*key_conditions, F.col(start) <= F.col(time), F.col(time) < F.col(end)],
        "left",
    )
    return joined.select(
        *(f"point.{name}" for name in points.columns),
        *(name for name in intervals.columns if name not in keys),
    )
