"""Streaming jobs over CPU samples.

A late sample can correct a months-old reading, so state could never be evicted. The readings are therefore kept in
Parquet instead of the state store, partitioned by day, and each micro-batch reads only the partitions that it touches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fleetvitals.functions.times import from_epoch_seconds, seconds_between
from fleetvitals.history import readings
from fleetvitals.operators.evaluation import cached
from fleetvitals.operators.lookups import lookup
from fleetvitals.sources.revisions import KeyedTable, RevisionLog
from fleetvitals.streaming.jobs import StreamJob

_WINDOW_KEYS = ["instance_name", "window_start"]
_WINDOW_KEY_SCHEMA = "instance_name string, window_start timestamp_ntz"
_WINDOWS_SCHEMA = f"{_WINDOW_KEY_SCHEMA}, n_servers bigint, n_readings bigint, mean_cpu double, max_cpu int"
_PACKED_READINGS_SCHEMA = (
    f"{_WINDOW_KEY_SCHEMA}, server_name string, {readings.PACKED_COLUMNS}, day date"
)

_READING_KEYS = ["server_name", "day", "event_time"]
_HIGH_READINGS_SCHEMA = (
    "server_name string, event_time timestamp_ntz, sql_cpu int, day date"
)
_RUNS_SCHEMA = (
    "server_name string, started_at timestamp_ntz, ended_at timestamp_ntz, max_cpu int, n_readings bigint, "
    "cpu_sum bigint"
)


class CpuWindows(StreamJob):
    """Maintains per-instance CPU aggregates over 15-minute tumbling windows in ``windows/``, updated by late samples."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._readings = RevisionLog(
            spark, f"{folder}/readings", _PACKED_READINGS_SCHEMA, "day"
        )
        self._windows = KeyedTable(
            spark, f"{folder}/windows", _WINDOWS_SCHEMA, _WINDOW_KEYS
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return readings.filter_valid_samples(source).select(
            "instance_name", "server_name", "event_time", "sql_cpu"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        start = from_epoch_seconds(
            F.floor(F.col("origin") / readings.QUARTER_HOUR_SECONDS)
            * readings.QUARTER_HOUR_SECONDS
        )
        packed = readings.pack(batch, "instance_name", "server_name")
        with cached(
            packed.withColumns({"window_start": start, "day": start.cast("date")})
        ) as incoming:
            days = self._readings.partitions_of(incoming)
            series_keys = [*_WINDOW_KEYS, "server_name"]
            existing = self._readings.read(days).join(
                incoming.select(*_WINDOW_KEYS).distinct(), _WINDOW_KEYS, "left_semi"
            )
            merged = readings.merge_packed(
                incoming.unionByName(existing.drop("revision")), *series_keys
            )
            windows = readings.unpack(merged, *series_keys).groupBy(*_WINDOW_KEYS)
            n_servers = F.count_distinct("server_name").alias("n_servers")
            self._windows.upsert(
                batch_id, windows.agg(n_servers, *readings.reading_aggregates())
            )
            self._readings.append(batch_id, incoming, days)

    def result(self) -> DataFrame:
        return self._windows.read()


class CpuAlerts(StreamJob):
    """Maintains each server's runs of high CPU in ``episodes/``, including those still open or not yet long enough.

    Each micro-batch computes deltas against the stored readings of the days that it touches, and merges them with the
    nearby stored runs. Runs only grow and merge, so a run contained in one from a later revision has been superseded.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        high_from: int = 80,
        max_gap_seconds: int = 120,
        min_readings: int = 5,
    ):
        super().__init__(spark, folder)
        self._readings = RevisionLog(
            spark, f"{folder}/readings", _HIGH_READINGS_SCHEMA, "day"
        )
        self._runs = RevisionLog(
            spark, f"{folder}/episodes", _RUNS_SCHEMA, condense=_drop_contained_runs
        )
        self._high_from = high_from
        self._max_gap_seconds = max_gap_seconds
        self._min_readings = min_readings

    def prepare(self, source: DataFrame) -> DataFrame:
        high_samples = readings.filter_valid_samples(source).filter(
            F.col("sql_cpu") >= self._high_from
        )
        return high_samples.withColumn("day", F.col("event_time").cast("date")).select(
            *_READING_KEYS, "sql_cpu"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            batch.groupBy(*_READING_KEYS).agg(F.max("sql_cpu").alias("sql_cpu"))
        ) as incoming:
            days = self._readings.partitions_of(incoming)
            # Commit the runs first: their deltas must be computed against the readings from before this batch.
            deltas = self._joined(
                _compute_reading_deltas(incoming, self._readings.read(days)),
                ["server_name", "day"],
            ).drop("day")
            runs = self._joined(
                deltas.unionByName(self._runs_near(incoming), allowMissingColumns=True),
                ["server_name"],
            )
            self._runs.append(batch_id, runs.filter("has_gained").drop("has_gained"))
            self._readings.append(batch_id, incoming, days)

    def result(self) -> DataFrame:
        sustained = _drop_contained_runs(
            self._runs.read().filter(F.col("n_readings") >= self._min_readings)
        )
        mean_cpu = (F.col("cpu_sum") / F.col("n_readings")).alias("mean_cpu")
        return sustained.select(
            "server_name", "started_at", "ended_at", "n_readings", mean_cpu, "max_cpu"
        )

    def _runs_near(self, incoming: DataFrame) -> DataFrame:
        """Return the current runs of the batch's servers near its time range. The time filter is pushed to the scan."""
        gap = F.make_dt_interval(secs=F.lit(self._max_gap_seconds + 1))
        bounds = incoming.agg(
            (F.min("event_time") - gap).cast("string"),
            (F.max("event_time") + gap).cast("string"),
        )
        start, end = (F.lit(bound).cast("timestamp_ntz") for bound in bounds.first())
        nearby_runs = self._runs.read().filter(
            (F.col("ended_at") >= start) & (F.col("started_at") <= end)
        )
        server_runs = lookup(
            nearby_runs,
            incoming.select("server_name").distinct(),
            ["server_name"],
            "left_semi",
        )
        return _drop_contained_runs(server_runs).drop("revision")

    def _joined(self, runs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge runs that overlap or are within the maximum gap of each other (sessionization).

        Merging by day first avoids sending all of a server's readings to a single task.
        """
        window = Window.partitionBy(*keys).orderBy("started_at")
        gap_seconds = seconds_between(_max_preceding_end(window), F.col("started_at"))
        return (
            runs.withColumn("follows_pause", gap_seconds > self._max_gap_seconds)
            .withColumn("run_no", F.count_if("follows_pause").over(window))
            .groupBy(*keys, "run_no")
            .agg(
                F.min("started_at").alias("started_at"),
                *(
                    F.max(name).alias(name)
                    for name in ("ended_at", "max_cpu", "has_gained")
                ),
                *(F.sum(name).alias(name) for name in ("n_readings", "cpu_sum")),
            )
            .drop("run_no")
        )


def _compute_reading_deltas(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return a zero-length run for each new or increased reading, with its deltas to the count and the sum."""
    cpu, stored_cpu = F.col("sql_cpu"), F.col("known")
    joined = incoming.join(
        stored.groupBy(*_READING_KEYS).agg(F.max(cpu).alias("known")),
        _READING_KEYS,
        "left",
    )
    return joined.filter(stored_cpu.isNull() | (cpu > stored_cpu)).select(
        "server_name",
        "day",
        F.col("event_time").alias("started_at"),
        F.col("event_time").alias("ended_at"),
        cpu.alias("max_cpu"),
        F.lit(True).alias("has_gained"),
        stored_cpu.isNull().cast("long").alias("n_readings"),
        (cpu - F.zeroifnull(stored_cpu)).alias("cpu_sum"),
    )


def _drop_contained_runs(runs: DataFrame) -> DataFrame:
    window = Window.partitionBy("server_name").orderBy("started_at", F.desc("revision"))
    flagged = runs.withColumn(
        "is_within", F.col("ended_at") <= _max_preceding_end(window)
    )
    return flagged.filter("is_within IS NOT TRUE").drop("is_within")


def _max_preceding_end(window: WindowSpec) -> Column:
    return F.max("ended_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
