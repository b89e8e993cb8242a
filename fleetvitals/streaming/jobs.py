"""Streaming sources and base classes for starting and resuming streaming jobs."""

import math
import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetvitals.sources.revisions import KeyedTable
from fleetvitals.sources.storage import create_scratch_folder
from fleetvitals.sources.tables import SCHEMAS, read_table, table_path

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STREAM_START_LOCK = threading.Lock()


def watch_folder(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the declared schema of the input ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_table(
    spark: SparkSession, data_dir: str, table: str, n_batches: int = 3
) -> DataFrame:
    """Stream a stored input table in about ``n_batches`` micro-batches, e.g. for a backfill.

    A file source never splits a file across batches, so a table with too few files is first copied into smaller ones.
    """
    df = read_table(spark, data_dir, table)
    folder = table_path(data_dir, table)
    if len(df.inputFiles()) < max(n_batches, 2):
        folder = create_scratch_folder(spark, "replay")
        rows_per_file = math.ceil(
            df.count() / (n_batches * max(df.rdd.getNumPartitions(), 1))
        )
        df.write.option("maxRecordsPerFile", rows_per_file).mode("append").parquet(
            folder
        )
        df = spark.read.schema(df.schema).parquet(folder)
    return watch_folder(
        spark, folder, table, math.ceil(len(df.inputFiles()) / n_batches)
    )


def estimate_state_partitions(spark: SparkSession, data_dir: str, table: str) -> int:
    """Return the state partition count for a replay: two per input split, capped at the session's shuffle partitions."""
    n_splits = max(read_table(spark, data_dir, table).rdd.getNumPartitions(), 1)
    return min(2 * n_splits, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))


class StreamJob(ABC):
    """Base class for a streaming job that keeps its output tables and checkpoint in one folder.

    Each micro-batch is stored under its batch ID. On restart, Spark replays the unfinished batch with
    the same ID and input, so no data is lost or duplicated.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval`` (e.g. '1 minute') if given; otherwise stop once caught up."""
        writer = (
            self.prepare(source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all available data and return the ``result``."""
        self.start(source).awaitTermination()
        return self.result()

    @abstractmethod
    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the source."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch to the output tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's result from storage, as of the last completed batch."""


class AggregatingJob(StreamJob):
    """A job that runs a stateful aggregation in ``prepare`` and upserts the changed rows.

    ``state_partitions`` is fixed on the first run and defaults to the session's shuffle partitions.
    Every partition is committed in every batch, so use few partitions when the state is small.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: KeyedTable,
        state_partitions: int | None,
    ):
        super().__init__(spark, folder)
        self._table = table
        self._state_partitions = state_partitions

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        # A query copies the session config at startup, so the override can be reverted right afterwards.
        with _STREAM_START_LOCK:
            original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
            self.spark.conf.set(
                _SHUFFLE_PARTITIONS_KEY, self._state_partitions or original_partitions
            )
            try:
                return super().start(source, interval)
            finally:
                self.spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self._table.latest() < batch_id:
            self._table.upsert(batch_id, batch)
        else:
            # The batch is already stored, but it must still be evaluated for the state store to advance.
            batch.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self._table.read()
