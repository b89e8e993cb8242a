"""Streaming jobs for export files and their change events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.functions.arrays import string_array
from fleetvitals.ingest.exports import (
    FILE_KEY,
    SECTION_KEY,
    all_records,
    bucket_for_section,
    check_exports,
    list_exports,
    read_exports,
    section_bucket,
    unreadable,
)
from fleetvitals.operators.evaluation import cached, run_concurrently, spread
from fleetvitals.sources.revisions import KeyedTable, RevisionLog
from fleetvitals.streaming.jobs import AggregatingJob, StreamJob

_FILE_COLUMNS = "file_id bigint, instance_name string, file_name string, section string, modified_at timestamp_ntz"
_RECORDS_SCHEMA = (
    f"{_FILE_COLUMNS}, record_no bigint, cells array<string>, section_bucket int"
)
_QUARANTINE_SCHEMA = f"{_FILE_COLUMNS}, reason string, first_bad_record bigint, n_bytes bigint, file_bytes binary"
_TOTALS_SCHEMA = (
    "instance_name string, section string, n_files bigint, n_quarantined bigint, n_rows bigint, n_values bigint, "
    "column_names array<string>, newest_file timestamp_ntz"
)
_MANIFEST_SCHEMA = (
    "folder string, file_name string, change_id bigint, changed_at timestamp_ntz, is_deleted boolean, "
    "n_bytes bigint, sha256_hex string, n_changes bigint"
)
_READINESS_SCHEMA = "instance_name string, first_file_at timestamp_ntz, waiting_for array<string>, ready_at timestamp_ntz"

_COUNT_COLUMNS = ["n_files", "n_quarantined", "n_rows", "n_values"]


class ExportIngestion(StreamJob):
    """Appends the records of incoming exports to ``records/`` and unreadable files to ``quarantine/``.

    Records are partitioned by section bucket. Per-batch counts are appended to ``totals/`` and aggregated
    during compaction, so computing the running totals never requires a scan of the records.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._records = RevisionLog(
            spark, f"{folder}/records", _RECORDS_SCHEMA, "section_bucket"
        )
        self._quarantine = RevisionLog(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA
        )
        self._totals = RevisionLog(
            spark, f"{folder}/totals", _TOTALS_SCHEMA, condense=_compact_totals
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return source

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(read_exports(list_exports(spread(batch)))) as files:
            records = all_records(files, "file_id", *FILE_KEY, "section", "modified_at")
            bucket = section_bucket(F.col("section")).alias("section_bucket")
            partitions = self._records.partitions_of(
                files.filter("reason IS NULL").select(bucket)
            )
            run_concurrently(
                files.sparkSession,
                lambda: self._records.append(
                    batch_id, records.select("*", bucket), partitions
                ),
                lambda: self._quarantine.append(
                    batch_id, unreadable(files, "section", "modified_at")
                ),
                lambda: self._totals.append(
                    batch_id, _sum_by_section(_file_counts(files))
                ),
            )

    def result(self) -> DataFrame:
        """Return the running totals per instance and section."""
        return _sum_by_section(self._totals.read())

    def records(self, section: str) -> DataFrame:
        """Return the stored records for one section. Record 0 of each file is its header."""
        records = self._records.read([str(bucket_for_section(section))])
        return records.filter(F.col("section") == section).drop(
            "section_bucket", "revision"
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined files with their raw bytes and failure reason."""
        return self._quarantine.read().drop("revision")


class FileState(AggregatingJob):
    """Upserts the latest change event for each path into ``manifest/``. Deleted paths are kept as tombstones."""

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        manifest = KeyedTable(
            spark, f"{folder}/manifest", _MANIFEST_SCHEMA, ["folder", "file_name"]
        )
        super().__init__(spark, folder, manifest, state_partitions)

    def prepare(self, source: DataFrame) -> DataFrame:
        # Hash the file contents first to keep the raw bytes out of the shuffle and the state store.
        version = F.struct(
            "changed_at",
            "change_id",
            F.col("file_bytes").isNull().alias("is_deleted"),
            F.length("file_bytes").cast("long").alias("n_bytes"),
            F.sha2("file_bytes", 256).alias("sha256_hex"),
        )
        return (
            source.select("folder", "file_name", "change_id", version.alias("version"))
            .dropDuplicates(["change_id"])
            .groupBy("folder", "file_name")
            .agg(F.max("version").alias("newest"), F.count("*").alias("n_changes"))
            .select("folder", "file_name", "newest.*", "n_changes")
        )


class ReportReadiness(AggregatingJob):
    """Tracks in ``readiness/`` each instance's missing sections, or the time at which all of them had arrived.

    The state holds one timestamp per required section, so changing the required sections needs a new folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        required: Sequence[str],
        state_partitions: int | None = None,
    ):
        readiness = KeyedTable(
            spark, f"{folder}/readiness", _READINESS_SCHEMA, ["instance_name"]
        )
        super().__init__(spark, folder, readiness, state_partitions)
        self._required = sorted(set(required))

    def prepare(self, source: DataFrame) -> DataFrame:
        bytes_if_required = F.when(
            F.col("section").isin(self._required), F.col("file_bytes")
        )
        validated = check_exports(
            list_exports(source).withColumn("file_bytes", bytes_if_required)
        )
        readable_at = F.when(F.col("reason").isNull(), F.col("modified_at"))
        arrival_times = F.array(
            *(
                F.min(F.when(F.col("section") == name, F.col("readable_at")))
                for name in self._required
            )
        )
        missing_sections = F.filter(
            string_array(self._required),
            lambda _, index: F.get("arrivals", index).isNull(),
        )
        return (
            validated.withColumn("readable_at", readable_at)
            .groupBy("instance_name")
            .agg(
                F.min("modified_at").alias("first_file_at"),
                arrival_times.cast("array<timestamp_ntz>").alias("arrivals"),
            )
            .withColumn("waiting_for", missing_sections)
            .withColumn(
                "ready_at", F.when(F.size("waiting_for") == 0, F.array_max("arrivals"))
            )
            .drop("arrivals")
        )


def _file_counts(files: DataFrame) -> DataFrame:
    return files.select(
        *SECTION_KEY,
        F.col("reason").isNull().cast("long").alias("n_files"),
        F.col("reason").isNotNull().cast("long").alias("n_quarantined"),
        "n_rows",
        F.size(F.array_compact(F.flatten("records"))).alias("n_values"),
        F.sort_array("header").alias("column_names"),
        F.col("modified_at").alias("newest_file"),
    )


def _compact_totals(totals: DataFrame) -> DataFrame:
    return _sum_by_section(totals, F.max("revision").alias("revision"))


def _sum_by_section(counts: DataFrame, *extra_aggregates: Column) -> DataFrame:
    return counts.groupBy(*SECTION_KEY).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("column_names")))).alias(
            "column_names"
        ),
        F.max("newest_file").alias("newest_file"),
        *extra_aggregates,
    )
