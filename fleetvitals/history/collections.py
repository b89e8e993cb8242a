"""Incrementally load new collections into the history tables read by the trend, backup and CPU jobs.

A *collection* is the data exported by one server of one instance at one time. A history folder is a data folder of
append-only tables. A load skips collections already in a table and writes each new one to a single file. Writes are
therefore atomic per collection, and rerunning an interrupted load appends only the missing collections.

Tables are partitioned by collection month, and a load reads only the partitions for the months in its input.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fleetvitals.functions.arrays import index_of
from fleetvitals.functions.file_names import is_standard_export_name
from fleetvitals.functions.values import parse_as
from fleetvitals.ingest.export_tree import (
    RANGE_BYTES,
    list_export_tree,
    read_file_splits,
)
from fleetvitals.ingest.exports import (
    FILE_KEY,
    explode_split_records,
    list_exports,
    parse_splits,
)
from fleetvitals.ingest.lineage import collected_at, filter_by_titles
from fleetvitals.operators.evaluation import run_concurrently
from fleetvitals.sources.storage import (
    list_child_names,
    exists,
    own_scratch,
    materialize,
)
from fleetvitals.sources.tables import SCHEMAS, read_table, table_path

COLLECTION_KEY = ["instance_name", "server_name", "collected_at"]

_MONTH_COLUMN = "collected_month"
_SKIPPED_TABLE = "skipped_exports"
_SKIPPED_SCHEMA = (
    "file_id bigint, instance_name string, file_name string, reason string"
)
_PARSER_BY_TYPE = {"integer": "long", "timestamp_ntz": "timestamp"}


class TableSource(NamedTuple):
    """The export title that a table is loaded from, and explicit column-to-header mappings.

    An unmapped column uses the first header that matches its name, ignoring case and treating spaces as underscores.
    """

    title: str
    headers: Mapping[str, str]


TABLE_SOURCES = {
    "cpu_samples": TableSource(
        "CPU Utilization History",
        {
            "sql_cpu": "SQL Server Process CPU Utilization",
            "idle_cpu": "System Idle Process",
            "other_cpu": "Other Process CPU Utilization",
        },
    ),
    "query_stats": TableSource(
        "Top Worker Time Queries", {"query_text": "Short Query Text"}
    ),
    "index_advice": TableSource(
        "Missing Indexes", {"table_path": "Database.Schema.Table"}
    ),
    "backup_sets": TableSource(
        "Recent Full Backups",
        {
            "uncompressed_mb": "Uncompressed Backup Size (MB)",
            "compressed_mb": "Compressed Backup Size (MB)",
            "has_checksums": "has_backup_checksums",
            "elapsed_sec": "Backup Elapsed Time (sec)",
            "finished_at": "Backup Finish Date",
        },
    ),
    "file_io_stats": TableSource(
        "IO Stats By File", {"file_no": "file_id", "size_mb": "Size on Disk (MB)"}
    ),
}


@dataclass(frozen=True)
class HistoryStore:
    """The history tables in one folder. Loaded rows carry ``source_file_id`` and ``record_no`` for lineage."""

    spark: SparkSession
    folder: str

    def adopt(self, data_dir: str) -> None:
        """Import the collections from another data folder's history tables."""

        def import_table(name: str) -> None:
            rows = read_table(self.spark, data_dir, name)
            self._append(name, rows, _distinct_months(rows))

        run_concurrently(
            self.spark, *(partial(import_table, name) for name in TABLE_SOURCES)
        )

    def load(self, files: DataFrame) -> None:
        """Append the records of new collections in ``files``. Values that cannot be cast to their column type become null."""
        exports = filter_by_titles(
            list_exports(files), [source.title for source in TABLE_SOURCES.values()]
        ).select("*", collected_at())
        reason = F.coalesce(
            "reason", F.when(F.col("collected_at").isNull(), "no_collection_time")
        )
        with own_scratch(self.spark):
            parsed = materialize(
                parse_splits(exports).withColumn("reason", reason).drop("file_bytes"),
                "collections",
            )
            valid = parsed.filter("reason IS NULL")
            skipped = (
                parsed.filter("reason IS NOT NULL")
                .select("file_id", *FILE_KEY, "reason")
                .union(_find_nonstandard_exports(files))
            )
            months = _distinct_months(valid)
            run_concurrently(
                self.spark,
                partial(self._record_skipped, skipped),
                *(
                    partial(self._append, name, _to_typed_records(valid, name), months)
                    for name in TABLE_SOURCES
                ),
            )

    def load_tree(self, root_folder: str, range_bytes: int = RANGE_BYTES) -> None:
        """Run ``load`` on a folder tree, reading only matching titles. Files larger than ``range_bytes`` are split across tasks."""
        matches_title = reduce(
            or_,
            (
                F.col("file_name").contains(source.title)
                for source in TABLE_SOURCES.values()
            ),
        )
        with own_scratch(self.spark):
            listing = list_export_tree(self.spark, root_folder)
            listing = listing._replace(files=listing.files.filter(matches_title))
            self.load(
                read_file_splits(listing, root_folder, range_bytes, numbered=True)
            )

    def table(self, name: str) -> DataFrame:
        """Read a stored table, or return an empty DataFrame if it has not been loaded yet."""
        schema = (
            _SKIPPED_SCHEMA
            if name == _SKIPPED_TABLE
            else f"source_file_id bigint, record_no bigint, {SCHEMAS[name]}"
        )
        if not exists(self.spark, table_path(self.folder, name)):
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .parquet(table_path(self.folder, name))
            .drop(_MONTH_COLUMN)
        )

    def skipped_exports(self) -> DataFrame:
        """Return the source exports that were unreadable or had no collection time, with the skip reason."""
        return self.table(_SKIPPED_TABLE)

    def _append(self, name: str, rows: DataFrame, months: Collection[int]) -> None:
        path = table_path(self.folder, name)
        entries = list_child_names(self.spark, path)
        if any(entry.endswith(".parquet") for entry in entries):
            raise ValueError(
                f"{path} is not partitioned by month. Adopt its folder into a new history."
            )
        if partitions := [
            f"{path}/{_MONTH_COLUMN}={month}"
            for month in months
            if f"{_MONTH_COLUMN}={month}" in entries
        ]:
            existing = self.spark.read.schema(SCHEMAS[name]).parquet(*partitions)
            rows = rows.join(
                existing.select(*COLLECTION_KEY).distinct(), COLLECTION_KEY, "left_anti"
            )
        new_rows = (
            rows.withColumn(_MONTH_COLUMN, _collection_month())
            .repartition(*COLLECTION_KEY)
            .sortWithinPartitions(_MONTH_COLUMN, *COLLECTION_KEY)
        )
        new_rows.write.option("maxRecordsPerFile", 0).partitionBy(_MONTH_COLUMN).mode(
            "append"
        ).parquet(path)

    def _record_skipped(self, skipped: DataFrame) -> None:
        new_rows = skipped.distinct().join(
            self.skipped_exports(), [*FILE_KEY, "reason"], "left_anti"
        )
        new_rows.hint("rebalance").write.mode("append").parquet(
            table_path(self.folder, _SKIPPED_TABLE)
        )


def _collection_month() -> Column:
    return F.year("collected_at") * 100 + F.month("collected_at")


def _distinct_months(rows: DataFrame) -> list[int]:
    """Return the distinct collection months, e.g. 202408. Their cardinality is low, so collecting them is safe."""
    return rows.agg(F.collect_set(_collection_month())).first()[0]


def _find_nonstandard_exports(files: DataFrame) -> DataFrame:
    """Return the exports of the source sections whose file names do not identify a collection."""
    exports = list_exports(files).filter(~is_standard_export_name(F.col("file_name")))
    source_exports = exports.filter(
        F.col("section").isin([source.title for source in TABLE_SOURCES.values()])
    )
    return source_exports.select("file_id", *FILE_KEY, F.lit("no_collection_time"))


def _to_typed_records(parsed: DataFrame, table: str) -> DataFrame:
    source = TABLE_SOURCES[table]
    fields = [
        field
        for field in StructType.fromDDL(SCHEMAS[table])
        if field.name not in COLLECTION_KEY
    ]
    normalized_header = F.transform(
        "header", lambda name: F.replace(F.lower(name), F.lit(" "), F.lit("_"))
    )

    def find_header_index(field: StructField) -> Column:
        header = source.headers.get(field.name)
        return (
            index_of(F.col("header"), header)
            if header
            else index_of(normalized_header, field.name)
        )

    def parse_field(field_index: int, field: StructField) -> Column:
        raw_value = F.get("cells", F.get("places", field_index))
        type_name = field.dataType.typeName()
        return (
            parse_as(raw_value, _PARSER_BY_TYPE.get(type_name, type_name))
            .try_cast(field.dataType)
            .alias(field.name)
        )

    files = parsed.filter(F.col("title") == source.title).withColumn(
        "places", F.array(*map(find_header_index, fields))
    )
    records = explode_split_records(
        files, "file_id", *COLLECTION_KEY, "places"
    ).withColumnRenamed("file_id", "source_file_id")
    typed_columns = (
        parse_field(field_index, field) for field_index, field in enumerate(fields)
    )
    return records.select(
        "source_file_id", "record_no", *COLLECTION_KEY, *typed_columns
    )
