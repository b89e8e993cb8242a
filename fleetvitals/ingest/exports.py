"""Discover, validate and parse the exports in a file tree.

``files`` has the schema of the ``export_files`` table. Listing, validation and parsing
operate on one file at a time, so they need no shuffle and also work on streaming DataFrames.
"""

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.arrays import string_array
from fleetvitals.functions.csv import check_csv, read_csv
from fleetvitals.functions.file_names import dataset_name, is_export, section_name
from fleetvitals.operators.ordering import running_totals_by_text

SECTION_KEY = ["instance_name", "section"]
FILE_KEY = ["instance_name", "file_name"]

# Any file name can introduce a new section, so stored records are hash-partitioned into a fixed number of buckets.
SECTION_BUCKETS = 64


def section_bucket(section: Column) -> Column:
    """Return the hash bucket that holds a section's stored records."""
    return (F.crc32(section) % SECTION_BUCKETS).cast("int")


def bucket_for_section(section: str) -> int:
    """Compute ``section_bucket`` in Python for a single section name."""
    return zlib.crc32(section.encode()) % SECTION_BUCKETS


def summarize_instance_folders(files: DataFrame) -> DataFrame:
    """Return file statistics and the target dataset name for each direct subfolder of the root."""
    is_export_file = is_export(F.col("folder"), F.col("file_name"))
    return (
        files.filter(F.col("folder") != "")
        .groupBy(F.substring_index("folder", "/", 1).alias("instance_name"))
        .agg(
            F.count_if(is_export_file).alias("n_exports"),
            F.sum(F.when(is_export_file, F.length("file_bytes")).otherwise(0)).alias(
                "export_bytes"
            ),
            F.max(F.when(is_export_file, F.col("modified_at"))).alias("newest_export"),
            F.count_if(~is_export_file).alias("n_ignored"),
        )
        .withColumn(
            "dataset_name",
            F.when(F.col("n_exports") > 0, dataset_name(F.col("instance_name"))),
        )
    )


def list_exports(files: DataFrame) -> DataFrame:
    """Filter ``files`` to exports, rename ``folder`` to ``instance_name`` and derive ``section`` from the file name."""
    return (
        files.filter(is_export(F.col("folder"), F.col("file_name")))
        .withColumnRenamed("folder", "instance_name")
        .withColumn("section", section_name(F.col("file_name")))
    )


def filter_by_section(exports: DataFrame, section: str) -> DataFrame:
    """Filter exports to one section. The file name predicate comes first because it is pushed down to the scan."""
    return exports.filter(
        F.col("file_name").contains(section) & (F.col("section") == section)
    )


def assign_file_positions(exports: DataFrame) -> DataFrame:
    """Return the export manifest with ``file_pos``, each file's 1-based position by name within its instance."""
    file_metadata = exports.select("file_id", "instance_name", "file_name", "section")
    numbered = running_totals_by_text(
        file_metadata, ["instance_name"], "file_name", file_pos=F.lit(1)
    )
    return numbered.select(
        "file_id", "instance_name", "file_name", "file_pos", "section"
    )


def check_exports(exports: DataFrame) -> DataFrame:
    """Add each export's ``header`` and ``n_rows``, or the ``reason`` and ``first_bad_record`` if it is unreadable.

    An unreadable file is rejected entirely: it has no header and no rows.
    """
    return exports.withColumn("csv", check_csv(F.col("file_bytes"))).select(
        *exports.columns, "csv.*"
    )


def read_exports(exports: DataFrame, columns: Column | None = None) -> DataFrame:
    """Like ``check_exports``, but also add the data ``records``, with fields in ``columns`` order or header order."""
    return exports.withColumn("csv", read_csv(F.col("file_bytes"), columns)).select(
        *exports.columns, "csv.*"
    )


def parse_splits(exports: DataFrame) -> DataFrame:
    """Apply ``read_exports`` to rows that are either whole files or splits with record offsets.

    ``records_before`` counts the records in a file's preceding splits, and ``reason`` applies to the whole file.
    """
    parsed = read_exports(exports)
    if "records_before" not in exports.columns:
        return parsed.withColumn("records_before", F.lit(0).cast("long"))
    return parsed.withColumns(
        {
            "records_before": F.zeroifnull("records_before"),
            "reason": F.coalesce("fault", "reason"),
        }
    )


def filter_readable(validated: DataFrame) -> DataFrame:
    """Return the files that passed validation."""
    return validated.filter(F.col("reason").isNull())


def unreadable(validated: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the files that failed validation, with their raw bytes and failure reason."""
    return validated.filter(F.col("reason").isNotNull()).select(
        "file_id",
        *FILE_KEY,
        *keep_cols,
        "reason",
        "first_bad_record",
        F.length("file_bytes").cast("long").alias("n_bytes"),
        "file_bytes",
    )


def all_records(parsed: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``read_exports`` output into (``keep_cols``, record_no, cells) rows, with the header as record 0."""
    records = F.posexplode(F.array_prepend("records", F.col("header"))).alias(
        "record_no", "cells"
    )
    return (
        filter_readable(parsed)
        .select(*keep_cols, records)
        .withColumn("record_no", F.col("record_no").cast("long"))
    )


def explode_records(parsed: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``read_exports`` output into one (``keep_cols``, record_no, cells) row per data record, numbered from 1."""
    exploded = parsed.select(
        *keep_cols, F.posexplode("records").alias("index", "cells")
    )
    return exploded.select(
        *keep_cols, (F.col("index") + 1).cast("long").alias("record_no"), "cells"
    )


def explode_split_records(splits: DataFrame, *keep_cols: str) -> DataFrame:
    """Apply ``explode_records`` to ``parse_splits`` output, numbering records from the start of each file."""
    record_no = (F.col("records_before") + F.col("record_no")).alias("record_no")
    return explode_records(splits, *keep_cols, "records_before").select(
        *keep_cols, record_no, "cells"
    )


def select_named_fields(
    exports: DataFrame, *keep_cols: str, **fields: str
) -> DataFrame:
    """Return data records with one string column per ``alias=header name``, null where a file lacks that field."""
    records = explode_records(
        read_exports(exports, string_array(list(fields.values()))), *keep_cols
    )
    return records.select(
        *keep_cols,
        *(F.get("cells", index).alias(alias) for index, alias in enumerate(fields)),
    )
