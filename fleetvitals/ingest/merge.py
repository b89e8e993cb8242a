"""Merge the exports of each instance and section into one ordered table.

Each file is parsed once and its records are stored unchanged. Column order, column types and row offsets are computed
from the manifest, which has one narrow row per file, and are applied to the records at read time.
No step shuffles raw bytes, or sorts or collects a section's rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions.arrays import index_of, elements_at
from fleetvitals.functions.column_types import (
    compute_column_profiles,
    merge_column_profiles,
)
from fleetvitals.ingest.exports import (
    FILE_KEY,
    SECTION_KEY,
    explode_records,
    read_exports,
    filter_readable,
)
from fleetvitals.operators.lookups import lookup
from fleetvitals.operators.ordering import running_totals, running_totals_by_text
from fleetvitals.operators.slicing import build_large_group_filter

DELETED = "deleted"

# Manifest fields for each stored split of an export. Most exports have a single split.
SPLIT_FIELDS = ["records_before", "n_bytes", "data_file", "data_row"]

_VERSION_KEY = [*FILE_KEY, "section", "modified_at", "change_id"]


def parse_exports(exports: DataFrame) -> DataFrame:
    """Return each export's version, header, column profiles and records, or the reason and raw bytes if unreadable.

    Exports from change events have a ``change_id``; those with null bytes get the reason 'deleted'.
    Exports read in splits (see ``csv_ranges``) have one row per ``piece``, and their raw bytes are not retained.
    """
    defaults = {
        "change_id": F.lit(None).cast("long"),
        "n_bytes": F.zeroifnull(F.length("file_bytes")).cast("long"),
        "piece": F.lit(None).cast("int"),
        "fault": F.lit(None).cast("string"),
    }
    exports = exports.withColumns(
        {name: value for name, value in defaults.items() if name not in exports.columns}
    )
    return read_exports(exports).select(
        *_VERSION_KEY,
        "piece",
        "n_bytes",
        "header",
        "n_rows",
        count_chars(F.col("records")).alias("n_chars"),
        F.when(F.col("file_bytes").isNull(), DELETED)
        .otherwise(F.coalesce("fault", "reason"))
        .alias("reason"),
        "first_bad_record",
        compute_column_profiles(F.col("header"), F.col("records")).alias("profiles"),
        "records",
        F.when(
            F.col("reason").isNotNull() & F.col("piece").isNull(), F.col("file_bytes")
        ).alias("rejected_bytes"),
    )


def count_chars(records: Column) -> Column:
    """Count the code points across all cells of ``records``."""
    return F.length(F.array_join(F.flatten(records), "")).cast("long")


def build_manifest(stored: DataFrame, has_splits: bool) -> DataFrame:
    """Build one manifest row per export from stored ``parse_exports`` output, with split addresses in ``pieces``."""
    has_data = (F.col("n_rows") > 0) | (F.col("reason") != DELETED)
    unsplit_files = stored.filter("piece IS NULL").withColumn(
        "records_before", F.lit(0).cast("long")
    )
    manifest = unsplit_files.select(
        *_VERSION_KEY,
        *[
            "n_bytes",
            "header",
            "n_rows",
            "n_chars",
            "reason",
            "first_bad_record",
            "profiles",
        ],
        F.when(has_data, F.array(F.struct(*SPLIT_FIELDS)))
        .otherwise(F.array())
        .alias("pieces"),
        F.lit(0).cast("long").alias("rows_set_aside"),
    )
    return (
        manifest.unionByName(_aggregate_splits(stored.filter("piece IS NOT NULL")))
        if has_splits
        else manifest
    )


def build_section_layouts(manifest: DataFrame) -> DataFrame:
    """Return the first file, file and row counts, and ``columns`` in first-seen order per instance and section.

    Files are pre-aggregated by header, so each section collects only its distinct headers regardless of file count.
    """
    per_header = (
        filter_readable(manifest)
        .groupBy(*SECTION_KEY, "header")
        .agg(
            F.min("file_name").alias("first_file"),
            F.count("*").alias("n_files"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    headers_by_first_use = F.sort_array(
        F.collect_list(F.struct("first_file", "header"))
    )["header"]
    return per_header.groupBy(*SECTION_KEY).agg(
        F.min("first_file").alias("first_file"),
        F.sum("n_files").alias("n_files"),
        F.sum("n_rows").alias("n_rows"),
        F.array_distinct(F.flatten(headers_by_first_use)).alias("columns"),
    )


def with_section_positions(sections: DataFrame) -> DataFrame:
    """Add ``section_pos``, each section's 1-based position within its instance, ordered by first file."""
    return running_totals_by_text(
        sections, ["instance_name"], "first_file", section_pos=F.lit(1)
    )


def place_files(
    manifest: DataFrame,
    most_files: int | None = None,
    cluster: Sequence[str] = SECTION_KEY,
) -> DataFrame:
    """Add ``rows_before``, each file's row offset within its section, to the manifest.

    ``most_files`` is an upper bound on the files per section; a small value skips detection of large sections. All
    other sections are partitioned and sorted by the ``cluster`` columns, which must be constant within a section.
    """
    keys = list(dict.fromkeys([*cluster, *SECTION_KEY]))
    sum_exprs = {"rows_so_far": F.col("n_rows")}
    is_large = build_large_group_filter(manifest, SECTION_KEY, most_files)
    small_sections = manifest if is_large is None else manifest.filter(~is_large)
    with_totals = running_totals(
        small_sections.repartition(*cluster), keys, ["file_name"], None, sum_exprs
    )
    if is_large is not None:
        with_totals = with_totals.union(
            running_totals_by_text(
                manifest.filter(is_large), keys, "file_name", **sum_exprs
            )
        )
    return with_totals.select(
        *manifest.columns, (F.col("rows_so_far") - F.col("n_rows")).alias("rows_before")
    )


def locate_splits(
    file_offsets: DataFrame,
    sections: DataFrame,
    limit: Column,
    section_exprs: Mapping[str, Column],
) -> DataFrame:
    """Return the address, row offsets and column mapping of each split with rows within ``limit`` (null for no limit)."""
    header = F.col("header")
    columns = F.col("columns")
    indexes = F.when(
        header != columns, F.transform(columns, lambda name: index_of(header, name))
    )
    section_cols = (expr.alias(name) for name, expr in section_exprs.items())
    layouts = sections.select(
        *SECTION_KEY, F.col("catalog.col_name").alias("columns"), *section_cols
    )
    files = file_offsets.filter(F.col("n_rows") > 0).withColumn(
        "n_wanted", F.least("n_rows", limit - F.col("rows_before"))
    )
    file_cols = [*SECTION_KEY, "file_name", "stored_in", "rows_before", "n_wanted"]
    splits = files.select(*file_cols, "header", F.inline("pieces")).filter(
        "records_before < n_wanted"
    )
    return lookup(splits, layouts, SECTION_KEY).select(
        *file_cols, *SPLIT_FIELDS, indexes.alias("indexes"), *section_exprs
    )


def build_merged_rows(splits: DataFrame, *keep_cols: str) -> DataFrame:
    """Build merged section rows from ``locate_splits`` output with its ``records`` loaded."""
    record_limit = F.least(
        F.col("n_wanted") - F.col("records_before"), F.size("records")
    ).cast("int")
    truncated = splits.withColumn("records", F.slice("records", 1, record_limit))
    records = explode_records(
        truncated,
        *SECTION_KEY,
        "file_name",
        "rows_before",
        "records_before",
        "indexes",
        *keep_cols,
    )
    record_no = F.col("records_before") + F.col("record_no")
    return records.select(
        *SECTION_KEY,
        (F.col("rows_before") + record_no).alias("row_pos"),
        "file_name",
        record_no.alias("record_no"),
        F.coalesce(elements_at(F.col("cells"), F.col("indexes")), "cells").alias(
            "cells"
        ),
        *keep_cols,
    )


def _aggregate_splits(splits: DataFrame) -> DataFrame:
    """Aggregate validation results and column profiles per file. Splits are narrow rows here, one per byte range."""
    preceding_splits = (
        Window.partitionBy(*FILE_KEY)
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_readable = F.count("reason") == 0

    def if_readable(value: Column, otherwise: Column | int | None = None) -> Column:
        return F.when(is_readable, value).otherwise(otherwise)

    invalid_split = F.when(F.col("reason").isNotNull(), F.col("piece"))
    addresses = F.sort_array(
        F.collect_list(F.when(F.col("n_rows") > 0, F.struct(*SPLIT_FIELDS)))
    )
    with_offsets = splits.withColumn(
        "records_before", F.coalesce(F.sum("n_rows").over(preceding_splits), F.lit(0))
    )
    return with_offsets.groupBy(*_VERSION_KEY).agg(
        F.sum("n_bytes").alias("n_bytes"),
        if_readable(F.min_by("header", "piece")).alias("header"),
        if_readable(F.sum("n_rows"), 0).alias("n_rows"),
        if_readable(F.sum("n_chars"), 0).alias("n_chars"),
        F.min_by("reason", invalid_split).alias("reason"),
        F.min_by(
            F.col("records_before") + F.col("first_bad_record"), invalid_split
        ).alias("first_bad_record"),
        if_readable(merge_column_profiles(F.collect_list("profiles"))).alias(
            "profiles"
        ),
        if_readable(addresses, F.array()).alias("pieces"),
        if_readable(F.lit(0), F.sum("n_rows")).alias("rows_set_aside"),
    )
