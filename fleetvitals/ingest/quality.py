"""Data quality checks on ingested exports: counts, missing sections, schema drift and duplicate records.

Except for ``count_duplicate_rows``, these take one row per export, from ``check_exports`` or a stored manifest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.arrays import string_array
from fleetvitals.ingest.exports import SECTION_KEY, check_exports, filter_readable
from fleetvitals.operators.lookups import with_group_aggregates
from fleetvitals.sources.storage import materialize

_GRAINS = {0b000: "file", 0b001: "section", 0b011: "instance", 0b111: "fleet"}


def reconcile_counts(validated: DataFrame) -> DataFrame:
    """Count files, unreadable files and data rows at file, section, instance and fleet grain."""
    grain = F.coalesce(
        *(
            F.when(F.grouping_id() == grouping_id, name)
            for grouping_id, name in _GRAINS.items()
        )
    )
    # The placeholder row adds nothing to the counts, but ensures a fleet total even when there are no exports.
    placeholder = validated.sparkSession.range(1, numPartitions=1).toDF("n_rows")
    return (
        validated.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*SECTION_KEY, "file_name")
        .agg(grain.alias("grain"), *_file_count_aggregates())
        .filter("n_files > 0 OR grain = 'fleet'")
        .select("grain", *SECTION_KEY, "file_name", "n_files", "n_unreadable", "n_rows")
    )


def compute_section_coverage(
    exports: DataFrame, required_sections: Sequence[str]
) -> DataFrame:
    """Classify each required section of each instance as missing, unreadable, partial, empty or ok."""
    expected = (
        exports.select("instance_name")
        .distinct()
        .withColumn("section", F.explode(string_array(required_sections)))
    )
    actual = (
        check_exports(exports.filter(F.col("section").isin(list(required_sections))))
        .groupBy(*SECTION_KEY)
        .agg(*_file_count_aggregates())
    )
    status = (
        F.when(F.col("n_files") == 0, "missing")
        .when(F.col("n_unreadable") == F.col("n_files"), "unreadable")
        .when(F.col("n_unreadable") > 0, "partial")
        .when(F.col("n_rows") == 0, "empty")
        .otherwise("ok")
    )
    return (
        expected.join(actual, SECTION_KEY, "left")
        .fillna(0)
        .withColumn("status", status)
    )


def compare_header_layouts(validated: DataFrame) -> DataFrame:
    """Compare each section's distinct headers with its most common header."""
    layouts = materialize(
        filter_readable(validated)
        .groupBy("section", "header")
        .agg(
            F.count("*").alias("n_files"),
            F.count_distinct("instance_name").alias("n_instances"),
            F.min("file_id").alias("first_file_id"),
        ),
        "layouts",
    )
    most_common = F.min_by("header", F.struct(-F.col("n_files"), "first_file_id"))
    header, baseline = F.col("header"), F.col("usual")
    return with_group_aggregates(layouts, ["section"], usual=most_common).select(
        "section",
        "header",
        "n_files",
        "n_instances",
        (header == baseline).alias("is_usual"),
        F.array_except(baseline, header).alias("missing_columns"),
        F.array_except(header, baseline).alias("extra_columns"),
        (
            F.array_intersect(header, baseline) != F.array_intersect(baseline, header)
        ).alias("is_reordered"),
    )


def count_duplicate_rows(rows: DataFrame, row_cap: int) -> DataFrame:
    """Count duplicate rows per merged section, both overall and within the first ``row_cap`` rows."""
    # A file's row offset identifies it within its section, and is cheaper to compare than its name.
    file_offset = F.col("row_pos") - F.col("record_no")
    occurrence_counts = rows.groupBy(*SECTION_KEY, "cells").agg(
        F.count("*").alias("copies"),
        (F.min(file_offset) != F.max(file_offset)).alias("in_several_files"),
        F.count_if(F.col("row_pos") <= row_cap).alias("within_cap"),
    )
    return occurrence_counts.groupBy(*SECTION_KEY).agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("n_distinct"),
        F.max("copies").alias("max_copies"),
        F.count_if("in_several_files").alias("n_cross_file"),
        F.sum(F.greatest(F.col("within_cap") - 1, F.lit(0))).alias("n_wasted"),
    )


def _file_count_aggregates() -> list[Column]:
    return [
        F.count("file_name").alias("n_files"),
        F.count("reason").alias("n_unreadable"),
        F.sum("n_rows").alias("n_rows"),
    ]
