"""Schema inference for merged sections, based on every value, and the report text derived from the inferred types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.column_types import infer_type_name
from fleetvitals.functions.file_names import dataset_name
from fleetvitals.ingest.exports import SECTION_KEY, filter_readable
from fleetvitals.operators.lookups import with_group_aggregates
from fleetvitals.operators.slicing import build_large_group_filter
from fleetvitals.sources.storage import materialize


def describe_sections(
    manifest: DataFrame,
    max_files_per_section: int | None = None,
    partition_columns: Sequence[str] = SECTION_KEY,
) -> DataFrame:
    """Return each section's ``dataset_name``, counts and ``catalog`` (ordered column names, types and value counts).

    The result is aggregated from per-file column profiles, so no records are read. Most sections have few files,
    which are shuffled to one task before being exploded into columns. Only large sections are aggregated across
    tasks, and a small upper bound in ``max_files_per_section`` skips their detection. The other sections are returned
    partitioned by ``partition_columns``, which must be constant within a section.
    """
    is_large = build_large_group_filter(manifest, SECTION_KEY, max_files_per_section)
    if is_large is None:
        return _aggregate_manifest(
            manifest.repartition(*partition_columns), partition_columns
        )
    small_sections = manifest.filter(~is_large).repartition(*partition_columns)
    return _aggregate_manifest(small_sections, partition_columns).union(
        _aggregate_manifest(manifest.filter(is_large), partition_columns)
    )


def _aggregate_manifest(
    manifest: DataFrame, partition_columns: Sequence[str] = SECTION_KEY
) -> DataFrame:
    is_first_column = F.col("place") == 0
    # Both aggregations are sort-based, so the extra partition columns come first. Instance names often share a prefix,
    # so sorting on a hash before them avoids string comparisons.
    group_key = [
        *(name for name in partition_columns if name not in SECTION_KEY),
        "section_hash",
        *SECTION_KEY,
    ]
    column_stats = (
        filter_readable(manifest)
        .withColumn("section_hash", F.xxhash64(*SECTION_KEY))
        .select("*", F.posexplode("profiles").alias("place", "profile"))
        .groupBy(*group_key, F.get("header", F.col("place")).alias("col_name"))
        .agg(
            F.min(F.struct("file_name", "place")).alias("first_seen"),
            F.sum("profile.n_values").alias("n_values"),
            F.bit_and("profile.fitting").alias("fitting"),
            F.count_if(is_first_column).alias("n_files"),
            F.sum(F.when(is_first_column, F.col("n_rows"))).alias("n_rows"),
            F.sum(F.when(is_first_column, F.col("n_chars"))).alias("n_chars"),
        )
    )
    entry = F.struct(
        "col_name",
        infer_type_name(F.col("fitting")).alias("col_type"),
        "n_values",
        "fitting",
    ).alias("entry")
    sections = (
        column_stats.select("*", entry)
        .groupBy(*group_key)
        .agg(
            F.min("first_seen.file_name").alias("first_file"),
            F.sum("n_files").alias("n_files"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_chars").alias("n_chars"),
            F.sort_array(F.collect_list(F.struct("first_seen", "entry")))[
                "entry"
            ].alias("catalog"),
        )
    )
    return sections.select(
        dataset_name(F.col("instance_name")).alias("dataset_name"), "*"
    ).drop("section_hash")


def column_catalog(manifest: DataFrame) -> DataFrame:
    """Return one row per merged column of each section, with its inferred type in that section and fleet-wide."""
    entries = _aggregate_manifest(manifest).select(
        *SECTION_KEY, F.posexplode("catalog").alias("index", "entry")
    )
    columns = materialize(
        entries.select(
            *SECTION_KEY, (F.col("index") + 1).cast("long").alias("col_pos"), "entry.*"
        ),
        "columns",
    )
    with_fleet_type = with_group_aggregates(
        columns,
        ["section", "col_name"],
        fleet_type=infer_type_name(F.bit_and("fitting")),
    )
    return with_fleet_type.select(
        *SECTION_KEY, "col_pos", "col_name", "n_values", "col_type", "fleet_type"
    )
