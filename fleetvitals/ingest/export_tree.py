"""List and read exports from a directory tree with one subfolder per instance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetvitals.functions.file_names import is_export, section_name
from fleetvitals.ingest.csv_ranges import plan_file_splits
from fleetvitals.ingest.exports import check_exports
from fleetvitals.sources.folder_tree import MaterializedListing, list_files, read_files
from fleetvitals.sources.storage import materialize

# Exports larger than this are split so that multiple tasks can read and parse them.
RANGE_BYTES = 8 << 20

_PATH_KEY = ["folder", "file_name"]


def list_export_tree(
    spark: SparkSession,
    root: str,
    instance: str | None = None,
    section: str | None = None,
) -> MaterializedListing:
    """List exports as (folder, file_name, modified_at, n_bytes) rows. If ``instance`` is set, list only its folder."""
    folder = F.col("folder")
    file_name = F.col("file_name")
    predicate = is_export(folder, file_name)
    if instance is not None:
        predicate &= folder == instance
    if section is not None:
        predicate &= file_name.contains(section) & (section_name(file_name) == section)
    return list_files(spark, root, predicate, in_subfolders=True)


def read_export_tree(
    spark: SparkSession,
    root: str,
    instance: str | None = None,
    section: str | None = None,
) -> DataFrame:
    """Read exports as an ``export_files`` table, optionally for one instance or section. Opens only matching files."""
    return read_files(list_export_tree(spark, root, instance, section), root)


def read_file_splits(
    listing: MaterializedListing,
    root: str,
    range_bytes: int = RANGE_BYTES,
    numbered: bool = False,
) -> DataFrame:
    """Read the listed exports, dividing files larger than ``range_bytes`` into splits of about that size.

    Consolidation reassembles splits in its manifest. Loads without a manifest set ``numbered`` to get the record
    offsets that ``parse_splits`` expects. Large files are then validated in a separate pass to avoid shuffling records.
    """
    if listing.largest > range_bytes:
        is_large = F.col("n_bytes") > range_bytes
        splits = materialize(
            plan_file_splits(
                listing.files.filter(is_large), root, range_bytes, listing.n_tasks
            ),
            "pieces",
        )
        if numbered:
            validated = check_exports(read_files(listing._replace(files=splits), root))
            splits = materialize(
                _with_record_offsets(splits, validated), "numbered-pieces"
            )
        listing = listing._replace(
            files=listing.files.filter(~is_large).unionByName(
                splits, allowMissingColumns=True
            )
        )
    return read_files(listing, root)


def _with_record_offsets(splits: DataFrame, validated: DataFrame) -> DataFrame:
    """Add ``records_before`` to each split. A file with a ``fault`` in any split is reduced to one empty split."""
    file_window = Window.partitionBy(*_PATH_KEY).orderBy("piece")
    preceding_splits = file_window.rowsBetween(Window.unboundedPreceding, -1)
    all_splits = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    split_metadata = validated.select(
        *_PATH_KEY,
        "piece",
        F.coalesce(F.sum("n_rows").over(preceding_splits), F.lit(0)).alias(
            "records_before"
        ),
        F.first(F.coalesce("fault", "reason"), ignorenulls=True)
        .over(all_splits)
        .alias("fault"),
    )
    is_readable = F.col("fault").isNull()
    joined = (
        splits.drop("fault")
        .join(split_metadata, [*_PATH_KEY, "piece"])
        .filter(is_readable | (F.col("piece") == 0))
    )
    return joined.withColumn(
        "byte_ranges", F.when(is_readable, F.col("byte_ranges")).otherwise(F.array())
    )
