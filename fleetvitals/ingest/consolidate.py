"""Jobs that build and incrementally refresh stored datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.ingest.export_tree import (
    RANGE_BYTES,
    list_export_tree,
    read_file_splits,
)
from fleetvitals.ingest.exports import FILE_KEY, list_exports
from fleetvitals.ingest.merge import parse_exports
from fleetvitals.ingest.store import TARGET_FILE_BYTES, DatasetStore
from fleetvitals.operators.ordering import top_n_per_group
from fleetvitals.sources.storage import own_scratch, materialize


def consolidate(
    files: DataFrame, output_folder: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DatasetStore:
    """Merge each instance's exports into one dataset of named sections, replacing previous output on completion.

    An unreadable file is quarantined in full with its reason and does not fail the job. ``files`` is scanned for file
    sizes and then parsed once.
    """
    store = DatasetStore(files.sparkSession, output_folder, target_file_bytes)
    store.write("consolidation", parse_exports(list_exports(files)))
    return store


def consolidate_tree(
    spark: SparkSession,
    root_folder: str,
    output_folder: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
    range_bytes: int = RANGE_BYTES,
) -> DatasetStore:
    """Run ``consolidate`` on a folder with one subfolder per instance, splitting files larger than ``range_bytes``."""
    with own_scratch(spark):
        files = read_file_splits(
            list_export_tree(spark, root_folder), root_folder, range_bytes
        )
        return consolidate(files, output_folder, target_file_bytes)


def refresh(store: DatasetStore, changes: DataFrame) -> bool:
    """Apply change notices to stored datasets and return whether anything changed.

    The latest version of each path is kept. On equal timestamps a notice takes precedence over the original file,
    and a higher ``change_id`` over a lower one. The store tracks versions and tombstones, so notices may arrive
    late, duplicated or split across any number of calls. No stored records are read or rewritten: positions,
    columns and types of the affected instances are recomputed from their manifest.
    """
    with own_scratch(store.spark):
        notices = materialize(
            parse_exports(
                list_exports(changes).withColumnRenamed("changed_at", "modified_at")
            ),
            "notices",
        )
        updates = materialize(
            _filter_newer_notices(notices, _manifest_for_instances(store, notices)),
            "changed-exports",
        )
        if updates.isEmpty():
            return False
        store.write(
            "refresh",
            updates,
            materialize(
                _manifest_for_instances(store, updates).join(
                    updates, FILE_KEY, "left_anti"
                ),
                "kept-files",
            ),
        )
    return True


def find_affected_instances(changes: DataFrame) -> DataFrame:
    """Return the instances with a change notice for any export, including superseded notices."""
    return list_exports(changes).select("instance_name").distinct()


def _manifest_for_instances(store: DatasetStore, exports: DataFrame) -> DataFrame:
    """Return the manifest of the exports' instances. Names are materialized so a small set avoids a manifest shuffle."""
    return store.of_instances(
        materialize(exports.select("instance_name").distinct(), "instances")
    ).files()


def _filter_newer_notices(notices: DataFrame, stored_files: DataFrame) -> DataFrame:
    latest_notices = top_n_per_group(
        notices, FILE_KEY, [F.desc("modified_at"), F.desc("change_id")], 1, "age"
    )
    # Struct comparison orders nulls first, so a notice supersedes an original file with the same timestamp.
    version = F.struct("modified_at", "change_id")
    return (
        latest_notices.join(
            stored_files.select(*FILE_KEY, version.alias("stored")), FILE_KEY, "left"
        )
        .filter(F.col("stored").isNull() | (version > F.col("stored")))
        .select(*notices.columns)
    )
