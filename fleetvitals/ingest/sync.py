"""Incrementally sync stored datasets with a folder tree by diffing its listing against their manifest."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.ingest.export_tree import (
    RANGE_BYTES,
    list_export_tree,
    read_file_splits,
)
from fleetvitals.ingest.exports import FILE_KEY, list_exports
from fleetvitals.ingest.integrity import find_corrupt_exports
from fleetvitals.ingest.merge import DELETED, parse_exports
from fleetvitals.ingest.store import DatasetStore
from fleetvitals.operators.evaluation import observe_sums
from fleetvitals.sources.folder_tree import materialize_listing
from fleetvitals.sources.storage import own_scratch, materialize

_CHANGE_KINDS = ("added", "changed", "removed", "repaired")


@dataclass(frozen=True)
class SyncResult:
    """The manifest before and after a sync, with counts of added, changed, removed and repaired exports."""

    before: DataFrame
    after: DataFrame
    added: int
    changed: int
    removed: int
    repaired: int

    def account(self) -> DataFrame:
        """Return an audit report with one row per current or removed export: its change kind, status and counts."""
        old, new = F.col("old"), F.col("new")
        return _diff_files(self.before, self.after).select(
            *FILE_KEY,
            F.coalesce(new.section, old.section).alias("section"),
            "change_kind",
            F.when(new.isNotNull(), F.coalesce(new.reason, F.lit("ok"))).alias(
                "status"
            ),
            F.zeroifnull(old.n_rows).alias("old_rows"),
            F.zeroifnull(new.n_rows).alias("new_rows"),
            F.zeroifnull(new.n_chars).alias("n_chars"),
            F.when(new.n_rows > 0, new.rows_before + 1).alias("first_row_pos"),
        )


def sync_tree(
    store: DatasetStore,
    root: str,
    instance: str | None = None,
    range_bytes: int = RANGE_BYTES,
    repair: bool = False,
) -> SyncResult:
    """Update all datasets, or that of one ``instance``, to match a full consolidation of ``root``.

    An export has changed if its size or modification time differs from the manifest, even if the time is earlier.
    Only added and changed exports are opened, and no stored records are read. If nothing has changed, nothing is
    written. A sync commits atomically, and only if its ``RunLedger`` reconciles; if interrupted, run it again.

    With ``repair``, all stored records in scope are verified, and unchanged exports with corrupt data are reingested.
    """

    def read_manifest() -> DataFrame:
        return scoped_store.files().filter(~F.col("reason").eqNullSafe(DELETED))

    scoped_store = store if instance is None else store.of_instance(instance)
    before = read_manifest()
    with own_scratch(store.spark):
        listed_files = list_export_tree(store.spark, root, instance).files
        changes = _detect_changes(
            before, listed_files, find_corrupt_exports(scoped_store) if repair else None
        )
        observed, counts = observe_sums(
            changes, **{kind: F.col("change_kind") == kind for kind in _CHANGE_KINDS}
        )
        changes = materialize(observed, "changed-exports")
        if any(counts.get.values()):
            retained_files = materialize(
                store.of_instances(changes)
                .files()
                .join(changes, FILE_KEY, "left_anti"),
                "kept-files",
            )
            store.write(
                "sync",
                parse_exports(
                    list_exports(_read_changed_files(changes, root, range_bytes))
                ),
                retained_files,
            )
    return SyncResult(before, read_manifest(), **counts.get)


def _detect_changes(
    manifest: DataFrame, listed_files: DataFrame, corrupt_files: DataFrame | None
) -> DataFrame:
    diff = _diff_files(
        manifest, listed_files.withColumnRenamed("folder", "instance_name")
    )
    if corrupt_files is not None:
        kind = F.expr(
            "if(change_kind = 'unchanged' AND fault IS NOT NULL, 'repaired', change_kind)"
        )
        diff = diff.join(
            corrupt_files.select(*FILE_KEY, "fault"), FILE_KEY, "left"
        ).withColumn("change_kind", kind)
    return diff.filter("change_kind != 'unchanged'").select(
        *FILE_KEY,
        "change_kind",
        F.coalesce("new.modified_at", "old.modified_at").alias("modified_at"),
        F.zeroifnull("new.n_bytes").alias("n_bytes"),
    )


def _diff_files(old_files: DataFrame, new_files: DataFrame) -> DataFrame:
    """Full outer join both sides on the file key, returning ``old`` and ``new`` structs and the ``change_kind``."""

    def nest_metadata(files: DataFrame, side: str) -> DataFrame:
        metadata_cols = {
            "section",
            "modified_at",
            "n_bytes",
            "reason",
            "n_rows",
            "n_chars",
            "rows_before",
        }
        return files.select(
            *FILE_KEY,
            F.struct(*sorted(metadata_cols.intersection(files.columns))).alias(side),
        )

    def file_version(side: str) -> Column:
        return F.struct(f"{side}.n_bytes", f"{side}.modified_at")

    kind = F.when(F.isnull("old"), "added").when(F.isnull("new"), "removed")
    kind = kind.when(file_version("old") != file_version("new"), "changed").otherwise(
        "unchanged"
    )
    return (
        nest_metadata(old_files, "old")
        .join(nest_metadata(new_files, "new"), FILE_KEY, "full")
        .withColumn("change_kind", kind)
    )


def _read_changed_files(changes: DataFrame, root: str, range_bytes: int) -> DataFrame:
    """Read the changed files. Removed files get null content, which is stored as a tombstone."""
    paths = changes.withColumnRenamed("instance_name", "folder")
    is_removed = F.col("change_kind") == "removed"
    upserts = read_file_splits(
        materialize_listing(paths.filter(~is_removed).drop("change_kind")),
        root,
        range_bytes,
    )
    return upserts.unionByName(
        paths.filter(is_removed).drop("change_kind"), allowMissingColumns=True
    )
