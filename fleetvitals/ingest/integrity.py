"""Verify that stored datasets still match their manifest.

A run reconciles its ledger only once, at write time. Data files can later be corrupted, deleted along with expired
folders, or rewritten by a tool unaware that rows are addressed by row index. This check resolves every address as
a read would, and reduces the data to a few counts before any shuffle. ``sync_tree`` can repair the reported errors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.ingest.exports import FILE_KEY
from fleetvitals.ingest.merge import count_chars
from fleetvitals.ingest.store import DatasetStore


def verify(store: DatasetStore) -> DataFrame:
    """Return one row (instance_name, file_name, section, rows_found, chars_found, fault) per export with stored data.

    ``fault`` is null for an intact export. Otherwise it is the first of these that applies to any of its splits:

        unreadable  the data file is missing, truncated, inaccessible or fails a checksum
        displaced   a different export is stored at its address
        altered     the row, character or quarantined byte count differs from what was written

    Header-only exports have no stored data. If the store is filtered by instance, only the matching data files are opened.
    """
    export = F.col("export")
    is_found = F.col("file_name").isNotNull()
    key_matches = (F.col("instance_name") == export.instance_name) & (
        F.col("file_name") == export.file_name
    )
    export_stats = (
        store.stored_pieces()
        .groupBy("export")
        .agg(
            F.every(is_found).alias("is_found"),
            F.every(key_matches).alias("is_own"),
            F.sum(F.zeroifnull(F.when(key_matches, F.array_size("records")))).alias(
                "rows_found"
            ),
            F.sum(
                F.zeroifnull(F.when(key_matches, count_chars(F.col("records"))))
            ).alias("chars_found"),
            F.sum(F.zeroifnull(F.length("rejected_bytes"))).alias("bytes_found"),
        )
    )
    counts_match = (F.col("rows_found") == export.n_rows) & (
        F.col("chars_found") == export.n_chars
    )
    is_complete = F.when(export.reason.isNull(), counts_match).otherwise(
        F.col("bytes_found") == export.n_bytes
    )
    fault = (
        F.when(~F.col("is_found"), "unreadable")
        .when(~F.col("is_own"), "displaced")
        .when(~is_complete, "altered")
    )
    key_cols = (f"export.{name}" for name in (*FILE_KEY, "section"))
    return export_stats.select(
        *key_cols, "rows_found", "chars_found", fault.alias("fault")
    )


def find_corrupt_exports(store: DatasetStore) -> DataFrame:
    """Return the rows of ``verify`` with a non-null ``fault``."""
    return verify(store).filter(F.col("fault").isNotNull())
