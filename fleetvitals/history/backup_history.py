"""Persistent backup history, merged incrementally from collections that each list only recent backups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.history.backups import BACKUP_KEY
from fleetvitals.operators.evaluation import run_concurrently
from fleetvitals.sources.revisions import KeyedTable, RevisionLog
from fleetvitals.sources.storage import materialize
from fleetvitals.sources.tables import SCHEMAS

_TRACKED_COLUMNS = {
    "recovery_model": "string",
    "uncompressed_mb": "bigint",
    "elapsed_sec": "bigint",
}
_SCHEMA = (
    "server_name string, database_name string, finished_at timestamp_ntz, "
    "first_seen timestamp_ntz, last_seen timestamp_ntz, "
) + ", ".join(
    f"{name} struct<collected_at: timestamp_ntz, value: {data_type}>"
    for name, data_type in _TRACKED_COLUMNS.items()
)


class BackupHistory:
    """Store one row per backup in ``history/`` and quarantine rows with an incomplete key in ``rejected/``.

    Each value is stored as a (collected_at, value) struct, and merging keeps the maximum. A later null
    therefore never overwrites a value, and loads are idempotent, order-independent and may overlap.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._history = KeyedTable(spark, f"{folder}/history", _SCHEMA, BACKUP_KEY)
        self._rejected = RevisionLog(
            spark, f"{folder}/rejected", SCHEMAS["backup_sets"]
        )

    def load(self, backup_sets: DataFrame) -> None:
        """Upsert backups into the history. A load with no changes writes nothing."""
        has_valid_key = (
            F.col("database_name").isNotNull() & F.col("finished_at").isNotNull()
        )
        run_concurrently(
            backup_sets.sparkSession,
            lambda: self._upsert(_to_observations(backup_sets.filter(has_valid_key))),
            lambda: self._set_aside(backup_sets.filter(~has_valid_key)),
        )

    def read(self) -> DataFrame:
        """Return each backup with its first and last seen timestamps and latest non-null values."""
        return self._history.read().withColumns(
            {name: F.col(name)["value"] for name in _TRACKED_COLUMNS}
        )

    def rejected(self) -> DataFrame:
        """Return the distinct rows rejected for a null database name or finish time."""
        return self._rejected.read().drop("revision")

    def _upsert(self, observations: DataFrame) -> None:
        revision = self._history.latest() + 1
        if revision == 0:
            self._history.upsert(revision, _merge_observations(observations))
            return
        existing = self._history.read().join(observations, BACKUP_KEY, "left_semi")
        changed = materialize(
            _merge_observations(observations.unionByName(existing)).exceptAll(existing),
            "changed-backups",
        )
        if not changed.isEmpty():
            self._history.upsert(revision, changed)

    def _set_aside(self, invalid_rows: DataFrame) -> None:
        revision = self._rejected.latest() + 1
        new_rows = invalid_rows.subtract(self.rejected())
        if revision == 0 or not new_rows.isEmpty():
            self._rejected.append(revision, new_rows)


def _to_observations(backup_sets: DataFrame) -> DataFrame:
    collected_at = F.col("collected_at")

    def with_timestamp(name: str) -> Column:
        return F.when(
            F.col(name).isNotNull(), F.struct(collected_at, F.col(name).alias("value"))
        ).alias(name)

    return backup_sets.select(
        *BACKUP_KEY,
        collected_at.alias("first_seen"),
        collected_at.alias("last_seen"),
        *map(with_timestamp, _TRACKED_COLUMNS),
    )


def _merge_observations(observations: DataFrame) -> DataFrame:
    latest_values = (
        F.max(name).alias(name) for name in ("last_seen", *_TRACKED_COLUMNS)
    )
    return observations.groupBy(*BACKUP_KEY).agg(
        F.min("first_seen").alias("first_seen"), *latest_values
    )
