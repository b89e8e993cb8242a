"""Parquet tables that grow by many small, consecutively numbered revisions, such as streaming micro-batches.

Every attempt at a revision writes a new folder, which becomes visible only once the revision is committed. An
interrupted job therefore leaves the table unchanged, and its rerun writes the same revision again, so no rows are lost
or duplicated.

Small folders are merged by tiered compaction: a revision that would be the ``FAN_IN``-th part of a tier is merged with
the other parts and promoted to the next tier. Both the number of parts that a reader opens and the number of times a
row is rewritten grow logarithmically with the number of revisions. Each revision's manifest lists the live parts; the
others may be expired.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.operators.lookups import lookup
from fleetvitals.sources.storage import exists, read_file, touch, write_file

FAN_IN = 8

# The manifest lists every partition, so their number is capped. This allows over 270 years of daily partitions.
MAX_PARTITIONS = 100_000

# Maps each partition to the (write ID, tier) of the folders that hold its rows, oldest first.
Parts = dict[str, list[tuple[str, int]]]


@dataclass(frozen=True)
class RevisionLog:
    """An append-only table made up of all committed revisions.

    With ``partition_by``, a date or integer column, each partition is read and compacted independently.
    ``condense`` optionally reduces the existing rows that a compaction rewrites.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None
    condense: Callable[[DataFrame], DataFrame] | None = None

    def latest(self) -> int:
        """Return the latest committed revision, or -1 if there is none. Uses exponential search, not a folder listing."""
        bound = 1
        while self.is_complete(bound - 1):
            bound *= 2
        return (
            bisect_left(
                range(bound),
                True,
                bound // 2,
                key=lambda revision: not self.is_complete(revision),
            )
            - 1
        )

    def is_complete(self, revision: int) -> bool:
        """Return whether the revision has been committed."""
        return exists(self.spark, f"{self.path}/_marks/{revision}.complete")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), with the ``revision`` that added each row."""
        parts = self._parts(self.latest())
        names = parts if partitions is None else partitions
        return self._scan(
            [
                self._folder(write_id, name)
                for name in names
                for write_id, _ in parts.get(name, [])
            ]
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        if not self.partition_by:
            return [""]
        values = (
            df.select(F.col(self.partition_by).cast("string"))
            .distinct()
            .take(MAX_PARTITIONS + 1)
        )
        if len(values) > MAX_PARTITIONS:
            raise ValueError(
                f"{self.partition_by} has more than {MAX_PARTITIONS} values in one revision."
            )
        return [name for (name,) in values]

    def append(
        self, revision: int, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Append ``df`` as this revision, unless it is already committed. Pass its ``partitions`` if they are known."""
        if self.is_complete(revision):
            return
        write_id = f"{revision}_{uuid.uuid4().hex[:8]}"
        parts = self._parts(revision - 1)
        to_compact = []
        for name in self.partitions_of(df) if partitions is None else partitions:
            live_parts, tier = parts.setdefault(name, []), 0
            while [part_tier for _, part_tier in live_parts].count(tier) == FAN_IN - 1:
                to_compact += [
                    self._folder(live_parts.pop()[0], name) for _ in range(FAN_IN - 1)
                ]
                tier += 1
            live_parts.append((write_id, tier))

        df = df.withColumn("revision", F.lit(revision).cast("long"))
        partition_cols = list(filter(None, [self.partition_by]))
        if to_compact:
            existing = self._scan(to_compact)
            df = df.unionByName(self.condense(existing) if self.condense else existing)
        if to_compact or partition_cols:
            df = df.hint("rebalance", *partition_cols)
        df.write.partitionBy(*partition_cols).parquet(self._folder(write_id))
        self.mark_complete(revision, parts)

    def mark_complete(self, revision: int, parts: Parts) -> None:
        """Commit a revision by writing its manifest and then its commit marker."""
        write_file(
            self.spark,
            f"{self.path}/_marks/{revision}.json",
            json.dumps(parts).encode(),
        )
        touch(self.spark, f"{self.path}/_marks/{revision}.complete")

    def _parts(self, revision: int) -> Parts:
        return (
            json.loads(read_file(self.spark, f"{self.path}/_marks/{revision}.json"))
            if revision >= 0
            else {}
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, revision bigint"
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
            .drop("written")
        )

    def _folder(self, write_id: str, partition: str = "") -> str:
        return f"{self.path}/written={write_id}" + (
            f"/{self.partition_by}={partition}" if partition else ""
        )


class KeyedTable:
    """A merge-on-read table: each revision writes only the keys that it upserts, and replaces all their rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._log = RevisionLog(spark, path, schema, condense=self._newest)
        self._keys = list(keys)

    def latest(self) -> int:
        """Return the latest committed revision, or -1 if there is none."""
        return self._log.latest()

    def read(self) -> DataFrame:
        """Read the latest rows for each key."""
        return self._newest(self._log.read()).drop("revision")

    def upsert(self, revision: int, df: DataFrame) -> None:
        """Replace the rows of every key in ``df``. Replaying a committed revision is a no-op."""
        self._log.append(revision, df)

    def _newest(self, df: DataFrame) -> DataFrame:
        return drop_superseded(df, df.filter("revision > 0"), self._keys)


def drop_superseded(
    df: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the rows of ``df`` whose key occurs in ``updates`` with a later ``revision``."""
    latest_revisions = updates.groupBy(*keys).agg(F.max("revision").alias("newest"))
    is_current = F.col("newest").isNull() | (F.col("revision") >= F.col("newest"))
    return lookup(df, latest_revisions, keys, "left").filter(is_current).drop("newest")
