"""Versioned output of a batch job, whose tables are committed atomically and never overwritten.

Every run writes ``<table>/revision=<n>`` under a new number and becomes visible only once its commit marker exists.
An interrupted run therefore leaves the previous output readable. A *full* revision supersedes all earlier ones. A
*partial* one replaces only what it covers, such as some instances or reports. Unreferenced revisions can be expired.
"""

import json
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.sources import storage
from fleetvitals.sources.storage import list_child_names, own_scratch, touch

_STARTED = "started"
_FULL = "full"
_PARTIAL = "partial"
_EXPIRED = "expired"


@dataclass(frozen=True)
class Revision:
    """An in-progress revision."""

    output: "JobOutput"
    number: int

    def write(self, table: str, df: DataFrame, **options) -> DataFrame:
        """Write this revision of a table and return a scan of it."""
        path = self.output.path(table, self.number)
        storage.create_owned_folder(self.output.spark, path)
        return storage.write_table(df, path, **options)

    def bytes_of(self, table: str) -> int:
        """Return the size in bytes of a table written in this revision."""
        return storage.get_table_size_bytes(
            self.output.spark, self.output.path(table, self.number)
        )

    def write_note(self, metadata: dict) -> None:
        """Write run metadata as JSON next to the revision's marker files."""
        storage.write_file(
            self.output.spark,
            self.output.mark_path(self.number, "json"),
            json.dumps(metadata).encode(),
        )


@dataclass(frozen=True)
class ExpiryResult:
    """Sizes in bytes of the expired folders, by path: those ``removed``, and those ``left`` for their owner to delete."""

    removed: dict[str, int]
    left: dict[str, int]


@dataclass(frozen=True)
class JobOutput:
    """The versioned ``tables`` that ``job`` stores in ``folder``."""

    spark: SparkSession
    folder: str
    job: str
    tables: Collection[str]

    def revisions(self) -> list[int]:
        """Return the committed, unexpired revisions from the last full one onward; empty until a run has finished."""
        markers = self._marks()
        last_full = max(markers[_FULL], default=0)
        return sorted(
            number
            for number in (markers[_FULL] | markers[_PARTIAL]) - markers[_EXPIRED]
            if number >= last_full
        )

    def read(
        self, table: str, revisions: Collection[int], schema: str | None = None
    ) -> DataFrame:
        """Read the given revisions of a table, with a ``revision`` column."""
        if not revisions:
            raise FileNotFoundError(
                f"{self.folder} holds no complete output of the {self.job} job."
            )
        reader = self.spark.read.option("basePath", f"{self.folder}/{table}")
        reader = reader.schema(f"{schema}, revision int") if schema else reader
        return reader.parquet(*(self.path(table, number) for number in revisions))

    def note(self, number: int) -> dict:
        """Read the run metadata of a committed revision."""
        return json.loads(storage.read_file(self.spark, self.mark_path(number, "json")))

    @contextmanager
    def new_revision(self, full: bool) -> Iterator[Revision]:
        """Start a revision and commit it if the block succeeds. Its scratch tables are deleted either way."""
        started = self._marks()[_STARTED]
        if not started and (
            conflicts := sorted(
                set(self.tables).intersection(list_child_names(self.spark, self.folder))
            )
        ):
            raise FileExistsError(
                f"{self.folder} holds {conflicts}, which this job did not write. Use another folder."
            )
        number = max(started, default=-1) + 1
        touch(self.spark, self.mark_path(number, _STARTED))
        with own_scratch(self.spark):
            yield Revision(self, number)
        touch(self.spark, self.mark_path(number, _FULL if full else _PARTIAL))

    def retire_all_but(self, required: Collection[int]) -> set[int]:
        """Mark all revisions as expired except the latest and the ``required`` ones, and return those retained.

        No data is deleted, so in-flight reads of the expired revisions can finish.
        """
        markers = self._marks()
        retained = {*required, *self.revisions()[-1:]}
        for number in sorted(markers[_STARTED] - retained - markers[_EXPIRED]):
            touch(self.spark, self.mark_path(number, _EXPIRED))
        return retained

    def expire(
        self,
        required: Collection[int],
        required_by_table: Mapping[str, Collection[int]] | None = None,
    ) -> ExpiryResult:
        """Expire all revisions, including interrupted ones, except the latest and the ``required`` ones.

        A table that is read by row address rather than by revision has its own entry in ``required_by_table``.

        Revisions are marked as expired first, so an interruption at any point leaves the output readable. Then the
        tables written by this Spark application are deleted. The library deletes nothing else: tables written by other
        applications are only reported in ``left``, and can then be deleted in any order.
        """
        markers = self._marks()
        required = self.retire_all_but(required)
        result = ExpiryResult({}, {})
        for table in self.tables:
            existing = set(list_child_names(self.spark, f"{self.folder}/{table}"))
            for number in sorted(
                markers[_STARTED].difference(
                    (required_by_table or {}).get(table, required)
                )
            ):
                path = self.path(table, number)
                if (
                    f"revision={number}" in existing
                    and (size := storage.get_table_size_bytes(self.spark, path))
                    is not None
                ):
                    (
                        result.removed
                        if storage.remove_own_table(self.spark, path)
                        else result.left
                    )[path] = size
        return result

    def path(self, table: str, number: int) -> str:
        """Return the folder of one revision of a table."""
        return f"{self.folder}/{table}/revision={number}"

    def mark_path(self, number: int, suffix: str) -> str:
        """Return the path of a revision's marker or metadata file."""
        return f"{self._marks_folder}/{number}.{suffix}"

    @property
    def _marks_folder(self) -> str:
        return f"{self.folder}/_revisions_of_{self.job}"

    def _marks(self) -> dict[str, set[int]]:
        names = [
            name.partition(".")
            for name in list_child_names(self.spark, self._marks_folder)
        ]
        kinds = (_STARTED, _FULL, _PARTIAL, _EXPIRED)
        return {
            kind: {
                int(number)
                for number, _, suffix in names
                if suffix == kind and number.isdigit()
            }
            for kind in kinds
        }
