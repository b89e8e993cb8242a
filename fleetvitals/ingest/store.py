"""Storage for the datasets, one per instance, each named ``<instance>_healthcheck_info``.

All datasets share three Parquet tables, because a folder per instance would create millions of small files:

    contents/  each export's original records, or its raw bytes if it was quarantined, in files of a target size
               that each hold few sections and instances (see ``layout``)
    files/     the manifest: each export's version, header, column profiles, offset in its section and row addresses
    sections/  each section's counts, column order and column types

A read selects exports from the manifest and fetches their records by row address, so it opens only the data files
it needs and never shuffles records. The last two tables are clustered by instance bucket: regardless of a revision's
size, a bucket spans at most one of its files per section, unless a section needs several tasks.

A consolidation overwrites all datasets. A refresh or sync writes the changed files and rebuilds the metadata of their
instances. A compaction rewrites current data into one revision: all of it, or only what refreshes and syncs wrote.
"""

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetvitals.functions.arrays import index_of, literal_array, string_array
from fleetvitals.functions.column_types import display
from fleetvitals.ingest.catalog import describe_sections
from fleetvitals.ingest.exports import FILE_KEY, SECTION_KEY
from fleetvitals.ingest.layout import FileLayout, instance_bucket
from fleetvitals.ingest.ledger import RunLedger
from fleetvitals.ingest.merge import (
    DELETED,
    SPLIT_FIELDS,
    with_section_positions,
    build_manifest,
    build_merged_rows,
    place_files,
    locate_splits,
)
from fleetvitals.operators.evaluation import observe_sums, run_concurrently, spread
from fleetvitals.operators.lookups import lookup
from fleetvitals.operators.slicing import build_large_group_filter
from fleetvitals.sources.job_output import ExpiryResult, JobOutput, Revision
from fleetvitals.sources.revisions import drop_superseded
from fleetvitals.sources.row_addresses import (
    SMALL_ROW_GROUPS,
    fetch_columns,
    fetch_columns_presorted,
    with_row_addresses,
)
from fleetvitals.sources.storage import own_scratch, materialize

TARGET_FILE_BYTES = 64 << 20

# Compression ratios (export bytes per stored byte): the default when none is measured yet, and the cap on estimates.
_USUAL_COMPRESSION, _BEST_COMPRESSION = 4, 16

_COMPACTION = "compaction"
_PARTIAL_COMPACTION = "partial compaction"
_NO_REVISION = -1
_RECORDS = "records array<array<string>>"
_REJECTED_BYTES = "rejected_bytes binary"
_SCHEMAS = {
    "files": (
        "instance_name string, file_name string, section string, modified_at timestamp_ntz, change_id bigint, "
        "n_bytes bigint, header array<string>, n_rows bigint, n_chars bigint, reason string, first_bad_record bigint, "
        "profiles array<struct<n_values: bigint, fitting: int>>, "
        "pieces array<struct<records_before: bigint, n_bytes: bigint, data_file: string, data_row: bigint>>, "
        "stored_in int, rows_before bigint, instance_bucket int"
    ),
    "sections": (
        "dataset_name string, instance_name string, section string, first_file string, "
        "n_files bigint, n_rows bigint, n_chars bigint, "
        "catalog array<struct<col_name: string, col_type: string, n_values: bigint, fitting: int>>, "
        "changed_in int, instance_bucket int"
    ),
}

# Clustering on these columns keeps each bucket in few files while spreading a large instance over several tasks.
_CLUSTER_COLUMNS = ["instance_bucket", "section"]

Limits = Mapping[str, int | None]


@dataclass(frozen=True)
class _InstanceFilter:
    """The selected instances and a predicate on their buckets that is pushed down to the scan."""

    instances: DataFrame
    in_buckets: Column


@dataclass(frozen=True)
class DatasetStore:
    """Reads and writes the datasets in one folder. New data files are roughly ``target_file_bytes`` in size."""

    spark: SparkSession
    folder: str
    target_file_bytes: int = TARGET_FILE_BYTES
    _selection: _InstanceFilter | None = None

    def __post_init__(self):
        if self.target_file_bytes <= 0:
            raise ValueError("target_file_bytes must be positive.")

    def exists(self) -> bool:
        """Return whether a consolidation has completed in this folder."""
        return bool(self._output.revisions())

    def of_instances(self, instances: DataFrame) -> "DatasetStore":
        """Return a view filtered to the instances in column ``instance_name``. Scales to millions of instances."""
        names = instances.select("instance_name").distinct()
        buckets = [
            bucket
            for (bucket,) in instances.select(instance_bucket())
            .dropna()
            .distinct()
            .collect()
        ]
        # A SQL string sends thousands of buckets to the JVM in one call instead of several calls per bucket.
        bucket_filter = (
            F.expr(f"instance_bucket IN ({', '.join(map(str, buckets))})")
            if buckets
            else F.lit(False)
        )
        return replace(self, _selection=_InstanceFilter(names, bucket_filter))

    def of_instance(self, name: str) -> "DatasetStore":
        """Return a view filtered to one instance."""
        return self.of_instances(
            self.spark.range(1).select(F.lit(name).alias("instance_name"))
        )

    def files(self) -> DataFrame:
        """Return the manifest, including unreadable and deleted files."""
        return self._current("files").drop("revision")

    def set_aside(self) -> DataFrame:
        """Return the manifest rows of files that were quarantined as unreadable."""
        return self.files().filter(F.col("reason") != DELETED)

    def quarantine(self) -> DataFrame:
        """Return quarantined files with their reason and raw bytes. Files read in multiple splits have no bytes."""
        quarantined = self.set_aside()
        error_cols = [*FILE_KEY, "reason", "first_bad_record"]
        fetched = self._fetch(
            quarantined.select(*error_cols, "stored_in", F.inline("pieces")),
            _REJECTED_BYTES,
        )
        with_bytes = fetched.select(
            *error_cols, F.col("rejected_bytes").alias("file_bytes")
        )
        return with_bytes.unionByName(
            quarantined.filter("size(pieces) = 0").select(*error_cols),
            allowMissingColumns=True,
        )

    def stored_pieces(self) -> DataFrame:
        """Return each split in the manifest with its ``export`` and the data at its address (null if unreadable)."""
        export = F.struct(
            *FILE_KEY, "section", "reason", "n_bytes", "n_rows", "n_chars"
        ).alias("export")
        splits = self.files().select(export, "stored_in", F.inline("pieces"))
        columns = (
            f"instance_name string, file_name string, {_RECORDS}, {_REJECTED_BYTES}"
        )
        return self._fetch(splits, columns, null_if_unreadable=True)

    def sections(self) -> DataFrame:
        """Return one row per dataset and section, with the ``revision`` in which the dataset last changed."""
        return (
            self._current("sections")
            .drop("revision")
            .withColumnRenamed("changed_in", "revision")
        )

    def rows(self, limits: Limits | None = None, **section_exprs: Column) -> DataFrame:
        """Return data rows as raw text in their section's column order.

        ``limits`` maps each section to read to its row limit, or None for no limit. By default all sections are read.
        Exports entirely beyond a limit are skipped. ``section_exprs`` are named expressions over ``sections()`` to add
        to each row, which avoids a join.
        """
        return self._rows(self.sections(), limits, section_exprs)

    def displayed_rows(self, limits: Limits | None = None) -> DataFrame:
        """Return ``rows`` with ``texts``: each cell formatted for reports according to its column type."""
        rows = self.rows(limits, types=F.col("catalog.col_type"))
        return rows.select(
            *SECTION_KEY,
            "row_pos",
            F.zip_with("cells", "types", display).alias("texts"),
        )

    def grid(self, instance_attrs: DataFrame | None = None) -> DataFrame:
        """Return all sections as sheets: a header row at ``row_pos`` 0, followed by the data rows.

        ``instance_attrs`` is left-joined on ``instance_name`` before the records are fetched, to avoid shuffling them.
        """
        sections, extra_cols = self.sections(), {}
        if instance_attrs is not None:
            sections = lookup(sections, instance_attrs, ["instance_name"], "left")
            extra_cols = {
                name: F.col(name)
                for name in instance_attrs.columns
                if name != "instance_name"
            }
        header_rows = sections.select(
            *SECTION_KEY,
            F.lit(0).cast("long").alias("row_pos"),
            F.lit(None).cast("string").alias("file_name"),
            F.col("catalog.col_name").alias("cells"),
            *extra_cols,
        )
        return header_rows.unionByName(
            self._rows(sections, None, extra_cols).drop("record_no")
        )

    def contents(self) -> DataFrame:
        """Return the table of contents: each dataset's sections, numbered by first file. Reads only metadata."""
        return with_section_positions(self.sections()).select(
            "dataset_name",
            "section",
            "section_pos",
            "n_files",
            "n_rows",
            F.size("catalog").cast("long").alias("n_columns"),
            _total_value_count().alias("n_values"),
            "n_chars",
        )

    def sizes(self) -> DataFrame:
        """Return one row per dataset with its counts of sections, non-null cells and code points."""
        return (
            self.sections()
            .groupBy("dataset_name", "instance_name")
            .agg(
                F.count("*").alias("n_sections"),
                F.sum(_total_value_count()).alias("n_values"),
                F.sum("n_chars").alias("n_chars"),
            )
        )

    def ledgers(self) -> dict[int, RunLedger]:
        """Return the run ledger of each active revision, keyed by revision number."""
        return {number: self._ledger(number) for number in self._output.revisions()}

    def write(
        self, job: str, parsed: DataFrame, retained_files: DataFrame | None = None
    ) -> None:
        """Overwrite all datasets with the ``parsed`` exports, provided that the ``RunLedger`` reconciles.

        If ``retained_files`` (rows of ``files()`` to carry over) is given, only instances in the inputs are replaced.
        """
        layout = FileLayout.of(parsed)
        with self._output.new_revision(full=retained_files is None) as revision:
            stored, metrics = self._write_contents(
                revision, layout, partial(layout.deal, parsed), _USUAL_COMPRESSION
            )
            manifest = build_manifest(stored, layout.has_pieces).withColumn(
                "stored_in", F.lit(revision.number)
            )
            if retained_files is not None:
                manifest = manifest.unionByName(
                    retained_files.drop("rows_before"), allowMissingColumns=True
                )
            manifest = spread(
                manifest.withColumn("instance_bucket", instance_bucket()),
                *_CLUSTER_COLUMNS,
            )
            max_files = layout.most_in_a_cell if retained_files is None else None
            sections = describe_sections(manifest, max_files, _CLUSTER_COLUMNS)
            manifest_fn = partial(place_files, manifest, max_files, _CLUSTER_COLUMNS)
            self._finish(
                revision,
                job,
                metrics,
                manifest_fn,
                sections.withColumn("changed_in", F.lit(revision.number)),
            )

    def compact(self) -> bool:
        """Rewrite all datasets as one revision with files of the target size. Return False if already compacted.

        Exports are not read or parsed again. Versions, tombstones and quarantine entries are preserved, so later
        refreshes give the same result and no report becomes stale. Old files are left for ``expire`` to delete.
        """
        runs = [
            (ledger.job, ledger.target_file_bytes) for ledger in self.ledgers().values()
        ]
        if runs == [(_COMPACTION, self.target_file_bytes)]:
            return False
        self._whole._rewrite(_COMPACTION, _NO_REVISION)
        return True

    def compact_refreshes(self) -> bool:
        """Like ``compact``, but only for data written by refreshes and syncs. The cost depends only on its size.

        The first revision's data files are never opened. An earlier partial compaction is also kept while it is at
        least twice as large as all later data. However often this runs, read amplification (revisions per read) and
        write amplification (rewrites per record) therefore grow only logarithmically with the refreshed bytes.
        """
        first_revision = min(self._output.revisions(), default=_NO_REVISION)
        metadata_revisions, data_revisions = self._revisions_in_use(
            after=first_revision
        )
        ledgers = {
            number: self._ledger(number)
            for number in sorted({first_revision, *metadata_revisions, *data_revisions})
        }
        base_revision = _find_compaction_base(ledgers)
        if needs_compaction := base_revision < max(ledgers):
            self._whole._rewrite(_PARTIAL_COMPACTION, base_revision)
        self._output.retire_all_but(
            [
                first_revision,
                *(number for number in metadata_revisions if number <= base_revision),
            ]
        )
        return needs_compaction

    def expire(self) -> ExpiryResult:
        """Expire revisions that hold no current metadata, and contents that no current export references."""
        metadata_revisions, data_revisions = (
            self._revisions_in_use() if self.exists() else ([], [])
        )
        return self._output.expire(metadata_revisions, {"contents": data_revisions})

    @property
    def _output(self) -> JobOutput:
        return JobOutput(
            self.spark, self.folder, "consolidation", ["contents", *_SCHEMAS]
        )

    @property
    def _whole(self) -> "DatasetStore":
        return replace(self, _selection=None)

    def _ledger(self, number: int) -> RunLedger:
        return RunLedger(**self._output.note(number))

    def _revisions_in_use(
        self, after: int = _NO_REVISION
    ) -> tuple[list[int], list[int]]:
        """Return the revisions that hold current metadata, and those that hold the data of a current export."""
        manifest = self._whole._current("files").filter(F.col("revision") > after)
        data_revision = F.when(
            (F.size("pieces") > 0) & (F.col("stored_in") > after), F.col("stored_in")
        )
        return manifest.agg(
            F.collect_set("revision"), F.collect_set(data_revision)
        ).first()

    def _scan(self, table: str, revisions: list[int]) -> DataFrame:
        bucket_filter = self._selection.in_buckets if self._selection else F.lit(True)
        return (
            self._output.read(table, revisions, _SCHEMAS[table])
            .filter(bucket_filter)
            .drop("instance_bucket")
        )

    def _refreshed(self, revisions: list[int]) -> DataFrame:
        """Return the instances updated by each revision after the first, with one row per file."""
        return self._scan("files", revisions[1:]).select("instance_name", "revision")

    def _current(self, table: str, refreshed: DataFrame | None = None) -> DataFrame:
        revisions = self._output.revisions()
        # The latest revision cannot be superseded, so it skips the join.
        rows = self._scan(table, revisions[-1:])
        if len(revisions) > 1:
            refreshed = self._refreshed(revisions) if refreshed is None else refreshed
            rows = rows.unionByName(
                drop_superseded(
                    self._scan(table, revisions[:-1]), refreshed, ["instance_name"]
                )
            )
        return (
            lookup(rows, self._selection.instances, ["instance_name"], "left_semi")
            if self._selection
            else rows
        )

    def _rows(
        self,
        sections: DataFrame,
        limits: Limits | None,
        section_exprs: Mapping[str, Column],
    ) -> DataFrame:
        files, limit = self.files(), F.lit(None).cast("long")
        if limits is not None:
            files, sections = (
                table.filter(F.col("section").isin(list(limits)))
                for table in (files, sections)
            )
            limit = F.get(
                literal_array(limits.values(), "bigint"),
                index_of(string_array(limits), F.col("section")),
            )
        return build_merged_rows(
            self._fetch(locate_splits(files, sections, limit, section_exprs), _RECORDS),
            *section_exprs,
        )

    def _address(self) -> tuple[str, Column, Column]:
        path = F.concat(
            F.lit("revision="),
            F.col("stored_in").cast("string"),
            F.lit("/"),
            "data_file",
        )
        return f"{self.folder}/contents", path, F.col("data_row")

    def _fetch(
        self, pieces: DataFrame, columns: str, null_if_unreadable: bool = False
    ) -> DataFrame:
        n_files = sum(ledger.data_files for ledger in self.ledgers().values())
        cores_per_file = max(self.spark.sparkContext.defaultParallelism // n_files, 1)
        return fetch_columns(
            pieces, *self._address(), columns, cores_per_file, null_if_unreadable
        )

    def _current_after(self, base_revision: int) -> list[DataFrame]:
        """Return the current files and sections of revisions after ``base_revision``, prepared for repeated reads."""
        revisions = self._output.revisions()
        is_after_base = F.col("revision") > base_revision
        refreshed = (
            materialize(self._refreshed(revisions).distinct(), "refreshed")
            if len(revisions) > 1
            else None
        )
        return [
            self._current(table, refreshed).filter(is_after_base).drop("revision")
            for table in ("files", "sections")
        ]

    def _rewrite(self, job: str, base_revision: int) -> None:
        """Compact the current data of all revisions after ``base_revision`` into a new revision."""
        needs_rewrite = F.col("stored_in") > base_revision
        with own_scratch(self.spark):
            files, sections = self._current_after(base_revision)
            files_to_rewrite = files.filter(needs_rewrite)
            exploded = files_to_rewrite.select(
                *FILE_KEY,
                "section",
                "stored_in",
                F.posexplode("pieces").alias("piece", "address"),
            )
            splits = exploded.select("*", "address.*").drop("address")
            largest_run = max(
                self.ledgers().values(), key=lambda ledger: ledger.bytes_read
            )
            compression = min(
                max(largest_run.bytes_read / largest_run.bytes_stored, 1),
                _BEST_COMPRESSION,
            )

            with self._output.new_revision(
                full=base_revision == _NO_REVISION
            ) as revision:
                layout = FileLayout.of(splits)
                repartition_fn = partial(
                    self._deal_stored, layout, splits, base_revision
                )
                stored, metrics = self._write_contents(
                    revision, layout, repartition_fn, compression
                )
                manifest_fn = partial(
                    _update_split_locations,
                    files,
                    needs_rewrite,
                    stored,
                    revision.number,
                )
                self._finish(
                    revision,
                    job,
                    metrics | {"files_listed": files_to_rewrite.count()},
                    manifest_fn,
                    _cluster_by_instance(sections),
                )

    def _deal_stored(
        self, layout: FileLayout, pieces: DataFrame, base_revision: int, n_files: int
    ) -> DataFrame:
        """Return the splits stored after ``base_revision`` with their contents, in one partition per new data file.

        Usually one revision holds most of the data. It is already in layout order, so only its row addresses are
        repartitioned and each write task reads its own contiguous range. There may be many other revisions, each
        contributing a little to every task, so their records are shuffled.
        """
        columns = f"{_RECORDS}, {_REJECTED_BYTES}"
        address_cols = ["stored_in", "data_file", "data_row"]
        sizes = {
            number: ledger.bytes_read
            for number, ledger in self.ledgers().items()
            if number > base_revision
        }
        if 2 * max(sizes.values(), default=0) <= sum(sizes.values()):
            return layout.deal(
                self._fetch(pieces, columns).drop(*address_cols), n_files
            )

        in_largest_revision = F.col("stored_in") == max(sizes, key=sizes.get)
        aliases = {name: f"shuffled_{name}" for name in ("records", "rejected_bytes")}
        other_splits = (
            self._fetch(pieces.filter(~in_largest_revision), columns)
            .drop(*address_cols)
            .withColumnsRenamed(aliases)
        )
        partitioned = layout.deal(
            pieces.filter(in_largest_revision).unionByName(
                other_splits, allowMissingColumns=True
            ),
            n_files,
            *address_cols,
        )
        content_cols = {
            name: F.coalesce(name, alias) for name, alias in aliases.items()
        }
        return (
            fetch_columns_presorted(partitioned, *self._address(), columns)
            .withColumns(content_cols)
            .drop(*address_cols, *aliases.values())
        )

    def _write_contents(
        self,
        revision: Revision,
        layout: FileLayout,
        repartition_fn: Callable[[int], DataFrame],
        compression: float,
    ) -> tuple[DataFrame, dict]:
        """Write ``repartition_fn(n_files)`` and return the stored rows with their addresses, plus ledger metrics."""
        n_files = layout.files_needed(self.target_file_bytes * compression)
        observed, totals = observe_sums(
            repartition_fn(n_files), rows_read=F.size("records")
        )
        stored = revision.write("contents", observed, **SMALL_ROW_GROUPS)
        sizes = {
            "data_files": n_files,
            "bytes_read": layout.n_bytes,
            "bytes_stored": revision.bytes_of("contents"),
        }
        return with_row_addresses(stored), {
            "files_listed": layout.n_exports,
            **sizes,
            **totals.get,
        }

    def _finish(
        self,
        revision: Revision,
        job: str,
        metrics: dict,
        manifest_fn: Callable[[], DataFrame],
        sections: DataFrame,
    ) -> None:
        """Write the manifest and sections concurrently, then reconcile and save the run ledger."""
        file_metrics, section_metrics = run_concurrently(
            self.spark,
            lambda: _write_files(revision, manifest_fn()),
            lambda: _write_sections(revision, sections),
        )
        ledger = RunLedger(
            job, self.target_file_bytes, **metrics, **file_metrics, **section_metrics
        )
        ledger.check()
        revision.write_note(asdict(ledger))


def _find_compaction_base(ledgers: dict[int, RunLedger]) -> int:
    """The newest partial compaction with at least twice the bytes of all later runs, or else the first revision."""
    later_bytes = 0
    for number, ledger in reversed(ledgers.items()):
        if ledger.job == _PARTIAL_COMPACTION and ledger.bytes_read >= 2 * later_bytes:
            return number
        later_bytes += ledger.bytes_read
    return min(ledgers)


def _update_split_locations(
    files: DataFrame, has_moved: Column, stored: DataFrame, number: int
) -> DataFrame:
    """Return the manifest with rewritten files pointing to their ``stored`` splits in revision ``number``.

    A union and window match files to their new addresses within the clustering shuffle; a join would add a shuffle.
    """
    addresses = stored.select(
        *FILE_KEY, "section", F.struct(*SPLIT_FIELDS).alias("address")
    )
    combined = files.unionByName(addresses, allowMissingColumns=True).withColumn(
        "instance_bucket", instance_bucket()
    )
    cluster_cols = _CLUSTER_COLUMNS
    if (is_large := build_large_group_filter(files, SECTION_KEY)) is not None:
        combined = combined.withColumn("salt", F.when(is_large, F.hash("file_name")))
        cluster_cols = [*_CLUSTER_COLUMNS, "salt"]
    new_splits = F.sort_array(
        F.collect_list("address").over(Window.partitionBy(*cluster_cols, *FILE_KEY))
    )
    matched = (
        combined.repartition(*cluster_cols)
        .withColumn("moved", new_splits)
        .filter("address IS NULL")
        .drop("address", "salt")
    )

    splits = F.when(has_moved, F.col("moved")).otherwise(F.col("pieces"))
    stored_in = F.when(has_moved, number).otherwise(F.col("stored_in"))
    # A file with a missing split is dropped here, which makes the run fail ledger reconciliation.
    complete = matched.filter(F.size(splits) == F.size("pieces"))
    return complete.withColumns(
        {"pieces": splits, "stored_in": stored_in, "rows_set_aside": F.lit(0)}
    ).drop("moved")


def _write_files(revision: Revision, manifest: DataFrame) -> dict[str, int]:
    is_new = F.col("stored_in") == revision.number
    reason = F.col("reason")
    observed, totals = observe_sums(
        manifest,
        files_stored=is_new & reason.isNull(),
        files_set_aside=is_new & (reason != DELETED),
        files_deleted=is_new & (reason == DELETED),
        files_kept=~is_new & reason.isNull(),
        rows_stored=F.when(is_new, F.col("n_rows")),
        rows_set_aside=F.col("rows_set_aside"),
        rows_kept=F.when(~is_new, F.col("n_rows")),
    )
    revision.write("files", observed.drop("rows_set_aside"))
    return totals.get


def _write_sections(revision: Revision, sections: DataFrame) -> dict[str, int]:
    metric_exprs = {
        "files_in_sections": F.col("n_files"),
        "rows_in_sections": F.col("n_rows"),
    }
    observed, totals = observe_sums(sections, **metric_exprs)
    revision.write("sections", observed)
    return totals.get


def _cluster_by_instance(df: DataFrame) -> DataFrame:
    clustered = df.withColumn("instance_bucket", instance_bucket()).hint(
        "rebalance", "instance_bucket"
    )
    return clustered.sortWithinPartitions("instance_bucket", "section", "instance_name")


def _total_value_count() -> Column:
    return F.aggregate(
        "catalog.n_values", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
