"""Read folders of files into DataFrames with one row per file.

Listing and reading are separate steps with a repartition in between, so the whole cluster reads a large folder.
File content is a column expression over the listing: Spark applies every filter on names, sizes and times before it
opens a file, and opens none for a query that does not use the content.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetvitals.sources.folder_listing import FolderListing
from fleetvitals.sources.storage import (
    exists,
    resolve_folder,
    qualify_path,
    materialize,
)

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Every listing task lists the root folder, so the task count is capped.
_MAX_LISTING_TASKS = 256
_BYTES_PER_BATCH = 8 << 20
_BYTES_PER_TASK = 512 << 20
_FILE_OPEN_COST_BYTES = 16 << 10


class MaterializedListing(NamedTuple):
    """A file listing that is stable across task retries, with its read task count and largest file size."""

    files: DataFrame
    n_tasks: int
    largest: int


def list_files(
    spark: SparkSession, root: str, predicate: Column, in_subfolders: bool = False
) -> MaterializedListing:
    """List the files in ``root``, or in its direct subfolders, that match ``predicate``.

    The listing has one row (folder, file_name, modified_at, n_bytes) per file. Filters on ``folder`` and
    ``file_name`` are pushed down to the data source (see ``folder_listing``).
    """
    if not exists(spark, root):
        raise FileNotFoundError(f"There is no folder {root}.")
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(FolderListing)
    n_tasks = (
        min(spark.sparkContext.defaultParallelism, _MAX_LISTING_TASKS)
        if in_subfolders
        else 0
    )
    source = (
        spark.read.format(FolderListing.name())
        .option("subfolder_tasks", n_tasks)
        .load(qualify_path(spark, root))
    )
    return materialize_listing(source.filter(predicate))


def materialize_listing(files: DataFrame) -> MaterializedListing:
    """Materialize a file listing in a scratch table, collecting size metrics in the same pass."""
    stats, size = Observation(), F.col("n_bytes")
    observed = files.observe(
        stats,
        F.sum(size + _FILE_OPEN_COST_BYTES).alias("cost"),
        F.max(size).alias("largest"),
    )
    materialized = materialize(observed, "listing")
    n_tasks = max(
        files.sparkSession.sparkContext.defaultParallelism,
        (stats.get["cost"] or 0) // _BYTES_PER_TASK,
    )
    return MaterializedListing(materialized, n_tasks, stats.get["largest"] or 0)


def read_files(listing: MaterializedListing, root: str) -> DataFrame:
    """Return the listing with ``file_id`` (a hash of the path) and ``file_bytes`` added.

    If a row has ``byte_ranges``, an array of alternating start and end offsets, only those ranges are read and
    concatenated.
    """
    file_system, base_path = resolve_folder(listing.files.sparkSession, root)

    @F.arrow_udf("binary")
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for paths, ranges in batches:
            contents, buffered_bytes = [], 0
            for path, offsets in zip(
                paths.to_pylist(), ranges.to_pylist(), strict=True
            ):
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0
                contents.append(
                    _read_content(file_system, f"{base_path}/{path}", offsets)
                )
                buffered_bytes += len(contents[-1])
            yield pa.array(contents, pa.binary())

    files = listing.files
    byte_ranges = (
        F.col("byte_ranges")
        if "byte_ranges" in files.columns
        else F.lit(None).cast("array<bigint>")
    )
    path = F.concat_ws("/", F.nullif("folder", F.lit("")), "file_name")
    repartitioned = files.repartition(listing.n_tasks, path, byte_ranges)
    with_file_id = repartitioned.select(
        F.xxhash64("folder", "file_name").alias("file_id"), "*"
    )
    return with_file_id.withColumn("file_bytes", read(path, byte_ranges)).drop(
        "byte_ranges"
    )


def _read_content(
    file_system: fs.FileSystem, path: str, offsets: list[int] | None
) -> bytes:
    with file_system.open_input_file(path) as file:
        if offsets is None:
            return file.read()
        return b"".join(
            file.read_at(end - start, start)
            for start, end in zip(offsets[::2], offsets[1::2], strict=True)
        )
