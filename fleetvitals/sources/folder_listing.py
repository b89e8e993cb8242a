"""A Spark data source that returns one row per file in a folder, or in each of its direct subfolders.

Spark's file sources skip empty files and names that begin with an underscore or a dot, treat ``[`` as a glob pattern,
and hold their listing on the driver. This source lists files on executors, using Arrow file systems. Name filters are
pushed down: excluded folders are not listed, and excluded files are not inspected.
"""

import os
import sys
import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import datasource

# Serialize the classes below by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILES_PER_BATCH = 10_000
_LISTING_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "file_name": pa.string(),
        "modified_at": pa.timestamp("us"),
        "n_bytes": pa.int64(),
    }
)
_NAME_FILTER_PREDICATES = {
    datasource.EqualTo: str.__eq__,
    datasource.In: lambda name, names: name in names,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: str.__contains__,
}


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for a URI and the path within it. The URI must include a scheme."""
    scheme, path = uri.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


class FolderListing(datasource.DataSource):
    """A file listing with schema (folder, file_name, modified_at, n_bytes). Timestamps are in UTC.

    The path must be a URI with a scheme. If the ``subfolder_tasks`` option is set, the direct subfolders are
    partitioned across that many tasks and listed. Otherwise, the path's own files are listed, with an empty ``folder``.

    Reload the source for each scan, as ``list_files`` does. Spark 4.1 retains the filters last pushed down to a Python
    data source, so a second scan of the same DataFrame may miss rows.
    """

    @classmethod
    def name(cls) -> str:
        return "folder_listing"

    def schema(self) -> str:
        return (
            "folder string, file_name string, modified_at timestamp_ntz, n_bytes bigint"
        )

    def reader(self, schema) -> "ListingReader":
        return ListingReader(
            self.options["path"], int(self.options.get("subfolder_tasks", 0))
        )


class ListingReader(datasource.DataSourceReader):
    """Hash-partitions subfolders by name across tasks, so no listing passes through the driver."""

    def __init__(self, uri: str, subfolder_tasks: int):
        self._location = uri
        self._subfolder_tasks = subfolder_tasks
        self._tests = {"folder": [], "file_name": []}
        self._named_folders = None

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        for source_filter in filters:
            is_negated = isinstance(source_filter, datasource.Not)
            condition = source_filter.child if is_negated else source_filter
            if (
                type(condition) not in _NAME_FILTER_PREDICATES
                or condition.attribute[0] not in self._tests
            ):
                yield source_filter
            elif isinstance(condition, datasource.In) and None in condition.value:
                yield source_filter
            else:
                self._tests[condition.attribute[0]].append(
                    (
                        _NAME_FILTER_PREDICATES[type(condition)],
                        condition.value,
                        is_negated,
                    )
                )
                if condition.attribute[0] == "folder" and isinstance(
                    source_filter, datasource.EqualTo | datasource.In
                ):
                    self._named_folders = (
                        sorted(set(condition.value))
                        if isinstance(condition, datasource.In)
                        else [condition.value]
                    )

    def partitions(self) -> Sequence[datasource.InputPartition]:
        partition_ids = range(self._subfolder_tasks)
        if partition_ids and self._named_folders is not None:
            partition_ids = sorted(set(map(self._task_of, self._named_folders)))
        return [
            datasource.InputPartition(partition_id)
            for partition_id in partition_ids or [0]
        ]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(self._location)
        files = (
            (folder, info.base_name, (info.mtime_ns or 0) // 1000, info.size)
            for folder in self._folders(file_system, root, partition.value)
            for info in _iter_entries(
                file_system, f"{root}/{folder}".rstrip("/"), self._admits("file_name")
            )
            if info.is_file
        )
        while batch := list(islice(files, _FILES_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*batch, strict=True))), schema=_LISTING_SCHEMA
            )

    def _folders(
        self, file_system: fs.FileSystem, root: str, partition_id: int
    ) -> Iterator[str]:
        if not self._subfolder_tasks:
            return filter(self._admits("folder"), [""])

        def should_list(name: str) -> bool:
            return self._task_of(name) == partition_id and self._admits("folder")(name)

        if self._named_folders is None:
            entries = _iter_entries(file_system, root, should_list)
        else:
            subfolder_names = (
                name
                for name in self._named_folders
                if name not in ("", ".", "..") and "/" not in name
            )
            entries = (
                file_system.get_file_info(f"{root}/{name}")
                for name in filter(should_list, subfolder_names)
            )
        return (
            info.base_name for info in entries if info.type == fs.FileType.Directory
        )

    def _admits(self, column: str) -> Callable[[str], bool]:
        return lambda name: all(
            predicate(name, value) != is_negated
            for predicate, value, is_negated in self._tests[column]
        )

    def _task_of(self, folder: str) -> int:
        return zlib.crc32(os.fsencode(folder)) % self._subfolder_tasks


def _iter_entries(
    file_system: fs.FileSystem, path: str, name_filter: Callable[[str], bool]
) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries that pass ``name_filter``. Local folders are streamed; Arrow can only list others in full."""
    if isinstance(file_system, fs.LocalFileSystem):
        with os.scandir(path) as entries:
            yield from (
                file_system.get_file_info(entry.path)
                for entry in entries
                if name_filter(entry.name)
            )
    else:
        yield from (
            info
            for info in file_system.get_file_info(fs.FileSelector(path))
            if name_filter(info.base_name)
        )
