"""Join narrow rows to wide Parquet rows by row address (file and row number), without shuffling the wide side.

A regular join would shuffle the wide rows. Here the narrow rows are shuffled to the task that reads their file, and
that task decodes only the row groups that they reference. Unreferenced files are not even listed.
"""

import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fleetvitals.operators.evaluation import compute_once
from fleetvitals.sources.storage import resolve_folder

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Write options for tables read by row address. Row groups are read whole, so they must stay small even with large rows.
SMALL_ROW_GROUPS = {"parquet.block.size": 4 << 20, "parquet.page.size.row.check.min": 1}


def with_row_addresses(scan: DataFrame) -> DataFrame:
    """Add ``data_file`` (the file name without its folder) and ``data_row`` (the row index) to a Parquet scan."""
    return scan.selectExpr(
        "*", "_metadata.file_name AS data_file", "_metadata.row_index AS data_row"
    )


def fetch_columns(
    df: DataFrame,
    folder: str,
    path: Column,
    row_number: Column,
    columns_ddl: str,
    tasks_per_file: int = 1,
    null_if_unreadable: bool = False,
) -> DataFrame:
    """Add the columns in ``columns_ddl``, read from ``row_number`` of the Parquet file at ``path`` under ``folder``.

    Downstream filters on the other columns are applied before any file is opened. A missing file or row, or a page
    checksum mismatch, fails the task. With ``null_if_unreadable``, only the affected rows get nulls instead.
    """
    # AQE would size partitions by the address rows, which do not reflect the amount of data that they point to.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = ((F.crc32(path) + row_number % tasks_per_file) % n_partitions).cast(
        "int"
    )
    sorted_df = df.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        path, row_number
    )
    return fetch_columns_presorted(
        sorted_df, folder, path, row_number, columns_ddl, null_if_unreadable
    )


def fetch_columns_presorted(
    df: DataFrame,
    folder: str,
    path: Column,
    row_number: Column,
    columns_ddl: str,
    null_if_unreadable: bool = False,
) -> DataFrame:
    """Like ``fetch_columns`` but without the shuffle, for input already sorted by address within each partition.

    Rows whose path and row number are both null may appear anywhere, and get nulls.
    """
    file_system, base_path = resolve_folder(df.sparkSession, folder)
    schema = StructType.fromDDL(columns_ddl)
    row_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def fetch(addresses: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return _read_rows_at(
            addresses,
            fs.SubTreeFileSystem(base_path, file_system),
            row_type,
            null_if_unreadable,
        )

    return compute_once(df, _fetched=fetch(path, row_number)).select(
        *df.columns, "_fetched.*"
    )


def _read_rows_at(
    addresses: Iterator[tuple],
    file_system: fs.FileSystem,
    row_type: pa.StructType,
    null_if_unreadable: bool,
) -> Iterator[pa.Array]:
    @lru_cache(maxsize=1)
    def open_file(path: str) -> tuple[pq.ParquetFile, np.ndarray]:
        file = pq.ParquetFile(
            file_system.open_input_file(path), page_checksum_verification=True
        )
        row_counts = [
            file.metadata.row_group(group).num_rows
            for group in range(file.num_row_groups)
        ]
        return file, np.cumsum([0, *row_counts])

    @lru_cache(maxsize=1)
    def read_row_group(path: str, group: int) -> pa.Table:
        return open_file(path)[0].read_row_group(
            group, row_type.names, use_threads=False
        )

    def take_from_group(
        path: str, group: int, indices: np.ndarray
    ) -> Iterator[pa.Array]:
        try:
            yield from read_row_group(path, group).take(
                indices
            ).to_struct_array().chunks
        except ignored_errors:
            yield pa.nulls(len(indices), row_type)

    def take_from_file(path: str | None, indices: np.ndarray) -> Iterator[pa.Array]:
        if path is None:
            yield pa.nulls(len(indices), row_type)
            return
        try:
            _, group_starts = open_file(path)
        except ignored_errors:
            yield pa.nulls(len(indices), row_type)
            return
        groups = np.searchsorted(group_starts, indices, "right") - 1
        for group_slice in _runs(groups):
            group = int(groups[group_slice.start])
            yield from take_from_group(
                path, group, indices[group_slice] - group_starts[group]
            )

    ignored_errors = (
        (OSError, IndexError, pa.ArrowInvalid) if null_if_unreadable else ()
    )
    for paths, row_numbers in addresses:
        # Forward-fill null addresses so that they do not split the preceding run into many small batches.
        null_mask = row_numbers.is_null().to_numpy(zero_copy_only=False)
        indices = np.ma.array(
            pc.fill_null_forward(row_numbers).fill_null(0).to_numpy(), mask=null_mask
        )
        filled_paths = pc.fill_null_forward(paths)
        for file_slice in _runs(
            filled_paths.dictionary_encode(null_encoding="encode").indices.to_numpy()
        ):
            yield from take_from_file(
                filled_paths[file_slice.start].as_py(), indices[file_slice]
            )


def _runs(values: np.ndarray) -> Iterator[slice]:
    starts = np.flatnonzero(np.diff(values, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))
