"""Helpers for operators that run Python on executors: shipping the library code and limiting Arrow batch sizes."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from fleetvitals.sources.storage import create_scratch_folder, write_file

BYTES_PER_BATCH = 8 << 20
ROWS_PER_BATCH = 10_000

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on the executors and cap the session's Arrow batch size.

    Each batch is held off-heap twice, by the executor and by its Python worker, where Spark can neither track nor
    spill it. A batch size already set on the session is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BYTES_PER_BATCH)
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as zip_file:
            for source_path in package_dir.rglob("*.py"):
                zip_file.write(source_path, source_path.relative_to(package_dir.parent))
        zip_path = f"{create_scratch_folder(spark, 'code', lasting=True)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        write_file(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
    _prepared_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, first making this library importable on the executors."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_rows(
    df: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    """Like ``map_batches``, but ``func`` yields one row at a time as a dict."""
    return map_batches(
        df, lambda batches: _rows_to_batches(func(batches), schema), schema
    )


def split_batches(
    batches: Batches, column: str, n_bytes: int = BYTES_PER_BATCH
) -> Batches:
    """Split batches so each holds about ``n_bytes`` in ``column``. Rows are never split and no batch is empty."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        batch_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // n_bytes
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(batch)]
        ):
            yield batch.slice(start, stop - start)


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield each row of each batch as a dict."""
    for batch in batches:
        yield from batch.to_pylist()


def get_partition_id() -> int:
    """Return the current task's partition id, which is stable across task attempts."""
    return TaskContext.get().partitionId()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _rows_to_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    """Buffer rows into record batches, bounded by row count and by the total size of their binary columns."""
    buffer = []
    buffered_bytes = 0
    binary_columns = [field.name for field in schema if field.type == pa.binary()]
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(len(row[name] or b"") for name in binary_columns)
        if buffered_bytes >= BYTES_PER_BATCH or len(buffer) == ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
