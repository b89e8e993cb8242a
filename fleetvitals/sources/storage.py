"""Parquet tables and scratch space on whatever file system the cluster shares."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from weakref import WeakKeyDictionary

from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from fleetvitals.sources.folder_listing import resolve_file_system

# What a Parquet write leaves in its folder, finished or not.
_TABLE_ENTRY_PATTERN = re.compile(r"part-\d+-.*\.parquet|_SUCCESS|_temporary")

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "folders_of_block", default=None
)
_folders_of_application: WeakKeyDictionary[SparkContext, set[str]] = WeakKeyDictionary()


def write_table(rows: DataFrame, path: str, **options) -> DataFrame:
    """Write a Parquet table into a new or empty folder and return a scan of it."""
    rows.write.mode("append").options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once into a scratch table that survives the loss of any executor.

    Later readers prune its columns, and joins see its true size.
    """
    return write_table(rows, create_scratch_folder(rows.sparkSession, purpose))


def materialize_result(
    spark: SparkSession, purpose: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """``stage`` what ``compute`` returns, and remove the scratch tables that it made on the way."""
    folder = create_scratch_folder(spark, purpose)
    with own_scratch(spark):
        return write_table(compute(), folder)


def keeps_only_its_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job of many rounds, whose first argument is a DataFrame, with ``stage_result``."""

    @wraps(job)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        return materialize_result(
            rows.sparkSession, job.__name__, partial(job, rows, *arguments, **options)
        )

    return run


def create_scratch_folder(
    spark: SparkSession, purpose: str, lasting: bool = False
) -> str:
    """Make a new folder below the shared checkpoint folder.

    It is removed when the application ends or, unless it is ``lasting``, with the enclosing ``own_scratch`` block.
    """
    folder = f"{_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    if not lasting and (made := _scoped_scratch_folders.get()) is not None:
        made.append(folder)
    return path.toString()


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch folders that a block makes as it ends. Nothing that outlives the block may read them."""
    made = []
    outer = _scoped_scratch_folders.set(made)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(outer)
        for folder in made:
            file_system, path = _resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def create_owned_folder(spark: SparkSession, folder: str) -> None:
    """Make a new folder for a table, and remember that this application made it."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(f"{folder} exists already. Is another job writing there?")
    file_system.mkdirs(path)
    _folders_of_application.setdefault(spark.sparkContext, set()).add(path.toString())


def remove_own_table(spark: SparkSession, folder: str) -> bool:
    """Remove a table if this application made its folder with ``make_own_folder``, and tell whether it did.

    Anything that others have put into the folder stays, and the folder with it.
    """
    file_system, path = _resolve_hadoop_path(spark, folder)
    made = _folders_of_application.get(spark.sparkContext, set())
    if path.toString() not in made:
        return False
    for name in filter(_TABLE_ENTRY_PATTERN.fullmatch, list_child_names(spark, folder)):
        file_system.delete(path.suffix(f"/{name}"), True)
    if not list_child_names(spark, folder):
        file_system.delete(path, True)
    made.remove(path.toString())
    return True


def get_table_size_bytes(spark: SparkSession, folder: str) -> int | None:
    """The size of what Parquet writes have left in a folder; None if all that it holds is something else."""
    file_system, path = resolve_folder(spark, folder)
    entries = file_system.get_file_info(fs.FileSelector(path, recursive=True))
    own = [
        entry
        for entry in entries
        if _TABLE_ENTRY_PATTERN.fullmatch(entry.path[len(path) + 1 :].partition("/")[0])
    ]
    return None if entries and not own else sum(entry.size or 0 for entry in own)


def resolve_folder(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system behind a folder as Spark would name it, and the folder's path there."""
    return resolve_file_system(qualify_path(spark, folder))


def qualify_path(spark: SparkSession, path: str) -> str:
    """``path`` as an absolute location with a scheme, resolved the way Spark resolves it."""
    return _resolve_hadoop_path(spark, path)[1].toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    write_file(spark, path, b"")


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file."""
    file_system, location = _resolve_hadoop_path(spark, path)
    stream = file_system.create(location)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str) -> bytes:
    """The content of a small file."""
    file_system, location = _resolve_hadoop_path(spark, path)
    stream = file_system.open(location)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there."""
    file_system, location = _resolve_hadoop_path(spark, path)
    return file_system.exists(location)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """The names directly within ``folder``; none if it is missing."""
    file_system, location = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(location):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(location)]


def _checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="fleetvitals-"))
    return context.getCheckpointDir()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the qualified path."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(location)
