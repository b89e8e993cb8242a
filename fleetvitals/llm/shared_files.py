"""Task-side file I/O on storage shared by all executors, for formats that Spark has no writer for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from fleetvitals.sources.storage import list_child_names, resolve_folder

_BUFFER_BYTES = 1 << 20


class RangeReader:
    """Reads byte ranges from a file. Sequential reads use a read-ahead buffer to reduce the number of requests."""

    def __init__(self, file: pa.NativeFile):
        self.size = file.size()
        self._file = file
        self._held = b""
        self._held_from = 0
        self._last_end = None

    def read(self, offset: int, length: int) -> bytes:
        """Read ``length`` bytes starting at ``offset``."""
        if not self._held_from <= offset <= self._held_from + len(self._held) - length:
            fetch_size = (
                max(length, _BUFFER_BYTES) if offset == self._last_end else length
            )
            self._held, self._held_from = self._file.read_at(fetch_size, offset), offset
        self._last_end = offset + length
        return self._held[offset - self._held_from : self._last_end - self._held_from]


@dataclass(frozen=True)
class SharedFolder:
    """A folder on any file system that Arrow supports. Instances are serializable and can be passed to tasks."""

    file_system: fs.FileSystem
    path: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "SharedFolder":
        """Resolve ``folder`` to the same location that Spark would."""
        return cls(*resolve_folder(spark, folder))

    @classmethod
    def create(cls, spark: SparkSession, folder: str) -> "SharedFolder":
        """Create the folder. Raise ``FileExistsError`` if it already exists and is not empty."""
        if list_child_names(spark, folder):
            raise FileExistsError(f"{folder} is not empty. Choose another folder.")
        shared_folder = cls.at(spark, folder)
        shared_folder.file_system.create_dir(shared_folder.path)
        return shared_folder

    @contextmanager
    def open(self, name: str) -> Iterator[RangeReader]:
        """Open a file for range reads."""
        with self.file_system.open_input_file(f"{self.path}/{name}") as file:
            yield RangeReader(file)

    def read(self, name: str) -> bytes:
        """Read an entire file into memory. Intended for small files."""
        with self.open(name) as file:
            return file.read(0, file.size)

    @contextmanager
    def writing(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success. All attempts of a task must write identical bytes."""
        temp_path = f"{self.path}/.{name}.{uuid.uuid4().hex}"
        with self.file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            yield file
        self.file_system.move(temp_path, f"{self.path}/{name}")
