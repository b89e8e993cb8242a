"""Test helpers to inject failures, force skew handling, and corrupt or snapshot stored files."""

from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from fleetvitals.operators import graph, joins, slicing


class Stopped(Exception):
    """Raised to simulate a killed job."""


def inject_failure(target, attribute: str):
    """Return a context manager that patches ``target.attribute`` to raise ``Stopped`` when called."""
    return patch.object(target, attribute, side_effect=Stopped)


@contextmanager
def tiny_limits():
    """Temporarily lower the size thresholds so that small inputs exercise the skew-handling code paths."""
    with (
        patch.object(slicing, "ROWS_PER_SLICE", 7),
        patch.object(joins, "OUTPUT_ROWS_PER_SALT", 7),
        patch.object(graph, "CROWDED_ABOVE", 2),
    ):
        yield


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite the files with zero bytes so that any job that reads them fails."""
    assert [file.write_bytes(bytes(file.stat().st_size)) for file in files]


@contextmanager
def unreadable_for_now(files: Iterable[Path]):
    """Temporarily corrupt the files, restoring their contents on exit."""
    original_contents = {file: file.read_bytes() for file in files}
    corrupt_files(original_contents)
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def snapshot_files(folder: Path) -> dict[Path, bytes]:
    """Return the contents of every file under a folder, keyed by path."""
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}
