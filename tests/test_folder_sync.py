"""Tests for listing, reading and syncing datasets from on-disk directory trees. The malformed files are synthetic."""

import os
from pathlib import Path

import pytest
from pyspark.sql import datasource
from pyspark.sql import functions as F

from fleetvitals.ingest.consolidate import consolidate_tree
from fleetvitals.ingest.export_tree import read_export_tree
from fleetvitals.ingest.ledger import RunLedger
from fleetvitals.ingest.sync import sync_tree
from fleetvitals.ingest.typed_sections import Field, load_section
from fleetvitals.sources.folder_listing import ListingReader
from fleetvitals.sources.folder_tree import list_files
from tests.comparison import assert_rows, recorded_plans
from tests.faults import Stopped, inject_failure, snapshot_files
from tests.tables import write_tree
from tests.test_consolidation import FILES


def overwrite_preserving_mtime(path: Path, content: bytes) -> None:
    """Overwrite a file's contents, preserving its modification time."""
    original_stat = path.stat()
    path.write_bytes(content)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.fixture
def root(tmp_path) -> Path:
    return Path(
        write_tree(
            tmp_path / "tree",
            FILES | {"loose.csv": b"a", "A/old/Disks.csv": b"a", "B/x.txt": b""},
        )
    )


def test_sync_reads_only_changed_files_and_matches_full_rebuild(spark, root, tmp_path):
    store = consolidate_tree(spark, str(root), str(tmp_path / "synced"))
    write_tree(
        root,
        {
            "A/0-Waits.csv": "z\né".encode(),
            "A/Disks.csv": b'"open',
            "C/Disks.csv": b"y\nnew",
        },
    )
    overwrite_preserving_mtime(root / "A/3-Waits.csv", b"d\n1")
    os.utime(
        root / "A/2-Waits.csv",
        ns=(0, (root / "A/2-Waits.csv").stat().st_mtime_ns - 5000),
    )
    (root / "B/Waits.csv").unlink()
    rebuilt_store = consolidate_tree(spark, str(root), str(tmp_path / "fresh"))
    for unchanged_file in ("A/1-Waits.csv", "A/4-Waits.csv"):
        overwrite_preserving_mtime(
            root / unchanged_file, b"\xff" * len(FILES[unchanged_file])
        )

    with inject_failure(RunLedger, "check"), pytest.raises(Stopped):
        sync_tree(store, str(root))
    assert list(store.ledgers()) == [0]
    result = sync_tree(store, str(root))
    assert (result.added, result.changed, result.removed) == (2, 3, 1)
    assert_rows(
        result.account(),
        [
            ("A", "0-Waits.csv", "Waits", "added", "ok", 0, 1, 1, 1),
            ("A", "1-Waits.csv", "Waits", "unchanged", "ok", 2, 2, 4, 2),
            ("A", "2-Waits.csv", "Waits", "changed", "ok", 0, 0, 0, None),
            ("A", "3-Waits.csv", "Waits", "changed", "ok", 0, 1, 1, 4),
            ("A", "4-Waits.csv", "Waits", "unchanged", "ok", 1, 1, 4, 5),
            ("A", "Disks.csv", "Disks", "changed", "open_quote", 1, 0, 0, None),
            ("B", "Waits.csv", "Waits", "removed", None, 1, 0, 0, None),
            ("C", "Disks.csv", "Disks", "added", "ok", 0, 1, 3, 1),
        ],
    )
    assert_rows(store.grid(), rebuilt_store.grid().collect())
    assert_rows(store.quarantine(), [("A", "Disks.csv", "open_quote", None, b'"open')])

    synced_snapshot = snapshot_files(tmp_path / "synced")
    assert_rows(
        sync_tree(store, str(root)).account().select("change_kind").distinct(),
        [("unchanged",)],
    )
    with pytest.raises(FileNotFoundError):
        sync_tree(store, str(tmp_path / "not mounted"))
    assert snapshot_files(tmp_path / "synced") == synced_snapshot


def test_single_instance_sync_handles_missing_instance_directory(spark, root, tmp_path):
    store = consolidate_tree(spark, str(root), str(tmp_path / "out"))
    other_tree = write_tree(tmp_path / "other", {"C/Disks.csv": b"y\n1"})
    result = sync_tree(store, other_tree, instance="A")
    assert (result.added, result.changed, result.removed) == (0, 0, 5)
    assert_rows(store.sections().select("instance_name", "revision"), [("B", 0)])


def test_name_filters_are_pushed_down_to_source(spark, root):
    with recorded_plans() as plans:
        files = read_export_tree(spark, str(root), instance="A", section="Disks")
    assert (
        "EqualTo(folder,A)" in plans[0]
        and "StringContains(file_name,Disks)" in plans[0]
    )
    assert_rows(files.select("file_bytes"), [(b"x\ntrue",)])


def test_filters_do_not_leak_between_queries(spark, root):
    files = list_files(spark, str(root), F.lit(True), in_subfolders=True).files
    assert files.filter(F.col("folder") == "B").count() == 2
    assert files.count() == len(FILES) + 1


def test_pruned_directories_are_not_listed(root, monkeypatch):
    listed_dirs, original_scandir = [], os.scandir
    monkeypatch.setattr(
        os, "scandir", lambda path: listed_dirs.append(path) or original_scandir(path)
    )
    reader = ListingReader(f"file:{root}", 8)
    size_filter = datasource.GreaterThan(("n_bytes",), 0)
    name_filters = [
        datasource.In(("folder",), ("B", "absent", "A/old", "..", "")),
        datasource.Not(datasource.StringEndsWith(("file_name",), ".txt")),
    ]
    assert list(reader.pushFilters([*name_filters, size_filter])) == [size_filter]
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    assert [batch["file_name"].to_pylist() for batch in batches] == [
        ["Waits.csv"]
    ] and listed_dirs == [f"{root}/B"]


def test_load_section_from_full_tree_opens_only_matching_files(spark, root, tmp_path):
    files = read_export_tree(spark, str(root))
    for unrelated_file in root.glob("*/*Waits.csv"):
        unrelated_file.unlink()
    assert files.agg(F.sum("n_bytes")).first()[0] == sum(map(len, FILES.values()))
    result = load_section(
        files, "Disks", [Field("flag", "x", "boolean")], str(tmp_path / "out")
    )
    assert_rows(result.valid.select("instance_name", "flag"), [("A", True)])
