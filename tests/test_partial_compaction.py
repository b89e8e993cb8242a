"""Tests for compacting only the revisions written by refreshes. All file corruption is simulated."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from fleetvitals.ingest.consolidate import consolidate, consolidate_tree, refresh
from fleetvitals.ingest.ledger import RunLedger
from fleetvitals.ingest.store import DatasetStore, _find_compaction_base
from fleetvitals.ingest.sync import sync_tree
from fleetvitals.sources.job_output import JobOutput
from tests.comparison import assert_rows
from tests.faults import (
    Stopped,
    corrupt_files,
    inject_failure,
    snapshot_files,
    unreadable_for_now,
)
from tests.tables import after, write_tree
from tests.test_consolidation import CHANGES, FILES, REFRESHED_GRID


def list_parquet_files(store: DatasetStore, dir_pattern: str) -> list[Path]:
    return list(Path(store.folder).glob(f"{dir_pattern}/*.parquet"))


def test_compaction_does_not_read_base_revision_and_recovers_from_failures(
    make, tmp_path
):
    store = consolidate(make.files(FILES), str(tmp_path))
    assert not store.compact_refreshes()
    for batch in (CHANGES[:3], CHANGES[3:5]):
        refresh(store, make.table("export_changes", batch))
    views = (
        store.sections,
        store.quarantine,
        lambda: store.files().drop("pieces", "stored_in"),
    )
    rows_before = [view().collect() for view in views]

    with unreadable_for_now(list_parquet_files(store, "*/revision=0")):
        for cls, method, revisions in (
            (RunLedger, "check", [0, 1, 2]),
            (JobOutput, "retire_all_but", [0, 1, 2, 4]),
        ):
            with inject_failure(cls, method), pytest.raises(Stopped):
                store.compact_refreshes()
            assert list(store.ledgers()) == revisions
        assert not store.compact_refreshes() and list(store.ledgers()) == [0, 4]

    corrupt_files(list_parquet_files(store, "*/revision=[123]"))
    for view, rows in zip(views, rows_before, strict=True):
        assert_rows(view(), rows)
    compacted_snapshot = snapshot_files(tmp_path)
    assert not store.compact_refreshes() and not refresh(
        store, make.table("export_changes", CHANGES)
    )
    assert snapshot_files(tmp_path) == compacted_snapshot
    assert {Path(folder).name for folder in store.expire().removed} == {
        "revision=1",
        "revision=2",
        "revision=3",
    }
    assert_rows(store.grid(), REFRESHED_GRID)


def test_compaction_from_instance_view_covers_all_datasets_and_skips_large_revision(
    make, tmp_path
):
    store = consolidate(make.files({"A/1-S.csv": b"n\n1"}), str(tmp_path))
    refresh(
        store,
        make.table(
            "export_changes", [(1, "A", "2-S.csv", after(), b"n\n" + b"2" * 1000)]
        ),
    )
    assert store.compact_refreshes()
    large_revision_files = list_parquet_files(store, "contents/revision=2")
    for seq_no in (2, 4):
        small_changes = [
            (seq_no, "A", "0-S.csv", after(), b"n\n0"),
            (seq_no + 1, "B", "S.csv", after(), b"n\n3"),
        ]
        refresh(store, make.table("export_changes", small_changes))
        with unreadable_for_now(large_revision_files):
            assert store.of_instance("A").compact_refreshes()
    assert_rows(store.files().select("stored_in"), [(0,), (2,), (6,), (6,)])
    expected = [
        ("A", 1, ["0"]),
        ("A", 2, ["1"]),
        ("A", 3, ["2" * 1000]),
        ("B", 1, ["3"]),
    ]
    assert_rows(store.rows().select("instance_name", "row_pos", "cells"), expected)


def test_compaction_rewrites_chunks_stored_in_expired_revision(spark, tmp_path):
    root = write_tree(tmp_path / "tree", {"A/1-S.csv": b"n\n0", "B/S.csv": b"n\nb"})
    store = consolidate_tree(spark, root, str(tmp_path / "out"))
    for export in (
        {"A/2-S.csv": "\n".join(["n", *map(str, range(1, 40))]).encode()},
        {"A/3-S.csv": b"n\n40"},
    ):
        sync_tree(store, write_tree(tmp_path / "tree", export), range_bytes=32)
    store.expire()
    assert list(store.ledgers()) == [0, 2] and store.compact_refreshes()
    corrupt_files(list_parquet_files(store, "*/revision=[12]"))
    assert_rows(
        store.of_instance("A").rows().select("row_pos", "cells"),
        [(n + 1, [str(n)]) for n in range(41)],
    )


def test_compacting_after_every_refresh_keeps_revision_count_and_write_amplification_logarithmic():
    ledgers = {0: SimpleNamespace(job="consolidation", bytes_read=1)}
    rewritten_bytes = 0
    for revision in range(1, 1025):
        ledgers[revision] = SimpleNamespace(job="refresh", bytes_read=1)
        base_revision = _find_compaction_base(ledgers)
        compacted_bytes = sum(
            ledgers.pop(rev).bytes_read for rev in list(ledgers) if rev > base_revision
        )
        ledgers[revision] = SimpleNamespace(
            job="partial compaction", bytes_read=compacted_bytes
        )
        rewritten_bytes += compacted_bytes
        assert len(ledgers) <= 11
    assert rewritten_bytes <= 10 * 1024


def test_compaction_raises_when_folder_has_no_datasets(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        DatasetStore(spark, str(tmp_path)).compact_refreshes()
