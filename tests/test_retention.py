"""Tests for expiring superseded and incomplete output."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from fleetvitals.ingest.consolidate import consolidate, refresh
from fleetvitals.ingest.ledger import RunLedger
from fleetvitals.ingest.store import DatasetStore
from fleetvitals.plans.specs import ChartSpec, TableSpec
from fleetvitals.reports.end_to_end import (
    get_health_check_folders,
    refresh_health_check,
    run_health_check,
    update_reports,
)
from fleetvitals.reports.stored import StoredReports
from fleetvitals.retention import expire_output, build_inventory
from fleetvitals.sources import storage
from fleetvitals.sources.job_output import ExpiryResult
from tests.comparison import assert_rows
from tests.faults import Stopped, corrupt_files, inject_failure, snapshot_files
from tests.tables import after
from tests.test_consolidation import CHANGES, FILES, GRID, REFRESHED_GRID

SPECS = [TableSpec(1, "<table>", "S"), ChartSpec(2, "<chart>", "S")]
RUN_DATE = date(2024, 8, 6)


def list_revisions_on_disk(table_dir: Path) -> list[int]:
    return sorted(
        {
            int(file.parent.name.partition("=")[2])
            for file in table_dir.rglob("*.parquet")
        }
    )


def test_expiry_retains_only_referenced_dataset_revisions(spark, make, tmp_path):
    consolidate(make.files({"Z/Replaced.csv": b"a\n1"}), str(tmp_path))
    store = consolidate(make.files(FILES), str(tmp_path))
    refresh(store, make.table("export_changes", [CHANGES[1], CHANGES[3]]))
    with inject_failure(RunLedger, "check"), pytest.raises(Stopped):
        refresh(store, make.table("export_changes", CHANGES))
    refresh(
        store,
        make.table(
            "export_changes", [CHANGES[0], (9, "C", "Unknown.csv", after(), None)]
        ),
    )
    unmanaged_files = [
        tmp_path / name
        for name in ("notes.txt", "files/notes.txt", "contents/revision=0/notes.txt")
    ]
    for file in unmanaged_files:
        file.write_text("keep")

    with inject_failure(storage, "remove_own_table"), pytest.raises(Stopped):
        expire_output(spark, str(tmp_path))
    assert_rows(store.grid(), REFRESHED_GRID)
    n_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    expiry = expire_output(spark, str(tmp_path))
    assert sum(
        file.stat().st_size for file in tmp_path.rglob("*.parquet")
    ) == n_bytes - sum(expiry.removed.values())
    # The first refresh's manifest is superseded, but its records are still referenced. The last wrote no records.
    assert list_revisions_on_disk(tmp_path / "contents") == [
        1,
        2,
    ] and list_revisions_on_disk(tmp_path / "files") == [1, 4]
    assert (
        all(file.read_text() == "keep" for file in unmanaged_files) and not expiry.left
    )

    assert expire_output(spark, str(tmp_path)) == ExpiryResult({}, {})
    assert not refresh(store, make.table("export_changes", CHANGES))
    assert_rows(store.grid(), REFRESHED_GRID)
    assert_rows(store.quarantine().select("file_bytes"), [(b"d\n1,2",), (b'"open',)])


def test_output_from_another_application_is_reported_but_not_deleted(
    spark, make, tmp_path
):
    for _ in range(2):
        store = consolidate(make.files(FILES), str(tmp_path))
    before = snapshot_files(tmp_path)
    with patch.object(storage, "_folders_of_application", {}):
        expiry = expire_output(spark, str(tmp_path))
    assert before.items() <= snapshot_files(tmp_path).items() and not expiry.removed
    assert sorted(expiry.left) == [
        f"{tmp_path}/{table}/revision=0" for table in ("contents", "files", "sections")
    ]
    corrupt_files(
        file for folder in expiry.left for file in Path(folder).glob("*.parquet")
    )
    assert_rows(store.grid(), GRID)


def test_reports_survive_compaction_and_expiry_and_can_still_be_deleted(
    spark, make, tmp_path
):
    templates = make.templates(
        {"R_INS1.docx": [("body", "<table>"), ("body", "<table>"), ("body", "<chart>")]}
    )
    datasets_dir, reports_dir = get_health_check_folders(str(tmp_path))
    store = DatasetStore(spark, datasets_dir)
    job_args = (templates, SPECS, RUN_DATE)
    run_health_check(
        make.files({"INS1/S.csv": b"k,v\nold,1"}), *job_args, str(tmp_path)
    )
    event = (1, "INS1", "S.csv", after(hours=1), b"k,v\nx,2\nyz,")
    refresh_health_check(
        make.table("export_changes", [event]), *job_args, str(tmp_path)
    )
    store.compact()
    update_reports(store, *job_args, reports_dir)
    expire_output(spark, str(tmp_path))
    assert list_revisions_on_disk(Path(datasets_dir)) == [2] and list_revisions_on_disk(
        Path(reports_dir)
    ) == [1]
    assert_rows(
        build_inventory(store, StoredReports.read(spark, reports_dir)),
        [
            ("dataset", "INS1_healthcheck_info", "INS1", 1, 3, 4, 0),
            ("report", "R_INS1.docx", "INS1", 3, 12, 18, 1),
        ],
    )

    update_reports(store, make.templates({}), SPECS, RUN_DATE, reports_dir)
    expire_output(spark, reports_dir)
    assert (
        list_revisions_on_disk(Path(reports_dir)) == [2]
        and StoredReports.read(spark, reports_dir).templates.isEmpty()
    )


def test_expiry_is_noop_for_folder_without_output(spark, tmp_path):
    (tmp_path / "files/revision=0").mkdir(parents=True)
    assert expire_output(spark, str(tmp_path)) == ExpiryResult({}, {})
    assert [path.name for path in tmp_path.rglob("*")] == ["files", "revision=0"]
