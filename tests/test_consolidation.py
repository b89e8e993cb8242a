"""Tests for building and refreshing stored datasets. The malformed files are synthetic."""

import re
from decimal import Decimal

import pytest

from fleetvitals.ingest import store as store_module
from fleetvitals.ingest.consolidate import consolidate, consolidate_tree, refresh
from fleetvitals.ingest.typed_sections import Field, load_section, read_section
from tests.comparison import assert_rows, find_plan_nodes, recorded_plans
from tests.faults import Stopped, corrupt_files, inject_failure, snapshot_files
from tests.tables import NOON, after

FILES = {
    "A/1-Waits.csv": b"a,b\n1,2\n1,2",
    "A/2-Waits.csv": b"c\n",
    "A/3-Waits.csv": b"d\n1,2",
    "A/4-Waits.csv": b"b,a\n3.5,4",
    "A/Disks.csv": b"x\ntrue",
    "B/Waits.csv": b"b,a.b c\n" + b"9" * 25 + b",x",
}
GRID = [
    ("A", "Waits", 0, None, ["a", "b", "c"]),
    ("A", "Waits", 1, "1-Waits.csv", ["1", "2", None]),
    ("A", "Waits", 2, "1-Waits.csv", ["1", "2", None]),
    ("A", "Waits", 3, "4-Waits.csv", ["4", "3.5", None]),
    ("A", "Disks", 0, None, ["x"]),
    ("A", "Disks", 1, "Disks.csv", ["true"]),
    ("B", "Waits", 0, None, ["b", "a.b c"]),
    ("B", "Waits", 1, "Waits.csv", ["9" * 25, "x"]),
]
CHANGES = [
    (1, "A", "1-Waits.csv", after(hours=2), None),
    (2, "A", "Disks.csv", NOON, b'"open'),
    (3, "C", "Disks.csv", NOON, b"y\nold"),
    (4, "C", "Disks.csv", NOON, b"y\nnew"),
    (5, "B", "Waits.csv", after(hours=-1), None),
    (6, "A", "1-Waits.csv", after(hours=1), b"z\nlate"),
]
REFRESHED_GRID = [
    ("A", "Waits", 0, None, ["c", "b", "a"]),
    ("A", "Waits", 1, "4-Waits.csv", [None, "3.5", "4"]),
    *GRID[-2:],
    ("C", "Disks", 0, None, ["y"]),
    ("C", "Disks", 1, "Disks.csv", ["new"]),
]


@pytest.fixture
def store(make, tmp_path):
    return consolidate(make.files(FILES), str(tmp_path))


def test_datasets_preserve_order_lineage_types_and_quarantined_files(store):
    assert_rows(store.grid(), GRID)
    assert_rows(store.quarantine(), [("A", "3-Waits.csv", "long_record", 1, b"d\n1,2")])
    assert_rows(
        store.files().filter("section = 'Waits'").select("n_rows"),
        [(2,), (0,), (0,), (1,), (1,)],
    )

    instance_df = read_section(store, "Waits", "B")
    assert instance_df.dtypes[3:] == [("b", "decimal(38,0)"), ("a_b_c", "string")]
    assert_rows(instance_df, [("B", 1, "Waits.csv", Decimal("9" * 25), "x")])
    fleet_df = read_section(store, "Waits")
    assert fleet_df.dtypes[3:] == [
        ("a", "bigint"),
        ("b", "double"),
        ("c", "string"),
        ("a_b_c", "string"),
    ]
    assert_rows(fleet_df.select("a", "b"), [(1, 2.0), (1, 2.0), (4, 3.5), (None, 1e25)])
    with pytest.raises(KeyError, match="no section 'waits'"):
        read_section(store, "waits")
    with pytest.raises(KeyError, match="in B"):
        read_section(store, "Disks", "B")


def test_read_section_normalizes_and_deduplicates_column_names(make, tmp_path):
    files = {
        "A/S.csv": "name,_pos,row pos,%,7 €\nx,1,2,3,4".encode(),
        "B/S.csv": b"Name,name,name \ny,5,z",
    }
    store = consolidate(make.files(files), str(tmp_path))
    section_df = read_section(store, "S")
    headers = {field.name: field.metadata["header"] for field in section_df.schema[3:]}
    assert list(headers) == [
        "name",
        "pos",
        "row_pos_2",
        "column",
        "column_7",
        "name_2",
        "name_3",
    ]
    assert list(headers.values()) == [
        "name",
        "_pos",
        "row pos",
        "%",
        "7 €",
        "Name",
        "name ",
    ]
    assert_rows(
        section_df.select("name", "name_2", "pos", "row_pos"),
        [("x", None, 1, 1), ("5", "y", None, 1)],
    )

    typed_df = read_section(
        store, "S", "B", [Field("size", "name", "long"), Field("absent", "_pos")]
    )
    assert_rows(typed_df, [("B", 1, "S.csv", 5, None, ["Name", "name "], ["y", "z"])])


def test_row_limit_applies_per_instance(store):
    assert_rows(
        store.rows({"Waits": 1}).select("instance_name", "row_pos"),
        [("A", 1), ("B", 1)],
    )


def test_missing_section_has_no_rows(store):
    assert_rows(store.rows({"Absent": None}), [])
    with pytest.raises(KeyError):
        read_section(store, "Absent")


@pytest.mark.parametrize("n_instances", [1, 500])
def test_refresh_prunes_manifest_without_reading_stored_records(
    make, tmp_path, n_instances
):
    store = consolidate(
        make.files({f"I{i}/2-S.csv": b"a\n1" for i in range(600)}), str(tmp_path)
    )
    corrupt_files((tmp_path / "contents").rglob("*.parquet"))
    change_events = [
        (i, f"I{i}", "1-S.csv", NOON, b"b,a\nx,.5") for i in range(n_instances)
    ]
    with recorded_plans() as plans:
        refresh(store, make.table("export_changes", change_events))
    manifest_scans = [
        node
        for plan in plans
        for node in find_plan_nodes(plan, "Scan parquet")
        if "instance_bucket" in node
    ]
    assert manifest_scans and all(
        re.search(r"(In|EqualTo)\(instance_bucket", node) for node in manifest_scans
    )
    type_counts = store.sections().groupBy("catalog.col_type").count()
    assert_rows(
        type_counts,
        [(["string", "double"], n_instances), (["long"], 600 - n_instances)],
    )


def test_failed_rerun_preserves_datasets_and_retry_overwrites_them(make, store):
    refresh(store, make.table("export_changes", CHANGES))
    files = make.files({"Z/Other.csv": b"a\n1"})
    with inject_failure(store_module, "describe_sections"), pytest.raises(Stopped):
        consolidate(files, store.folder)
    assert_rows(store.grid(), REFRESHED_GRID)
    consolidate(files, store.folder)
    assert_rows(
        store.grid(),
        [("Z", "Other", 0, None, ["a"]), ("Z", "Other", 1, "Other.csv", ["1"])],
    )


def test_refresh_is_atomic_append_only_and_idempotent(make, store, tmp_path):
    changes = make.table("export_changes", CHANGES * 2)
    initial_snapshot = snapshot_files(tmp_path)
    with inject_failure(store_module, "describe_sections"), pytest.raises(Stopped):
        refresh(store, changes)
    assert_rows(store.grid(), GRID)

    assert refresh(store, changes)
    assert_rows(store.grid(), REFRESHED_GRID)
    refreshed_snapshot = snapshot_files(tmp_path)
    assert initial_snapshot.items() < refreshed_snapshot.items()
    assert not refresh(store, changes)
    assert snapshot_files(tmp_path) == refreshed_snapshot


def test_late_change_event_does_not_restore_deleted_file(make, store):
    refresh(store, make.table("export_changes", CHANGES[:3]))
    refresh(store, make.table("export_changes", CHANGES[3:]))
    assert_rows(store.grid(), REFRESHED_GRID)


def test_consolidate_does_not_overwrite_unmanaged_directory(make, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files/notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="files"):
        consolidate(make.files(FILES), str(tmp_path))
    assert list(snapshot_files(tmp_path).values()) == [b"keep"]


def test_consolidate_without_exports_produces_empty_datasets(make, tmp_path):
    assert consolidate(make.files({"loose.csv": b"a"}), str(tmp_path)).grid().isEmpty()


def test_consolidate_tree_handles_special_characters_in_paths(spark, tmp_path):
    exports = ["_a-S.csv", "[b]+$ %20-S.csv", "報告-S.csv"]
    ignored = [
        "../S.csv",
        "old.csv/S.csv",
        ".hidden-S.csv",
        "S.CSV",
        "S.csv.gz",
        "../notes/S.txt",
    ]
    instance_dir = tmp_path / "my exports" / "_INS [1]"
    for name in exports + ignored:
        (instance_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (instance_dir / name).write_bytes("a,b\nü,\n".encode())
    (instance_dir / "empty-S.csv").touch()

    store = consolidate_tree(spark, str(instance_dir.parent), str(tmp_path / "out"))
    assert_rows(
        store.contents(), [("_INS [1]_healthcheck_info", "S", 1, 3, 3, 2, 3, 3)]
    )
    assert_rows(
        store.quarantine().select("file_name", "reason"), [("empty-S.csv", "empty")]
    )


def test_typed_load_rejects_invalid_records_and_is_idempotent(make, tmp_path):
    files = make.files(
        {
            "A/1-S.csv": b"n,t\n1,x\nNULL,y\n1.5,z",
            "A/2-S.csv": b"n\n2",
            "A/Other.csv": b"n,t\n3,x",
        }
    )
    for _ in range(2):
        result = load_section(
            files, "S", [Field("size", "n", "long"), Field("text", "t")], str(tmp_path)
        )
    assert_rows(result.valid, [(1, 1, "A", 1, "x"), (1, 2, "A", None, "y")])
    assert_rows(
        result.rejected.select("faults", "cells"),
        [(["size"], ["1.5", "z"]), (["text"], ["2"])],
    )
    with pytest.raises(ValueError, match="types"):
        Field("size", "n", "int")
