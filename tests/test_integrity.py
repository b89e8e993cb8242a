"""Tests for detecting and repairing corruption in stored datasets. All corruption is simulated."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from fleetvitals.ingest.consolidate import consolidate, consolidate_tree
from fleetvitals.ingest.integrity import find_corrupt_exports, verify
from fleetvitals.ingest.sync import sync_tree
from tests.comparison import assert_rows, find_plan_nodes, plan_of
from tests.tables import write_tree
from tests.test_consolidation import FILES, GRID
from tests.test_folder_sync import overwrite_preserving_mtime
from tests.test_store_layout import data_files


def read_export_paths(data_file: Path) -> set[str]:
    return {
        f"{row['instance_name']}/{row['file_name']}"
        for row in pq.ParquetFile(data_file).read().to_pylist()
    }


def test_verify_classifies_corruption_without_shuffling_records(make, tmp_path):
    contents = [
        b"n\n1\n22",
        b"n\n1\n22",
        b"n\n1\n22",
        b'"open',
        b"n\n5",
        b"n\n6",
        b"n\n7",
    ]
    store = consolidate(
        make.files({f"A/{n}-S.csv": content for n, content in enumerate(contents)}),
        str(tmp_path),
    )
    (data_file,) = data_files(store)
    table = pq.ParquetFile(data_file).read()
    rows = table.to_pylist()
    rows[1]["records"], rows[2]["records"], rows[3]["rejected_bytes"] = (
        [["122"]],
        [["1"], ["2"]],
        b"",
    )
    pq.write_table(pa.Table.from_pylist([*rows[:5], rows[6]], table.schema), data_file)

    assert_rows(
        verify(store).drop("instance_name", "section"),
        [
            ("0-S.csv", 2, 3, None),
            ("1-S.csv", 1, 3, "altered"),
            ("2-S.csv", 2, 2, "altered"),
            ("3-S.csv", 0, 0, "altered"),
            ("4-S.csv", 1, 1, None),
            ("5-S.csv", 0, 0, "displaced"),
            ("6-S.csv", 0, 0, "unreadable"),
        ],
    )
    assert not [
        node
        for node in find_plan_nodes(plan_of(verify(store)), "Exchange")
        if "records#" in node
    ]


def test_single_byte_corruption_fails_checksum_on_read(make, tmp_path):
    store = consolidate(make.files({"A/S.csv": b"state\nONLINE"}), str(tmp_path))
    (data_file,) = data_files(store)
    data_file.write_bytes(data_file.read_bytes().replace(b"ONLINE", b"INLINE"))
    with pytest.raises(PythonException, match="checksum"):
        store.rows().collect()
    assert_rows(
        find_corrupt_exports(store).select("file_name", "fault"),
        [("S.csv", "unreadable")],
    )


def test_repair_rereads_only_exports_from_missing_data_file(spark, tmp_path):
    exports = FILES | {"C/Long.csv": "\n".join(["n", *map(str, range(1, 60))]).encode()}
    root = Path(write_tree(tmp_path / "tree", exports))
    store = consolidate_tree(
        spark, str(root), str(tmp_path / "out"), target_file_bytes=40, range_bytes=48
    )
    missing_file = next(
        file for file in data_files(store) if "C/Long.csv" in read_export_paths(file)
    )
    missing_paths = read_export_paths(missing_file)
    missing_file.unlink()
    assert_rows(
        find_corrupt_exports(store).select("instance_name", "file_name"),
        [path.split("/") for path in missing_paths],
    )

    assert (intact_paths := exports.keys() - missing_paths)
    for path in intact_paths:
        overwrite_preserving_mtime(root / path, b"\xff" * len(exports[path]))
    result = sync_tree(store, str(root), repair=True)
    assert (result.added, result.changed, result.removed, result.repaired) == (
        0,
        0,
        0,
        len(missing_paths),
    )
    long_rows = [("C", "Long", i, "Long.csv", [str(i)]) for i in range(1, 60)]
    assert_rows(store.grid(), [*GRID, ("C", "Long", 0, None, ["n"]), *long_rows])
