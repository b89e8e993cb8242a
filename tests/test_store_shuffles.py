"""Tests for the shuffle behavior of dataset store jobs. The corrupt files are synthetic test data."""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetvitals.ingest.consolidate import consolidate, consolidate_tree, refresh
from fleetvitals.ingest.ledger import ReconciliationError
from fleetvitals.ingest.queries import refresh_datasets
from fleetvitals.ingest.store import DatasetStore
from fleetvitals.ingest.sync import sync_tree
from tests.comparison import assert_rows, find_plan_nodes, plan_of, recorded_plans
from tests.tables import NOON, after, write_tree
from tests.test_consolidation import CHANGES, FILES, REFRESHED_GRID
from tests.test_store_layout import TARGET_BYTES, export

NULL_NAME_FILES = [(7, None, "S.csv", NOON, b"a\n1"), (8, "B", None, NOON, b"a\n1")]


def count_shuffles_with_columns(plans: list[str], *columns: str) -> int:
    exchanges = [node for plan in plans for node in find_plan_nodes(plan, "Exchange")]
    return sum(
        all(re.search(rf"\b{column}#", node) for column in columns)
        for node in exchanges
    )


def test_compaction_shuffles_manifest_once_and_fetches_payload_after_repartitioning(
    make, tmp_path
):
    store = consolidate(make.files(FILES), str(tmp_path))
    refresh(store, make.table("export_changes", CHANGES * 2 + NULL_NAME_FILES))
    quarantined = store.quarantine().collect()
    with recorded_plans() as plans:
        store.compact()
    assert count_shuffles_with_columns(plans, "profiles") == 1
    (fetch_plan,) = [plan for plan in plans if "fetch(" in plan]
    assert fetch_plan.index("ArrowEvalPython") < fetch_plan.index("Exchange")
    assert_rows(store.grid(), REFRESHED_GRID)
    assert_rows(store.quarantine(), quarantined)


def test_compaction_of_hot_section_reads_few_source_files_per_output_file(
    make, tmp_path, everything_is_hot
):
    files = make.files({f"FARM/{i}-S.csv": export(str(i)) for i in range(600)})
    store = consolidate(files, str(tmp_path), TARGET_BYTES)
    events = [
        (i, "FARM", f"{i}-S.csv", after(days=1), b"name\nnew")
        for i in range(0, 600, 50)
    ]
    refresh(store, make.table("export_changes", events))
    expected = store.grid().collect()
    old = (
        store.files()
        .filter("stored_in = 0")
        .selectExpr("file_name", "pieces[0].data_file AS old_file")
    )
    replace(store, target_file_bytes=TARGET_BYTES // 2).compact()
    new = store.files().selectExpr("file_name", "pieces[0].data_file AS new_file")
    source_counts = (
        old.join(new, "file_name")
        .groupBy("new_file")
        .agg(F.count_distinct("old_file").alias("n"))
    )
    assert (
        old.select("old_file").distinct().count() > 8
        and source_counts.agg(F.max("n")).first()[0] <= 2
    )
    assert_rows(store.grid(), expected)


def test_compaction_rejects_duplicate_paths(make, tmp_path):
    store = consolidate(
        make.table("export_files", [(1, "A", "S.csv", NOON, b"a\n1")] * 2),
        str(tmp_path),
    )
    with pytest.raises(
        ReconciliationError, match="2 files were listed, but the manifest has 0"
    ):
        store.compact()


def test_compaction_without_datasets_fails_and_writes_nothing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no complete output"):
        DatasetStore(spark, str(tmp_path)).compact()
    assert not list(tmp_path.iterdir())


def test_sync_writes_files_and_sections_tables_without_reshuffling(spark, tmp_path):
    root = write_tree(tmp_path / "tree", FILES)
    with recorded_plans() as plans:
        store = consolidate_tree(spark, root, str(tmp_path / "out"))
        write_tree(tmp_path / "tree", {"A/0-Waits.csv": b"a\nNULL"})
        sync = sync_tree(store, root)
    assert (
        count_shuffles_with_columns(plans, "rows_before")
        == count_shuffles_with_columns(plans, "catalog")
        == 0
    )
    start_positions = (
        sync.account()
        .filter("instance_name = 'A' AND section = 'Waits'")
        .select("first_row_pos")
    )
    assert_rows(start_positions, [(1,), (2,), (None,), (None,), (4,)])


def test_manifest_stays_clustered_and_hot_instance_is_split_across_tasks(
    make, tmp_path, as_if_large
):
    paths = [
        f"I{instance}/S{section}.csv" for instance in range(800) for section in range(2)
    ]
    paths += [
        f"FARM/{server}-S{section}.csv" for server in range(20) for section in range(20)
    ]
    consolidate(make.files(dict.fromkeys(paths, b"a\n1")), str(tmp_path))
    for table in ("files", "sections"):
        parts = [
            pq.ParquetFile(file).read().to_pydict()
            for file in (tmp_path / table).rglob("*.parquet")
        ]
        assert all(
            part["instance_bucket"] == sorted(part["instance_bucket"]) for part in parts
        )
        clusters = [
            key
            for part in parts
            for key in set(zip(part["instance_bucket"], part["section"], strict=True))
        ]
        assert len(clusters) == len(set(clusters))
        assert sum("FARM" in part["instance_name"] for part in parts) > 4


def test_row_offsets_in_large_and_small_sections_handle_duplicates_and_nulls(
    make, tmp_path, everything_is_hot
):
    large_section = [(i, "FARM", f"{i:02}-S.csv", NOON, b"a\n1") for i in range(30)]
    duplicates = [(1, "A", "S.csv", None, b"a\n1\nNULL")] * 2
    store = consolidate(
        make.table("export_files", large_section + duplicates + NULL_NAME_FILES),
        str(tmp_path),
    )
    offsets = [(f"{i:02}-S.csv", i) for i in range(30)]
    assert_rows(
        store.files().select("file_name", "rows_before"),
        [*offsets, ("S.csv", 0), ("S.csv", 2)],
    )
    assert_rows(
        store.of_instance("FARM").sections().select("n_files", "n_rows"), [(30, 30)]
    )


def test_affected_instances_are_flagged_without_shuffling_records(ask, as_if_large):
    files = [
        (file_id, name, "S.csv", NOON, b"a,b\n1,NULL")
        for file_id, name in enumerate("ABC")
    ]
    events = [
        (1, "A", "S.csv", after(hours=1), b"c\n2"),
        (2, "C", "S.csv", after(hours=-1), None),
    ]
    grid = ask(
        refresh_datasets,
        export_files=files,
        export_changes=events * 2 + NULL_NAME_FILES,
    )
    assert (
        count_shuffles_with_columns([plan_of(grid)], "cells")
        == count_shuffles_with_columns([plan_of(grid)], "records")
        == 0
    )
    assert_rows(
        grid,
        [
            ("A", "S", 0, None, ["c"], True),
            ("A", "S", 1, "S.csv", ["2"], True),
            ("B", "S", 0, None, ["a", "b"], False),
            ("B", "S", 1, "S.csv", ["1", None], False),
            ("C", "S", 0, None, ["a", "b"], True),
            ("C", "S", 1, "S.csv", ["1", None], True),
        ],
    )
