"""Tests for the dataset store's file layout, file pruning and compaction."""

import random
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetvitals.ingest import store as store_module
from fleetvitals.ingest.consolidate import consolidate, refresh
from fleetvitals.ingest.layout import FileLayout
from fleetvitals.ingest.ledger import RunLedger, ReconciliationError
from fleetvitals.ingest.typed_sections import read_section
from fleetvitals.operators import slicing
from fleetvitals.sources.row_addresses import fetch_columns, with_row_addresses
from tests.comparison import assert_rows
from tests.faults import (
    Stopped,
    corrupt_files,
    inject_failure,
    snapshot_files,
    unreadable_for_now,
)
from tests.tables import TableFactory, after
from tests.test_consolidation import CHANGES, FILES, GRID, REFRESHED_GRID

TARGET_BYTES = 16_000


def export(seed: str) -> bytes:
    rng = random.Random(seed)
    return "\n".join(
        [
            "name,size",
            *(f"table {rng.randrange(50)},{rng.randrange(10**6)}" for _ in range(60)),
        ]
    ).encode()


def data_files(store) -> list[Path]:
    return sorted(Path(store.folder, "contents").rglob("*.parquet"))


def find_files_without_value(store, column: str, value: str) -> list[Path]:
    return [
        file
        for file in data_files(store)
        if value not in pq.ParquetFile(file).read([column])[0].to_pylist()
    ]


@pytest.fixture(scope="module")
def wide_store(spark, tmp_path_factory):
    """Build a store of 100 small instances and one hot instance with a third of all exports, parsed by many tasks."""
    paths = [
        f"I{instance}/S{section}.csv"
        for instance in range(100)
        for section in range(20)
    ]
    paths += [
        f"FARM/{server:02}-S{section}.csv"
        for server in range(50)
        for section in range(20)
    ]
    files = TableFactory(spark, tmp_path_factory).files(
        {path: export(path) for path in paths}
    )
    return consolidate(
        files.repartition(12), str(tmp_path_factory.mktemp("wide")), TARGET_BYTES
    )


def test_file_count_scales_with_input_size_and_files_are_balanced_despite_skew(
    wide_store,
):
    (ledger,) = wide_store.ledgers().values()
    row_counts = [pq.read_metadata(file).num_rows for file in data_files(wide_store)]
    assert (
        len(row_counts)
        == ledger.data_files
        == pytest.approx(ledger.bytes_read / 4 / TARGET_BYTES, abs=1)
    )
    assert sum(row_counts) == 3000 and max(row_counts) < 1.5 * min(row_counts)


def test_instance_read_prunes_unrelated_files(wide_store):
    unrelated_files = find_files_without_value(wide_store, "instance_name", "I7")
    assert len(unrelated_files) > 0.7 * len(data_files(wide_store))
    with unreadable_for_now(unrelated_files):
        assert wide_store.of_instance("I7").rows().count() == 20 * 60
        assert wide_store.rows().filter("instance_name = 'I7'").count() == 20 * 60


def test_section_read_prunes_unrelated_files(wide_store):
    unrelated_files = find_files_without_value(wide_store, "section", "S3")
    assert len(unrelated_files) > 0.7 * len(data_files(wide_store))
    with unreadable_for_now(unrelated_files):
        assert read_section(wide_store, "S3").count() == 150 * 60


def test_contents_summary_reads_no_data_files(wide_store):
    n_chars = (
        wide_store.rows().agg(F.sum(F.length(F.array_join("cells", "")))).first()[0]
    )
    with unreadable_for_now(data_files(wide_store)):
        assert_rows(
            wide_store.contents().agg(F.sum("n_values"), F.sum("n_chars")),
            [(3000 * 120, n_chars)],
        )


def test_skew_detection_is_skipped_when_layout_rules_out_large_sections(
    make, tmp_path, everything_is_hot
):
    def make_section_files(n_files: int):
        return make.files({f"A/{i}-S.csv": b"n\n1" for i in range(n_files)})

    with inject_failure(slicing, "_in_large_group"):
        store = consolidate(make_section_files(slicing.ROWS_PER_SLICE), str(tmp_path))
        with pytest.raises(Stopped):
            consolidate(make_section_files(slicing.ROWS_PER_SLICE + 1), str(tmp_path))
    assert_rows(
        store.files().select("rows_before"),
        [(offset,) for offset in range(slicing.ROWS_PER_SLICE)],
    )


def test_exports_beyond_row_limit_are_not_read(make, tmp_path):
    store = consolidate(make.files({"A/2-S.csv": b"a\n3"}), str(tmp_path))
    corrupt_files(data_files(store))
    refresh(
        store, make.table("export_changes", [(1, "A", "1-S.csv", after(), b"a\n1\n2")])
    )
    assert_rows(store.rows({"S": 2}).select("cells"), [(["1"],), (["2"],)])


def test_fetch_columns_handles_multiple_row_groups_and_duplicate_addresses(
    spark, tmp_path
):
    df = spark.range(3000, numPartitions=2).selectExpr(
        "id", "array(sha1(string(id)), NULL) AS wide"
    )
    df.write.option("parquet.block.size", 4096).parquet(str(tmp_path / "table"))
    assert all(
        pq.read_metadata(file).num_row_groups > 5
        for file in (tmp_path / "table").glob("*.parquet")
    )
    selected = (
        with_row_addresses(spark.read.parquet(str(tmp_path / "table")))
        .filter("id % 700 < 150")
        .drop("wide")
    )
    address_cols = F.col("data_file"), F.col("data_row")
    fetched = fetch_columns(
        selected.union(selected),
        str(tmp_path / "table"),
        *address_cols,
        "wide array<string>",
        2,
    )
    assert_rows(fetched.select("id", "wide"), 2 * df.filter("id % 700 < 150").collect())


def test_compaction_meets_target_file_size(make, tmp_path):
    store = consolidate(
        make.files({f"I{n % 40}/{n}-S.csv": export(str(n)) for n in range(2000)}),
        str(tmp_path),
    )
    assert (
        len(data_files(store)) == 1
        and replace(store, target_file_bytes=150_000).compact()
    )
    sizes = [
        file.stat().st_size
        for file in data_files(store)
        if file.parent.name == "revision=1"
    ]
    assert len(sizes) > 4 and all(90_000 < size < 200_000 for size in sizes)


def test_compaction_preserves_data_recovers_from_failure_and_is_idempotent(
    make, tmp_path
):
    store = consolidate(make.files(FILES), str(tmp_path))
    for batch in (CHANGES[:3], CHANGES[3:5]):
        refresh(store, make.table("export_changes", batch))
    views = (
        store.sections,
        store.quarantine,
        lambda: store.files().drop("pieces", "stored_in"),
    )
    before = [view().collect() for view in views]
    superseded_files = list(tmp_path.rglob("*.parquet"))
    with inject_failure(RunLedger, "check"), pytest.raises(Stopped):
        store.compact()
    assert list(store.ledgers()) == [0, 1, 2]

    assert store.compact() and list(store.ledgers()) == [4]
    corrupt_files(superseded_files)
    for view, rows in zip(views, before, strict=True):
        assert_rows(view(), rows)
    compacted_snapshot = snapshot_files(tmp_path)
    assert not store.compact() and not refresh(
        store, make.table("export_changes", CHANGES)
    )
    assert snapshot_files(tmp_path) == compacted_snapshot
    assert_rows(store.grid(), REFRESHED_GRID)


def test_empty_datasets_can_be_compacted(make, tmp_path):
    store = consolidate(make.files({}), str(tmp_path))
    assert store.compact() and store.grid().isEmpty()


def test_run_that_drops_or_duplicates_rows_is_not_committed(make, tmp_path):
    store = consolidate(make.files(FILES), str(tmp_path))
    files = make.files({"Z/S.csv": b"a\n1", "Z/T.csv": b"a\n2"})
    (ledger,) = store.ledgers().values()
    assert (
        ledger.files_listed,
        ledger.files_stored,
        ledger.files_set_aside,
        ledger.rows_stored,
    ) == (6, 5, 1, 5)

    def patch_output(target, name: str, transform):
        original = getattr(target, name)
        return patch.object(target, name, lambda *args: transform(original(*args)))

    with patch_output(FileLayout, "deal", lambda df: df.limit(1)):
        with pytest.raises(
            ReconciliationError, match="2 files were listed, but the manifest has 1"
        ):
            consolidate(files, store.folder)
        with pytest.raises(ReconciliationError, match="6 files were listed"):
            store.compact()
    with patch_output(store_module, "place_files", lambda df: df.union(df)):
        with pytest.raises(
            ReconciliationError, match="2 rows were read, but the manifest has 4"
        ):
            consolidate(files, store.folder)
    assert_rows(store.grid(), GRID)
