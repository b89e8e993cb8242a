import pytest

from fleetvitals.history.backup_history import BackupHistory
from fleetvitals.operators.evaluation import run_concurrently
from fleetvitals.sources import revisions
from fleetvitals.sources.revisions import KeyedTable, RevisionLog
from fleetvitals.sources.storage import (
    exists,
    own_scratch,
    create_scratch_folder,
    materialize,
)
from tests.comparison import assert_rows
from tests.faults import Stopped, inject_failure, snapshot_files
from tests.tables import NOON, after


def test_keyed_table_upsert_replaces_all_rows_per_key_and_compacts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(revisions, "FAN_IN", 2)
    schema = "key string, value bigint"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    assert table.read().isEmpty()
    expected = []
    for revision, rows in enumerate(
        [
            [("a", 1), ("a", 2), ("b", 3)],
            [("a", 4)],
            [],
            [("c", 5)],
            [("a", 6), ("a", 7)],
        ]
    ):
        assert table.latest() == revision - 1
        table.upsert(revision, spark.createDataFrame(rows, schema))
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert_rows(table.read(), expected)
    assert {
        path.split("/")[-2].split("_")[0] for path in table.read().inputFiles()
    } == {"written=3", "written=4"}


def test_scratch_context_cleans_up_only_its_own_tables(spark):
    outer_file = materialize(spark.range(1), "test").inputFiles()[0]
    with own_scratch(spark):
        (inner_file,) = run_concurrently(
            spark, lambda: materialize(spark.range(1), "test").inputFiles()[0]
        )
        retained_dir = create_scratch_folder(spark, "test", lasting=True)
        assert exists(spark, inner_file)
    assert (
        exists(spark, outer_file)
        and exists(spark, retained_dir)
        and not exists(spark, inner_file)
    )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_backup_loads_are_atomic_idempotent_and_order_independent(
    spark, make, tmp_path
):
    backup = {"database_name": "d", "finished_at": NOON}
    missing_name = {"finished_at": NOON}
    earlier = [backup | {"recovery_model": "FULL", "uncompressed_mb": 9}, missing_name]
    later = [
        backup | {"collected_at": after(days=1), "uncompressed_mb": size}
        for size in (4, 5)
    ] + [missing_name]
    batches = [make.table("backup_sets", rows) for rows in (later, earlier)]

    history = BackupHistory(spark, str(tmp_path))
    history.load(batches[0])
    with inject_failure(RevisionLog, "mark_complete"), pytest.raises(Stopped):
        history.load(batches[1])
    assert_rows(history.read().select("recovery_model"), [(None,)])
    history.load(batches[1])
    assert_rows(
        history.read(), [("S1", "d", NOON, NOON, after(days=1), "FULL", 5, None)]
    )
    assert history.rejected().count() == 1

    before = snapshot_files(tmp_path)
    history.load(batches[0])
    assert snapshot_files(tmp_path) == before
