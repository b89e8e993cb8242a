"""Tests for streaming restart recovery. Each input batch is read by a new job whose first attempt fails mid-batch."""

from contextlib import nullcontext

import pytest
from pyspark.errors import StreamingQueryException

from fleetvitals.sources import revisions
from fleetvitals.sources.revisions import RevisionLog
from fleetvitals.streaming.cpu import CpuAlerts, CpuWindows
from fleetvitals.streaming.exports import ExportIngestion, FileState, ReportReadiness
from fleetvitals.streaming.jobs import watch_folder
from tests.comparison import assert_rows
from tests.faults import Stopped, corrupt_files, inject_failure
from tests.tables import NOON, after


@pytest.fixture
def deliver(spark, make, tmp_path):
    batches = []

    def ingest_batch(job_class, table: str, rows: list, *job_args):
        landing_dir = str(tmp_path / "landing")
        job_dir = str(tmp_path / "job")
        make.table(table, rows).coalesce(1).write.mode("append").parquet(landing_dir)
        source = watch_folder(spark, landing_dir, table, 1)
        batches.append(rows)

        class FailAfterWriteJob(job_class):
            def store(self, batch, batch_id):
                super().store(batch, batch_id)
                raise Stopped

        # Odd-numbered batches fail after their output is committed; even-numbered ones fail just before the commit.
        commit_failure = (
            nullcontext()
            if len(batches) % 2
            else inject_failure(RevisionLog, "mark_complete")
        )
        with commit_failure, pytest.raises(StreamingQueryException, match="Stopped"):
            FailAfterWriteJob(spark, job_dir, *job_args).catch_up(source)
        job = job_class(spark, job_dir, *job_args)
        job.catch_up(source)
        return job

    return ingest_batch


def make_cpu_samples(*readings: tuple[int, int | None]) -> list[dict]:
    return [
        {"event_time": after(minutes=minute), "sql_cpu": cpu}
        for minute, cpu in readings
    ]


def test_exports_are_ingested_exactly_once(deliver):
    deliver(
        ExportIngestion,
        "export_files",
        [(1, "A", "1-S.csv", NOON, b"b\n1\nNULL"), (2, "A", "2-S.csv", NOON, b"")],
    )
    job = deliver(
        ExportIngestion, "export_files", [(3, "A", "3-S.csv", after(days=-99), b"a\n2")]
    )
    assert_rows(job.result(), [("A", "S", 2, 1, 3, 2, ["a", "b"], NOON)])
    assert_rows(
        job.records("S").select("file_id", "record_no"),
        [(1, 0), (1, 1), (1, 2), (3, 0), (3, 1)],
    )
    assert_rows(job.quarantine().select("file_name", "reason"), [("2-S.csv", "empty")])


def test_stale_change_event_does_not_restore_deleted_file(deliver):
    delete_event = (1, "A", "f", after(hours=1), None)
    deliver(FileState, "export_changes", [delete_event])
    job = deliver(
        FileState, "export_changes", [(2, "A", "f", NOON, b"old"), delete_event]
    )
    assert_rows(job.result(), [("A", "f", 1, after(hours=1), True, None, None, 2)])


def test_late_arriving_file_backdates_readiness(deliver):
    first_batch = [
        (1, "A", "X.csv", after(hours=5), b"a"),
        (2, "A", "Y.csv", NOON, b""),
    ]
    job = deliver(ReportReadiness, "export_files", first_batch, ["Y", "X"])
    assert_rows(job.result(), [("A", NOON, ["Y"], None)])
    second_batch = [
        (3, "A", "2-X.csv", after(hours=1), b"a"),
        (4, "A", "2-Y.csv", after(hours=2), b"a"),
    ]
    job = deliver(ReportReadiness, "export_files", second_batch, ["Y", "X"])
    assert_rows(job.result(), [("A", NOON, [], after(hours=2))])


def test_window_is_updated_by_data_arriving_months_late(deliver):
    deliver(
        CpuWindows,
        "cpu_samples",
        make_cpu_samples((0, 10), (14, 20), (15, 5), (300_000, 1)),
    )
    job = deliver(
        CpuWindows, "cpu_samples", make_cpu_samples((0, 40), (14, 0), (1, 101))
    )
    expected = [
        (NOON, 2, 30.0, 40),
        (after(minutes=15), 1, 5.0, 5),
        (after(minutes=300_000), 1, 1.0, 1),
    ]
    assert_rows(job.result().drop("instance_name", "n_servers"), expected)


def test_late_reading_merges_two_alert_episodes_across_midnight(deliver):
    deliver(CpuAlerts, "cpu_samples", make_cpu_samples((0, 79), (1, None)))
    job = deliver(
        CpuAlerts,
        "cpu_samples",
        make_cpu_samples(
            *((minute, 80) for minute in [*range(714, 719), *range(722, 727)])
        ),
    )
    assert job.result().count() == 2
    job = deliver(CpuAlerts, "cpu_samples", make_cpu_samples((720, 91)))
    assert_rows(
        job.result(), [("S1", after(minutes=714), after(minutes=726), 11, 81.0, 91)]
    )
    job = deliver(
        CpuAlerts, "cpu_samples", make_cpu_samples((714, 91), (720, 85), (726, 80))
    )
    assert_rows(
        job.result(), [("S1", after(minutes=714), after(minutes=726), 11, 82.0, 91)]
    )


@pytest.mark.parametrize("job_class", [CpuWindows, CpuAlerts])
def test_batches_read_and_compact_only_affected_date_partitions(
    spark, make, tmp_path, monkeypatch, job_class
):
    monkeypatch.setattr(revisions, "FAN_IN", 2)
    job = job_class(spark, str(tmp_path))
    for batch_id, minutes in enumerate([range(-5000, -4995), [0], [1], [2], [3, 4]]):
        job.store(
            job.prepare(
                make.table(
                    "cpu_samples",
                    make_cpu_samples(*((minute, 90) for minute in minutes)),
                )
            ),
            batch_id,
        )
        corrupt_files(tmp_path.glob("readings/written=0_*/*/*.parquet"))
    assert_rows(job.result().select("n_readings", "mean_cpu"), [(5, 90.0), (5, 90.0)])
    assert len(job._readings.read([str(NOON.date())]).inputFiles()) == 1


def test_export_batches_are_compacted_and_section_read_prunes_other_sections(
    spark, make, tmp_path, monkeypatch
):
    monkeypatch.setattr(revisions, "FAN_IN", 2)
    job = ExportIngestion(spark, str(tmp_path))
    for batch_id in range(4):
        job.store(
            make.files({f"A/{batch_id}-{section}.csv": b"a\n1" for section in "ST"}),
            batch_id,
        )
    assert_rows(
        job.result().select("section", "n_files", "n_rows"), [("S", 4, 4), ("T", 4, 4)]
    )
    assert len(job.result().inputFiles()) == len(job.records("S").inputFiles()) == 1
    assert job.records("S").count() == 8
