"""Tests for appending collections to the history tables. All exports, including malformed ones, are synthetic."""

from datetime import datetime
from unittest.mock import patch

import pytest

from fleetvitals.history.collections import HistoryStore
from fleetvitals.sources.tables import SCHEMAS, read_table
from tests.comparison import assert_rows
from tests.faults import Stopped, unreadable_for_now

CPU = b"Event Time,event_time,System Idle Process\n3/1/2024 1:05:09 PM,x,7\n3/1/2024 1:05:09 PM,x,7\nsoon,,2147483648"


def export(host: str, title: str, timestamp: str = "20240301120000") -> str:
    return f"INS1/{host}$S-DQ-1-{title}-{timestamp}0000.csv"


def test_retrying_interrupted_load_appends_each_record_exactly_once(
    spark, make, tmp_path
):
    history = HistoryStore(spark, str(tmp_path))
    history.load(
        make.files(
            {export("OLD", "CPU Utilization History"): b"System Idle Process\n1"}
        )
    )
    files = {
        export("NEW", "CPU Utilization History"): CPU,
        export("OLD", "CPU Utilization History"): CPU,
        export("OLD", "IO Stats By File"): b"file_id,Size on Disk (MB)\n1,2.5",
        export("BAD", "Missing Indexes"): b"",
        export("BAD", "IO Stats By File", "20240230120000"): b"file_id\n1",
        "INS1/Missing Indexes.csv": b"user_seeks\n1",
    }
    original_append = HistoryStore._append

    def fail_on_cpu_samples(self, table_name, *args):
        if table_name == "cpu_samples":
            raise Stopped
        original_append(self, table_name, *args)

    with patch.object(HistoryStore, "_append", fail_on_cpu_samples), pytest.raises(
        Stopped
    ):
        history.load(make.files(files))
    history.load(make.files(files))

    expected_sample = ("NEW\\S", datetime(2024, 3, 1, 13, 5, 9), 7)
    samples_df = read_table(spark, str(tmp_path), "cpu_samples").select(
        "server_name", "event_time", "idle_cpu"
    )
    assert_rows(
        samples_df,
        [("OLD\\S", None, 1), expected_sample, expected_sample, ("NEW\\S", None, None)],
    )
    assert_rows(
        history.table("file_io_stats").select("source_file_id", "record_no", "size_mb"),
        [(3, 1, 2.5)],
    )
    expected_skipped = [
        (4, "empty"),
        (5, "no_collection_time"),
        (6, "no_collection_time"),
    ]
    assert_rows(history.skipped_exports().select("file_id", "reason"), expected_skipped)


def test_load_prunes_partitions_to_incoming_months(spark, make, tmp_path):
    def make_collections(*timestamps: str):
        return make.files(
            {
                export("H", "IO Stats By File", timestamp): b"file_id\n1"
                for timestamp in timestamps
            }
        )

    history = HistoryStore(spark, str(tmp_path))
    history.load(make_collections("20240131235959", "20240201000000"))
    with unreadable_for_now(tmp_path.glob("*/collected_month=202401/*.parquet")):
        history.load(
            make_collections("20240201000000", "20240229120000", "20240301120000")
        )
    stored_df = read_table(spark, str(tmp_path), "file_io_stats")
    assert_rows(stored_df.selectExpr("month(collected_at)"), [(1,), (2,), (2,), (3,)])
    assert len(stored_df.columns) == len(SCHEMAS["file_io_stats"].split(", "))
