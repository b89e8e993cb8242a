"""Tests for the current-state health queries, using small synthetic inputs and hand-computed results."""

from datetime import datetime
from decimal import Decimal

from fleetvitals.health import queries
from tests.comparison import assert_rows
from tests.tables import after, make_file_rows, sheet_rows


def export(title: str, database: str = "", version: int = 1) -> str:
    return f"I/H$S{database and '-'}{database}-DQ-1-{title}-{version:018}.csv"


def test_scorecard(ask):
    cpu = [
        ["Database Name", "CPU Time (ms)"],
        ["b", "5"],
        ["a", "5.0"],
        [" ", "9"],
        ["c", None],
    ]
    sheets = {
        (1, "Volume Info"): [["Space Free %"], ["12%"], ["20"], ["0"]],
        (1, "File Sizes and Space"): [["Total Size in MB"], ["1.5"], ["1.5"], [None]],
        (1, "IO Stats By File"): [
            ["num_of_reads", "io_stall_read_ms"],
            ["4", "10"],
            [None, "99"],
        ],
        (1, "CPU Usage by Database"): cpu,
        (1, "Missing Indexes"): [["x"], [None]],
        (2, "IO Stats By File"): [["num_of_reads", "io_stall_read_ms"], ["0", "10"]],
    }
    workbooks = [(1, "a.xlsx"), (2, "b.XLSX"), (3, "~$a.xlsx")]
    result_df = ask(
        queries.fleet_scorecard, workbook_files=workbooks, sheet_rows=sheet_rows(sheets)
    )
    assert_rows(
        result_df,
        [(1, 0.0, 3.0, None, 2.5, "a", 1), (2, None, None, None, None, None, 0)],
    )


def test_database_load(ask):
    sheets = {
        (1, "CPU Usage by Database"): [
            ["Database Name", "CPU Time (ms)"],
            *map(list, ["a1", "a1", "A2", "z0"]),
        ],
        (1, "IO Usage By Database"): [
            ["Database Name", "Total I/O (MB)"],
            ["a", "0"],
            ["n", "-1"],
            [None, "3"],
        ],
    }
    expected = [
        (1, name, share, None, None)
        for name, share in [("a", 0.5), ("A", 0.5), ("z", 0.0)]
    ]
    assert_rows(ask(queries.database_load, sheet_rows=sheet_rows(sheets)), expected)


def test_volume_headroom_matches_longest_mount_point_in_latest_export(ask):
    sizes = b"d:\\a,100,10,TRUE\nD:\\a,100,256,false\nD:\\data\\b,5,,\nE:\\c,1,1,\nD:\\x,,1,"
    files = {
        export("Volume Info", version=0): b"volume_mount_point\nE:\\",
        export(
            "Volume Info"
        ): b"volume_mount_point,Available Size (GB)\nd:\\,2\nD:\\,1\nD:\\Data\\,\nF:\\,0",
        export(
            "File Sizes and Space", "db"
        ): b"Physical Name,Total Size in MB,growth,is_percent_growth\n"
        + sizes,
    }
    volumes = [
        ("D:\\", 1024.0, 2, 200.0, 12.0),
        ("D:\\DATA\\", None, 1, 5.0, 0.0),
        ("F:\\", 0.0, 0, 0.0, 0.0),
    ]
    assert_rows(
        ask(queries.volume_headroom, export_files=make_file_rows(files)),
        [("I", "H\\S", *row) for row in volumes],
    )


def test_largest_tables_breaks_ties_by_name_and_computes_share_over_all_tables(ask):
    records = [f"s,t{i:02},10" for i in range(11)] + [
        "s,t00,3",
        ",nameless,99",
        "s,none,0",
        "s,half,1.5",
    ]
    files = {
        export("Table Sizes", "db"): "\n".join(
            ["Schema Name,ObjectName,RowCount", *records]
        ).encode()
    }
    expected = [
        ("I", i + 1, "H\\S", "db", "s", f"t{i:02}", 10, 1 / 11) for i in range(10)
    ]
    assert_rows(
        ask(queries.largest_tables, export_files=make_file_rows(files)), expected
    )


def test_index_worklist_threshold_boundaries(ask):
    fragmentation_header = (
        b"Object Name,index_id,avg_fragmentation_in_percent,page_count\n"
    )
    usage_header = b"ObjectName,index_id,Writes,Total Reads\n"
    files = {
        export("Index Fragmentation", "db"): fragmentation_header
        + b"t,1,30,1000\nt,2,90,5000\nt,3,29.9,5000\nt,4,90,999",
        export("Overall Index Usage - Writes", "db"): usage_header
        + b"t,1,1,0\nt,2,1,0\nt,5,1,",
    }
    expected = [
        ("t", 1, 30.0, 1000, 1, 0, "rebuild"),
        ("t", 2, 90.0, 5000, 1, 0, "drop"),
    ]
    result_df = ask(queries.index_worklist, export_files=make_file_rows(files))
    assert_rows(result_df, [("I", "H\\S", "db", *row) for row in expected])


def test_setting_outliers_breaks_mode_ties_by_smallest_value(ask):
    settings = {1: ["7", "007"], 2: ["8"], 3: [None, "x"]}
    header = ["name", "value_in_use"]
    sheets = {
        (key, "Configuration Values"): [header, *(["s", v] for v in values)]
        for key, values in settings.items()
    }
    assert_rows(
        ask(queries.setting_outliers, sheet_rows=sheet_rows(sheets)),
        [(2, "s", 8, 7, 1, 2)],
    )


def test_setting_changes(ask):
    old_sheet = [["name", "value_in_use"], ["same", "1"], ["more", "1"], ["gone", "1"]]
    new_csv = b"name,value_in_use\nsame,01\nsame,1\nmore,2\nmore,1\ngone,\nnew,0"
    result_df = ask(
        queries.setting_changes,
        export_files=make_file_rows(
            {
                "I/Configuration Values.csv": new_csv,
                "J/Configuration Values.csv": new_csv,
            }
        ),
        workbook_files=[(1, "I_healthcheck_info.xlsx")],
        sheet_rows=sheet_rows({(1, "Configuration Values"): old_sheet}),
    )
    changes = [
        ("more", [1], [1, 2], "changed"),
        ("gone", [1], [], "removed"),
        ("new", [], [0], "added"),
    ]
    assert_rows(result_df, [("I", *change) for change in changes])


def test_backup_is_overdue_one_second_past_threshold(ask):
    sheet = [
        ["Database", "Recovery Model", "Last Full Backup", "Last Log Backup"],
        ["just", "FULL", "2/23/2024 12:00:00 PM", "2/29/2024 12:00:00 PM"],
        [None, "FULL", "2/23/2024 11:59:59 AM", "never"],
        ["future", "full", "1/1/2030 12:00:00 AM", None],
    ]
    rows = sheet_rows({(1, "Last Backup By Database"): sheet})
    expected = [
        (1, 6, "full", None, after(days=-7, seconds=-1), 604_801),
        (1, 6, "log", None, None, None),
    ]
    assert_rows(
        ask(queries.overdue_backups, workbook_files=[(1, "a.xlsx")], sheet_rows=rows),
        expected,
    )


def test_job_start_clashes_require_distinct_enabled_named_jobs(ask):
    header = [
        "Job Name",
        "Job Enabled",
        "Sched Enabled",
        "next_run_time",
        "next_run_date",
    ]
    jobs = [("b", "1", "0"), ("A", "01", "0"), ("off", "0", "0"), (None, "1", "0")]
    jobs += [("c", "1", "500"), ("c", "1", "500"), ("x", "1", "60"), ("y", "1", "60")]
    sheet = [
        header,
        *([name, enabled, "1", time, "20240229"] for name, enabled, time in jobs),
    ]
    result_df = ask(
        queries.job_start_clashes,
        sheet_rows=sheet_rows({(1, "SQL Server Agent Jobs"): sheet}),
    )
    assert_rows(result_df, [(1, datetime(2024, 2, 29), 2, "A", "b")])


def test_replica_lag_is_exact_and_requires_availability_group_name(ask):
    sheet = [
        [
            "AG Name",
            "database_name",
            "is_primary_replica",
            "last_hardened_lsn",
            "last_commit_time",
        ],
        ["g", "d", "TRUE", "9" * 37, "1/1/2024 12:00:00 AM"],
        ["g", "d", "true", "9" * 37, None],
        ["g", "d", "False", "9" * 36 + "8", "1/1/2024 12:00:05 AM"],
        [None, "d", "true", "5", None],
        [None, "d", "false", "4", None],
    ]
    result_df = ask(
        queries.replica_lag, sheet_rows=sheet_rows({(1, "AlwaysOn AG Status"): sheet})
    )
    assert_rows(
        result_df,
        [(1, 9, "g", "d", None, Decimal(1), -5), (1, 15, None, "d", None, None, None)],
    )


def test_fleet_waits_ranks_by_exact_sums_at_any_magnitude(ask):
    waits = {
        1: [["A", "10000000000.01"], ["B", "10000000000.04"]],
        2: [["D", "0.1"], ["D", " .2\t"], ["C", "3E-1"], [None, "9"], ["zero", "0"]],
        3: [["E", "9000000000000000.01"], ["F", "9000000000000000.02"]],
        4: [["G", "1e-99"], ["H", "18E15"]],
    }
    sheets = {
        (key, "Top Waits"): [["WaitType", "Wait_Sec"], *rows]
        for key, rows in waits.items()
    }
    actual = ask(queries.fleet_waits, sheet_rows=sheet_rows(sheets)).collect()
    assert {row.wait_type for row in actual if row.n_leading} == set("BCFH")
    shares = {row.wait_type: row.cumulative_share for row in actual}
    assert (
        sorted("ABEFH", key=shares.get) == list("HFEBA")
        and shares["G"] == 1
        and len(actual) == 8
    )


def test_column_profile(ask):
    sheets = {
        (1, "S"): [["a", "a", "b"], ["-1", "9"], ["😀😀😀"], ["2e1"], [None]],
        (2, "S"): [["a", None]],
    }
    expected = [
        ("a", 2, 4, 1, 2, -1.0, 20.0, 3),
        ("b", 1, 4, 4, 0, *[None] * 3),
        ("", 1, 0, 0, 0, *[None] * 3),
    ]
    assert_rows(
        ask(queries.column_profile, sheet_rows=sheet_rows(sheets)),
        [("S", *row) for row in expected],
    )
