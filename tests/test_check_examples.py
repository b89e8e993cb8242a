"""Test ingestion checks, report audits and typed views on small synthetic inputs with hand-computed results."""

import pytest

from fleetvitals.ingest import queries as ingest
from fleetvitals.reports import queries as reports
from tests.comparison import assert_rows
from tests.tables import NOON, make_file_rows, sheet_rows, make_partial_rows

SPEC_COLUMNS = "spec_id mapping_name spec_kind placeholder sheet_name"
WORKBOOKS = [(1, "INS1.xlsx"), (2, "INS2.xlsx")]
CHART_SHEETS = sheet_rows(
    {
        (1, "S"): [["l", "v"], ["a", "1"], [None, "2"], ["b", "x"], ["a", "3"]],
        (2, "S"): [["l", "v"], ["a", "0"]],
    }
)
CHART_SPEC_ROWS = make_partial_rows(
    f"{SPEC_COLUMNS} top_n", (1, "custom", "chart", "<c>", "S", 3)
)


def test_discovers_instance_directories(ask):
    files = {
        "loose.csv": b"x",
        "A/a.csv": b"abc",
        "A/0.csv": b"",
        "A/.a.csv": b"x",
        "A/b/c.csv": b"x",
        "a/A.CSV": b"x",
    }
    expected = [("A", 2, 3, NOON, 2, "A_healthcheck_info"), ("a", 0, 0, None, 1, None)]
    assert_rows(
        ask(ingest.discover_instances, export_files=make_file_rows(files)), expected
    )


def test_row_counts_roll_up_across_grains(ask):
    files = {
        "A/1-S.csv": b'h\n"two\nlines"\n\n \nNULL',
        "A/2-S.csv": b"",
        "B/S.csv": b"h",
    }
    assert_rows(
        ask(ingest.row_counts, export_files=make_file_rows(files)),
        [
            ("file", "A", "S", "1-S.csv", 1, 0, 2),
            ("file", "A", "S", "2-S.csv", 1, 1, 0),
            ("file", "B", "S", "S.csv", 1, 0, 0),
            ("section", "A", "S", None, 2, 1, 2),
            ("section", "B", "S", None, 1, 0, 0),
            ("instance", "A", None, None, 2, 1, 2),
            ("instance", "B", None, None, 1, 0, 0),
            ("fleet", None, None, None, 3, 1, 2),
        ],
    )


def test_section_coverage_uses_first_matching_status(ask):
    specs = make_partial_rows(
        SPEC_COLUMNS,
        *(
            (n, "full", "table", f"<{n}>", name)
            for n, name in enumerate([*"MUPEOO", None])
        ),
    )
    files = {
        "A/m.csv": b"h\n1",
        "A/U.csv": b"",
        "A/P.csv": b"",
        "A/2-P.csv": b"h",
        "A/E.csv": b"h",
        "A/O.csv": b"h\n1",
    }
    expected = [
        ("M", 0, 0, 0, "missing"),
        ("U", 1, 1, 0, "unreadable"),
        ("P", 2, 1, 0, "partial"),
    ]
    expected += [("E", 1, 0, 0, "empty"), ("O", 1, 0, 1, "ok")]
    result_df = ask(
        ingest.section_coverage, export_files=make_file_rows(files), report_specs=specs
    )
    assert_rows(result_df, [("A", *row) for row in expected])


def test_layout_drift_breaks_baseline_ties_by_first_file(ask):
    result_df = ask(
        ingest.layout_drift,
        export_files=make_file_rows(
            {"B/S.csv": b"z,y,x", "A/S.csv": b"x,,z", "C/S.csv": b""}
        ),
    )
    drifted_row = (
        "S",
        ["x", "Unnamed: 1", "z"],
        1,
        1,
        False,
        ["y"],
        ["Unnamed: 1"],
        True,
    )
    assert_rows(
        result_df, [("S", ["z", "y", "x"], 1, 1, True, [], [], False), drifted_row]
    )


def test_counts_duplicates_within_inclusive_row_limit(ask):
    files = {
        "A/1-S.csv": b"a,b\n" + b"1,\n" * 49,
        "A/2-S.csv": b"b,a\nNULL,1\n,1\n,1 ",
        "A/T.csv": b"a",
    }
    assert_rows(
        ask(ingest.repeated_records, export_files=make_file_rows(files)),
        [("A", "S", 52, 2, 51, 1, 49)],
    )


def test_unfilled_tokens_reports_each_cause(ask):
    body_runs = [
        ("body", 1, 1, "<c>"),
        ("body", 2, 1, "<c><t><t> <T> <a-b> <collect_"),
        ("body", 2, 2, "date>"),
    ]
    result_df = ask(
        reports.unfilled_tokens,
        template_files=[(1, "INS1.docx")],
        template_runs=[
            (1, *run) for run in [*body_runs, ("header", 1, 1, "<collect_date><t>")]
        ],
        workbook_files=WORKBOOKS,
        sheet_rows=CHART_SHEETS,
        report_specs=make_partial_rows(
            SPEC_COLUMNS,
            (1, "full", "table", "<t>", None),
            (2, "full", "chart", "<c>", "S"),
        ),
    )
    expected_body = [
        ("<c>", 1, "repeated_chart"),
        ("<t>", 2, "no_data"),
        ("<T>", 1, "unknown"),
        ("<collect_date>", 1, "split"),
    ]
    expected_header = [
        (1, "header", 1, token, 1, "wrong_region")
        for token in ("<collect_date>", "<t>")
    ]
    assert_rows(
        result_df, [*((1, "body", 2, *row) for row in expected_body), *expected_header]
    )


def test_misplaced_columns_breaks_baseline_ties_by_first_workbook(ask):
    sheets = sheet_rows({(1, "S"): [["b", "c", "d"]], (2, "S"): [[None, "b"]]})
    specs = make_partial_rows(SPEC_COLUMNS, (1, "full", "table", "<t>", "S"))
    result_df = ask(
        reports.misplaced_report_columns,
        workbook_files=WORKBOOKS,
        sheet_rows=sheets,
        report_specs=specs,
    )
    assert_rows(
        result_df,
        [(2, 1, 1, "b", "", 1), (2, 1, 2, "c", "b", None), (2, 1, 3, "d", None, None)],
    )


def test_chart_audits_report_plotted_and_excluded_rows(ask):
    tables = {
        "workbook_files": WORKBOOKS,
        "sheet_rows": CHART_SHEETS,
        "report_specs": CHART_SPEC_ROWS,
    }
    assert_rows(
        ask(reports.slice_counts, **tables),
        [(1, 1, 4, 2, 1, True, 0.25), (2, 1, 1, 0, 0, False, None)],
    )
    expected_pairs = [
        (1, 1, 1, "a", 1.0, "drawn"),
        (1, 1, 2, None, 2.0, "no_label"),
        (1, 1, 3, "b", 0.0, "not_positive"),
    ]
    assert_rows(
        ask(reports.label_value_pairs, **tables),
        [*expected_pairs, (2, 1, 1, "a", 0.0, "not_positive")],
    )


def test_classifies_files_by_report_eligibility(ask):
    templates = enumerate(["a_INS.DOCX", "b_INS1.docx", "~$b_INS1.docx", "INS2.doc"])
    assert_rows(
        ask(
            reports.eligible_artifacts,
            template_files=templates,
            workbook_files=WORKBOOKS,
        ).drop("kind"),
        [
            ("a_INS.DOCX", "eligible", 1),
            ("b_INS1.docx", "eligible", 1),
            ("~$b_INS1.docx", "lock_file", 0),
        ]
        + [
            ("INS2.doc", "other_extension", 0),
            ("INS1.xlsx", "eligible", 2),
            ("INS2.xlsx", "eligible", 0),
        ],
    )


def test_prunes_invalid_volume_names_and_keeps_duplicates_separate(ask):
    sheet = [
        ["mount", "fs"],
        ["C:", "x", "beyond"],
        [None, "y"],
        ["FiNANce", "y"],
        [" ", "y"],
        ["C:"],
    ]
    rows = sheet_rows({(1, "Volume Info"): sheet, (2, "Volume Info"): sheet[:1]})
    assert_rows(
        ask(reports.volume_info, sheet_rows=rows),
        [(1, 1, 1, "fs", "C:", "x"), (1, 1, 2, "fs", "C:", "nan")],
    )
    specs = make_partial_rows(
        f"{SPEC_COLUMNS} is_transposed",
        (1, "full", "table", "<t>", "Volume Info", True),
    )
    pruned_df = ask(
        reports.prune_headers,
        workbook_files=WORKBOOKS,
        sheet_rows=rows,
        report_specs=specs,
    )
    assert_rows(pruned_df.select("workbook_id", "row_no"), [(1, 6), (1, 9), (1, 12)])


# Each input cell holds its column index, so the expected values show which columns each table selects.
@pytest.mark.parametrize(
    ("query", "sheet", "values"),
    [
        (reports.file_size, "File Sizes and Space", ("0", "1", 2.0, 3.0, 4, "5", 7)),
        (
            reports.fileio,
            "IO Stats By File",
            ("0", "1", 2, "3", "4", 5.0, 6, 7, 8, 9, 10.0, 11.0, 12, *[None] * 6),
        ),
        (
            reports.conn_count,
            "Connection Counts by IP Address",
            ("0", "1", "2", "3", 4),
        ),
        (reports.cpu_usage, "CPU Usage by Database", (0, "1", 3.0)),
        (reports.io_usage, "IO Usage By Database", (0, "1", 3.0)),
        (reports.buffer_usage, "Total Buffer Usage by Database", (0, "1", 3.0)),
        (reports.top_worker, "Top Worker Time Queries", ("0", "1", 2, 4)),
        (reports.missing_index, "Missing Indexes", ("2", "5", "6", "7", 9)),
        (reports.agent_job, "SQL Server Agent Jobs", ("0", "1", "2", "3", 4, 8, 9)),
        (reports.recent_bk, "Recent Full Backups", ("2", "3", 4, 5, "11")),
    ],
)
def test_report_table_limits_to_fifty_rows_and_selects_columns_by_position_within_sheet_width(
    ask, query, sheet, values
):
    rows = [["any"] * 13, [None], *[list(map(str, range(20)))] * 50]
    result_df = ask(
        query,
        sheet_rows=sheet_rows(
            {(1, sheet): rows, (2, sheet): rows[:1], (3, sheet.lower()): rows}
        ),
    )
    assert_rows(
        result_df,
        [(1, 1, *[None] * len(values)), *((1, pos, *values) for pos in range(2, 51))],
    )


@pytest.mark.parametrize(
    ("query", "title"),
    [
        (reports.cpu_usage_chart, "Chart 1. CPU Usage by Database"),
        (reports.io_usage_chart, "Chart 2. IO Usage By Database"),
        (reports.buffer_usage_chart, "Chart 3. Total Buffer Usage by Database"),
    ],
)
def test_chart_limits_to_ten_rows_before_filtering(ask, query, title):
    points = [
        ("a", "1"),
        (None, "5"),
        ("NONE", "5"),
        *[("idle", "0")] * 6,
        ("a", "3"),
        ("eleventh", "9"),
    ]
    rows = [list("wxyz"), *([None, label, None, value] for label, value in points)]
    result_df = ask(query, sheet_rows=sheet_rows({(1, title.partition(". ")[2]): rows}))
    assert_rows(
        result_df, [(1, 1, title, "a", 1.0, 0.25), (1, 2, title, "a", 3.0, 0.75)]
    )
