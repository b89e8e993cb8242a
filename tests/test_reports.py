from dataclasses import replace
from datetime import date

import pytest

from fleetvitals.plans.shipped import MAPPINGS
from fleetvitals.plans.specs import ChartSpec, TableSpec, load_specs
from fleetvitals.reports import build, end_to_end
from fleetvitals.reports.build import Layout, ReportJob
from fleetvitals.reports.charts import build_chart_slices
from fleetvitals.reports.pairing import pair_templates
from fleetvitals.reports.queries import refresh_reports
from fleetvitals.reports.resolution import resolve
from fleetvitals.reports.stored import StoredReports
from fleetvitals.reports.tables import table_grids
from fleetvitals.reports.typed_views import read_top_n_chart, read_limited_table
from fleetvitals.sources.tables import read_table
from fleetvitals.sql_definitions import assemble_sql, definition
from tests.comparison import assert_rows, find_plan_nodes, plan_of, run_sql
from tests.faults import Stopped, inject_failure, snapshot_files
from tests.tables import after

RUN_DATE = date(2024, 1, 2)
DISKS = [["mount", "fs", "gb"], ["Y:", "ext", "30"], ["X:", None, "10"]]
SPECS = [
    TableSpec(1, "<missing>", "Other"),
    TableSpec(2, "<first>", "Disks", (0,), max_rows=1),
    TableSpec(3, "<second>", "Disks", (2,)),
    ChartSpec(4, "<pie>", "Disks", value_col=2),
    ChartSpec(5, "<pie2>", "Disks", "Largest", value_col=2, top_n=1),
    ChartSpec(6, "<empty>", "Disks"),
]


def test_table_grids_apply_column_selection_transpose_and_row_limit(make):
    sheets = {
        (1, "Disks"): DISKS,
        (1, "Odd"): [
            ["name", "n"],
            [None, "1"],
            ["Finance", "2"],
            ["a", "3"],
            ["a", "4", "5"],
        ],
    }
    workbooks = make.workbooks(["w.xlsx"], sheets | {(1, "Empty"): [["a", "b"]]})
    full_grid = [DISKS[0], DISKS[1], ["X:", "nan", "10"]]
    cases = [
        (("Disks", (2, 0, 9)), [["gb", "mount"], ["30", "Y:"], ["10", "X:"]]),
        (
            ("Disks", (-1, 0, 0), False, 1),
            [["gb", "mount", "mount"], ["30", "Y:", "Y:"]],
        ),
        (("Disks", (-4,)), []),
        (("Disks",), full_grid),
        (("Disks", (), False, -1), full_grid[:2]),
        (
            ("Disks", (), True),
            [["mount", "Y:", "X:"], ["fs", "ext", "nan"], ["gb", "30", "10"]],
        ),
        (("Disks", (), True, 1), [["mount", "Y:", "X:"], ["fs", "ext", "nan"]]),
        (("Odd", (), True), [["name", "a", "a"], ["n", "3", "4"]]),
        (("Empty", (), True), [["index"], ["a"], ["b"]]),
    ]
    specs = [
        TableSpec(spec_id, f"<{spec_id}>", *options)
        for spec_id, (options, _) in enumerate(cases)
    ]
    expected = [
        (1, spec_id, row_pos, col_pos, text)
        for spec_id, (_, grid) in enumerate(cases)
        for row_pos, row in enumerate(grid)
        for col_pos, text in enumerate(row, start=1)
    ]
    assert_rows(
        table_grids(
            workbooks.sheet_rows,
            resolve(workbooks.files, workbooks.sheet_rows, specs),
            specs,
        ),
        expected,
    )


def test_chart_applies_top_n_before_filtering_invalid_rows(make):
    rows = [
        ["a", "30"],
        ["b", "0"],
        [None, "5"],
        ["c", "junk"],
        ["NONE", "9"],
        ["d", "-1"],
        [" nan ", "10"],
        ["f", "60"],
    ]
    workbooks = make.workbooks(["w.xlsx"], {(1, "S"): [["label", "value"], *rows]})
    specs = [ChartSpec(top_n, f"<{top_n}>", "S", top_n=top_n) for top_n in (0, 7, 10)]
    slices = build_chart_slices(
        workbooks.sheet_rows,
        resolve(workbooks.files, workbooks.sheet_rows, specs),
        specs,
    )
    expected = [
        (7, 1, "a", 0.75),
        (7, 2, " nan ", 0.25),
        (10, 1, "a", 0.3),
        (10, 2, " nan ", 0.1),
        (10, 3, "f", 0.6),
    ]
    assert_rows(slices.select("spec_id", "pos", "label", "share"), expected)


def test_pairs_templates_with_workbooks_by_keyword(make):
    names = [
        "HC_INS10.DOCX",
        "HC_INS1.docx",
        "HC_INS2.docx",
        "HC_INSTALL_INS1.docx",
        "HC_ins1.docx",
        "~$HC_INS1.docx",
    ]
    workbooks = make.table(
        "workbook_files",
        [(1, "INS1_info.xlsx"), (2, "INS10_info.xlsx"), (3, "~$INS2_info.xlsx")],
    )
    pairs = pair_templates(make.table("template_files", enumerate(names)), workbooks)
    expected = [
        (0, "INS10", 2, 1, None),
        (1, "INS1", 2, 2, None),
        (2, "INS2", None, None, "no_workbook"),
        (3, "INSTALL", None, None, "no_workbook"),
        (4, None, None, None, "no_keyword"),
    ]
    assert_rows(
        pairs.select("template_id", "keyword", "workbook_id", "n_candidates", "reason"),
        expected,
    )


def test_full_layout(spark, make, tmp_path):
    paragraphs = [
        ("body", "<second> <fir", "st> <pie>"),
        ("body", "<missing> <empty> <collect_", "date>"),
        ("body", "See <pie<pie>2><pie>"),
        ("body", "<pie> <pie2>"),
        ("body", "<first>"),
        ("footer", "<first> <collect_date>"),
        ("header", "<collect_date>"),
    ]
    templates = make.templates({"INS1.docx": paragraphs, "INS2.docx": paragraphs})
    ReportJob(
        templates, make.workbooks(["INS1.xlsx"], {(1, "Disks"): DISKS}), SPECS, RUN_DATE
    ).run(str(tmp_path))

    reports = StoredReports.read(spark, str(tmp_path))
    blocks = [
        (1, None, "<first>", []),
        (2, "<missing> <empty> <collect_date>", None, []),
        (3, "See ", None, ["<pie>", "<pie2>"]),
        (4, "<pie> <pie2>", None, []),
        (5, None, "<first>", []),
        (6, "<first> 01.2024", None, []),
        (7, "<collect_date>", None, []),
    ]
    assert_rows(
        reports.blocks.select(
            "block_pos", "block_text", "table.placeholder", "charts.placeholder"
        ),
        blocks,
    )
    cells = [
        ("INS1.docx", block_pos, text)
        for block_pos in (1, 5)
        for text in ("mount", "Y:")
    ]
    assert_rows(
        reports.shown_cells().select("report_name", "block_pos", "cell_text"), cells
    )
    slices = [(3, "Disks", 0.75), (3, "Disks", 0.25), (3, "Largest", 1.0)]
    assert_rows(reports.shown_slices().select("block_pos", "title", "share"), slices)
    outcomes = [
        ("no_sheet", 0),
        ("placed", 4),
        ("displaced", 0),
        ("placed", 2),
        ("placed", 1),
        ("empty_chart", 0),
    ]
    assert_rows(reports.outcome_sizes().select("outcome", "n_items"), outcomes)
    assert_rows(reports.failed_specs().select("placeholder"), [("<missing>",)])
    assert_rows(reports.skipped_templates(), [(2, "INS2.docx", "INS2", "no_workbook")])


def test_run_one_with_append_layout(make, tmp_path):
    templates = make.templates(
        {
            "any.docx": [("body", "See <first><second> <pie> <collect_date>")],
            "INS1.docx": [],
        }
    )
    job = ReportJob(
        templates,
        make.workbooks(["INS1.xlsx"], {(1, "Disks"): DISKS}),
        SPECS,
        RUN_DATE,
        Layout.APPEND,
    )
    blocks = (
        job.run_one("any.docx", "INS1.xlsx", str(tmp_path)).report("any.docx").blocks
    )
    expected = [
        (0, "See  <pie> <collect_date>", None),
        (1, None, "<second>"),
        (2, None, "<first>"),
    ]
    assert_rows(blocks.select("sub_pos", "block_text", "table.placeholder"), expected)
    with pytest.raises(FileNotFoundError, match="other"):
        job.run_one("any.docx", "other.xlsx", str(tmp_path))


def test_single_report_is_rebuilt_atomically_and_read_independently(
    spark, make, tmp_path
):
    def summarize_report(name: str) -> tuple[list, int]:
        report = StoredReports.read(spark, output_dir).report(name)
        assert report.shown_cells().count() == len(cells := report.cells.collect())
        return sorted(cell.cell_text for cell in cells), report.slices.count()

    body = [("body", "<first>"), ("body", "<pie>")]
    templates = make.templates(
        {
            "a_INS1.docx": body,
            "b_INS1.docx": body,
            "c_INS1.docx": [("body", "<second>")],
        }
    )
    workbooks = make.workbooks(
        ["INS1.xlsx", "INS2.xlsx"], {(1, "Disks"): DISKS, (2, "Disks"): DISKS[:1]}
    )
    job = ReportJob(templates, workbooks, SPECS, RUN_DATE)
    output_dir = str(tmp_path)
    job.run(output_dir)
    before = snapshot_files(tmp_path)
    updated_job = replace(job, specs=[TableSpec(2, "<first>", "Disks", (1,))])

    with inject_failure(build, "table_grids"):
        with pytest.raises(Stopped):
            updated_job.run_one("a_INS1.docx", "INS1.xlsx", output_dir)
        with pytest.raises(Stopped):
            updated_job.run(output_dir)
    assert summarize_report("a_INS1.docx") == (["Y:", "mount"], 2)

    for _ in range(2):
        reports = updated_job.run_one("a_INS1.docx", "INS1.xlsx", output_dir)
    assert summarize_report("a_INS1.docx") == (["ext", "fs", "nan"], 0)
    assert summarize_report("b_INS1.docx") == (["Y:", "mount"], 2)
    assert_rows(
        reports.failed_specs().select("report_name"),
        [("b_INS1.docx",), ("c_INS1.docx",)],
    )
    assert before.items() < snapshot_files(tmp_path).items()
    scans = find_plan_nodes(
        plan_of(reports.report("c_INS1.docx").shown_cells()), "Scan parquet"
    )
    assert {
        "EqualTo(workbook_id,1)" in scan for scan in scans if "/cells/" in scan
    } == {True}
    with pytest.raises(KeyError):
        reports.report("unknown.docx")


def test_refresh_rebuilds_only_stale_reports_and_recovers_from_failure(
    spark, make, tmp_path
):
    instances = ["INS1", "INS2", "INS3", "INS40"]
    files = make.files({f"{name}/Disks.csv": b"mount\n7" for name in instances})
    names = ["INS1.docx", "INS2.docx", "INS3.docx", "INS4.docx", "INS5.docx"]
    job_args = (
        make.templates(dict.fromkeys(names, [("body", "<first>")])),
        SPECS,
        RUN_DATE,
        str(tmp_path),
    )
    events = [("INS2", "x-Disks.csv", b"mount\n.5"), ("INS3", "Disks.csv", None)]
    events += [("AINS4", "Disks.csv", b"mount\n7"), ("INS5", "Disks.csv", b"mount")]
    changes = make.table(
        "export_changes",
        [(i, *event[:2], after(days=1), event[2]) for i, event in enumerate(events)],
    )
    before = end_to_end.run_health_check(files, *job_args)

    with inject_failure(build, "table_grids"), pytest.raises(Stopped):
        end_to_end.refresh_health_check(changes, *job_args)
    assert StoredReports.read(spark, f"{tmp_path}/reports").shown_cells().count() == 8
    reports = end_to_end.refresh_health_check(changes, *job_args)
    assert_rows(
        reports.cells_changed_since(before).select(
            "template_id", "old.cell_text", "new.cell_text", "new.workbook_id"
        ),
        [(2, "7", "7.0", "INS2"), (3, "mount", None, None), (3, "7", None, None)]
        + [
            (4, "mount", "mount", "AINS4"),
            (4, "7", "7", "AINS4"),
            (5, None, "mount", "INS5"),
        ],
    )
    assert_rows(
        reports.templates.filter("revision = 0").select("report_name"), [("INS1.docx",)]
    )
    assert_rows(reports.skipped_templates().select("file_name"), [("INS3.docx",)])

    refreshed_snapshot = snapshot_files(tmp_path)
    end_to_end.refresh_health_check(changes, *job_args)
    assert snapshot_files(tmp_path) == refreshed_snapshot
    remaining_reports = end_to_end.refresh_health_check(
        changes, job_args[0].named("INS1.docx"), *job_args[1:]
    )
    assert_rows(remaining_reports.blocks.select("report_name"), [("INS1.docx",)])


def test_typed_views_support_large_row_limits(make, everything_is_hot):
    sheets = make.sheets(
        {(1, "S"): [["label", "value"], *(["x", "1", "beyond"] for _ in range(5001))]}
    )
    table = read_limited_table(
        sheets,
        TableSpec(1, "<t>", "S", (1, 2), max_rows=5000),
        value="long",
        beyond="string",
    )
    assert_rows(table, [(1, pos, 1, None) for pos in range(1, 5001)])
    chart = read_top_n_chart(sheets, ChartSpec(2, "<c>", "S", top_n=1000))
    assert_rows(chart.select("pos", "share"), [(pos, 0.001) for pos in range(1, 1001)])


def test_failed_health_check_resumes_from_report_stage(spark, make, tmp_path):
    files = make.files(
        {"INS1/Disks.csv": b"mount,fs,gb\n<collect_date>,ext, 007\nX:,,2.50"}
    )
    inputs = (
        files,
        make.templates({"INS1.docx": [("body", "<first>"), ("body", "<second>")]}),
        SPECS,
        RUN_DATE,
    )
    with inject_failure(build, "table_grids"), pytest.raises(Stopped):
        end_to_end.run_health_check(*inputs, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        StoredReports.read(spark, f"{tmp_path}/reports")
    with inject_failure(end_to_end, "consolidate"):
        reports = end_to_end.run_health_check(*inputs, str(tmp_path), resume=True)
    assert_rows(
        reports.shown_cells().select("cell_text"),
        [("mount",), ("01.2024",), ("gb",), ("7.0",), ("2.5",)],
    )


def test_refresh_reports_matches_diff_of_two_full_builds(spark, sample_fleet):
    new_sql = assemble_sql(
        "-- uses: files_after_changes as export_files, exports_to_reports\nFROM exports_to_reports"
    )
    old, new = (
        {row[:4]: row[4:] for row in run_sql(statement, sample_fleet)[1]}
        for statement in (definition("exports_to_reports"), new_sql)
    )
    joined = [
        (key, old.get(key, [None] * 3), new.get(key, [None] * 3))
        for key in old.keys() | new.keys()
    ]
    expected = [
        (*key, b[1] or a[1], a[0], b[0], a[2], b[2])
        for key, a, b in joined
        if (a[0], a[2]) != (b[0], b[2])
    ]
    assert expected
    assert_rows(refresh_reports(spark, sample_fleet), expected)


@pytest.mark.parametrize("name", MAPPINGS)
def test_builtin_mappings_match_stored_specs(spark, sample_fleet, name):
    stored = load_specs(read_table(spark, sample_fleet, "report_specs"), name)
    builtin, stored = (
        [replace(spec, spec_id=0) for spec in specs if spec.sheet_name]
        for specs in (MAPPINGS[name], stored)
    )
    assert builtin == stored
