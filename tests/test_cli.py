import json

import pytest

from fleetvitals import cli
from fleetvitals.reports.stored import StoredReports
from tests.comparison import assert_rows
from tests.faults import corrupt_files
from tests.tables import after, write_rows, write_tree
from tests.word_files import document, paragraph_xml


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "job_session", lambda _: spark)

    def run_command(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_builds_reports_from_directory_tree(spark, run, tmp_path):
    (tmp_path / "tree/INS1").mkdir(parents=True)
    (tmp_path / "tree/INS1/1-Waits.csv").write_text("type,seconds\nDISK,3\n")
    write_rows(
        tmp_path,
        "export_changes",
        [(1, "INS1", "2-Waits.csv", after(days=1), b"type\nLOCK")],
    )
    write_rows(tmp_path, "template_files", [(1, "HC_INS1.docx"), (2, "HC.docx")])
    write_rows(tmp_path, "template_runs", [(1, "body", 1, 1, "<waits>")])
    spec = {
        "spec_id": 1,
        "mapping_name": "mine",
        "spec_kind": "table",
        "placeholder": "<waits>",
        "sheet_name": "Waits",
    }
    (tmp_path / "specs.json").write_text(
        json.dumps([spec | {"column_indexes": [0]}], indent=2)
    )
    datasets = tmp_path / "datasets"
    reports = tmp_path / "reports"

    assert "1 rows" in run(
        "consolidate", "--tree", tmp_path / "tree", "--output", datasets
    )
    assert "2 rows" in run(
        "refresh",
        "--changes",
        tmp_path / "export_changes.parquet",
        "--output",
        datasets,
    )
    mapping_args = "--specs", tmp_path / "specs.json", "--mapping", "mine"
    summary = run(
        "report",
        "--datasets",
        datasets,
        "--templates",
        tmp_path,
        *mapping_args,
        "--output",
        reports,
    )
    assert summary == "1 reports, 1 templates skipped, 0 specs failed\n"
    cells = StoredReports.read(spark, str(reports)).shown_cells()
    assert_rows(
        cells.select("row_pos", "cell_text"), [(0, "type"), (1, "DISK"), (2, "LOCK")]
    )


def test_imports_word_templates_and_refreshes_reports(spark, run, tmp_path):
    (tmp_path / "word").mkdir()
    (tmp_path / "word/HC_INS1.DOCX").write_bytes(
        document(paragraph_xml("&lt;conn_", "count&gt;"))
    )
    for name in ("damaged.docx", "~$lock.docx", "notes.txt"):
        (tmp_path / "word" / name).write_text("not an archive")
    export = "Connection Counts by IP Address.csv"
    write_rows(tmp_path, "export_files", [(1, "INS1", export, after(days=0), b"n\n1")])
    write_rows(
        tmp_path, "export_changes", [(1, "INS1", export, after(days=1), b"n\n2")]
    )
    args = "--templates", tmp_path / "templates", "--output", tmp_path / "out"

    assert "2 templates, of which 1" in run(
        "import-templates", "--folder", tmp_path / "word", "--output", args[1]
    )
    assert "1 reports" in run(
        "health-check", "--files", tmp_path / "export_files.parquet", *args
    )
    assert "1 reports" in run(
        "refresh-reports", "--changes", tmp_path / "export_changes.parquet", *args
    )
    assert_rows(
        StoredReports.read(spark, f"{tmp_path}/out/reports")
        .shown_cells()
        .select("cell_text"),
        ["n", "2"],
    )
    assert "INS1" in run(
        "read-section",
        "--datasets",
        tmp_path / "out/datasets",
        "--section",
        export[:-4],
    )


def test_maintenance_commands_after_source_tree_changes(spark, run, tmp_path):
    export = "INS1/Connection Counts by IP Address.csv"
    tree = write_tree(tmp_path / "tree", {export: b"n\n1"})
    datasets = tmp_path / "out/datasets"
    write_rows(tmp_path, "template_files", [(1, "HC_INS1.docx")])
    write_rows(
        tmp_path,
        "template_runs",
        [(1, "body", 1, 1, "<conn_"), (1, "body", 1, 2, "count>")],
    )
    args = (
        "--tree",
        tree,
        "--templates",
        tmp_path / "mended",
        "--output",
        tmp_path / "out",
    )

    assert "1 placeholders joined" in run(
        "mend-templates", "--templates", tmp_path, "--output", tmp_path / "mended"
    )
    run("health-check", *args)
    write_tree(tmp_path / "tree", {export: b"n\n2"})
    assert "0 exports added, 1 changed, 0 removed" in run("refresh-reports", *args)
    assert "0 exports added, 0 changed, 0 removed" in run(
        "sync", "--tree", tree, "--output", datasets
    )
    assert run("compact", "--refreshes-only", "--output", datasets).startswith(
        "Compacted"
    )
    assert run("compact", "--output", datasets).startswith("Compacted")
    assert run("compact", "--output", datasets).startswith("Already compact")
    run("expire", "--output", tmp_path / "out")
    assert_rows(
        StoredReports.read(spark, f"{tmp_path}/out/reports")
        .shown_cells()
        .select("cell_text"),
        ["n", "2"],
    )


def test_verify_fails_until_corrupt_files_are_repaired(run, tmp_path):
    args = (
        "--tree",
        write_tree(tmp_path / "tree", {"A/S.csv": b"n\n1"}),
        "--output",
        tmp_path / "out",
    )
    run("consolidate", *args)
    corrupt_files(tmp_path.glob("out/contents/*/*.parquet"))
    with pytest.raises(SystemExit, match="1 exports are damaged"):
        run("verify", "--datasets", tmp_path / "out")
    assert "0 removed, 1 repaired" in run("sync", "--repair", *args)
    assert "intact" in run("verify", "--datasets", tmp_path / "out", "--instance", "A")


def test_load_and_stream_commands(spark, run, tmp_path):
    write_rows(tmp_path, "export_files", [(1, "A", "S.csv", after(days=0), b"n\n1\nx")])
    write_rows(
        tmp_path,
        "backup_sets",
        [{"database_name": "d", "finished_at": after(days=0)}, {}],
    )
    files = tmp_path / "export_files.parquet"
    backups = tmp_path / "backup_sets.parquet"
    args = "--section", "S", "--field", "size", "n", "long"
    assert "1 records loaded, 1 rej" in run(
        "load-section", "--files", files, *args, "--output", tmp_path / "typed"
    )
    assert "1 backups in the history, 1 rows" in run(
        "load-backups", "--backups", backups, "--output", tmp_path / "log"
    )
    assert "0 cpu_samples" in run(
        "load-history", "--files", files, "--output", tmp_path / "history"
    )

    spark.read.parquet(str(files)).write.parquet(str(tmp_path / "landing"))
    run(
        "stream",
        "readiness",
        "--source",
        tmp_path / "landing",
        "--output",
        tmp_path / "stream",
    )
    assert (
        "Volume Info"
        in spark.read.parquet(str(tmp_path / "stream/readiness")).first().waiting_for
    )


def test_lists_queries_and_writes_query_results(spark, run, sample_fleet, tmp_path):
    assert "cpu_usage_chart" in run("list")
    run(
        "query",
        "discover_instances",
        "--data",
        sample_fleet,
        "--output",
        tmp_path / "result",
    )
    assert not spark.read.parquet(str(tmp_path / "result")).isEmpty()


def test_report_rejects_unknown_mapping(run, sample_fleet, tmp_path):
    with pytest.raises(SystemExit, match="no mapping"):
        run(
            "report",
            "--workbooks",
            sample_fleet,
            "--templates",
            sample_fleet,
            "--mapping",
            "nope",
            "--output",
            tmp_path,
        )
