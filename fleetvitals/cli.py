"""Consolidate diagnostic exports, build health-check reports and analyse a fleet of database servers."""

import argparse
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.history.backup_history import BackupHistory
from fleetvitals.history.collections import TABLE_SOURCES, HistoryStore
from fleetvitals.ingest.consolidate import consolidate, consolidate_tree, refresh
from fleetvitals.ingest.integrity import find_corrupt_exports
from fleetvitals.ingest.store import TARGET_FILE_BYTES, DatasetStore
from fleetvitals.ingest.sync import sync_tree
from fleetvitals.ingest.typed_sections import (
    Field,
    load_section,
    load_tree_section,
    read_section,
)
from fleetvitals.plans.shipped import MAPPINGS
from fleetvitals.plans.specs import Spec, load_specs, get_sheet_names
from fleetvitals.queries import discover_queries
from fleetvitals.reports.build import Layout, ReportJob
from fleetvitals.reports.end_to_end import (
    load_workbooks,
    build_reports,
    get_health_check_folders,
    refresh_health_check,
    update_reports,
)
from fleetvitals.reports.inputs import Templates, Workbooks
from fleetvitals.reports.mending import mend_templates
from fleetvitals.reports.stored import StoredReports
from fleetvitals.retention import expire_output
from fleetvitals.session import job_session
from fleetvitals.sources.storage import materialize
from fleetvitals.sources.tables import SCHEMAS
from fleetvitals.sources.word_documents import import_templates
from fleetvitals.streaming.cpu import CpuAlerts, CpuWindows
from fleetvitals.streaming.exports import ExportIngestion, FileState, ReportReadiness
from fleetvitals.streaming.jobs import watch_folder

Arguments = argparse.Namespace

_STREAMS = {
    "exports": (ExportIngestion, "export_files"),
    "file-state": (FileState, "export_changes"),
    "readiness": (ReportReadiness, "export_files"),
    "cpu-windows": (CpuWindows, "cpu_samples"),
    "cpu-alerts": (CpuAlerts, "cpu_samples"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28}{query.__doc__}")
    else:
        arguments.run(job_session(f"fleetvitals {arguments.command}"), arguments)


def _run_consolidate(spark: SparkSession, arguments: Arguments) -> None:
    """Merge each instance's exports into a stored dataset."""
    _print_dataset_summary(_consolidate_input(spark, arguments, arguments.output))


def _run_refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Apply change events to the stored datasets in the output folder."""
    store = DatasetStore(spark, arguments.output)
    if not refresh(
        store, _read_input_table(spark, "export_changes", arguments.changes)
    ):
        print("The datasets already hold these changes.")
    _print_dataset_summary(store)


def _run_sync(spark: SparkSession, arguments: Arguments) -> None:
    """Sync the stored datasets in the output folder with their export tree, reading only changed files."""
    store = DatasetStore(spark, arguments.output)
    _sync_datasets(store, arguments.tree, arguments.instance, arguments.repair)
    _print_dataset_summary(store)


def _run_compact(spark: SparkSession, arguments: Arguments) -> None:
    """Compact the stored datasets in the output folder, or only the data added by refreshes, to the target file size."""
    store = DatasetStore(spark, arguments.output, arguments.file_mb << 20)
    compacted = (
        store.compact_refreshes() if arguments.refreshes_only else store.compact()
    )
    *_, ledger = store.ledgers().values()
    print(
        f"{'Compacted' if compacted else 'Already compact'}: {ledger.bytes_stored} bytes, {ledger.data_files} files"
    )


def _run_verify(spark: SparkSession, arguments: Arguments) -> None:
    """Verify stored datasets against their manifest. If any exports are corrupt, list them and fail."""
    store = DatasetStore(spark, arguments.datasets)
    corrupt_df = materialize(
        find_corrupt_exports(
            store.of_instance(arguments.instance) if arguments.instance else store
        ),
        "damaged",
    )
    if n_corrupt := corrupt_df.count():
        _write_or_show(corrupt_df, arguments)
        raise SystemExit(
            f"{n_corrupt} exports are damaged. 'sync --repair' reads them again from their tree."
        )
    print("All exports are intact.")


def _run_expire(spark: SparkSession, arguments: Arguments) -> None:
    """Expire superseded and incomplete datasets and reports, and print the folders that can now be deleted."""
    for folder, size in expire_output(spark, arguments.output).left.items():
        print(f"{size}\t{folder}")


def _run_repair_templates(spark: SparkSession, arguments: Arguments) -> None:
    """Merge placeholders that an editor has split across text runs, and write the repaired templates."""
    templates = Templates.read(spark, arguments.templates)
    repaired_df = mend_templates(templates.runs, arguments.output, templates.files)
    print(f"{repaired_df.agg(F.sum('n_joined')).first()[0] or 0} placeholders joined")


def _run_import_templates(spark: SparkSession, arguments: Arguments) -> None:
    """Import a folder of Word templates into the template_files and template_runs tables."""
    imported = import_templates(spark, arguments.folder, arguments.output)
    n_unreadable = imported.unreadable.count()
    print(
        f"{imported.files.count() + n_unreadable} templates, of which {n_unreadable} could not be read"
    )


def _run_report(spark: SparkSession, arguments: Arguments) -> None:
    """Fill the templates from workbooks or stored datasets."""
    specs = _specs(spark, arguments)
    if arguments.datasets:
        workbooks = load_workbooks(DatasetStore(spark, arguments.datasets), specs)
    else:
        workbooks = Workbooks.read(spark, arguments.workbooks)
    layout = Layout(
        arguments.layout or ("append" if arguments.mapping == "basic" else "replace")
    )
    job = ReportJob(
        Templates.read(spark, arguments.templates),
        workbooks,
        specs,
        arguments.date,
        layout,
    )
    _print_report_summary(
        job.run_one(*arguments.only, arguments.output)
        if arguments.only
        else job.run(arguments.output)
    )


def _run_health_check(spark: SparkSession, arguments: Arguments) -> None:
    """Consolidate the exports and build the reports in one run."""
    report_args = (
        Templates.read(spark, arguments.templates),
        _specs(spark, arguments),
        arguments.date,
    )
    datasets_folder, reports_folder = get_health_check_folders(arguments.output)
    store = DatasetStore(spark, datasets_folder)
    if not (arguments.resume and store.exists()):
        _consolidate_input(spark, arguments, datasets_folder)
    _print_report_summary(build_reports(store, *report_args, reports_folder))


def _run_refresh_reports(spark: SparkSession, arguments: Arguments) -> None:
    """Update the output of a health check from change events or an export tree, and rebuild stale reports."""
    report_args = (
        Templates.read(spark, arguments.templates),
        _specs(spark, arguments),
        arguments.date,
    )
    if arguments.changes:
        changes_df = _read_input_table(spark, "export_changes", arguments.changes)
        _print_report_summary(
            refresh_health_check(changes_df, *report_args, arguments.output)
        )
    else:
        datasets_folder, reports_folder = get_health_check_folders(arguments.output)
        store = DatasetStore(spark, datasets_folder)
        _sync_datasets(store, arguments.tree)
        _print_report_summary(update_reports(store, *report_args, reports_folder))


def _run_read_section(spark: SparkSession, arguments: Arguments) -> None:
    """Read one section of stored datasets as a typed table."""
    fields = arguments.field and [Field(*field) for field in arguments.field]
    store = DatasetStore(spark, arguments.datasets)
    _write_or_show(
        read_section(store, arguments.section, arguments.instance, fields), arguments
    )


def _run_load_history(spark: SparkSession, arguments: Arguments) -> None:
    """Append new collections from the exports to the history tables."""
    history = HistoryStore(spark, arguments.output)
    if arguments.adopt:
        history.adopt(arguments.adopt)
    if arguments.tree:
        history.load_tree(arguments.tree)
    else:
        history.load(_read_input_table(spark, "export_files", arguments.files))
    row_counts = ", ".join(
        f"{history.table(name).count()} {name}" for name in TABLE_SOURCES
    )
    print(f"{row_counts}; {history.skipped_exports().count()} exports skipped")


def _run_load_section(spark: SparkSession, arguments: Arguments) -> None:
    """Load one section into a typed table and a reject table."""
    load_args = (
        arguments.section,
        [Field(*field) for field in arguments.field],
        arguments.output,
    )
    if arguments.tree:
        loaded = load_tree_section(spark, arguments.tree, *load_args)
    else:
        loaded = load_section(
            _read_input_table(spark, "export_files", arguments.files), *load_args
        )
    print(f"{loaded.valid.count()} records loaded, {loaded.rejected.count()} rejected")


def _run_load_backups(spark: SparkSession, arguments: Arguments) -> None:
    """Merge a collection of recent backups into the persistent backup history."""
    history = BackupHistory(spark, arguments.output)
    history.load(_read_input_table(spark, "backup_sets", arguments.backups))
    print(
        f"{history.read().count()} backups in the history, {history.rejected().count()} rows rejected"
    )


def _run_stream(spark: SparkSession, arguments: Arguments) -> None:
    """Start or resume a streaming job on the Parquet files that land in a folder."""
    job_class, table = _STREAMS[arguments.job]
    job_args = (
        [get_sheet_names(_specs(spark, arguments))]
        if job_class is ReportReadiness
        else []
    )
    source = watch_folder(spark, arguments.source, table, arguments.files_per_batch)
    job_class(spark, arguments.output, *job_args).start(
        source, arguments.every
    ).awaitTermination()


def _run_query(spark: SparkSession, arguments: Arguments) -> None:
    """Run one of the queries that 'list' shows."""
    _write_or_show(discover_queries()[arguments.name](spark, arguments.data), arguments)


def _write_or_show(df: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(truncate=40)


def _read_input_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _consolidate_input(
    spark: SparkSession, arguments: Arguments, folder: str
) -> DatasetStore:
    if arguments.tree:
        return consolidate_tree(spark, arguments.tree, folder, arguments.file_mb << 20)
    return consolidate(
        _read_input_table(spark, "export_files", arguments.files),
        folder,
        arguments.file_mb << 20,
    )


def _sync_datasets(
    store: DatasetStore, tree: str, instance: str | None = None, repair: bool = False
) -> None:
    stats = sync_tree(store, tree, instance, repair=repair)
    print(
        f"{stats.added} exports added, {stats.changed} changed, {stats.removed} removed, {stats.repaired} repaired"
    )


def _specs(spark: SparkSession, arguments: Arguments) -> Sequence[Spec]:
    if not arguments.specs:
        specs = MAPPINGS.get(arguments.mapping)
    elif arguments.specs.endswith(".json"):
        specs_df = spark.read.json(
            arguments.specs, SCHEMAS["report_specs"], multiLine=True, mode="FAILFAST"
        )
        specs = load_specs(specs_df, arguments.mapping)
    else:
        specs = load_specs(
            _read_input_table(spark, "report_specs", arguments.specs), arguments.mapping
        )
    if not specs:
        raise SystemExit(f"There is no mapping {arguments.mapping!r}.")
    return specs


def _print_dataset_summary(store: DatasetStore) -> None:
    totals_df = store.sections().agg(
        F.count_distinct("dataset_name"), F.count("*"), F.sum("n_rows")
    )
    n_datasets, n_sections, n_rows = totals_df.first()
    print(
        f"{n_datasets} datasets, {n_sections} sections, {n_rows or 0} rows, {store.set_aside().count()} files set aside"
    )


def _print_report_summary(reports: StoredReports) -> None:
    n_built, n_skipped = reports.templates.agg(
        F.count("workbook_id"), F.count("reason")
    ).first()
    print(
        f"{n_built} reports, {n_skipped} templates skipped, {reports.failed_specs().count()} specs failed"
    )


def _build_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--output", required=True, help="folder for the job's tables")

    optional_output = argparse.ArgumentParser(add_help=False)
    optional_output.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )

    file_size = argparse.ArgumentParser(add_help=False)
    file_size.add_argument(
        "--file-mb",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="target size of data files",
    )

    exports = argparse.ArgumentParser(add_help=False)
    source = exports.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--tree", help="folder with one subfolder of CSV exports per instance"
    )
    source.add_argument("--files", help="an export_files table")

    mapping = argparse.ArgumentParser(add_help=False)
    mapping.add_argument(
        "--mapping", default="full", help="'full', 'basic' or a mapping in --specs"
    )
    mapping.add_argument(
        "--specs", help="a report_specs table, as Parquet or as a .json file"
    )

    templates = argparse.ArgumentParser(add_help=False, parents=[mapping])
    templates.add_argument(
        "--templates",
        required=True,
        help="data folder with template_files and template_runs",
    )
    templates.add_argument(
        "--date",
        type=date.fromisoformat,
        default=date.today(),
        help="run date; default today",
    )

    parser = argparse.ArgumentParser(prog="fleetvitals", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("consolidate", _run_consolidate, exports, output, file_size)
    add_command("refresh", _run_refresh, output).add_argument(
        "--changes", required=True, help="an export_changes table"
    )

    sync = add_command("sync", _run_sync, output)
    sync.add_argument(
        "--tree",
        required=True,
        help="folder with one subfolder of CSV exports per instance",
    )
    sync.add_argument("--instance", help="default: all instances")
    sync.add_argument(
        "--repair",
        action="store_true",
        help="also read again the exports that 'verify' would list",
    )

    verify = add_command("verify", _run_verify, optional_output)
    verify.add_argument(
        "--datasets", required=True, help="output folder of a consolidation"
    )
    verify.add_argument("--instance", help="default: all instances")

    compact = add_command("compact", _run_compact, output, file_size)
    compact.add_argument(
        "--refreshes-only",
        action="store_true",
        help="leave the consolidated data where it is",
    )

    add_command("expire", _run_expire, output)

    section_read = add_command("read-section", _run_read_section, optional_output)
    section_read.add_argument(
        "--datasets", required=True, help="output folder of a consolidation"
    )
    section_read.add_argument("--section", required=True, help="exact section name")
    section_read.add_argument("--instance", help="default: all instances")
    section_read.add_argument(
        "--field", nargs=3, action="append", metavar=("NAME", "HEADER", "TYPE")
    )

    template_import = add_command("import-templates", _run_import_templates, output)
    template_import.add_argument(
        "--folder", required=True, help="folder of .docx files"
    )

    template_repair = add_command("mend-templates", _run_repair_templates, output)
    template_repair.add_argument(
        "--templates",
        required=True,
        help="data folder with template_files and template_runs",
    )

    report = add_command("report", _run_report, templates, output)
    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--datasets", help="output folder of a consolidation")
    source.add_argument(
        "--workbooks", help="data folder with workbook_files and sheet_rows"
    )
    report.add_argument(
        "--layout",
        choices=[layout.value for layout in Layout],
        help="default: 'append' for 'basic'",
    )
    report.add_argument(
        "--only",
        nargs=2,
        metavar=("TEMPLATE", "WORKBOOK"),
        help="pair just these two file names",
    )

    health_check = add_command(
        "health-check", _run_health_check, exports, templates, output, file_size
    )
    health_check.add_argument(
        "--resume",
        action="store_true",
        help="keep the complete datasets of a stopped run",
    )

    source = add_command(
        "refresh-reports", _run_refresh_reports, templates, output
    ).add_mutually_exclusive_group(required=True)
    source.add_argument("--changes", help="an export_changes table")
    source.add_argument("--tree", help="the folder of exports, to be listed again")

    history_load = add_command("load-history", _run_load_history, exports, output)
    history_load.add_argument(
        "--adopt", help="data folder whose history tables are taken over first"
    )

    section_load = add_command("load-section", _run_load_section, exports, output)
    section_load.add_argument("--section", required=True, help="exact section name")
    section_load.add_argument(
        "--field",
        nargs=3,
        action="append",
        required=True,
        metavar=("NAME", "HEADER", "TYPE"),
    )

    add_command("load-backups", _run_load_backups, output).add_argument(
        "--backups", required=True, help="a backup_sets table"
    )

    stream = add_command("stream", _run_stream, mapping, output)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--source", required=True, help="folder in which Parquet files land"
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; default: stop when idle",
    )

    query = add_command("query", _run_query, optional_output)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="data folder with the input tables"
    )

    subparsers.add_parser("list", help="List the queries.")
    return parser
