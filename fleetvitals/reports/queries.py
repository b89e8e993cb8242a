"""Report queries over a data folder. Queries that persist reports write them to a new scratch folder."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.ingest.store import DatasetStore
from fleetvitals.plans import shipped
from fleetvitals.plans.specs import Spec, get_chart_specs, load_specs, get_table_specs
from fleetvitals.reports import audit, charts, pairing, placement, tables
from fleetvitals.reports.build import Layout, ReportJob
from fleetvitals.reports.end_to_end import (
    get_health_check_folders,
    refresh_health_check,
    run_health_check,
)
from fleetvitals.reports.inputs import Templates, Workbooks
from fleetvitals.reports.mending import mend_templates
from fleetvitals.reports.placement import PARAGRAPH_KEYS
from fleetvitals.reports.resolution import ITEM_KEYS, resolve
from fleetvitals.reports.stored import StoredReports
from fleetvitals.reports.typed_views import (
    read_top_n_chart,
    read_limited_table,
    unpivot_volume_properties,
)
from fleetvitals.retention import expire_output, build_inventory
from fleetvitals.sources.storage import create_scratch_folder, materialize
from fleetvitals.sources.tables import read_repartitioned, read_table

# Fixed dates keep the queries deterministic. The jobs they call take the run time as an argument.
RUN_TIME = datetime(2024, 8, 6, 9, 30)
REBUILD_DATE = date(2024, 9, 3)


def _specs(
    spark: SparkSession, data_dir: str, mapping_name: str | None = None
) -> list[Spec]:
    return load_specs(read_table(spark, data_dir, "report_specs"), mapping_name)


def _read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_rows")


def _load_template_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairing.pair_templates(
        read_table(spark, data_dir, "template_files"),
        read_table(spark, data_dir, "workbook_files"),
    )


def _resolve_workbook_specs(
    spark: SparkSession, data_dir: str, specs: Sequence[Spec]
) -> DataFrame:
    workbooks = pairing.filter_eligible_workbooks(
        read_table(spark, data_dir, "workbook_files")
    )
    return resolve(workbooks, _read_sheet_rows(spark, data_dir), specs)


def _create_report_job(
    spark: SparkSession,
    data_dir: str,
    mapping_name: str,
    layout: Layout = Layout.REPLACE,
) -> ReportJob:
    inputs = Templates.read(spark, data_dir), Workbooks.read(spark, data_dir)
    return ReportJob(*inputs, _specs(spark, data_dir, mapping_name), RUN_TIME, layout)


def _run_report_job(
    spark: SparkSession,
    data_dir: str,
    mapping_name: str,
    layout: Layout = Layout.REPLACE,
) -> StoredReports:
    return _create_report_job(spark, data_dir, mapping_name, layout).run(
        create_scratch_folder(spark, "reports")
    )


def _read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "export_files")


def _build_health_check_args(
    spark: SparkSession, data_dir: str
) -> tuple[Templates, list[Spec], date, str]:
    specs = _specs(spark, data_dir, "full")
    return (
        Templates.read(spark, data_dir),
        specs,
        RUN_TIME,
        create_scratch_folder(spark, "health-check"),
    )


def _paragraph_columns() -> list:
    return [
        *PARAGRAPH_KEYS,
        "workbook_id",
        "block_text",
        *_table_columns(),
        F.col("charts.placeholder").alias("charts"),
    ]


def _table_columns() -> list:
    return [
        F.col("table.placeholder").alias("table_token"),
        F.col("table.n_rows").alias("table_rows"),
    ]


def fleet_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full report, with tables, charts and date, for every template, and return its paragraphs."""
    return _run_report_job(spark, data_dir, "full").blocks.select(*_paragraph_columns())


def rebuild_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all reports, rebuild the most used workbook's first report with the 'custom' mapping, and return all blocks."""
    job = _create_report_job(spark, data_dir, "full")
    folder = create_scratch_folder(spark, "reports")
    reports = job.run(folder)
    by_workbook = reports.templates.filter("reason IS NULL").groupBy(
        "workbook_id", "workbook_name"
    )
    report_counts = by_workbook.agg(
        F.count("*").alias("n_reports"),
        F.min_by("report_name", "template_id").alias("report_name"),
    )
    if most_used := report_counts.orderBy(F.desc("n_reports"), "workbook_id").first():
        custom_job = replace(
            job, specs=_specs(spark, data_dir, "custom"), run_date=REBUILD_DATE
        )
        reports = custom_job.run_one(
            most_used.report_name, most_used.workbook_name, folder
        )
    is_rebuilt = (F.col("revision") > 0).alias("rebuilt")
    return reports.block_sizes().select(
        *_paragraph_columns(), "n_cells", "n_slices", is_rebuilt
    )


def basic_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the basic report for every template, and return its paragraphs and the tables appended to them."""
    blocks = _run_report_job(spark, data_dir, "basic", Layout.APPEND).blocks
    return blocks.select(
        *PARAGRAPH_KEYS, "sub_pos", "workbook_id", "block_text", *_table_columns()
    )


def custom_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reports with the 'custom' mapping, and return the outcome of every spec in every report."""
    outcomes = _run_report_job(spark, data_dir, "custom").outcome_sizes()
    return outcomes.select(
        "template_id", "spec_id", "workbook_id", "outcome", "n_placed", "n_items"
    )


def exports_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full reports from raw exports, and return every displayed table cell."""
    cells = run_health_check(
        _read_export_files(spark, data_dir), *_build_health_check_args(spark, data_dir)
    ).shown_cells()
    instance_name = F.col("workbook_id").alias("instance_name")
    return cells.select(
        "template_id",
        "block_pos",
        "row_pos",
        "col_pos",
        instance_name,
        "placeholder",
        "cell_text",
    )


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reports from raw exports, apply the change notifications, and return the table cells that changed."""
    health_check_args = _build_health_check_args(spark, data_dir)
    before = run_health_check(_read_export_files(spark, data_dir), *health_check_args)
    after = refresh_health_check(
        read_table(spark, data_dir, "export_changes"), *health_check_args
    )
    return after.cells_changed_since(before).selectExpr(
        "template_id",
        "block_pos",
        "row_pos",
        "col_pos",
        "coalesce(new.placeholder, old.placeholder) AS placeholder",
        "old.workbook_id AS old_instance",
        "new.workbook_id AS new_instance",
        "old.cell_text AS old_text",
        "new.cell_text AS new_text",
    )


def expire_old_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two health checks and a refresh in one folder, expire superseded output, and return the remaining inventory."""
    templates, specs, run_date, folder = _build_health_check_args(spark, data_dir)
    for run_specs in (_specs(spark, data_dir, "custom"), specs):
        run_health_check(
            _read_export_files(spark, data_dir), templates, run_specs, run_date, folder
        )
    refresh_health_check(
        read_table(spark, data_dir, "export_changes"),
        templates,
        specs,
        run_date,
        folder,
    )
    expire_output(spark, folder)
    datasets_folder, reports_folder = get_health_check_folders(folder)
    return build_inventory(
        DatasetStore(spark, datasets_folder), StoredReports.read(spark, reports_folder)
    )


def place_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full reports, and return every table cell with the position of its paragraph."""
    cells = _run_report_job(spark, data_dir, "full").shown_cells()
    return cells.select(
        "report_name", "block_pos", "placeholder", "row_pos", "col_pos", "cell_text"
    )


def place_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full reports, and return every chart slice with the position of its paragraph."""
    slices = _run_report_job(spark, data_dir, "full").shown_slices()
    return slices.select(
        "report_name",
        "block_pos",
        "placeholder",
        "pos",
        "title",
        "label",
        "slice_value",
        "share",
    )


def unfilled_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placeholders left unfilled in the full reports, with the cause."""
    job = _create_report_job(spark, data_dir, "full")
    return audit.find_unfilled_placeholders(job.preview(), job.specs)


def misplaced_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions in the full report where a workbook's column differs from that of most of the fleet."""
    return audit.find_misaligned_columns(
        _resolve_workbook_specs(spark, data_dir, _specs(spark, data_dir, "full"))
    )


def match_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each template's workbook, matched on the instance keyword in its name, and the report name."""
    return pairing.matches(_load_template_pairing(spark, data_dir), RUN_TIME)


def unmatched_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the templates that will be skipped, with the reason."""
    return pairing.get_skipped_templates(_load_template_pairing(spark, data_dir))


def eligible_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every file in the template and workbook folders with its eligibility and the number of reports using it."""
    return pairing.summarize_file_usage(
        read_table(spark, data_dir, "template_files"),
        read_table(spark, data_dir, "workbook_files"),
    )


def substitute_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text runs of all templates with the run date substituted."""
    return placement.fill_run_dates(
        read_table(spark, data_dir, "template_runs"), RUN_TIME
    )


def mend_split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the runs of all templates with split placeholders joined, and return them with and without the date."""
    merged_runs = mend_templates(
        read_table(spark, data_dir, "template_runs"),
        create_scratch_folder(spark, "templates"),
    )
    return merged_runs.withColumn("dated_text", placement.dated_text(RUN_TIME))


def resolve_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every spec against every workbook, and return its status, selected columns and row count."""
    return _resolve_workbook_specs(spark, data_dir, _specs(spark, data_dir)).select(
        *ITEM_KEYS, "status", "column_names", "n_rows"
    )


def table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text grid of every plain table spec for every workbook."""
    specs = [
        spec for spec in get_table_specs(_specs(spark, data_dir)) if not spec.transposed
    ]
    return tables.plain_grids(
        _read_sheet_rows(spark, data_dir),
        _resolve_workbook_specs(spark, data_dir, specs),
        specs,
    )


def transpose_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text grid of every transposed table spec for every workbook."""
    specs = [
        spec for spec in get_table_specs(_specs(spark, data_dir)) if spec.transposed
    ]
    resolved = materialize(_resolve_workbook_specs(spark, data_dir, specs), "resolved")
    return tables.transposed_grids(_read_sheet_rows(spark, data_dir), resolved, specs)


def prune_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet rows dropped from transposed tables because of their heading, such as a volume named 'Finance'."""
    specs = [
        spec for spec in get_table_specs(_specs(spark, data_dir)) if spec.transposed
    ]
    return tables.pruned_columns(
        _read_sheet_rows(spark, data_dir),
        _resolve_workbook_specs(spark, data_dir, specs),
        specs,
    )


def label_value_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chart's input rows, with the reason for any row that is not plotted."""
    specs = get_chart_specs(_specs(spark, data_dir))
    return charts.get_chart_inputs(
        _read_sheet_rows(spark, data_dir),
        _resolve_workbook_specs(spark, data_dir, specs),
        specs,
    )


def chart_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pie slices of every chart spec for every workbook, with their shares."""
    specs = get_chart_specs(_specs(spark, data_dir))
    return charts.build_chart_slices(
        _read_sheet_rows(spark, data_dir),
        materialize(_resolve_workbook_specs(spark, data_dir, specs), "resolved"),
        specs,
    )


def slice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which charts are empty and how much data each chart's row limit excludes."""
    specs = get_chart_specs(_specs(spark, data_dir))
    return charts.compute_chart_coverage(
        _read_sheet_rows(spark, data_dir),
        _resolve_workbook_specs(spark, data_dir, specs),
        specs,
    )


def volume_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's transposed disk volume table in long format, one row per property and volume."""
    return unpivot_volume_properties(
        _read_sheet_rows(spark, data_dir), shipped.VOLUME_INFO
    )


def file_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's report table of database file sizes and free space."""
    return read_limited_table(
        _read_sheet_rows(spark, data_dir),
        shipped.FILE_SIZE,
        file_name="string",
        physical_name="string",
        total_size_mb="double",
        available_mb="double",
        file_no="long",
        filegroup_name="string",
        growth="long",
    )


def fileio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's report table of I/O statistics per database file."""
    return read_limited_table(
        _read_sheet_rows(spark, data_dir),
        shipped.FILE_IO,
        database_name="string",
        logical_name="string",
        file_no="long",
        type_desc="string",
        physical_name="string",
        size_on_disk_mb="double",
        num_of_reads="long",
        num_of_writes="long",
        io_stall_read_ms="long",
        io_stall_write_ms="long",
        stall_reads_pct="double",
        stall_writes_pct="double",
        reads_and_writes="long",
        mb_read="double",
        mb_written="double",
        reads_pct="double",
        writes_pct="double",
        read_bytes_pct="double",
        written_bytes_pct="double",
    )


def conn_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's report table of connections by client address."""
    return read_limited_table(
        _read_sheet_rows(spark, data_dir),
        shipped.CONNECTION_COUNT,
        client_address="string",
        program_name="string",
        host_name="string",
        login_name="string",
        connection_count="long",
    )


def cpu_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's report table of CPU usage by database."""
    sheet_rows = _read_sheet_rows(spark, data_dir)
    return read_limited_table(
        sheet_rows,
        shipped.CPU_USAGE,
        cpu_rank="long",
        database_name="string",
        cpu_percent="double",
    )


def io_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's report table of I/O by database."""
    sheet_rows = _read_sheet_rows(spark, data_dir)
    return read_limited_table(
        sheet_rows,
        shipped.IO_USAGE,
        io_rank="long",
        database_name="string",
        io_percent="double",
    )


def buffer_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's report table of buffer pool usage by database."""
    return read_limited_table(
        _read_sheet_rows(spark, data_dir),
        shipped.BUFFER_USAGE,
        buffer_rank="long",
        database_name="string",
        buffer_percent="double",
    )


def top_worker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's report table of the statements with the highest worker time."""
    return read_limited_table(
        _read_sheet_rows(spark, data_dir),
        shipped.TOP_WORKER,
        database_name="string",
        query_text="string",
        total_worker_time="long",
        avg_worker_time="long",
    )


def missing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's report table of missing indexes."""
    return read_limited_table(
        _read_sheet_rows(spark, data_dir),
        shipped.MISSING_INDEX,
        table_path="string",
        equality_columns="string",
        inequality_columns="string",
        included_columns="string",
        user_seeks="long",
    )


def agent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's report table of scheduled jobs."""
    return read_limited_table(
        _read_sheet_rows(spark, data_dir),
        shipped.AGENT_JOB,
        job_name="string",
        job_description="string",
        job_owner="string",
        date_created="string",
        job_enabled="long",
        schedule_enabled="long",
        next_run_date="long",
    )


def recent_bk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's report table of recent full backups."""
    return read_limited_table(
        _read_sheet_rows(spark, data_dir),
        shipped.RECENT_BACKUPS,
        database_name="string",
        recovery_model="string",
        uncompressed_mb="long",
        compressed_mb="long",
        finish_date="string",
    )


def cpu_usage_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slices of each workbook's chart of CPU usage by database."""
    return read_top_n_chart(_read_sheet_rows(spark, data_dir), shipped.CPU_CHART)


def io_usage_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slices of each workbook's chart of I/O by database."""
    return read_top_n_chart(_read_sheet_rows(spark, data_dir), shipped.IO_CHART)


def buffer_usage_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slices of each workbook's chart of buffer pool usage by database."""
    return read_top_n_chart(_read_sheet_rows(spark, data_dir), shipped.BUFFER_CHART)
