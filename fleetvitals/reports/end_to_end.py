"""End-to-end pipeline from raw exports to finished reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.file_names import workbook_name
from fleetvitals.ingest.consolidate import consolidate, refresh
from fleetvitals.ingest.exports import SECTION_KEY
from fleetvitals.ingest.store import DatasetStore
from fleetvitals.operators.sheets import SHEET_KEYS
from fleetvitals.plans.specs import Spec, rows_needed
from fleetvitals.reports.build import ReportJob
from fleetvitals.reports.inputs import Templates, Workbooks
from fleetvitals.reports.pairing import pair_templates, get_paired_templates
from fleetvitals.reports.stored import StoredReports
from fleetvitals.sources.storage import own_scratch, materialize


def get_health_check_folders(output_folder: str) -> tuple[str, str]:
    """Return the dataset and report folders for a health check."""
    return f"{output_folder}/datasets", f"{output_folder}/reports"


def run_health_check(
    files: DataFrame,
    templates: Templates,
    specs: Sequence[Spec],
    run_date: date,
    output_folder: str,
    resume: bool = False,
) -> StoredReports:
    """Consolidate exports into ``datasets/`` and build ``reports/`` from the stored datasets.

    With ``resume``, complete datasets from an interrupted run are reused and only the reports are rebuilt.
    """
    datasets_folder, reports_folder = get_health_check_folders(output_folder)
    store = DatasetStore(files.sparkSession, datasets_folder)
    if not (resume and store.exists()):
        consolidate(files, store.folder)
    return build_reports(store, templates, specs, run_date, reports_folder)


def build_reports(
    store: DatasetStore,
    templates: Templates,
    specs: Sequence[Spec],
    run_date: date,
    reports_folder: str,
) -> StoredReports:
    """Build a report for every template that matches a stored dataset by name, overwriting all existing reports."""
    with own_scratch(store.spark):
        return ReportJob(
            templates, _stage_workbooks(store, specs), specs, run_date
        ).run(reports_folder)


def refresh_health_check(
    changes: DataFrame,
    templates: Templates,
    specs: Sequence[Spec],
    run_date: date,
    output_folder: str,
) -> StoredReports:
    """Apply change events to the output of ``run_health_check``, then run ``update_reports``."""
    datasets_folder, reports_folder = get_health_check_folders(output_folder)
    store = DatasetStore(changes.sparkSession, datasets_folder)
    refresh(store, changes)
    return update_reports(store, templates, specs, run_date, reports_folder)


def update_reports(
    store: DatasetStore,
    templates: Templates,
    specs: Sequence[Spec],
    run_date: date,
    reports_folder: str,
) -> StoredReports:
    """Incrementally rebuild outdated reports, reading only the datasets they need.

    Each report records its template and dataset versions. A rerun therefore picks up where an interrupted run
    left off, even if the changes were already applied to the datasets, and is a no-op once all reports are up to date.
    """
    stored_reports = StoredReports.read(store.spark, reports_folder)
    with own_scratch(store.spark):
        outdated_pairs = materialize(
            stored_reports.outdated(
                pair_templates(templates.files, _list_workbooks(store))
            ),
            "outdated-reports",
        )
        if outdated_pairs.isEmpty():
            return stored_reports
        filtered_store = store.of_instances(
            get_paired_templates(outdated_pairs).select(
                F.col("workbook_id").alias("instance_name")
            )
        )
        return ReportJob(
            templates, _stage_workbooks(filtered_store, specs), specs, run_date
        ).rebuild(outdated_pairs, reports_folder)


def load_workbooks(store: DatasetStore, specs: Sequence[Spec]) -> Workbooks:
    """Load stored datasets as workbooks keyed by instance name, limited to the rows that ``specs`` need.

    Headers, row counts and positions come from the store, so the report job does not need to count or number sheet rows.
    Each step of the job reads only the sections it displays.
    """
    row_limits = rows_needed(specs)
    sections = store.sections().filter(F.col("section").isin(list(row_limits)))
    header_rows = sections.select(*SECTION_KEY, F.lit(0), "catalog.col_name", "n_rows")
    sheet_rows = (
        store.displayed_rows(row_limits)
        .withColumn("n_rows", F.lit(None))
        .union(header_rows)
    )
    return Workbooks(
        _list_workbooks(store),
        sheet_rows.toDF(*SHEET_KEYS, "row_no", "cells", "n_data_rows"),
    )


def _stage_workbooks(store: DatasetStore, specs: Sequence[Spec]) -> Workbooks:
    """Materialize ``load_workbooks`` so that each report job step does not recompute positions and reread records."""
    workbooks = load_workbooks(store, specs)
    return Workbooks(workbooks.files, materialize(workbooks.sheet_rows, "sheets"))


def _list_workbooks(store: DatasetStore) -> DataFrame:
    datasets = (
        store.sections()
        .select(F.col("instance_name").alias("workbook_id"), "revision")
        .distinct()
    )
    return datasets.withColumn("file_name", workbook_name(F.col("workbook_id")))
