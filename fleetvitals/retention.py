"""Expire obsolete output in a folder of datasets, reports or both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.ingest.store import DatasetStore
from fleetvitals.reports.end_to_end import get_health_check_folders
from fleetvitals.reports.stored import StoredReports, expire_reports
from fleetvitals.sources.job_output import ExpiryResult


def expire_output(spark: SparkSession, folder: str) -> ExpiryResult:
    """Expire the output of superseded and aborted runs in a consolidation, report or health check folder.

    Current rows and later refreshes and rebuilds are unaffected. DataFrames opened before the last run may become
    invalid. This counts as a writer of the folder. See ``JobOutput.expire`` for what is removed and what is retained.
    """
    datasets_folder, reports_folder = get_health_check_folders(folder)
    results = [
        DatasetStore(spark, location).expire() for location in (folder, datasets_folder)
    ]
    results += [
        expire_reports(spark, location) for location in (folder, reports_folder)
    ]
    return ExpiryResult(
        removed={
            path: size for result in results for path, size in result.removed.items()
        },
        left={path: size for result in results for path, size in result.left.items()},
    )


def build_inventory(store: DatasetStore, reports: StoredReports) -> DataFrame:
    """List each current dataset and report with its source and its section or paragraph, cell, character and slice counts."""
    output_columns = [
        "output_kind",
        "output_name",
        "instance_name",
        "n_parts",
        "n_cells",
        "n_chars",
        "n_slices",
    ]
    dataset_columns = [
        "dataset_name",
        "instance_name",
        "n_sections",
        "n_values",
        "n_chars",
        F.lit(0),
    ]
    report_columns = [
        "report_name",
        F.col("workbook_id").cast("string"),
        "n_paragraphs",
        "n_cells",
        "n_chars",
        "n_slices",
    ]
    datasets = store.sizes().select(F.lit("dataset"), *dataset_columns)
    return datasets.union(
        reports.sizes().select(F.lit("report"), *report_columns)
    ).toDF(*output_columns)
