"""Pair each report template with a workbook by file name."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.file_names import (
    LOCK_FILE_PREFIX,
    TEMPLATE_EXTENSION,
    WORKBOOK_EXTENSION,
    extract_candidate_keywords,
    fallback_report_name,
    instance_keyword,
    is_document,
)
from fleetvitals.operators.lookups import lookup


def filter_eligible_workbooks(workbook_files: DataFrame) -> DataFrame:
    """Filter a file listing to spreadsheets, excluding lock files."""
    return workbook_files.filter(is_document(F.col("file_name"), WORKBOOK_EXTENSION))


def filter_eligible_templates(template_files: DataFrame) -> DataFrame:
    """Filter a file listing to Word documents, excluding lock files."""
    return template_files.filter(is_document(F.col("file_name"), TEMPLATE_EXTENSION))


def pair_templates(template_files: DataFrame, workbook_files: DataFrame) -> DataFrame:
    """Return one row per eligible template with its matching workbook, or the ``reason`` it is unmatched.

    Candidates are workbooks whose name contains the template's keyword as a substring, and the first
    by name is selected. 'INS1' therefore also matches 'INS10'; ``n_candidates`` reveals ambiguous matches.

    Each workbook name is exploded into the few keywords it could match, then aggregated to one row
    per keyword. This turns the substring search into an equi-join whose size is linear in its inputs.
    """
    workbooks_by_keyword = (
        filter_eligible_workbooks(workbook_files)
        .withColumn(
            "keyword", F.explode(extract_candidate_keywords(F.col("file_name")))
        )
        .groupBy("keyword")
        .agg(
            F.min_by("workbook_id", "file_name").alias("workbook_id"),
            F.min("file_name").alias("workbook_name"),
            F.count("*").alias("n_candidates"),
            F.min_by(_file_version(workbook_files), "file_name").alias(
                "workbook_version"
            ),
        )
    )
    templates = filter_eligible_templates(template_files).select(
        "template_id",
        F.col("file_name").alias("report_name"),
        _file_version(template_files).alias("template_version"),
        instance_keyword(F.col("file_name")).alias("keyword"),
    )
    reason = F.when(F.col("keyword").isNull(), "no_keyword").when(
        F.col("workbook_id").isNull(), "no_workbook"
    )
    return lookup(templates, workbooks_by_keyword, ["keyword"], "left").withColumn(
        "reason", reason
    )


def pair_single_template(
    template_file: DataFrame, workbook_file: DataFrame
) -> DataFrame:
    """Pair two single-file listings regardless of file name, using the output schema of ``pair_templates``."""
    null_string = F.lit(None).cast("string")
    return template_file.select(
        null_string.alias("keyword"),
        "template_id",
        F.col("file_name").alias("report_name"),
        _file_version(template_file).alias("template_version"),
        workbook_file.select("workbook_id").scalar().alias("workbook_id"),
        workbook_file.select("file_name").scalar().alias("workbook_name"),
        F.lit(1).cast("long").alias("n_candidates"),
        workbook_file.select(_file_version(workbook_file))
        .scalar()
        .alias("workbook_version"),
        null_string.alias("reason"),
    )


def summarize_file_usage(
    template_files: DataFrame, workbook_files: DataFrame
) -> DataFrame:
    """Return every template and workbook file with its ``status`` and the number of reports that use it.

    An eligible workbook with no reports indicates an instance that no report covers.
    """
    reports = get_paired_templates(pair_templates(template_files, workbook_files))

    def summarize_listing(files: DataFrame, kind: str, extension: str) -> DataFrame:
        file_name = F.col("file_name")
        join_key = f"{kind}_id"
        status = F.when(is_document(file_name, extension), "eligible").when(
            file_name.startswith(LOCK_FILE_PREFIX), "lock_file"
        )
        return files.join(reports.groupBy(join_key).count(), join_key, "left").select(
            F.lit(kind).alias("kind"),
            file_name,
            status.otherwise("other_extension").alias("status"),
            F.coalesce("count", F.lit(0)).alias("n_reports"),
        )

    template_usage = summarize_listing(template_files, "template", TEMPLATE_EXTENSION)
    return template_usage.union(
        summarize_listing(workbook_files, "workbook", WORKBOOK_EXTENSION)
    )


def get_paired_templates(pairs: DataFrame) -> DataFrame:
    """Return (template_id, report_name, workbook_id) for templates that matched a workbook."""
    return pairs.filter(F.col("reason").isNull()).select(
        "template_id", "report_name", "workbook_id"
    )


def matches(pairs: DataFrame, run_time: datetime) -> DataFrame:
    """Return matched templates with their match details and their primary and fallback output file names."""
    return pairs.filter(F.col("reason").isNull()).select(
        "template_id",
        "keyword",
        "workbook_id",
        "workbook_name",
        "n_candidates",
        "report_name",
        fallback_report_name(F.col("report_name"), run_time).alias("fallback_name"),
    )


def get_skipped_templates(pairs: DataFrame) -> DataFrame:
    """Return unmatched templates with the reason each was skipped."""
    unmatched = pairs.filter(F.col("reason").isNotNull())
    return unmatched.select(
        "template_id", F.col("report_name").alias("file_name"), "keyword", "reason"
    )


def _file_version(files: DataFrame) -> Column:
    """Return the version used for change detection: the dataset ``revision`` if present, else the modification time."""
    return F.col("revision" if "revision" in files.columns else "modified_at").cast(
        "string"
    )
