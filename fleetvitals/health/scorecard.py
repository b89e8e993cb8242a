"""Summary metrics for comparing workbooks and their databases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.text import has_text
from fleetvitals.functions.values import to_number
from fleetvitals.operators.lookups import with_group_aggregates
from fleetvitals.operators.sheets import select_multi_sheet_columns
from fleetvitals.reports.pairing import filter_eligible_workbooks

_SCORECARD_COLUMNS = {
    "Volume Info": {"measure": "Space Free %"},
    "File Sizes and Space": {"measure": "Total Size in MB"},
    "Log Space Usage": {"measure": "Used Log Space %"},
    "IO Stats By File": {"measure": "io_stall_read_ms", "reads": "num_of_reads"},
    "CPU Usage by Database": {
        "measure": "CPU Time (ms)",
        "database_name": "Database Name",
    },
    "Missing Indexes": {},
}

_LOAD_MEASURES = {
    "cpu": ("CPU Usage by Database", "CPU Time (ms)"),
    "io": ("IO Usage By Database", "Total I/O (MB)"),
    "buffer": ("Total Buffer Usage by Database", "Cached Size (MB)"),
}


def build_scorecards(workbook_files: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Build one row of summary metrics per eligible workbook.

    Covers minimum free space, maximum log usage, total file size, read latency, top CPU database and missing indexes.
    """
    raw_rows = select_multi_sheet_columns(sheet_rows, _SCORECARD_COLUMNS)
    parsed_rows = raw_rows.withColumns(
        {name: to_number(F.col(name)) for name in ("measure", "reads")}
    )
    has_latency = F.col("measure").isNotNull() & F.col("reads").isNotNull()
    total_stall_ms, total_reads = (
        F.sum(F.when(has_latency, F.col(name))) for name in ("measure", "reads")
    )
    has_cpu_usage = has_text(F.col("database_name")) & F.col("measure").isNotNull()
    top_cpu = F.min(F.when(has_cpu_usage, F.struct(-F.col("measure"), "database_name")))
    metrics = parsed_rows.groupBy("workbook_id").agg(
        F.min(_measure_for_sheet("Volume Info")).alias("min_free_pct"),
        F.sum(_measure_for_sheet("File Sizes and Space")).alias("file_mb"),
        F.max(_measure_for_sheet("Log Space Usage")).alias("max_log_pct"),
        F.when(total_reads > 0, total_stall_ms / total_reads).alias("read_latency_ms"),
        top_cpu["database_name"].alias("top_cpu_database"),
        F.count_if(F.col("sheet_name") == "Missing Indexes").alias("n_missing_indexes"),
    )
    workbooks = filter_eligible_workbooks(workbook_files).select("workbook_id")
    return workbooks.join(metrics, "workbook_id", "left").fillna(
        {"n_missing_indexes": 0}
    )


def compute_load_shares(sheet_rows: DataFrame) -> DataFrame:
    """Compute each database's share of its workbook's CPU, I/O and buffer pool usage.

    The percentages in the sheets are per server, so shares are recomputed from the absolute values.
    """
    columns = {
        sheet: {"database_name": "Database Name", "measure": name}
        for sheet, name in _LOAD_MEASURES.values()
    }
    usage = (
        select_multi_sheet_columns(sheet_rows, columns)
        .withColumn("measure", to_number(F.col("measure")))
        .filter(has_text(F.col("database_name")) & (F.col("measure") >= 0))
        .groupBy("workbook_id", "database_name")
        .agg(
            *(
                F.sum(_measure_for_sheet(sheet)).alias(metric)
                for metric, (sheet, _) in _LOAD_MEASURES.items()
            )
        )
    )
    totals = {f"{metric}_total": F.sum(metric) for metric in _LOAD_MEASURES}
    shares = [
        F.try_divide(metric, f"{metric}_total").alias(f"{metric}_share")
        for metric in _LOAD_MEASURES
    ]
    return with_group_aggregates(usage, ["workbook_id"], **totals).select(
        "workbook_id", "database_name", *shares
    )


def _measure_for_sheet(sheet_name: str) -> Column:
    return F.when(F.col("sheet_name") == sheet_name, F.col("measure"))
