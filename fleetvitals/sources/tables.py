"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from fleetvitals.operators.evaluation import spread

_COLLECTION_COLUMNS = (
    "instance_name string, server_name string, collected_at timestamp_ntz"
)

SCHEMAS = {
    "export_files": "file_id bigint, folder string, file_name string, modified_at timestamp_ntz, file_bytes binary",
    "export_changes": "change_id bigint, folder string, file_name string, changed_at timestamp_ntz, file_bytes binary",
    "workbook_files": "workbook_id bigint, file_name string, modified_at timestamp_ntz",
    "sheet_rows": "workbook_id bigint, sheet_name string, row_no bigint, cells array<string>",
    "template_files": "template_id bigint, file_name string, modified_at timestamp_ntz",
    "template_runs": "template_id bigint, doc_region string, block_pos bigint, run_pos bigint, run_text string",
    "template_documents": "document_id bigint, file_name string, modified_at timestamp_ntz, file_bytes binary",
    "report_specs": (
        "spec_id bigint, mapping_name string, spec_kind string, placeholder string, sheet_name string, "
        "column_indexes array<int>, is_transposed boolean, max_rows int, "
        "title string, label_col int, value_col int, top_n int"
    ),
    "cpu_samples": f"{_COLLECTION_COLUMNS}, event_time timestamp_ntz, sql_cpu int, idle_cpu int, other_cpu int",
    "query_stats": (
        f"{_COLLECTION_COLUMNS}, database_name string, query_text string, total_worker_time bigint, "
        "avg_worker_time bigint, avg_elapsed_time bigint, avg_logical_reads bigint, execution_count bigint, "
        "has_missing_index bigint, creation_time timestamp_ntz"
    ),
    "index_advice": (
        f"{_COLLECTION_COLUMNS}, table_path string, equality_columns string, inequality_columns string, "
        "included_columns string, index_advantage double, user_seeks bigint, avg_total_user_cost double, "
        "avg_user_impact double, last_user_seek timestamp_ntz"
    ),
    "backup_sets": (
        f"{_COLLECTION_COLUMNS}, database_name string, recovery_model string, uncompressed_mb bigint, compressed_mb bigint, "
        "has_checksums boolean, is_copy_only boolean, elapsed_sec bigint, finished_at timestamp_ntz, "
        "backup_location string"
    ),
    "file_io_stats": (
        f"{_COLLECTION_COLUMNS}, database_name string, file_no bigint, type_desc string, physical_name string, "
        "size_mb double, num_of_reads bigint, num_of_writes bigint, io_stall_read_ms bigint, io_stall_write_ms bigint"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in a data folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` with its declared schema, dropping any extra partition columns."""
    declared_columns = [column.split()[0] for column in SCHEMAS[name].split(", ")]
    return (
        spark.read.schema(SCHEMAS[name])
        .parquet(table_path(data_dir, name))
        .selectExpr(*declared_columns)
    )


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for CPU-heavy work, repartitioned to use every core even if it has few input splits."""
    return spread(read_table(spark, data_dir, name))
