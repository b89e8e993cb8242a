"""Ingestion queries over a data folder. Queries that persist data write to a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.ingest import (
    catalog,
    exports,
    integrity,
    lineage,
    quality,
    typed_sections,
)
from fleetvitals.ingest.consolidate import consolidate, refresh, find_affected_instances
from fleetvitals.ingest.merge import (
    with_section_positions,
    parse_exports,
    place_files,
    build_section_layouts,
)
from fleetvitals.ingest.store import DatasetStore
from fleetvitals.plans.shipped import MAX_TABLE_ROWS
from fleetvitals.plans.specs import load_specs, get_sheet_names
from fleetvitals.sources.storage import create_scratch_folder, materialize, write_table
from fleetvitals.sources.tables import read_repartitioned, read_table


def _load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.list_exports(read_repartitioned(spark, data_dir, "export_files"))


def _load_checked_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.check_exports(_load_exports(spark, data_dir))


def _build_dataset_store(spark: SparkSession, data_dir: str) -> DatasetStore:
    return consolidate(
        read_repartitioned(spark, data_dir, "export_files"),
        create_scratch_folder(spark, "datasets"),
    )


def discover_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the instance folders with their file statistics and target dataset names."""
    return exports.summarize_instance_folders(
        read_table(spark, data_dir, "export_files")
    )


def classify_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every export with its position within its instance and the section derived from its name."""
    return exports.assign_file_positions(
        exports.list_exports(read_table(spark, data_dir, "export_files"))
    )


def export_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's server, database and collection time, and whether a later export supersedes it."""
    return lineage.build_export_lineage(
        exports.list_exports(read_table(spark, data_dir, "export_files"))
    )


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header and data records of every readable export, numbered in file order."""
    return exports.all_records(
        exports.read_exports(_load_exports(spark, data_dir)), "file_id"
    )


def quarantine_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unreadable exports and their raw bytes to a quarantine table, and list them with the failure reason."""
    quarantine = write_table(
        exports.unreadable(_load_checked_exports(spark, data_dir)),
        create_scratch_folder(spark, "quarantine"),
    )
    return quarantine.drop("file_bytes")


def group_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the consolidation: return each instance's sections with their position, counts and column names."""
    sections = with_section_positions(
        materialize(
            build_section_layouts(_load_checked_exports(spark, data_dir)), "sections"
        )
    )
    return sections.select(
        *exports.SECTION_KEY,
        "section_pos",
        "n_files",
        "n_rows",
        F.col("columns").alias("column_names")
    )


def row_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's row range in its merged section, for tracing a report row back to its source file."""
    file_row_counts = (
        _load_checked_exports(spark, data_dir)
        .select(*exports.SECTION_KEY, "file_name", "n_rows")
        .filter("n_rows > 0")
    )
    file_offsets = place_files(materialize(file_row_counts, "manifest"))
    first_pos = F.col("rows_before") + 1
    last_pos = F.col("rows_before") + F.col("n_rows")
    return file_offsets.select(
        *exports.SECTION_KEY,
        "file_name",
        first_pos.alias("first_row_pos"),
        last_pos.alias("last_row_pos")
    )


def consolidate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the whole fleet, and return the stored sections with their header rows."""
    return _build_dataset_store(spark, data_dir).grid()


def refresh_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate, apply the change events, and return the stored sections with affected instances flagged."""
    store = _build_dataset_store(spark, data_dir)
    changes = read_table(spark, data_dir, "export_changes")
    refresh(store, changes)
    affected_instances = find_affected_instances(changes).withColumn(
        "touched", F.lit(True)
    )
    return store.grid(affected_instances).fillna({"touched": False})


def compact_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate, apply deletes and then upserts, compact after each batch, and return the sections."""
    store = _build_dataset_store(spark, data_dir)
    changes = read_table(spark, data_dir, "export_changes")
    for batch in (
        changes.filter("file_bytes IS NULL"),
        changes.filter("file_bytes IS NOT NULL"),
    ):
        refresh(store, batch)
        store.compact()
    return store.grid()


def compact_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate, apply the change events in two batches, compact only their output, and return the sections."""
    store = _build_dataset_store(spark, data_dir)
    changes = read_table(spark, data_dir, "export_changes")
    for batch in (
        changes.filter("file_bytes IS NOT NULL"),
        changes.filter("file_bytes IS NULL"),
    ):
        refresh(store, batch)
    store.compact_refreshes()
    return store.grid()


def verify_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate, apply the change events, and verify each export's stored data against the manifest."""
    store = _build_dataset_store(spark, data_dir)
    refresh(store, read_table(spark, data_dir, "export_changes"))
    return integrity.verify(store)


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate, and return the file and row counts that the run reconciled before committing."""
    (ledger,) = _build_dataset_store(spark, data_dir).ledgers().values()
    metric_names = (
        "files_listed",
        "files_stored",
        "files_set_aside",
        "rows_read",
        "rows_stored",
        "rows_in_sections",
    )
    return spark.range(1).select(
        *(
            F.lit(getattr(ledger, name)).cast("long").alias(name)
            for name in metric_names
        )
    )


def scan_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate, and read the fleet's database file sizes back from the store as a typed table."""
    store = _build_dataset_store(spark, data_dir)
    return typed_sections.read_section(
        store, typed_sections.FILE_SIZE_SECTION, fields=typed_sections.FILE_SIZE_FIELDS
    )


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the catalog of merged columns, with types inferred per instance and across the fleet."""
    columns = catalog.column_catalog(parse_exports(_load_exports(spark, data_dir)))
    return write_table(columns, create_scratch_folder(spark, "column-catalog"))


def display_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every merged row formatted as report display text."""
    return _build_dataset_store(spark, data_dir).displayed_rows()


def load_backup_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recent full backups into a typed table and a reject table, and return both with any validation errors."""
    files = read_repartitioned(spark, data_dir, "export_files")
    output_dir = create_scratch_folder(spark, "backups")
    load_result = typed_sections.load_section(
        files, typed_sections.BACKUP_SECTION, typed_sections.BACKUP_FIELDS, output_dir
    )
    return load_result.all_records()


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and rows at file, section, instance and fleet grain to reconcile a run."""
    return quality.reconcile_counts(_load_checked_exports(spark, data_dir))


def section_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which sections of the full report are missing, unreadable or empty for each instance."""
    required_sections = get_sheet_names(
        load_specs(read_table(spark, data_dir, "report_specs"), "full")
    )
    return quality.compute_section_coverage(
        _load_exports(spark, data_dir), required_sections
    )


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing each section's headers with its most common header."""
    return quality.compare_header_layouts(_load_checked_exports(spark, data_dir))


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows in each merged section, and how many of them fall within a report's row cap."""
    return quality.count_duplicate_rows(
        _build_dataset_store(spark, data_dir).rows(), MAX_TABLE_ROWS
    )
