"""Read sections as typed tables from the stored datasets, or load them from raw exports with a declared schema."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.functions.arrays import index_of, elements_at, string_array
from fleetvitals.functions.column_types import infer_type_name
from fleetvitals.functions.values import PARSERS, parse_as
from fleetvitals.ingest.export_tree import (
    RANGE_BYTES,
    list_export_tree,
    read_file_splits,
)
from fleetvitals.ingest.exports import (
    explode_split_records,
    list_exports,
    filter_by_section,
    parse_splits,
)
from fleetvitals.ingest.store import DatasetStore
from fleetvitals.sources.job_output import JobOutput
from fleetvitals.sources.storage import own_scratch, materialize

# Inferred columns become a DataFrame schema, so their number is capped. This is the spreadsheet column limit.
MAX_SECTION_WIDTH = 16_384

_LINEAGE_COLUMNS = ["file_id", "record_no", "instance_name"]
_RESERVED_COLUMNS = (
    "instance_name",
    "row_pos",
    "source_file",
    "other_names",
    "other_cells",
)


@dataclass(frozen=True)
class Field:
    """A typed column: its output name, its exact source header, and one of the types in ``PARSERS``."""

    name: str
    header: str
    value_type: str = "string"

    def __post_init__(self):
        if self.value_type not in PARSERS:
            raise ValueError(
                f"Field {self.name!r} needs one of the types {sorted(PARSERS)}."
            )


@dataclass(frozen=True)
class LoadedSection:
    """The two output tables of a load. Rejected records include their ``faults``, ``header`` and raw ``cells``."""

    valid: DataFrame
    rejected: DataFrame

    def all_records(self) -> DataFrame:
        """Return the union of valid and rejected records, with their ``faults``."""
        valid = self.valid.withColumn("faults", F.array().cast("array<string>"))
        return valid.unionByName(self.rejected.select(*valid.columns))


BACKUP_SECTION = "Recent Full Backups"
BACKUP_FIELDS = (
    Field("database_name", "Database Name"),
    Field("uncompressed_mb", "Uncompressed Backup Size (MB)", "long"),
    Field("compression_ratio", "Compression Ratio", "double"),
    Field("is_copy_only", "is_copy_only", "boolean"),
    Field("finished_at", "Backup Finish Date", "timestamp"),
)

FILE_SIZE_SECTION = "File Sizes and Space"
FILE_SIZE_FIELDS = (
    Field("logical_name", "File Name"),
    Field("physical_name", "Physical Name"),
    Field("total_mb", "Total Size in MB", "double"),
    Field("available_mb", "Available Space In MB", "double"),
    Field("file_no", "file_id", "long"),
    Field("filegroup_name", "Filegroup Name"),
    Field("is_percent_growth", "is_percent_growth", "boolean"),
    Field("growth", "growth", "long"),
    Field("is_default", "is_default", "boolean"),
    Field("is_read_only", "is_read_only", "boolean"),
)


def read_section(
    store: DatasetStore,
    section: str,
    instance: str | None = None,
    fields: Sequence[Field] | None = None,
) -> DataFrame:
    """Read a stored section for one or all instances, with leading columns instance_name, row_pos and source_file.

    Columns are matched by exact header. Declared ``fields`` are null where the column is missing or the value cannot
    be parsed, and undeclared columns are returned in ``other_names`` and ``other_cells``. Without ``fields``, every
    column gets its inferred type and a sanitized, unique name such as ``total_size_gb``. The original ``header`` is
    kept in the column metadata. Raises ``KeyError`` for an unknown section.
    """
    store = store if instance is None else store.of_instance(instance)
    sections = store.sections().filter(F.col("section") == section)
    if sections.isEmpty():
        raise KeyError(
            f"There is no section {section!r} in {'any instance' if instance is None else instance}."
        )

    resolved_fields = _infer_fields(sections) if fields is None else fields
    col_names = F.col("catalog.col_name")
    headers = string_array([field.header for field in resolved_fields])
    other_names = F.array_except(col_names, headers)
    rows = store.rows(
        {section: None},
        field_indexes=F.transform(headers, lambda header: index_of(col_names, header)),
        other_names=other_names,
        other_indexes=F.transform(other_names, lambda name: index_of(col_names, name)),
    )
    cells = (F.get("cells", F.get("field_indexes", i)) for i in count())
    typed_cols = [
        parse_as(next(cells), field.value_type).alias(
            field.name, metadata={"header": field.header}
        )
        for field in resolved_fields
    ]
    extra_cols = (
        []
        if fields is None
        else [
            "other_names",
            elements_at(F.col("cells"), F.col("other_indexes")).alias("other_cells"),
        ]
    )
    return rows.select(
        "instance_name",
        "row_pos",
        F.col("file_name").alias("source_file"),
        *typed_cols,
        *extra_cols,
    )


def load_section(
    files: DataFrame, section: str, fields: Sequence[Field], output_folder: str
) -> LoadedSection:
    """Write the section's records to ``valid/`` (sorted by instance) or ``rejected/``, overwriting both.

    A record is rejected if its file lacks a declared column or a value cannot be parsed as its type. Nulls are valid.
    """
    output = JobOutput(
        files.sparkSession, output_folder, "typed_load", ["valid", "rejected"]
    )
    with output.new_revision(full=True) as revision:
        records = materialize(
            _to_typed_records(files, section, fields), "typed-records"
        )
        is_valid = F.size("faults") == 0
        valid = records.filter(is_valid).drop("faults", "header", "cells")
        return LoadedSection(
            revision.write(
                "valid", valid.orderBy("instance_name", "file_id", "record_no")
            ),
            revision.write("rejected", records.filter(~is_valid)),
        )


def load_tree_section(
    spark: SparkSession,
    root_folder: str,
    section: str,
    fields: Sequence[Field],
    output_folder: str,
    range_bytes: int = RANGE_BYTES,
) -> LoadedSection:
    """Run ``load_section`` on a folder tree, opening only this section's files and splitting any over ``range_bytes``."""
    with own_scratch(spark):
        listing = list_export_tree(spark, root_folder, section=section)
        files = read_file_splits(listing, root_folder, range_bytes, numbered=True)
        return load_section(files, section, fields, output_folder)


def _infer_fields(sections: DataFrame) -> list[Field]:
    columns = (
        sections.select(
            "instance_name", F.posexplode("catalog").alias("index", "entry")
        )
        .groupBy("entry.col_name")
        .agg(
            infer_type_name(F.bit_and("entry.fitting")),
            F.min(F.struct("instance_name", "index")).alias("first_seen"),
        )
        .orderBy("first_seen")
        .take(MAX_SECTION_WIDTH + 1)
    )
    if len(columns) > MAX_SECTION_WIDTH:
        raise ValueError(
            f"The section has over {MAX_SECTION_WIDTH} columns; declare the fields to read."
        )
    names = _sanitize_column_names(header for header, _, _ in columns)
    return [
        Field(names[header], header, "string" if type_name == "empty" else type_name)
        for header, type_name, _ in columns
    ]


def _sanitize_column_names(headers: Iterable[str]) -> dict[str, str]:
    """Map headers to lowercase names that need no quoting. Collisions get the first unused suffix, starting at ``_2``."""
    names, used_names = {}, set(_RESERVED_COLUMNS)
    for header in headers:
        base_name = "_".join(re.findall("[a-z0-9]+", header.lower()))
        name = base_name = (
            base_name if base_name[:1].isalpha() else f"column_{base_name}".rstrip("_")
        )
        suffixes = count(2)
        while name in used_names:
            name = f"{base_name}_{next(suffixes)}"
        used_names.add(name)
        names[header] = name
    return names


def _to_typed_records(
    files: DataFrame, section: str, fields: Sequence[Field]
) -> DataFrame:
    exports = filter_by_section(list_exports(files), section)
    records = explode_split_records(
        parse_splits(exports), "file_id", "instance_name", "header"
    )

    typed_cols, error_exprs = {}, []
    for field in fields:
        index = index_of(F.col("header"), field.header)
        raw_value = F.get("cells", index)
        typed_cols[field.name] = parse_as(raw_value, field.value_type)
        error_exprs.append(
            F.when(
                (index < 0) | (raw_value.isNotNull() & F.col(field.name).isNull()),
                field.name,
            )
        )

    validated = records.withColumns(typed_cols).withColumn(
        "faults", F.array_compact(F.array(*error_exprs))
    )
    raw_cols = [
        F.when(F.size("faults") > 0, F.col(name)).alias(name)
        for name in ("header", "cells")
    ]
    return validated.select(*_LINEAGE_COLUMNS, *typed_cols, "faults", *raw_cols)
