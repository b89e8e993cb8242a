"""Build small input tables for tests."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from fleetvitals.reports.inputs import Templates, Workbooks
from fleetvitals.sources.tables import SCHEMAS, read_table, table_path

NOON = datetime(2024, 3, 1, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
}
_DEFAULTS = {
    "instance_name": "INS1",
    "server_name": "S1",
    "collected_at": NOON,
    "modified_at": NOON,
}


def after(**duration: float) -> datetime:
    """Return ``NOON`` offset by the given duration."""
    return NOON + timedelta(**duration)


def write_rows(directory: Path, table_name: str, rows: Iterable[tuple | dict]) -> None:
    """Write tuples or dicts to a Parquet input table, filling missing columns with defaults or nulls."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[table_name].split(", "))
    )
    records = [
        _DEFAULTS
        | (row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False)))
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_path(str(directory), table_name)
    )


def make_file_rows(contents: Mapping[str, bytes]) -> list[tuple]:
    """Build ``export_files`` rows from a mapping of paths to contents, with IDs starting at 1."""
    paths = enumerate((path.rpartition("/") for path in contents), start=1)
    return [
        (file_id, parts[0], parts[2], NOON, contents["".join(parts)])
        for file_id, parts in paths
    ]


def write_tree(root: Path, contents: Mapping[str, bytes]) -> str:
    """Write files under ``root`` from a mapping of relative paths to contents."""
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def sheet_rows(sheets: Mapping[tuple[int, str], list[list]]) -> list[tuple]:
    """Build ``sheet_rows`` from header and data rows keyed by (workbook_id, sheet_name), with gaps in row numbers."""
    return [
        (*sheet_key, 3 * i, cells)
        for sheet_key, rows in sheets.items()
        for i, cells in enumerate(rows)
    ]


def make_partial_rows(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts containing only ``columns``, a space-separated string of column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


class TableFactory:
    """Factory for Parquet-backed test DataFrames that mirror production inputs."""

    def __init__(self, spark, tmp_path_factory):
        self._spark = spark
        self._folders = tmp_path_factory

    def table(self, table_name: str, rows: Iterable[tuple | dict]) -> DataFrame:
        directory = self._folders.mktemp(table_name)
        write_rows(directory, table_name, rows)
        return read_table(self._spark, str(directory), table_name)

    def files(self, contents: Mapping[str, bytes]) -> DataFrame:
        return self.table("export_files", make_file_rows(contents))

    def sheets(self, sheets: Mapping[tuple[int, str], list[list]]) -> DataFrame:
        return self.table("sheet_rows", sheet_rows(sheets))

    def workbooks(
        self, names: Iterable[str], sheets: Mapping[tuple[int, str], list[list]]
    ) -> Workbooks:
        return Workbooks(
            self.table("workbook_files", enumerate(names, start=1)), self.sheets(sheets)
        )

    def templates(self, templates: Mapping[str, list[tuple]]) -> Templates:
        """Build templates from a mapping of names to paragraphs, each a ``(region, *run_texts)`` tuple."""
        runs = [
            (template_id, region, block_pos, run_pos, text)
            for template_id, paragraphs in enumerate(templates.values(), start=1)
            for block_pos, (region, *texts) in enumerate(paragraphs, start=1)
            for run_pos, text in enumerate(texts, start=1)
        ]
        return Templates(
            self.table("template_files", enumerate(templates, start=1)),
            self.table("template_runs", runs),
        )
