"""Validate and parse CSV files stored in a binary column.

Spark's CSV reader needs one schema per scan, aligns columns by position, and detects neither invalid
UTF-8 nor a file truncated inside quotes. Each export has its own header and must be validated as a
whole, so tasks parse them in Arrow batches with Python's CSV tokenizer.

A field that starts with a quote extends to its closing quote, and ``""`` inside it is an escaped quote. Other
quotes and backslashes are literal. LF, CRLF and CR terminate a record, and blank lines are skipped.
"""

import codecs
import csv
import io
import sys
from collections.abc import Iterator
from itertools import chain, count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Fields that exactly match one of these are read as null; these are the defaults of pandas' CSV reader.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_CHECK_RESULT_TYPE = pa.struct(
    {
        "reason": pa.string(),
        "first_bad_record": pa.int64(),
        "header": pa.list_(pa.string()),
        "n_rows": pa.int64(),
    }
)
_READ_RESULT_TYPE = pa.struct(
    [*_CHECK_RESULT_TYPE, ("records", pa.list_(pa.list_(pa.string())))]
)


def check_csv(file_bytes: Column) -> Column:
    """Validate a CSV file and return the struct (reason, first_bad_record, header, n_rows).

    ``reason`` is null for a valid file, otherwise 'encoding', 'empty', 'open_quote' or 'long_record'.
    In ``header``, empty names become ``Unnamed: <index>`` and duplicates get the first unused ``.<n>`` suffix.
    """
    return _call_nondeterministic_udf(_check_batch, _CHECK_RESULT_TYPE, file_bytes)


def read_csv(file_bytes: Column, columns: Column | None = None) -> Column:
    """Return the ``check_csv`` fields plus the data ``records`` as string arrays. An invalid file yields no records.

    Each record has one cell per name in ``columns``, which defaults to the file's header. A cell is null
    if it matches ``NULL_TOKENS``, is past the end of a short record, or its column is missing from the file.
    """
    return _call_nondeterministic_udf(
        _read_batch,
        _READ_RESULT_TYPE,
        file_bytes,
        *([] if columns is None else [columns]),
    )


def _call_nondeterministic_udf(func, result_type: pa.DataType, *args: Column) -> Column:
    # Catalyst inlines a deterministic UDF into every filter on its result, which would parse files repeatedly.
    return F.arrow_udf(func, from_arrow_type(result_type)).asNondeterministic()(*args)


def _check_batch(files: pa.Array) -> pa.Array:
    return pa.array(
        [_parse_csv(content.as_py(), keep_records=False)[0] for content in files],
        _CHECK_RESULT_TYPE,
    )


def _read_batch(files: pa.Array, *columns: pa.Array) -> pa.Array:
    check_results = []
    fields = []
    record_offsets = [0]
    file_offsets = [0]
    columns_per_file = (
        columns[0].to_numpy(zero_copy_only=False) if columns else [None] * len(files)
    )
    for content, requested_columns in zip(files, columns_per_file, strict=True):
        check_result, records = _parse_csv(content.as_py())
        check_results.append(check_result)
        file_offsets.append(file_offsets[-1] + len(records))
        if records:
            names = (
                check_result["header"]
                if requested_columns is None
                else list(requested_columns)
            )
            fields.extend(
                chain.from_iterable(
                    _align_records(records, check_result["header"], names)
                )
            )
            record_offsets.extend(
                range(record_offsets[-1] + len(names), len(fields) + 1, len(names))
            )
    raw_cells = pa.array(fields, pa.string())
    cells = pc.if_else(pc.is_in(raw_cells, pa.array(NULL_TOKENS)), None, raw_cells)
    records_per_file = pa.ListArray.from_arrays(
        file_offsets, pa.ListArray.from_arrays(record_offsets, cells)
    )
    return pa.StructArray.from_arrays(
        [*pa.array(check_results, _CHECK_RESULT_TYPE).flatten(), records_per_file],
        fields=list(_READ_RESULT_TYPE),
    )


def _parse_csv(
    content: bytes | None, keep_records: bool = True
) -> tuple[dict, list[list[str]]]:
    def error_result(reason: str, first_bad_record: int | None = None):
        return {"reason": reason, "first_bad_record": first_bad_record, "n_rows": 0}, []

    reader = _records(content or b"")
    records = []
    n_rows = 0
    first_long_record = None
    try:
        header = next(reader, None)
        for n_rows, fields in enumerate(reader, start=1):
            if len(fields) > len(header):
                first_long_record = first_long_record or n_rows
            if keep_records and not first_long_record:
                records.append(fields)
    except UnicodeDecodeError:
        return error_result("encoding")
    except EOFError:
        return error_result("open_quote")
    if header is None:
        return error_result("empty")
    if first_long_record:
        return error_result("long_record", first_long_record)
    return {"header": _normalize_header(header), "n_rows": n_rows}, records


def _records(content: bytes) -> Iterator[list[str]]:
    """Lazily decode and yield a file's records. Raises ``EOFError`` if the file ends inside a quoted field."""
    line = ""

    def iter_lines() -> Iterator[str]:
        nonlocal line
        stream = io.TextIOWrapper(
            io.BytesIO(content.removeprefix(codecs.BOM_UTF8)), "utf-8", newline=""
        )
        # Append a blank line as a sentinel: it parses as an empty record unless an unclosed quote consumes it.
        for line in chain(stream, "\n"):
            yield line

    csv.field_size_limit(sys.maxsize)
    for fields in csv.reader(iter_lines()):
        if len(fields) > 1 or line.strip(" \t\r\n"):
            yield fields
    if fields:
        raise EOFError


def _normalize_header(fields: list[str]) -> list[str]:
    names = [field or f"Unnamed: {index}" for index, field in enumerate(fields)]
    existing_names = set(names)
    if len(existing_names) < len(names):
        suffixes = {}
        for index, name in enumerate(names):
            if name in suffixes:
                names[index] = next(
                    candidate
                    for suffix in suffixes[name]
                    if (candidate := f"{name}.{suffix}") not in existing_names
                )
            suffixes.setdefault(name, count(1))
    return names


def _align_records(
    records: list[list[str]], header: list[str], names: list[str]
) -> list[list[str]]:
    """Project records onto the columns in ``names``. Missing fields become empty strings, which are read as null."""
    width = len(header)
    if names == header and min(map(len, records)) == width:
        return records
    positions = {name: index for index, name in enumerate(header)}
    indexes = [positions.get(name, width) for name in names]
    return [
        [fields[index] if index < len(fields) else "" for index in indexes]
        for fields in records
    ]
