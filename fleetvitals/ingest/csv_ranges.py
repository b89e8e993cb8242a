"""Divide CSV files that are too large for one task into splits that can be parsed independently.

A line break may occur inside a quoted field, so a task cannot tell where its first record starts. Each task therefore
scans one range of complete lines for both initial states, quoted and unquoted, and reports the end state for each. A
prefix scan over the results resolves every range's actual state, as in Ge et al., "Speculative Distributed CSV Data
Parsing for Big Data Analytics" (2019). Counting quotes is not enough, since a quote in an unquoted field is a literal.

A split is the file's header followed by a sequence of complete records, so it is a valid CSV file on its own.
"""

import codecs
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fleetvitals.sources.storage import resolve_folder

# Pickle this module's functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTING_COLUMNS = ["folder", "file_name", "modified_at", "n_bytes"]
_READ_AHEAD_BYTES = 64 << 10

_TO_CLOSING_QUOTE = rb'(?:[^"]++|"")*+"'
_QUOTED_FIELD_OR_LITERAL_QUOTE = (
    rb'(?<![^,\r\n])"' + _TO_CLOSING_QUOTE + rb'|(?<=[^,\r\n])"'
)
_REST_OF_FIELD = re.compile(_TO_CLOSING_QUOTE)
_REST_OF_RECORD = re.compile(
    rb'(?:[^"\r\n]++|' + _QUOTED_FIELD_OR_LITERAL_QUOTE + rb")*+(?:[\r\n]|\Z)"
)
_NO_OPEN_QUOTE = re.compile(rb'(?:[^"]++|' + _QUOTED_FIELD_OR_LITERAL_QUOTE + rb")*+\Z")
_BLANK_LINES = re.compile(rb"(?:[ \t]*+[\r\n])*+(?:[ \t]*+\Z)?")
_LINE_BREAK = re.compile(rb"[\r\n]")

# Scan result for one range. Offsets are relative to the file, and all fields are null if no line starts in the range.
_RANGE_SCAN_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "is_utf8": pa.bool_(),
        "opens_quote": pa.bool_(),
        "first_record": pa.struct({"start": pa.int64(), "end": pa.int64()}),
        "stays_quoted": pa.bool_(),
        "start_if_quoted": pa.int64(),
    }
)


def plan_file_splits(
    listing: DataFrame, root: str, range_bytes: int, n_tasks: int
) -> DataFrame:
    """Return one row (folder, file_name, modified_at, n_bytes, piece, fault, byte_ranges) per split of the listed files.

    ``byte_ranges`` holds the start and end offsets of the header and of the records. The splits' ``n_bytes`` sum to the
    file size. A file whose ``fault`` is 'encoding', 'open_quote' or 'empty' has a single split with no byte ranges.
    """
    file_system, base_path = resolve_folder(listing.sparkSession, root)

    @F.arrow_udf(from_arrow_type(_RANGE_SCAN_TYPE))
    def scan_ranges(paths: pa.Array, offsets: pa.Array) -> pa.Array:
        scan_results = []
        for path, offset in zip(paths.to_pylist(), offsets.to_pylist(), strict=True):
            with file_system.open_input_file(f"{base_path}/{path}") as file:
                scan_results.append(
                    _scan_range(
                        *_read_lines_in_range(file, offset, offset + range_bytes)
                    )
                )
        return pa.array(scan_results, _RANGE_SCAN_TYPE)

    offsets = F.sequence(
        F.lit(0).cast("long"), F.col("n_bytes") - 1, F.lit(range_bytes).cast("long")
    )
    ranges = listing.select(
        *_LISTING_COLUMNS, F.explode(offsets).alias("offset")
    ).repartition(n_tasks, *_LISTING_COLUMNS, "offset")
    scanned = ranges.withColumn(
        "survey", scan_ranges(F.concat_ws("/", "folder", "file_name"), "offset")
    )
    return _ranges_to_splits(
        _with_quote_states(scanned.select(*_LISTING_COLUMNS, "offset", "survey.*"))
    )


def _with_quote_states(ranges: DataFrame) -> DataFrame:
    """Add the ``starts_quoted`` and ``ends_quoted`` flags to each range.

    A range either sets the quote state regardless of its initial state, preserves it, or toggles it. The current state
    is thus the last one set, with all later toggles applied. A window partition holds one narrow row per range of a file.
    """
    file_window = Window.partitionBy(*_LISTING_COLUMNS).orderBy("offset")
    opens_quote = F.col("opens_quote")
    stays_quoted = F.col("stays_quoted")
    ranges = ranges.withColumn(
        "is_flipped", F.count_if(opens_quote & ~stays_quoted).over(file_window) % 2 == 1
    )
    base_state = F.last(
        F.when(opens_quote == stays_quoted, opens_quote != F.col("is_flipped")),
        ignorenulls=True,
    ).over(file_window)
    ranges = ranges.withColumn(
        "ends_quoted", F.coalesce(base_state, F.lit(False)) != F.col("is_flipped")
    )
    return ranges.withColumn(
        "starts_quoted", F.lag("ends_quoted", default=False).over(file_window)
    )


def _ranges_to_splits(ranges: DataFrame) -> DataFrame:
    record_start = F.when(F.col("starts_quoted"), F.col("start_if_quoted")).otherwise(
        F.col("start")
    )
    error_reason = (
        F.when(~F.bool_and("is_utf8"), "encoding")
        .when(F.max_by("ends_quoted", "offset"), "open_quote")
        .when(F.count("first_record") == 0, "empty")
    )
    files = ranges.groupBy(*_LISTING_COLUMNS).agg(
        error_reason.alias("fault"),
        F.min("first_record").alias("header"),
        F.array_append(
            F.sort_array(F.collect_set(record_start)), F.col("n_bytes")
        ).alias("cuts"),
    )
    # If a quoted header field extends past its range, the header ends where the next record starts.
    next_boundary = F.get(
        F.filter("cuts", lambda boundary: boundary > F.col("header.start") + 1), 0
    )
    files = files.withColumn("header_end", F.coalesce("header.end", next_boundary))
    inner_boundaries = F.filter(
        "cuts",
        lambda boundary: (boundary > F.col("header_end"))
        & (boundary < F.col("n_bytes")),
    )
    split_ends = F.array_append(
        F.when(F.col("fault").isNull(), inner_boundaries).otherwise(F.array()),
        F.col("n_bytes"),
    )
    splits = files.select(
        *_LISTING_COLUMNS,
        "fault",
        "header",
        "header_end",
        F.posexplode(split_ends).alias("piece", "end"),
    )
    split_start = F.lag("end", default=0).over(
        Window.partitionBy(*_LISTING_COLUMNS).orderBy("piece")
    )
    byte_ranges = F.array(
        "header.start", "header_end", F.greatest("start", "header_end"), "end"
    )
    return splits.withColumn("start", split_start).select(
        "folder",
        "file_name",
        "modified_at",
        (F.col("end") - F.col("start")).alias("n_bytes"),
        "piece",
        "fault",
        F.when(F.col("fault").isNull(), byte_ranges)
        .otherwise(F.array())
        .alias("byte_ranges"),
    )


def _read_lines_in_range(
    file: pa.NativeFile, range_start: int, range_end: int
) -> tuple[int, bytes]:
    """Return the start offset and full content of the lines whose first byte is in [range_start, range_end)."""
    start = max(range_start - 1, 0)
    lines = bytearray(file.read_at(range_end - start, start))
    if range_start:
        line_break = _LINE_BREAK.search(lines)
        n_skipped = line_break.end() if line_break else len(lines)
        start = start + n_skipped
        lines = lines[n_skipped:]
    while (
        lines
        and lines[-1] not in b"\r\n"
        and (chunk := file.read_at(_READ_AHEAD_BYTES, start + len(lines)))
    ):
        line_break = _LINE_BREAK.search(chunk)
        lines += chunk[: line_break.end()] if line_break else chunk
    return start, bytes(lines)


def _scan_range(start: int, lines: bytes) -> dict:
    if not lines:
        return {}
    text = lines if start else lines.removeprefix(codecs.BOM_UTF8)
    text_start = start + len(lines) - len(text)

    def find_record_end(position: int) -> int | None:
        record_match = _REST_OF_RECORD.match(text, position)
        return record_match and text_start + record_match.end()

    scan_result = {
        "start": start,
        "is_utf8": _is_utf8(text),
        "opens_quote": not _NO_OPEN_QUOTE.match(text),
    }
    if (n_blank_bytes := _BLANK_LINES.match(text).end()) < len(text):
        # Include the preceding line break or byte-order mark so that the header's first character is read as text.
        header_start = text_start + n_blank_bytes - 1 if start or n_blank_bytes else 0
        scan_result["first_record"] = {
            "start": header_start,
            "end": find_record_end(n_blank_bytes),
        }
    if closing_quote := _REST_OF_FIELD.match(text):
        scan_result["start_if_quoted"] = find_record_end(closing_quote.end())
    return scan_result | {
        "stays_quoted": not (
            closing_quote and _NO_OPEN_QUOTE.match(text, closing_quote.end())
        )
    }


def _is_utf8(text: bytes) -> bool:
    try:
        text.decode()
    except UnicodeDecodeError:
        return False
    return True
