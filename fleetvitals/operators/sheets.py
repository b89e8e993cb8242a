"""Read sheets by column name or in row order.

The input schema is (workbook_id, sheet_name, row_no, cells). Row 0 is the header and defines the sheet's width;
a sheet without a header is treated as missing. Data rows have positive row numbers, possibly with gaps.

Sheets already numbered by their source have an extra column, ``n_data_rows``, which is populated in the header
row. Their row numbers are consecutive, so they are not counted or sorted again.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions.arrays import index_of
from fleetvitals.operators.lookups import lookup
from fleetvitals.operators.ordering import (
    MAX_PUSHED_RANK,
    running_totals,
    top_n_per_group,
)
from fleetvitals.operators.slicing import (
    Slicing,
    slice_by_known_size,
    slice_by_position,
)

SHEET_KEYS = ["workbook_id", "sheet_name"]


def filter_sheets(sheet_rows: DataFrame, sheet_names: Collection[str]) -> DataFrame:
    """Return the rows whose sheet name exactly matches one of ``sheet_names``."""
    return sheet_rows.filter(F.col("sheet_name").isin(sorted(sheet_names)))


def headers(sheet_rows: DataFrame) -> DataFrame:
    """Return one (workbook_id, sheet_name, header) row per sheet. Null header cells become empty strings."""
    return sheet_rows.filter(F.col("row_no") == 0).select(
        *SHEET_KEYS, _column_names().alias("header")
    )


def summarize_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Return the same columns as ``headers`` plus each sheet's ``n_data_rows``, in a single pass."""
    if _is_numbered(sheet_rows):
        return _get_headers_with_counts(sheet_rows).select(
            *SHEET_KEYS, _column_names().alias("header"), "n_data_rows"
        )
    # Group by the header first so that the pass over all rows can use hash aggregation.
    return (
        sheet_rows.groupBy(
            *SHEET_KEYS, F.when(F.col("row_no") == 0, F.col("cells")).alias("cells")
        )
        .agg(F.count_if(F.col("row_no") > 0).alias("n_data_rows"))
        .groupBy(*SHEET_KEYS)
        .agg(F.max("cells").alias("cells"), F.sum("n_data_rows").alias("n_data_rows"))
        .filter(F.col("cells").isNotNull())
        .select(*SHEET_KEYS, _column_names().alias("header"), "n_data_rows")
    )


def get_data_rows(sheet_rows: DataFrame) -> DataFrame:
    """Return the rows below the header."""
    return sheet_rows.filter(F.col("row_no") > 0)


def select_sheet_columns(
    sheet_rows: DataFrame, sheet_name: str, **columns: str
) -> DataFrame:
    """Return one sheet's data rows from every workbook, selecting each ``alias=header name`` as a string column."""
    return select_multi_sheet_columns(sheet_rows, {sheet_name: columns}).drop(
        "sheet_name"
    )


def select_multi_sheet_columns(
    sheet_rows: DataFrame, columns_by_sheet: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Like ``select_sheet_columns``, but for several sheets in one pass. An alias is null for sheets that lack it.

    Headers are reduced to column indexes before the join, and adaptive query execution splits very large sheets.
    """
    aliases = list(
        dict.fromkeys(
            alias for columns in columns_by_sheet.values() for alias in columns
        )
    )
    rows = filter_sheets(sheet_rows, columns_by_sheet)

    def column_index(alias: str) -> Column:
        header_names = [
            F.when(F.col("sheet_name") == sheet, cols[alias])
            for sheet, cols in columns_by_sheet.items()
            if alias in cols
        ]
        return index_of(F.col("header"), F.coalesce(*header_names)).alias(alias)

    column_indexes = headers(rows).select(*SHEET_KEYS, *map(column_index, aliases))
    cells = [F.get("cells", F.col(alias)).alias(alias) for alias in aliases]
    return (
        get_data_rows(rows)
        .join(column_indexes, SHEET_KEYS)
        .select(*SHEET_KEYS, "row_no", *cells)
    )


def slice_by_row_number(sheet_rows: DataFrame, sheet_names: Collection[str]) -> Slicing:
    """Return the slicing by ``row_no`` for the given sheets."""
    if not sheet_names:
        return None
    sheets = filter_sheets(sheet_rows, sheet_names)
    position = F.col("row_no")
    if _is_numbered(sheet_rows):
        return slice_by_known_size(
            _get_headers_with_counts(sheets), F.col("n_data_rows"), position
        )
    return slice_by_position(sheets, SHEET_KEYS, position)


def get_leading_rows(
    sheet_rows: DataFrame, sheet_name: str, limit: int
) -> tuple[DataFrame, Slicing]:
    """Return a sheet's first ``limit`` data rows from every workbook, and their slicing.

    Rows are numbered from 1 in ``pos``, and their cells are truncated to the header width.
    """
    sheet = filter_sheets(sheet_rows, [sheet_name])
    header_width = F.when(F.col("row_no") == 0, F.size("cells"))
    if limit < MAX_PUSHED_RANK:
        width = F.first(header_width).over(
            Window.partitionBy(*SHEET_KEYS).orderBy("row_no")
        )
        rows = _get_header_and_leading_rows(sheet, limit).withColumn("width", width)
        slicing = None
    else:
        rows, slicing = number_sheet_rows(sheet, {sheet_name: limit})
        rows = lookup(
            rows,
            headers(sheet).select(*SHEET_KEYS, F.size("header").alias("width")),
            SHEET_KEYS,
        )
    leading_rows = rows.filter(
        F.col("width").isNotNull() & F.col("pos").between(1, limit)
    )
    return (
        leading_rows.select(
            *SHEET_KEYS,
            "row_no",
            "pos",
            F.slice("cells", 1, F.col("width")).alias("cells")
        ),
        slicing,
    )


def number_sheet_rows(
    sheet_rows: DataFrame, limits: Mapping[str, int | None]
) -> tuple[DataFrame, Slicing]:
    """Return the sheets in ``limits`` with a consecutive row number ``pos`` (0 for the header), and their slicing.

    Each limit is the minimum number of data rows needed, or None for all rows. Sheets with a small limit
    are truncated before the shuffle; the others are numbered slice by slice.
    """
    pushdown_limits = {
        name: limit
        for name, limit in limits.items()
        if limit is not None and limit < MAX_PUSHED_RANK
    }
    full_sheets = limits.keys() - pushdown_limits.keys()
    slicing = slice_by_row_number(sheet_rows, full_sheets)
    if _is_numbered(sheet_rows):
        return (
            filter_sheets(sheet_rows, limits).withColumn("pos", F.col("row_no")),
            slicing,
        )
    leading_rows = _get_header_and_leading_rows(
        filter_sheets(sheet_rows, pushdown_limits),
        max(pushdown_limits.values(), default=0),
    )
    all_rows = filter_sheets(sheet_rows, full_sheets).filter(F.col("row_no") >= 0)
    is_data = (F.col("row_no") > 0).cast("long")
    return (
        leading_rows.unionByName(
            running_totals(all_rows, SHEET_KEYS, ["row_no"], slicing, {"pos": is_data})
        ),
        slicing,
    )


def _is_numbered(sheet_rows: DataFrame) -> bool:
    return "n_data_rows" in sheet_rows.columns


def _get_headers_with_counts(sheet_rows: DataFrame) -> DataFrame:
    """Return the header rows of pre-numbered sheets. This predicate lets Spark prune sources with only data rows."""
    return sheet_rows.filter(F.col("n_data_rows").isNotNull())


def _column_names() -> Column:
    return F.transform("cells", lambda cell: F.coalesce(cell, F.lit("")))


def _get_header_and_leading_rows(sheet_rows: DataFrame, limit: int) -> DataFrame:
    ranked = top_n_per_group(
        sheet_rows.filter(F.col("row_no") >= 0),
        SHEET_KEYS,
        ["row_no"],
        limit + 1,
        "pos",
    )
    return ranked.withColumn("pos", F.col("pos") - 1)
