"""Convert sheets into the text grids of report tables: (workbook_id, spec_id, row_pos, col_pos, cell_text).

Row 0 is the header and column positions are 1-based. Rows are never sorted by value: the exports are already
ranked, so "top" means "first". Grids stay in long format because their column counts differ by workbook.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.column_types import NULL_TEXT
from fleetvitals.functions.text import has_text
from fleetvitals.operators.lookups import lookup
from fleetvitals.operators.ordering import running_totals
from fleetvitals.operators.sheets import (
    SHEET_KEYS,
    number_sheet_rows,
    slice_by_row_number,
    filter_sheets,
)
from fleetvitals.plans.specs import Spec, rows_needed, get_sheet_names, get_table_specs
from fleetvitals.reports.resolution import ITEM_KEYS, filter_valid_specs

# Heading of the single column produced by transposing a sheet with no data rows.
EMPTY_TRANSPOSE_HEADING = "index"


def is_usable_heading(heading: Column) -> Column:
    """Return whether to keep a transposed column. Blank headings and any containing 'nan', even 'Finance', are dropped."""
    return has_text(heading) & ~heading.rlike("(?i)nan")


def table_grids(
    sheet_rows: DataFrame, resolved: DataFrame, specs: Sequence[Spec]
) -> DataFrame:
    """Build the grids of all valid table specs in ``resolved``."""
    return plain_grids(sheet_rows, resolved, specs).unionByName(
        transposed_grids(sheet_rows, resolved, specs)
    )


def plain_grids(
    sheet_rows: DataFrame, resolved: DataFrame, specs: Sequence[Spec]
) -> DataFrame:
    """Select columns by position and apply the row limit."""
    numbered_rows, _ = number_sheet_rows(
        sheet_rows,
        rows_needed([spec for spec in get_table_specs(specs) if not spec.transposed]),
    )
    valid_specs = filter_valid_specs(resolved, "plain").select(
        *SHEET_KEYS, "spec_id", "indexes", "n_rows"
    )
    return (
        lookup(numbered_rows, valid_specs, SHEET_KEYS)
        .filter(F.col("pos") <= F.col("n_rows"))
        .select(
            *ITEM_KEYS, "pos", "cells", F.posexplode("indexes").alias("place", "index")
        )
        .select(
            *ITEM_KEYS,
            F.col("pos").alias("row_pos"),
            (F.col("place") + 1).cast("long").alias("col_pos"),
            _cell_text(F.col("index"), F.col("pos") == 0).alias("cell_text"),
        )
    )


def transposed_grids(
    sheet_rows: DataFrame, resolved: DataFrame, specs: Sequence[Spec]
) -> DataFrame:
    """Select columns, transpose the table, drop columns with an unusable heading and apply the row limit."""
    columns = _transpose_rows(sheet_rows, resolved, specs).filter(
        is_usable_heading(F.col("heading"))
    )
    return (
        running_totals(
            columns,
            ITEM_KEYS,
            ["row_no"],
            slice_by_row_number(sheet_rows, _transposed_sheet_names(specs)),
            {"col_pos": F.lit(1)},
        )
        .select(
            *ITEM_KEYS, "col_pos", F.posexplode("column").alias("row_pos", "cell_text")
        )
        .select(*ITEM_KEYS, F.col("row_pos").cast("long"), "col_pos", "cell_text")
    )


def pruned_columns(
    sheet_rows: DataFrame, resolved: DataFrame, specs: Sequence[Spec]
) -> DataFrame:
    """Return the sheet rows that ``transposed_grids`` drops, each with its heading and the reason."""
    heading = F.col("heading")
    reason = (
        F.when(heading == NULL_TEXT, "null")
        .when(has_text(heading), "contains_nan")
        .otherwise("blank")
    )
    dropped = _transpose_rows(sheet_rows, resolved, specs).filter(
        ~is_usable_heading(heading)
    )
    return dropped.select(*ITEM_KEYS, "row_no", "heading", reason.alias("reason"))


def _transposed_sheet_names(specs: Sequence[Spec]) -> list[str]:
    return get_sheet_names(spec for spec in get_table_specs(specs) if spec.transposed)


def _transpose_rows(
    sheet_rows: DataFrame, resolved: DataFrame, specs: Sequence[Spec]
) -> DataFrame:
    """Convert each sheet row to a ``column`` array of the transposed table, ``heading`` first. No pivot is needed."""
    valid_specs = filter_valid_specs(resolved, "transposed").select(
        *SHEET_KEYS, "spec_id", "indexes", "n_rows", "n_data_rows"
    )
    cell_texts = F.transform(
        "indexes", lambda index: _cell_text(index, F.col("row_no") == 0)
    )
    column = F.when(
        F.col("n_data_rows") == 0, F.array_prepend(cell_texts, EMPTY_TRANSPOSE_HEADING)
    ).otherwise(cell_texts)
    return (
        filter_sheets(sheet_rows, _transposed_sheet_names(specs))
        .filter(F.col("row_no") >= 0)
        .select(*SHEET_KEYS, "row_no", "cells")
        .transform(lookup, valid_specs, SHEET_KEYS)
        .select(
            *SHEET_KEYS,
            "spec_id",
            "row_no",
            F.slice(column, 1, F.col("n_rows").cast("int") + 1).alias("column"),
        )
        .withColumn("heading", F.get("column", 0))
    )


def _cell_text(index: Column, is_header: Column) -> Column:
    return F.coalesce(F.get("cells", index), F.when(is_header, "").otherwise(NULL_TEXT))
