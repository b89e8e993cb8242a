"""Fleet-wide data profiling of sheet columns. A duplicate header name resolves to its first occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.arrays import index_of
from fleetvitals.functions.values import to_number
from fleetvitals.operators.sheets import SHEET_KEYS, headers

_COLUMN_KEY = ["sheet_name", "col_name"]


def profile_columns(sheet_rows: DataFrame) -> DataFrame:
    """Return workbook, cell, null and numeric counts, numeric range and maximum text length for each column."""
    return (
        _cells(sheet_rows)
        .withColumn("number", to_number(F.col("cell")))
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.count_if("is_header").alias("n_workbooks"),
            F.count_if(~F.col("is_header")).alias("n_cells"),
            F.count_if(~F.col("is_header") & F.col("cell").isNull()).alias("n_null"),
            F.count("number").alias("n_numbers"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.max(F.length("cell")).cast("long").alias("max_length"),
        )
    )


def estimate_cardinality(
    sheet_rows: DataFrame, standard_error: float = 0.02
) -> DataFrame:
    """Return the non-null count and a HyperLogLog distinct count estimate for each non-empty column."""
    approx_distinct = F.least(
        F.approx_count_distinct("cell", standard_error), F.count("*")
    )
    non_null_cells = _cells(sheet_rows).filter(F.col("cell").isNotNull())
    return non_null_cells.groupBy(*_COLUMN_KEY).agg(
        F.count("*").alias("n_values"), approx_distinct.alias("approx_distinct")
    )


def _cells(sheet_rows: DataFrame) -> DataFrame:
    """Explode each sheet row into one row per named column. ``cell`` is null for header rows."""
    header = F.col("header")
    deduplicated_names = F.transform(
        header, lambda name, index: F.when(index_of(header, name) == index, name)
    )
    is_header = F.col("row_no") == 0
    cell = F.when(~is_header, F.get("cells", F.col("index")))
    return (
        sheet_rows.filter(F.col("row_no") >= 0)
        .join(
            headers(sheet_rows).select(*SHEET_KEYS, deduplicated_names.alias("names")),
            SHEET_KEYS,
        )
        .select(
            "sheet_name",
            "row_no",
            "cells",
            F.posexplode_outer("names").alias("index", "col_name"),
        )
        .filter(F.col("col_name").isNotNull())
        .select(*_COLUMN_KEY, is_header.alias("is_header"), cell.alias("cell"))
    )
