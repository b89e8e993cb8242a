"""Validate specs against workbooks and resolve the columns and row count that each one selects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.arrays import array_indexes, elements_at
from fleetvitals.operators.sheets import SHEET_KEYS, summarize_sheets, filter_sheets
from fleetvitals.plans.specs import Spec, get_sheet_names, specs_literal

ITEM_KEYS = ["workbook_id", "spec_id"]
FAILURE_STATUSES = ("empty_spec", "no_sheet", "bad_index")


def resolve(
    workbooks: DataFrame, sheet_rows: DataFrame, specs: Sequence[Spec]
) -> DataFrame:
    """Resolve each spec against ``workbooks``, returning one row per distinct ``workbook_id`` and spec.

    ``status`` is 'ok' or one of ``FAILURE_STATUSES``. If it is 'ok', ``indexes`` and ``column_names``
    identify the selected columns, ``n_rows`` is the number of rows displayed below the header, and
    ``n_data_rows`` is the number of data rows in the sheet. Only headers and row counts are shuffled.
    """
    workbook_specs = (
        workbooks.select("workbook_id", F.inline(specs_literal(specs)))
        .join(
            summarize_sheets(filter_sheets(sheet_rows, get_sheet_names(specs))),
            SHEET_KEYS,
            "left",
        )
        .withColumn("indexes", _selected_indexes())
        .withColumn("status", _resolution_status())
    )
    is_ok = F.col("status") == "ok"
    return workbook_specs.select(
        *ITEM_KEYS,
        "placeholder",
        "sheet_name",
        "shape",
        "title",
        "status",
        "header",
        "indexes",
        F.when(is_ok, elements_at(F.col("header"), F.col("indexes"))).alias(
            "column_names"
        ),
        F.when(is_ok, _displayed_row_count()).alias("n_rows"),
        "n_data_rows",
    )


def filter_valid_specs(resolved: DataFrame, *shapes: str) -> DataFrame:
    """Return the resolved specs with status 'ok' and one of the given shapes ('plain', 'transposed' or 'chart')."""
    return resolved.filter((F.col("status") == "ok") & F.col("shape").isin(*shapes))


def _selected_indexes() -> Column:
    requested = F.col("wanted")
    n_columns = F.size("header")
    within_upper_bound = F.filter(requested, lambda index: index < n_columns)
    normalized = F.transform(
        within_upper_bound,
        lambda index: F.when(index < 0, index + n_columns).otherwise(index),
    )
    return F.when(F.size(requested) == 0, array_indexes(F.col("header"))).otherwise(
        normalized
    )


def _resolution_status() -> Column:
    shape = F.col("shape")
    n_selected = F.size("indexes")
    min_columns = (
        F.when(shape == "chart", 2).when(shape == "transposed", 1).otherwise(0)
    )
    return (
        F.when(F.col("sheet_name").isNull(), "empty_spec")
        .when(F.col("header").isNull(), "no_sheet")
        .when((F.array_min("indexes") < 0) | (n_selected < min_columns), "bad_index")
        .otherwise("ok")
    )


def _displayed_row_count() -> Column:
    n_data_rows = F.col("n_data_rows")
    limit = F.col("row_limit")
    # Transposing turns the first selected column into the header, unless the sheet has no data rows.
    n_transposed_rows = F.size("indexes") - (n_data_rows > 0).cast("long")
    n_available = F.when(F.col("shape") == "transposed", n_transposed_rows).otherwise(
        n_data_rows
    )
    return F.when(limit < 0, F.greatest(n_available + limit, F.lit(0))).otherwise(
        F.least(n_available, limit)
    )
