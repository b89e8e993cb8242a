"""Compute pie chart data.

The row limit is applied before rows that cannot be drawn are filtered out. Filtered rows are
not replaced, duplicate labels are not merged and there is no "Other" slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.text import full_match, has_text
from fleetvitals.functions.values import to_number
from fleetvitals.operators.lookups import lookup
from fleetvitals.operators.ordering import running_totals
from fleetvitals.operators.sheets import SHEET_KEYS, number_sheet_rows
from fleetvitals.operators.slicing import Slicing
from fleetvitals.plans.specs import Spec, get_chart_specs, rows_needed, get_sheet_names
from fleetvitals.reports.resolution import ITEM_KEYS, filter_valid_specs


def is_drawable() -> Column:
    """Return a predicate for rows with a positive ``slice_value`` and a valid ``label``."""
    label = F.col("label")
    return (
        (F.col("slice_value") > 0)
        & has_text(label)
        & ~full_match(label, "(?i)nan|none")
    )


def compute_pie_slices(
    points: DataFrame, keys: Sequence[str], slicing: Slicing
) -> DataFrame:
    """Convert each chart's rows (pos, title, label, slice_value) into renumbered slices with their share of the total."""
    slices = running_totals(
        points.filter(is_drawable()),
        keys,
        ["pos"],
        slicing,
        running={"slice_pos": F.lit(1)},
        overall={"total": F.col("slice_value")},
    )
    share = F.col("slice_value") / F.col("total")
    return slices.select(
        *keys,
        F.col("slice_pos").alias("pos"),
        "title",
        "label",
        "slice_value",
        share.alias("share"),
    )


def build_chart_slices(
    sheet_rows: DataFrame, resolved: DataFrame, specs: Sequence[Spec]
) -> DataFrame:
    """Build the slices for all valid chart specs in ``resolved``."""
    numbered_rows, slicing = number_sheet_rows(
        sheet_rows, rows_needed(get_chart_specs(specs))
    )
    return compute_pie_slices(
        _extract_chart_points(numbered_rows, resolved).filter("is_shown"),
        ITEM_KEYS,
        slicing,
    )


def get_chart_inputs(
    sheet_rows: DataFrame, resolved: DataFrame, specs: Sequence[Spec]
) -> DataFrame:
    """Return the label, value and draw status of each row within a chart's limit. Unparseable values default to 0."""
    numbered_rows, _ = number_sheet_rows(
        sheet_rows, rows_needed(get_chart_specs(specs))
    )
    draw_status = (
        F.when(is_drawable(), "drawn")
        .when(F.col("slice_value") > 0, "no_label")
        .otherwise("not_positive")
    )
    value = F.coalesce("slice_value", F.lit(0.0)).alias("slice_value")
    return (
        _extract_chart_points(numbered_rows, resolved)
        .filter("is_shown")
        .select(*ITEM_KEYS, "pos", "label", value, draw_status.alias("verdict"))
    )


def compute_chart_coverage(
    sheet_rows: DataFrame, resolved: DataFrame, specs: Sequence[Spec]
) -> DataFrame:
    """For each valid chart, compute whether it has slices and what share of its sheet's drawable total it shows."""
    numbered_rows, _ = number_sheet_rows(
        sheet_rows, dict.fromkeys(get_sheet_names(get_chart_specs(specs)))
    )
    is_data_row = F.col("pos") > 0
    drawable_value = F.when(is_data_row & is_drawable(), F.col("slice_value"))
    shown_value = F.when(F.col("is_shown"), F.col("value"))
    return (
        _extract_chart_points(numbered_rows, resolved)
        .withColumn("value", drawable_value)
        .groupBy(*ITEM_KEYS)
        .agg(
            F.count_if(is_data_row).alias("n_rows"),
            F.count("value").alias("n_valid"),
            F.count(shown_value).alias("n_slices"),
            (F.count(shown_value) > 0).alias("has_chart"),
            (F.coalesce(F.sum(shown_value), F.lit(0)) / F.sum("value")).alias(
                "shown_share"
            ),
        )
    )


def _extract_chart_points(numbered_rows: DataFrame, resolved: DataFrame) -> DataFrame:
    chart_specs = filter_valid_specs(resolved, "chart").select(
        *SHEET_KEYS, "spec_id", "title", "indexes", "n_rows"
    )
    label, value = (F.get("cells", F.get("indexes", i)) for i in (0, 1))
    return lookup(numbered_rows, chart_specs, SHEET_KEYS).select(
        *SHEET_KEYS,
        "spec_id",
        "row_no",
        "pos",
        "title",
        label.alias("label"),
        to_number(value).alias("slice_value"),
        F.col("pos").between(1, F.col("n_rows")).alias("is_shown"),
    )
