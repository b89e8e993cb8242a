"""Views of individual report tables and charts with named, typed columns, for dashboards and further analysis.

Columns are selected by position regardless of their header names, exactly as in the report itself.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.column_types import NULL_TEXT
from fleetvitals.functions.values import parse_as, to_number
from fleetvitals.operators.ordering import running_totals
from fleetvitals.operators.sheets import (
    SHEET_KEYS,
    get_data_rows,
    headers,
    get_leading_rows,
    slice_by_row_number,
    filter_sheets,
)
from fleetvitals.operators.slicing import Slicing
from fleetvitals.plans.specs import ChartSpec, TableSpec
from fleetvitals.reports.charts import compute_pie_slices
from fleetvitals.reports.tables import is_usable_heading


def read_limited_table(
    sheet_rows: DataFrame, spec: TableSpec, **schema: str
) -> DataFrame:
    """Return the first ``max_rows`` rows of a plain table. ``schema`` gives ``name=type`` per selected column, in order."""
    positions = spec.columns or range(len(schema))
    columns = [
        parse_as(_cell_at(position), schema[name]).alias(name)
        for name, position in zip(schema, positions, strict=True)
    ]
    rows, _ = _get_leading_rows(sheet_rows, spec)
    return rows.select("workbook_id", "pos", *columns)


def read_top_n_chart(sheet_rows: DataFrame, spec: ChartSpec) -> DataFrame:
    """Return the pie slices of a chart built from the first ``top_n`` rows."""
    rows, slicing = _get_leading_rows(sheet_rows, spec)
    points = rows.select(
        *SHEET_KEYS,
        "row_no",
        "pos",
        F.lit(spec.shown_title).alias("title"),
        _cell_at(spec.label_col).alias("label"),
        to_number(_cell_at(spec.value_col)).alias("slice_value"),
    )
    return compute_pie_slices(points, SHEET_KEYS, slicing).drop("sheet_name")


def unpivot_volume_properties(sheet_rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Unpivot a volume table to one row per property and volume. The first selected column is the volume name."""
    name_position, *property_positions = spec.columns
    sheet = filter_sheets(sheet_rows, [spec.sheet_name])
    volumes = get_data_rows(sheet).filter(is_usable_heading(_cell_at(name_position)))
    position = F.col("property_pos")
    return (
        running_totals(
            volumes,
            SHEET_KEYS,
            ["row_no"],
            slice_by_row_number(sheet_rows, [spec.sheet_name]),
            {"volume_pos": F.lit(1)},
        )
        .join(headers(sheet), SHEET_KEYS)
        .withColumn("property_pos", F.explode(F.lit(property_positions)))
        .filter(position < F.size("header"))
        .select(
            "workbook_id",
            position.cast("long"),
            "volume_pos",
            F.get("header", position).alias("property_name"),
            _cell_at(name_position).alias("volume_name"),
            F.coalesce(F.get("cells", position), F.lit(NULL_TEXT)).alias("cell_text"),
        )
    )


def _get_leading_rows(
    sheet_rows: DataFrame, spec: TableSpec | ChartSpec
) -> tuple[DataFrame, Slicing]:
    if spec.rows_needed is None:
        raise ValueError(
            f"{spec.placeholder} has no row cap; use the grids and slices of a full report."
        )
    return get_leading_rows(sheet_rows, spec.sheet_name, spec.rows_needed)


def _cell_at(position: int) -> Column:
    if position < 0:
        raise ValueError(
            "A typed view needs positions that count from the start of a row."
        )
    return F.get("cells", position)
