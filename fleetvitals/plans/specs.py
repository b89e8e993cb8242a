"""Table and chart specs. A mapping is the list of specs used by one report type."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetvitals.functions.arrays import literal_array

# Specs are configuration and are embedded in the query plan as literals, so their count is capped.
MAX_SPECS = 10_000

DATE_PLACEHOLDER = "<collect_date>"


@dataclass(frozen=True)
class TableSpec:
    """Configuration for a table inserted at ``placeholder``.

    ``columns`` holds 0-based indexes: an empty tuple selects all columns, negative indexes count from the end and
    indexes past the end are ignored. ``max_rows`` limits the table to its first rows: 0 keeps all and -k drops the last k.
    When two specs match the same paragraph, the lower ``spec_id`` takes precedence.
    """

    spec_id: int
    placeholder: str
    sheet_name: str | None
    columns: tuple[int, ...] = ()
    transposed: bool = False
    max_rows: int = 0

    @property
    def rows_needed(self) -> int | None:
        """Number of leading data rows the table needs from its sheet, or None for all rows."""
        return self.max_rows if self.max_rows > 0 and not self.transposed else None


@dataclass(frozen=True)
class ChartSpec:
    """Configuration for a pie chart of a sheet's first ``top_n`` rows: 0 keeps none and -k drops the last k.

    The title defaults to the sheet name.
    """

    spec_id: int
    placeholder: str
    sheet_name: str | None
    title: str | None = None
    label_col: int = 0
    value_col: int = 1
    top_n: int = 10

    @property
    def rows_needed(self) -> int | None:
        """Number of leading data rows the chart needs from its sheet, or None for all rows."""
        return self.top_n if self.top_n >= 0 else None

    @property
    def shown_title(self) -> str | None:
        """The displayed title, falling back to the sheet name."""
        return self.sheet_name if self.title is None else self.title


Spec = TableSpec | ChartSpec


def load_specs(report_specs: DataFrame, mapping_name: str | None = None) -> list[Spec]:
    """Load specs from a ``report_specs`` table in ``spec_id`` order, optionally filtered to one mapping."""
    if mapping_name is not None:
        report_specs = report_specs.filter(F.col("mapping_name") == mapping_name)
    rows = report_specs.orderBy("spec_id").limit(MAX_SPECS + 1).collect()
    if len(rows) > MAX_SPECS:
        raise ValueError(f"More than {MAX_SPECS} specs; run one mapping at a time.")
    return [_spec_from_row(row) for row in rows]


def get_table_specs(specs: Iterable[Spec]) -> list[TableSpec]:
    """Return only the table specs."""
    return [spec for spec in specs if isinstance(spec, TableSpec)]


def get_chart_specs(specs: Iterable[Spec]) -> list[ChartSpec]:
    """Return only the chart specs."""
    return [spec for spec in specs if isinstance(spec, ChartSpec)]


def get_sheet_names(specs: Iterable[Spec]) -> list[str]:
    """Return the distinct sheet names referenced by the specs, in ascending order."""
    return sorted({spec.sheet_name for spec in specs if spec.sheet_name is not None})


def rows_needed(specs: Sequence[Spec]) -> dict[str, int | None]:
    """Map each sheet to the number of leading data rows needed to satisfy all specs, or None for all rows."""
    limits_by_sheet = {
        name: [spec.rows_needed for spec in specs if spec.sheet_name == name]
        for name in get_sheet_names(specs)
    }
    return {
        name: None if None in limits else max(limits)
        for name, limits in limits_by_sheet.items()
    }


def specs_literal(specs: Iterable[Spec]) -> Column:
    """Build a literal array of spec structs, with one schema for tables and charts. A null limit keeps all rows."""

    def spec_to_dict(spec: Spec) -> dict:
        common_fields = {
            "spec_id": spec.spec_id,
            "placeholder": spec.placeholder,
            "sheet_name": spec.sheet_name,
        }
        if isinstance(spec, ChartSpec):
            column_indexes = [spec.label_col, spec.value_col]
            return {
                **common_fields,
                "shape": "chart",
                "wanted": column_indexes,
                "row_limit": spec.top_n,
                "title": spec.shown_title,
            }
        shape = "transposed" if spec.transposed else "plain"
        return {
            **common_fields,
            "shape": shape,
            "wanted": spec.columns,
            "row_limit": spec.max_rows or None,
        }

    return literal_array(
        [spec_to_dict(spec) for spec in specs],
        "struct<spec_id: bigint, placeholder: string, sheet_name: string, shape: string, "
        "wanted: array<int>, row_limit: bigint, title: string>",
    )


def _spec_from_row(row: Row) -> Spec:
    common_args = (row.spec_id, row.placeholder, row.sheet_name)
    if row.spec_kind == "table":
        columns = tuple(
            index for index in row.column_indexes or () if index is not None
        )
        return TableSpec(
            *common_args, columns, bool(row.is_transposed), row.max_rows or 0
        )
    if row.spec_kind == "chart":
        options = {
            name: row[name]
            for name in ("title", "label_col", "value_col", "top_n")
            if row[name] is not None
        }
        return ChartSpec(*common_args, **options)
    raise ValueError(f"Spec {row.spec_id} has the unknown kind {row.spec_kind!r}.")
