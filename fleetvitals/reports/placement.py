"""Insert the run date, tables and charts at their placeholders in template paragraphs.

Matching is literal and case-sensitive. Tables and charts are matched against a body paragraph's full text, while
the date is replaced per text run. Placeholders for failed specs and empty charts are left in place.

Both layouts produce blocks with the schema (template_id, report_name, workbook_id, doc_region, block_pos, sub_pos,
block_text, table, charts, mentions). ``mentions`` lists the specs whose placeholder appeared in the body
paragraph before any substitution.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions.arrays import bind
from fleetvitals.functions.text import count_occurrences
from fleetvitals.operators.lookups import lookup
from fleetvitals.operators.ordering import top_n_per_group
from fleetvitals.plans.specs import DATE_PLACEHOLDER, ChartSpec, Spec, specs_literal
from fleetvitals.reports.resolution import filter_valid_specs

PARAGRAPH_KEYS = ["template_id", "doc_region", "block_pos"]
BODY_REGION = "body"
DATED_REGIONS = (BODY_REGION, "cell", "footer")

_TABLE_TYPE = "struct<spec_id: bigint, placeholder: string, n_rows: bigint>"
_CHARTS_TYPE = "array<struct<spec_id: bigint, placeholder: string>>"


def replace_date_placeholder(text: Column, run_date: date) -> Column:
    """Replace every date placeholder in ``text`` with the month and year, e.g. '08.2024'."""
    return F.replace(text, F.lit(DATE_PLACEHOLDER), F.lit(f"{run_date:%m.%Y}"))


def dated_text(run_date: date) -> Column:
    """Apply ``replace_date_placeholder`` to ``run_text``, except in page headers."""
    return F.when(
        _in_dated_region(), replace_date_placeholder(F.col("run_text"), run_date)
    ).otherwise(F.col("run_text"))


def fill_run_dates(template_runs: DataFrame, run_date: date) -> DataFrame:
    """Replace date placeholders in all runs outside page headers and count the replacements in ``n_replaced``."""
    n_replaced = F.when(
        _in_dated_region(), count_occurrences(F.col("run_text"), DATE_PLACEHOLDER)
    ).otherwise(0)
    return template_runs.withColumns(
        {"run_text": dated_text(run_date), "n_replaced": n_replaced}
    )


def replace_with_tables(
    template_runs: DataFrame,
    reports: DataFrame,
    resolved: DataFrame,
    specs: Sequence[Spec],
    run_date: date,
) -> DataFrame:
    """Apply the full layout: replace each paragraph with the first valid table it references and fill in dates elsewhere."""
    referenced_tables = F.filter(
        "tables", lambda table: F.array_contains("mentions", table["spec_id"])
    )
    paragraphs = _build_paragraphs(
        template_runs, reports, resolved, specs, dated_text(run_date)
    )
    text = F.when(F.col("table").isNull(), F.col("text"))
    return _build_blocks(
        paragraphs.withColumns(
            {"table": F.get(referenced_tables, 0), "sub_pos": F.lit(0)}
        ),
        text,
    )


def append_tables(
    template_runs: DataFrame,
    reports: DataFrame,
    resolved: DataFrame,
    specs: Sequence[Spec],
) -> DataFrame:
    """Apply the basic layout: remove the placeholder and append the table to its paragraph. Charts and dates are skipped.

    Each table is inserted directly after the paragraph, so multiple tables end up in descending spec order.
    """

    def insert_table(acc: Column, table: Column) -> Column:
        updated = F.struct(
            F.replace(acc["text"], table["placeholder"]).alias("text"),
            F.array_prepend(acc["tables"], table).alias("tables"),
        )
        return F.when(
            _in_body() & acc["text"].contains(table["placeholder"]), updated
        ).otherwise(acc)

    initial_state = F.struct(
        F.col("text"), F.array().cast(f"array<{_TABLE_TYPE}>").alias("tables")
    )
    blocks = (
        _build_paragraphs(template_runs, reports, resolved, specs, F.col("run_text"))
        .withColumn(
            "filled",
            F.coalesce(
                F.aggregate("tables", initial_state, insert_table), initial_state
            ),
        )
        .select(
            "*",
            F.posexplode(
                F.array_prepend("filled.tables", F.lit(None).cast(_TABLE_TYPE))
            ).alias("sub_pos", "table"),
        )
    )
    return _build_blocks(blocks, F.when(F.col("sub_pos") == 0, F.col("filled.text")))


def place_charts(
    blocks: DataFrame, slices: DataFrame, specs: Sequence[ChartSpec]
) -> DataFrame:
    """Assign each non-empty chart to the first paragraph that still contains its placeholder, in spec order.

    Removing one placeholder can break or complete another, so a report's charts are placed sequentially.
    Each chart modifies a single paragraph, so with n charts only the first n paragraphs containing a
    placeholder are candidates for it. The fold runs over just those paragraphs, regardless of template length.
    """
    chart_specs = specs_literal(specs)
    candidates = (
        blocks.filter(_in_body())
        .select(
            "template_id",
            "workbook_id",
            "block_pos",
            "block_text",
            "charts",
            F.inline(chart_specs),
        )
        .filter(F.col("block_text").contains(F.col("placeholder")))
    )
    candidates_by_report = (
        top_n_per_group(
            candidates, ["template_id", "spec_id"], ["block_pos"], len(specs), "place"
        )
        .groupBy("template_id", "workbook_id")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("block_pos", "block_text", "charts"))
            ).alias("holders")
        )
    )
    non_empty_charts = (
        slices.filter(F.col("pos") == 1)
        .groupBy("workbook_id")
        .agg(F.collect_list("spec_id").alias("drawn"))
    )
    charts_to_place = F.filter(
        chart_specs, lambda chart: F.array_contains("drawn", chart["spec_id"])
    )
    updated_blocks = (
        lookup(candidates_by_report, non_empty_charts, ["workbook_id"])
        .select(
            "template_id",
            F.explode(
                F.aggregate(charts_to_place, F.col("holders"), _place_chart)
            ).alias("changed"),
        )
        .select(
            "template_id",
            F.lit(BODY_REGION).alias("doc_region"),
            "changed.block_pos",
            "changed",
        )
    )
    updated_columns = {
        name: F.coalesce(f"changed.{name}", name) for name in ("block_text", "charts")
    }
    return (
        blocks.join(updated_blocks, PARAGRAPH_KEYS, "left")
        .withColumns(updated_columns)
        .select(*blocks.columns)
    )


def _in_body() -> Column:
    return F.col("doc_region") == BODY_REGION


def _in_dated_region() -> Column:
    return F.col("doc_region").isin(*DATED_REGIONS)


def _build_paragraphs(
    template_runs: DataFrame,
    reports: DataFrame,
    resolved: DataFrame,
    specs: Sequence[Spec],
    run_text: Column,
) -> DataFrame:
    """Build each report's paragraphs with their ``text``, ``mentions`` and the valid ``tables`` for its workbook."""
    tables_by_workbook = (
        filter_valid_specs(resolved, "plain", "transposed")
        .groupBy("workbook_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("spec_id", "placeholder", "n_rows"))
            ).alias("tables")
        )
    )
    # A window sorts the runs once. A groupBy with collect_list would sort them twice and serialise every list.
    partition_cols = [*PARAGRAPH_KEYS, "report_name", "workbook_id"]
    run_window = Window.partitionBy(*partition_cols).orderBy("run_pos", "run_text")
    unbounded_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    original_text, text = (
        F.array_join(F.collect_list(text_col).over(unbounded_window), "")
        for text_col in ("run_text", run_text)
    )
    referenced_specs = F.filter(
        specs_literal(specs),
        lambda spec: _in_body() & F.contains("original", spec["placeholder"]),
    )
    return (
        template_runs.join(reports, "template_id")
        .repartition(*PARAGRAPH_KEYS)
        .select(
            *partition_cols,
            original_text.alias("original"),
            text.alias("text"),
            F.row_number().over(run_window).alias("run"),
        )
        .filter(F.col("run") == 1)
        .withColumn("mentions", referenced_specs["spec_id"])
        .transform(lookup, tables_by_workbook, ["workbook_id"], "left")
    )


def _place_chart(holders: Column, chart: Column) -> Column:
    placeholder = chart["placeholder"]
    chart_entry = F.struct(
        chart["spec_id"].alias("spec_id"), placeholder.alias("placeholder")
    )

    def update_if_target(paragraph: Column, target: Column) -> Column:
        without_placeholder = paragraph.withField(
            "block_text", F.replace(paragraph["block_text"], placeholder)
        )
        with_chart = without_placeholder.withField(
            "charts", F.array_append(paragraph["charts"], chart_entry)
        )
        return F.when(
            paragraph["block_pos"] == target["block_pos"], with_chart
        ).otherwise(paragraph)

    first_match = F.get(
        F.filter(
            holders, lambda paragraph: paragraph["block_text"].contains(placeholder)
        ),
        0,
    )
    return bind(
        first_match,
        lambda target: F.transform(
            holders, lambda paragraph: update_if_target(paragraph, target)
        ),
    )


def _build_blocks(df: DataFrame, text: Column) -> DataFrame:
    return df.select(
        "template_id",
        "report_name",
        "workbook_id",
        "doc_region",
        "block_pos",
        F.col("sub_pos").cast("long"),
        text.alias("block_text"),
        "table",
        F.array().cast(_CHARTS_TYPE).alias("charts"),
        "mentions",
    )
