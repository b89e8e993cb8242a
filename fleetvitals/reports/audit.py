"""Data quality checks to run before reports are published."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.arrays import index_of
from fleetvitals.plans.specs import DATE_PLACEHOLDER, Spec
from fleetvitals.reports.placement import BODY_REGION, DATED_REGIONS, PARAGRAPH_KEYS
from fleetvitals.reports.resolution import ITEM_KEYS

_PLACEHOLDER_PATTERN = "<[A-Za-z0-9_ ]++>"


def find_unfilled_placeholders(blocks: DataFrame, specs: Sequence[Spec]) -> DataFrame:
    """Find placeholder-like tokens remaining in finished paragraphs, with their count and why they were not filled."""
    token = F.col("token")
    region = F.col("doc_region")
    unfilled_counts = (
        blocks.select(
            *PARAGRAPH_KEYS,
            F.explode(
                F.regexp_extract_all("block_text", F.lit(_PLACEHOLDER_PATTERN), 0)
            ).alias("token"),
        )
        .groupBy(*PARAGRAPH_KEYS, "token")
        .agg(F.count("*").alias("n_left"))
    )
    placed_charts = blocks.select(
        "template_id",
        F.explode("charts.placeholder").alias("token"),
        F.col("block_pos").alias("chart_pos"),
    )
    cause = (
        F.when(
            token == DATE_PLACEHOLDER,
            F.when(region.isin(*DATED_REGIONS), "split").otherwise("wrong_region"),
        )
        .when(~token.isin([spec.placeholder for spec in specs]), "unknown")
        .when(region != BODY_REGION, "wrong_region")
        .when(F.col("chart_pos") != F.col("block_pos"), "repeated_chart")
        .otherwise("no_data")
    )
    with_chart_pos = unfilled_counts.join(
        placed_charts, ["template_id", "token"], "left"
    )
    return with_chart_pos.select(
        *PARAGRAPH_KEYS, "token", "n_left", cause.alias("cause")
    )


def find_misaligned_columns(resolved: DataFrame) -> DataFrame:
    """Find positionally selected columns whose names differ from the spec's most common selection across the fleet."""
    valid_specs = resolved.filter(F.col("status") == "ok")
    most_common_columns = (
        valid_specs.groupBy("spec_id", "column_names")
        .agg(F.count("*").alias("n_workbooks"), F.min("workbook_id").alias("first_id"))
        .groupBy("spec_id")
        .agg(
            F.min_by("column_names", F.struct(-F.col("n_workbooks"), "first_id")).alias(
                "usual"
            )
        )
    )
    expected_name = F.col("names.usual")
    found_name = F.col("names.column_names")
    expected_index = index_of(F.col("header"), expected_name).cast("long")
    # Safe to broadcast: there is one row per spec, and the spec count is capped at load time.
    return (
        valid_specs.join(F.broadcast(most_common_columns), "spec_id")
        .filter(F.col("column_names") != F.col("usual"))
        .select(
            *ITEM_KEYS,
            "header",
            F.posexplode(F.arrays_zip("usual", "column_names")).alias("place", "names"),
        )
        .filter(~expected_name.eqNullSafe(found_name))
        .select(
            *ITEM_KEYS,
            (F.col("place") + 1).cast("long").alias("col_pos"),
            expected_name.alias("expected_name"),
            found_name.alias("found_name"),
            F.when(expected_index >= 0, expected_index).alias("expected_index"),
        )
    )
