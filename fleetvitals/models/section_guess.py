"""Predict the section of a renamed export from its header, using exports with standard names as training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.file_names import is_standard_export_name
from fleetvitals.ingest.exports import filter_readable
from fleetvitals.operators.lookups import lookup
from fleetvitals.sources.storage import materialize


def predict_sections(checked_exports: DataFrame) -> DataFrame:
    """Return the name-derived and header-predicted sections for each readable export with a non-standard name.

    A set of column names seen in training gets its most frequent section. Unseen sets fall back to a weighted vote.
    """
    column_names = F.sort_array("header").alias("names")
    is_labelled = is_standard_export_name(F.col("file_name"))
    files = materialize(
        filter_readable(checked_exports).select(
            "file_id", "section", column_names, is_labelled.alias("is_labelled")
        ),
        "headers",
    )
    section_counts = (
        files.filter("is_labelled")
        .groupBy("names", "section")
        .agg(F.count("*").alias("weight"))
    )
    unlabelled = files.filter("NOT is_labelled").withColumnRenamed(
        "section", "named_section"
    )
    return (
        lookup(
            unlabelled,
            section_counts.groupBy("names").agg(
                _top_weighted_section().alias("by_set")
            ),
            ["names"],
            "left",
        )
        .transform(
            lookup,
            _predict_by_weighted_vote(
                section_counts, unlabelled.select("names").distinct()
            ),
            ["names"],
            "left",
        )
        .select(
            "file_id",
            "named_section",
            F.coalesce("by_set", "by_vote").alias("guessed_section"),
        )
    )


def _predict_by_weighted_vote(
    section_counts: DataFrame, headers: DataFrame
) -> DataFrame:
    """Predict a section for each header by a weighted vote of its column names.

    Each name votes for its most frequent section, weighted by the fraction of its files that belong to that section.
    Votes are summed as decimals so that summation order cannot affect ties.
    """
    votes = (
        section_counts.withColumn("name", F.explode("names"))
        .groupBy("name", "section")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("name")
        .agg(
            _top_weighted_section().alias("section"),
            (F.max("weight") / F.sum("weight")).alias("vote"),
        )
    )
    return (
        headers.withColumn("name", F.explode("names"))
        .transform(lookup, votes, ["name"])
        .groupBy("names", "section")
        .agg(F.sum(F.col("vote").cast("decimal(28, 27)")).alias("weight"))
        .groupBy("names")
        .agg(_top_weighted_section().alias("by_vote"))
    )


def _top_weighted_section() -> Column:
    return F.min_by("section", F.struct(-F.col("weight"), "section"))
