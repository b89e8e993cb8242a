"""Missing-index recommendations, from ``index_advice``. Column lists are compared as sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.arrays import string_array
from fleetvitals.functions.statements import parse_column_set
from fleetvitals.operators.joins import fan_out_join
from fleetvitals.operators.lookups import lookup
from fleetvitals.operators.ordering import top_n_per_group
from fleetvitals.sources.storage import materialize

_TABLE_KEY = ["server_name", "table_path"]
_KEY_SETS = ["equality_set", "inequality_set"]


def find_top_indexes(index_advice: DataFrame, per_instance: int = 50) -> DataFrame:
    """Return each instance's top recommended indexes by total advantage across all collections, including ties."""
    candidate_key = ["instance_name", *_TABLE_KEY, *_KEY_SETS]
    totals = (
        _with_key_sets(index_advice.filter(F.col("index_advantage").isNotNull()))
        .groupBy(*candidate_key, "collected_at")
        .agg(F.max("index_advantage").alias("advantage"))
        .groupBy(*candidate_key)
        .agg(
            F.count("*").alias("n_collections"),
            F.round(F.sum("advantage"), 2).alias("total_advantage"),
        )
    )
    return top_n_per_group(
        totals,
        ["instance_name"],
        [F.desc("total_advantage")],
        per_instance,
        "advice_rank",
        keep_ties=True,
    )


def merge_overlapping_indexes(index_advice: DataFrame) -> DataFrame:
    """Return the recommended indexes not covered by another, merging in the included columns of those they cover.

    Index A covers index B on the same table if B has only equality columns and they are a subset of A's.
    """
    candidate_key = [*_TABLE_KEY, *_KEY_SETS]
    candidates = materialize(
        _with_key_sets(index_advice)
        .withColumn(
            "column", F.explode_outer(parse_column_set(F.col("included_columns")))
        )
        .groupBy(*candidate_key)
        .agg(F.collect_set("column").alias("included")),
        "index-candidates",
    ).filter(F.size("equality_set") + F.size("inequality_set") > 0)
    covering_pairs = materialize(
        _find_covering_pairs(candidates).select(
            *candidate_key, "narrow_set", "narrow_included"
        ),
        "index-coverings",
    )

    empty_array = string_array([])
    covered = (
        covering_pairs.select(*_TABLE_KEY, "narrow_set", empty_array)
        .toDF(*candidate_key)
        .distinct()
    )
    inherited_columns = (
        covering_pairs.select(
            *candidate_key,
            F.posexplode_outer("narrow_included").alias("place", "column")
        )
        .groupBy(*candidate_key)
        .agg(
            F.collect_set("column").alias("inherited"),
            F.count_if(F.zeroifnull("place") == 0).alias("n_covered"),
        )
    )
    included = F.array_except(
        F.concat("included", F.coalesce("inherited", empty_array)), F.concat(*_KEY_SETS)
    )
    return (
        candidates.join(covered, candidate_key, "left_anti")
        .join(inherited_columns, candidate_key, "left")
        .select(
            *candidate_key,
            F.sort_array(included).alias("included_set"),
            F.zeroifnull("n_covered").alias("n_covered")
        )
    )


def _find_covering_pairs(candidates: DataFrame) -> DataFrame:
    """Pair each candidate with the ``narrow_set`` and ``narrow_included`` of every candidate that it covers.

    A covering index has all of the narrow index's columns, so joining on the least frequent one finds every pair.
    """
    by_column = candidates.withColumn("column", F.explode("equality_set"))
    column_counts = by_column.groupBy(*_TABLE_KEY, "column").agg(
        F.count("*").alias("n_uses")
    )
    equality_only = lookup(
        by_column.filter(F.size("inequality_set") == 0),
        column_counts,
        [*_TABLE_KEY, "column"],
    )
    narrow_indexes = top_n_per_group(
        equality_only, [*_TABLE_KEY, "equality_set"], ["n_uses", "column"], 1, "rarity"
    ).select(
        *_TABLE_KEY,
        "column",
        F.col("equality_set").alias("narrow_set"),
        F.col("included").alias("narrow_included")
    )
    narrow_indexes = materialize(narrow_indexes, "narrow-indexes")
    is_different_index = (F.col("narrow_set") != F.col("equality_set")) | (
        F.size("inequality_set") > 0
    )
    is_subset = F.size(F.array_except("narrow_set", "equality_set")) == 0
    return fan_out_join(
        by_column, narrow_indexes, [*_TABLE_KEY, "column"], _KEY_SETS
    ).filter(is_different_index & is_subset)


def _with_key_sets(index_advice: DataFrame) -> DataFrame:
    return index_advice.filter(F.col("table_path").isNotNull()).select(
        "*",
        parse_column_set(F.col("equality_columns")).alias("equality_set"),
        parse_column_set(F.col("inequality_columns")).alias("inequality_set"),
    )
