"""Costly statements over time and across servers, from ``query_stats``. Statements are compared by fingerprint."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions.statements import distinct_words, fingerprint
from fleetvitals.functions.times import month_start
from fleetvitals.operators.evaluation import compute_once
from fleetvitals.operators.joins import fan_out_join
from fleetvitals.operators.ordering import top_n_per_group
from fleetvitals.operators.similarity import similar_sets
from fleetvitals.sources.storage import materialize

_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def find_costliest_statements(
    query_stats: DataFrame, per_instance: int = 10
) -> DataFrame:
    """Return each instance's top fingerprints by total worker time.

    A cached plan's worker time is cumulative across collections, so each plan is counted once, at its maximum.
    """
    costs = (
        query_stats.dropna(subset=["query_text", "total_worker_time"])
        .groupBy(
            "instance_name",
            "server_name",
            "database_name",
            "query_text",
            "creation_time",
        )
        .agg(F.max("total_worker_time").alias("worker_time"))
        .groupBy("instance_name", fingerprint(F.col("query_text")).alias("fingerprint"))
        .agg(
            F.sum("worker_time").alias("worker_time"),
            F.count("*").alias("n_plans"),
            F.count_distinct("server_name").alias("n_servers"),
        )
    )
    ranked = top_n_per_group(
        costs,
        ["instance_name"],
        [F.desc("worker_time"), "fingerprint"],
        per_instance,
        "cost_rank",
    )
    return ranked.select(
        "instance_name",
        "cost_rank",
        "fingerprint",
        "worker_time",
        "n_plans",
        "n_servers",
    )


def find_regressions(
    query_stats: DataFrame, factor: float = 2.0, min_prior_collections: int = 2
) -> DataFrame:
    """Find collections in which a statement cost at least ``factor`` times its median over prior collections."""
    statement_key = ["server_name", "database_name", "fingerprint"]
    # A statement has one row per collection of its server, so window partitions stay small as the fleet grows.
    prior_window = (
        Window.partitionBy(*statement_key)
        .orderBy("collected_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _with_fingerprint(query_stats.filter(F.col("avg_worker_time") > 0))
        .groupBy(*statement_key, "collected_at")
        .agg(F.min("avg_worker_time").alias("cost"))
        .withColumns(
            {
                "n_earlier": F.count("*").over(prior_window),
                "baseline": F.percentile("cost", 0.5).over(prior_window),
            }
        )
        .filter(
            (F.col("n_earlier") >= min_prior_collections)
            & (F.col("cost") >= factor * F.col("baseline"))
        )
        .withColumn("slowdown", F.col("cost") / F.col("baseline"))
    )


def find_frequent_statements(
    query_stats: DataFrame, min_share: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Find the fingerprints that account for at least ``min_share`` of all rows, with exact row and server counts.

    Hashes are counted first to avoid shuffling the text of the many infrequent statements.
    """
    total_rows = query_stats.filter("query_text IS NOT NULL").count()
    is_frequent = (
        F.col("n_rows") * min_share.denominator >= total_rows * min_share.numerator
    )
    rows = compute_once(
        query_stats.filter("query_text IS NOT NULL"),
        fingerprint=fingerprint(F.col("query_text")),
    )
    rows = rows.withColumn("hash", F.xxhash64("fingerprint"))
    # Safe to broadcast: at most 1 / min_share hashes can be frequent.
    frequent_hashes = F.broadcast(
        rows.groupBy("hash").agg(F.count("*").alias("n_rows")).filter(is_frequent)
    )
    return (
        rows.join(frequent_hashes, "hash", "left_semi")
        .groupBy("fingerprint")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("server_name").alias("n_servers"),
        )
        .filter(is_frequent)
        .withColumn("total_rows", F.lit(total_rows).cast("long"))
    )


def find_near_duplicates(
    query_stats: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find all pairs of fingerprints whose word sets have a Jaccard similarity of at least ``threshold``."""
    fingerprints = _with_fingerprint(query_stats).select("fingerprint").distinct()
    tokenized = materialize(
        fingerprints.withColumn("words", distinct_words(F.col("fingerprint"))),
        "fingerprints",
    )
    tokenized = tokenized.filter(F.size("words") > 0)
    identical_set_pairs = (
        tokenized.groupBy("words")
        .count()
        .filter("count > 1")
        .select("words", "words", F.lit(1.0))
    )
    first, second = F.col("first"), F.col("second")
    set_pairs = materialize(
        similar_sets(tokenized, threshold).union(identical_set_pairs), "similar-sets"
    )
    # Many fingerprints can share a word set, so their pairs are distributed across tasks to avoid skew.
    partial_pairs = materialize(
        fan_out_join(
            tokenized.toDF("first", "words_a"), set_pairs, ["words_a"], ["first"]
        ),
        "half-pairs",
    )
    return (
        fan_out_join(
            partial_pairs.drop("words_a"),
            tokenized.toDF("second", "words_b"),
            ["words_b"],
            ["first"],
        )
        .filter((F.col("similarity") < 1) | (first < second))
        .select(F.least(first, second), F.greatest(first, second), "similarity")
        .toDF("fingerprint_a", "fingerprint_b", "similarity")
    )


def estimate_elapsed_quantiles(
    query_stats: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate percentiles of statement elapsed time per month, plus an overall row with a null month."""
    estimates = F.percentile_approx(
        "avg_elapsed_time", list(_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        query_stats.filter(F.col("avg_elapsed_time") >= 0)
        .withColumn("month_start", month_start(F.col("collected_at")))
        .rollup("month_start")
        .agg(
            F.count("*").alias("n_values"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES))
        )
    )


def _with_fingerprint(query_stats: DataFrame) -> DataFrame:
    query_text = F.col("query_text")
    return query_stats.filter(query_text.isNotNull()).withColumn(
        "fingerprint", fingerprint(query_text)
    )
