"""Exact Jaccard set similarity self-join using prefix filtering.

Under a global word order, two sets that share n words share k of them within their first ``size - n + k`` words
(Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). Sets are joined only on triples of their rarest words,
which remain selective even when single words would match many sets.

Large sets have too many triples, so words are hashed into m classes and only triples within a class are used. Among
``2m + 1`` shared words, three must fall into the same class. m scales with set size, so the triple count stays linear.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.operators.joins import fan_out_join
from fleetvitals.operators.lookups import with_group_aggregates
from fleetvitals.sources.storage import materialize

# A set's class count is the smallest power of two that leaves at most this many allowed mismatches per class.
_SPARE_WORDS_PER_CLASS = 4


def similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of distinct, non-empty ``words`` arrays with a Jaccard similarity of at least ``threshold``.

    The result is (words_a, words_b, similarity), one row per unordered pair. Equal sets must be identical arrays.
    """
    sets = materialize(
        sets.select("words")
        .distinct()
        .withColumn("id", F.monotonically_increasing_id()),
        "word-sets",
    )
    intersection_size = F.size(F.array_intersect("words_a", "words_b"))
    union_size = F.size("words_a") + F.size("words_b") - intersection_size
    return (
        find_candidate_pairs(sets, threshold)
        .join(sets.toDF("words_a", "id_a"), "id_a")
        .join(sets.toDF("words_b", "id_b"), "id_b")
        .filter(intersection_size >= _ceil_fraction(union_size, threshold))
        .select(
            "words_a", "words_b", (intersection_size / union_size).alias("similarity")
        )
    )


def find_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate pairs (id_a, id_b) to verify, given (words, id) rows. Hot signatures are salted."""
    sorted_sets = materialize(_sort_tokens_by_frequency(sets), "ordered-sets")
    size = F.col("size")
    overlap_ratio = 2 * threshold / (1 + threshold)
    smaller = _build_signatures(
        sorted_sets, _ceil_fraction(size, overlap_ratio), size, overlap_ratio
    ).toDF("signature", "id_a", "size_a")
    min_size = _ceil_fraction(size, threshold)
    larger = _build_signatures(sorted_sets, min_size, min_size, overlap_ratio).toDF(
        "signature", "id_b", "size_b"
    )
    return (
        fan_out_join(larger, smaller, ["signature"], ["id_b"])
        .filter(
            F.struct("size_a", "id_a")
            < F.struct(F.col("size_b").alias("size_a"), F.col("id_b").alias("id_a"))
        )
        .filter(F.col("size_a") >= _ceil_fraction(F.col("size_b"), threshold))
        .select("id_a", "id_b")
        .distinct()
    )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return ``ceil(count * fraction)`` using integer arithmetic."""
    numerator = count.cast("long") * fraction.numerator + fraction.denominator - 1
    return F.call_function("div", numerator, F.lit(fraction.denominator))


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Return (id, tokens, size), where ``tokens`` holds a set's word hashes in ascending document frequency."""
    set_tokens = sets.select("id", F.explode("words").alias("word")).select(
        "id", F.xxhash64("word").alias("token")
    )
    tokens = F.sort_array(F.collect_list(F.struct("n_sets", "token")))["token"].alias(
        "tokens"
    )
    return (
        with_group_aggregates(set_tokens, ["token"], n_sets=F.count("*"))
        .groupBy("id")
        .agg(tokens, F.count("*").alias("size"))
    )


def _class_bits(smaller_size: Column, overlap_ratio: Fraction) -> Column:
    """Return log2 of a pair's class count, given its smaller set's size. A match shares over two words per class."""
    target_bits = F.ceil(
        F.log2(
            F.greatest(
                smaller_size * float(1 - overlap_ratio) / _SPARE_WORDS_PER_CLASS,
                F.lit(1),
            )
        )
    )
    max_bits = (
        F.length(
            F.bin(F.greatest(_ceil_fraction(smaller_size, overlap_ratio) - 1, F.lit(2)))
        )
        - 2
    )
    return F.least(target_bits, max_bits).cast("int")


def _build_signatures(
    sorted_sets: DataFrame,
    min_overlap: Column,
    min_size: Column,
    overlap_ratio: Fraction,
) -> DataFrame:
    """Return (signature, id, size) for pairs whose smaller set has between ``min_size`` and ``size`` words."""
    size = F.col("size")
    n_classes = F.expr("shiftleft(1, class_bits)")
    max_mismatches = (size - min_overlap).cast("int")
    prefix = F.slice("tokens", 1, max_mismatches + 2 * n_classes + 1)
    triple = (
        F.get("members", F.col(index_col)) for index_col in ("first", "second", "third")
    )
    class_bits = F.sequence(
        _class_bits(min_size, overlap_ratio), _class_bits(size, overlap_ratio)
    )
    triples = (
        sorted_sets.withColumn("class_bits", F.explode(class_bits))
        .select("id", "size", prefix.alias("prefix"), n_classes.alias("n_classes"))
        .withColumn("class", F.explode(F.sequence(F.lit(0), F.col("n_classes") - 1)))
        .select(
            "id",
            "size",
            F.expr("filter(prefix, token -> pmod(token, n_classes) = class)").alias(
                "members"
            ),
        )
        .filter(F.size("members") >= 3)
        .withColumn("third", F.explode(F.sequence(F.lit(2), F.size("members") - 1)))
        .withColumn("second", F.explode(F.sequence(F.lit(1), F.col("third") - 1)))
        .withColumn("first", F.explode(F.sequence(F.lit(0), F.col("second") - 1)))
        .select(F.xxhash64(*triple), "id", "size")
    )
    # Small sets can match without sharing three words, so they also get single-token signatures.
    small_sets = sorted_sets.filter(_ceil_fraction(min_size, overlap_ratio) < 3)
    return triples.union(
        small_sets.select(
            F.explode(F.slice("tokens", 1, max_mismatches + 1)), "id", "size"
        )
    )
