"""Classify document quality with two fixed rules and a decision list learned from labelled documents.

The list compiles to one CASE expression over the output of ``compute_text_statistics``, so classification is a
single pass with no shuffle.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.corpus import doc_id
from fleetvitals.llm.decision_list import DecisionList, learn_rules
from fleetvitals.llm.text_statistics import RATIOS, compute_text_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
FEATURES = ("n_words", *RATIOS)


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules that flag the documents whose ``quality`` in ``labels`` (doc_id, quality) is 0.

    Rules are fitted on the statistics of at most ``max_examples`` labelled documents, sampled by a hash of their id.
    Documents that fail a fixed rule are excluded. Label rows containing nulls are dropped, and a document with
    several labels gets the lowest. No rules are learned unless both classes are present.
    """
    sample_key = F.xxhash64("doc_id")
    valid_labels = labels.select(doc_id(), "quality").dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") == 0).alias("is_bad")
    )
    labelled = docs.select(doc_id(), "text").join(
        F.broadcast(doc_labels.orderBy(sample_key).limit(max_examples)), "doc_id"
    )
    candidates = compute_text_statistics(labelled, "doc_id", "is_bad").filter(
        ~_fails_fixed_rules()
    )
    rows = (
        candidates.orderBy(sample_key, *FEATURES)
        .limit(max_examples)
        .select("is_bad", *FEATURES)
        .collect()
    )
    is_bad, *features = np.array(rows, float).reshape(-1, len(FEATURES) + 1).T
    return learn_rules(
        dict(zip(FEATURES, features, strict=True)),
        is_bad > 0,
        min_precision,
        min_support,
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return doc_id, the ``compute_text_statistics`` columns, base_failed, rule and kept for each (doc_id, text) row.

    ``base_failed`` flags texts with fewer than ``MIN_WORDS`` words, including null and empty ones, and texts with
    more than ``MAX_REPEAT_PERCENT`` of their words in repeated n-grams. For the rest, ``rule`` is the first learned
    rule that rejects them. A value equal to a threshold does not exceed it. Each row is evaluated independently on
    its full text, regardless of its id. Empty input gives empty output. Other columns are ignored.
    """
    passes_fixed_rules = ~F.col("base_failed")
    return (
        compute_text_statistics(docs, doc_id())
        .withColumn("base_failed", _fails_fixed_rules())
        .withColumn("rule", F.when(passes_fixed_rules, rules.first_match()))
        .withColumn("kept", passes_fixed_rules & F.col("rule").isNull())
    )


def _fails_fixed_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
