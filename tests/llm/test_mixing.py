import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetvitals.llm import mixing
from fleetvitals.llm.corpus import WORD_PATTERN, read_corpus
from fleetvitals.llm.mixing import (
    MixConfig,
    _add_sampling_columns,
    assign_cyclic_weights,
    mix_documents,
    compute_mix_quotas,
)
from fleetvitals.llm.queries import MIX_CONFIG, SOURCE_WEIGHTS, source_mix
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    verify_and_drop_passthrough,
)

WEIGHTS_SCHEMA = "source string, weight double"


def reference_redistributed_targets(sizes: dict, total_share: float) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: SOURCE_WEIGHTS[i % 3] for i, source in enumerate(sorted_sources)}
    budget, capped = total_share * sum(sizes.values()), {}
    while True:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [source for source in shares if shares[source] > 2 * sizes[source]]
        if not over_cap:
            return capped | shares
        for source in over_cap:
            capped[source], budget = 2.0 * sizes[source], budget - 2 * sizes[source]
            del weights[source]


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(
    spark, everything_is_hot
):
    names = ["", "Z", *(f"s{i:02}" for i in range(30)), "\uffff", "😀", None]
    weights = assign_cyclic_weights(
        documents(spark, [(1, "", None, name) for name in names * 2]), (5, 2, 1)
    )
    assert_rows(
        weights, [(name, (5.0, 2.0, 1.0)[i % 3]) for i, name in enumerate(names)]
    )


def test_sample_corpus_meets_targets_regardless_of_partitioning(spark, sample_corpus):
    mixed = source_mix(spark, sample_corpus)
    source_stats = (
        mixed.groupBy("source", "source_size", "target")
        .agg(F.sum("taken"), F.max("size"))
        .collect()
    )
    targets = reference_redistributed_targets(
        {source: size for source, size, *_ in source_stats}, 1.5
    )
    for source, _, target, sampled_size, max_doc_size in source_stats:
        assert (
            target == pytest.approx(targets[source])
            and abs(sampled_size - target) <= max_doc_size / 2
        )
    assert mixed.filter("copies NOT IN (0, 1, 2)").isEmpty()
    docs = read_corpus(spark, sample_corpus, "documents").repartition(5)
    repartitioned_quotas = compute_mix_quotas(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG
    )
    assert_rows(
        repartitioned_quotas.select("doc_id", "copies"),
        mixed.select("doc_id", "copies").collect(),
    )


def test_samples_documents_in_pareto_rank_order(spark):
    docs = documents(
        spark,
        [(n, "w " * (400 if n == 0 else 1 + n % 40), None, "s") for n in range(900)],
    )
    config = MixConfig(total_share=1.3, preference=lambda size: size)
    rows = _add_sampling_columns(docs, config, F.col("doc_id")).collect()
    remainder = 0.3 * sum(row.size for row in rows)
    total_weighted_size = sum(row.size**2 for row in rows)

    def pareto_rank(row) -> float:
        inclusion_prob = min(remainder * row.size / total_weighted_size, 1)
        return row.draw / (1 - row.draw) * (1 - inclusion_prob) / inclusion_prob

    ranked = sorted(rows, key=pareto_rank)
    n_sampled = min(
        range(len(rows)),
        key=lambda count: abs(sum(row.size for row in ranked[:count]) - remainder),
    )
    assert ranked[0].doc_id == 0
    quotas = compute_mix_quotas(
        docs, spark.createDataFrame([("s", 1.0)], WEIGHTS_SCHEMA), config
    )
    assert_rows(
        quotas.select("doc_id", "copies"),
        [(row.doc_id, 1 + (i < n_sampled)) for i, row in enumerate(ranked)],
    )


def test_unweighted_sources_get_zero_quota_and_max_copies_caps_targets(spark):
    docs = documents(
        spark, [(doc_id, "a b c", None, source) for doc_id, source in enumerate("abcd")]
    )
    weights = spark.createDataFrame(
        [("a", 0.25), ("b", 0.0), ("c", None), ("unused", 9.0)], WEIGHTS_SCHEMA
    )
    quotas = compute_mix_quotas(docs, weights, MixConfig(total_share=5, max_copies=3))
    assert_rows(
        quotas.select("source", "target", "copies"),
        [("a", 9.0, 3), *((name, 0.0, 0) for name in "bcd")],
    )


def test_duplicate_rows_are_sampled_individually_regardless_of_partitioning(
    spark, everything_is_hot, monkeypatch
):
    monkeypatch.setattr(mixing, "_COPIES_PER_BLOCK", 64)
    rows = [(1, "w " * 10, lang, "s") for lang in ("en", "de") for _ in range(500)] + [
        (2, "x " * 10, None, "s")
    ]
    docs = documents(spark, rows)
    weights = spark.createDataFrame([("s", 1.0)], WEIGHTS_SCHEMA)
    n_copies = (
        compute_mix_quotas(docs, weights, MIX_CONFIG).agg(F.sum("copies")).first()[0]
    )
    assert abs(10 * n_copies - 1.5 * 10_010) <= 5
    mixed = mix_documents(docs, weights, MIX_CONFIG).collect()
    assert len(mixed) == n_copies and all(
        500 < sum(row.lang == lang for row in mixed) < 1000 for lang in ("en", "de")
    )
    assert_rows(
        mix_documents(documents(spark, rows[::-1]).repartition(5), weights, MIX_CONFIG),
        mixed,
    )


def test_edge_case_rows(odd_documents):
    sizes = Counter()
    for _, text, _, source in EDGE_CASE_DOCUMENTS:
        sizes[source] += len(re.findall(WORD_PATTERN, text or ""))
    weights = assign_cyclic_weights(odd_documents, SOURCE_WEIGHTS)
    targets = reference_redistributed_targets(sizes, 1.5)
    quotas = compute_mix_quotas(odd_documents, weights, MIX_CONFIG).collect()
    assert len(quotas) == len(EDGE_CASE_DOCUMENTS)
    for row in quotas:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert row.copies in (
            [0] if row.size == 0 else [1, 2] if row.source == "books" else [2]
        )
    mixed = verify_and_drop_passthrough(
        mix_documents(odd_documents, weights, MIX_CONFIG)
    )
    assert set(mixed) <= set(EDGE_CASE_DOCUMENTS)
    expected = Counter(
        (row.doc_id, row.source) for row in quotas for _ in range(row.copies)
    )
    assert Counter((doc_id, source) for doc_id, _, _, source in mixed) == expected


def test_empty_input(no_documents):
    assert compute_mix_quotas(
        no_documents, assign_cyclic_weights(no_documents, SOURCE_WEIGHTS), MIX_CONFIG
    ).isEmpty()
