import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from fleetvitals.llm.corpus import WORD_PATTERN, read_corpus
from fleetvitals.llm.gray_index import GrayIndex, gray_rank
from fleetvitals.llm.queries import near_copies
from fleetvitals.llm.simhash import (
    _bucket_fingerprints,
    drop_near_duplicates,
    cluster_fingerprints,
    group_near_duplicates,
)
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, verify_and_drop_passthrough


@cache
def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(hashes)]
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def brute_force_adjacency(codes: np.ndarray, max_distance: int) -> np.ndarray:
    return np.bitwise_count(codes[:, None] ^ codes) <= max_distance


def components(codes: np.ndarray, max_distance: int = 3) -> list[np.ndarray]:
    """For each code, return the indices of all codes in its connected component."""
    adjacency, labels = brute_force_adjacency(codes, max_distance), np.arange(
        len(codes)
    )
    while (
        labels != (new_labels := np.where(adjacency, labels, len(codes)).min(axis=1))
    ).any():
        labels = new_labels
    return [np.flatnonzero(labels == label) for label in labels]


def generate_cluster_chain_and_outliers(size: int) -> np.ndarray:
    rng = random.Random(size)
    centre, chain_code = rng.getrandbits(64), rng.getrandbits(64)
    masks = [1 << bit for bit in range(64)]
    cluster = {centre ^ sum(rng.sample(masks, rng.randint(1, 5))) for _ in range(size)}
    chain = {
        (chain_code := chain_code ^ sum(rng.sample(masks, rng.choice([3, 3, 4]))))
        for _ in range(size)
    }
    return np.array(
        [*cluster, *chain, *(rng.getrandbits(64) for _ in range(size))], np.uint64
    )


def test_neighbours_in_gray_order_differ_in_one_bit():
    codes = np.arange(256, dtype=np.uint64) << np.uint64(56)
    ordered = codes[np.argsort(gray_rank(codes))]
    assert (np.bitwise_count(ordered[1:] ^ ordered[:-1]) == 1).all()


@pytest.mark.parametrize(
    ("size", "max_distance"), [(0, 3), (1, 3), (7, 0), (500, 3), (300, 7)]
)
def test_close_pairs_match_brute_force_within_each_bucket(size, max_distance):
    codes = generate_cluster_chain_and_outliers(size)
    buckets = np.random.default_rng(0).integers(-1, 2, len(codes))
    actual = [
        sorted(pair)
        for batch in GrayIndex(codes, buckets).close_pairs(max_distance)
        for pair in batch.T.tolist()
    ]
    expected = np.triu(
        brute_force_adjacency(codes, max_distance) & (buckets[:, None] == buckets), 1
    )
    assert sorted(actual) == np.argwhere(expected).tolist()


def test_splitting_skewed_buckets_limits_size_and_preserves_clusters(spark):
    codes = generate_cluster_chain_and_outliers(400)
    signed = codes.view(np.int64)
    fingerprints_df = spark.createDataFrame(
        [(code,) for code in signed.tolist()], "fingerprint bigint"
    )
    assert (
        _bucket_fingerprints(fingerprints_df, 3, 70)
        .groupBy("bucket")
        .count()
        .filter("count > 70")
        .isEmpty()
    )
    assignments = [
        (int(code), int(signed[group].min()))
        for code, group in zip(signed, components(codes), strict=True)
    ]
    assert_rows(
        cluster_fingerprints(fingerprints_df, 3, 70),
        [(code, root) for code, root in assignments if code != root],
    )


def test_sample_corpus_matches_brute_force(spark, sample_corpus):
    docs = read_corpus(spark, sample_corpus, "documents").collect()
    codes = np.array([plain_fingerprint(doc.text) for doc in docs], np.uint64)
    expected = [
        (doc.doc_id, f"{code:016x}", min(docs[member].doc_id for member in group))
        for doc, code, group in zip(docs, codes, components(codes), strict=True)
    ]
    assert_rows(near_copies(spark, sample_corpus), expected)


def test_handles_edge_case_rows(odd_documents):
    signed = (
        np.array(
            [plain_fingerprint(text) for _, text, *_ in EDGE_CASE_DOCUMENTS], np.uint64
        )
        .view(np.int64)
        .tolist()
    )
    group_ids = [1, 1, 1, 1, None, 1, 3, 3, 3, 3, 6, 7, -8, 2**63 - 1, 0]
    assert_rows(
        group_near_duplicates(odd_documents),
        zip([row[0] for row in EDGE_CASE_DOCUMENTS], signed, group_ids, strict=True),
    )


def test_deduplication_keeps_one_edge_case_row_per_group(odd_documents):
    expected = [EDGE_CASE_DOCUMENTS[i] for i in (0, 2, 4, 7, 10, 11, 12, 13, 14)]
    assert Counter(
        verify_and_drop_passthrough(drop_near_duplicates(odd_documents))
    ) == Counter(expected)


def test_handles_empty_input(no_documents):
    assert group_near_duplicates(no_documents).isEmpty()
