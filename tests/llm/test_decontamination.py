"""Tests for the positional index and benchmark contamination detection. All benchmark items are synthetic."""

import random
import re
from itertools import groupby

import pytest

from fleetvitals.llm.decontamination import (
    redact_contaminated,
    drop_contaminated,
    find_contamination,
)
from fleetvitals.llm.positional_index import PositionalIndex, write_index
from fleetvitals.llm.postings import TERM_PATTERN
from tests.comparison import assert_rows, find_plan_nodes, recorded_plans
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    verify_and_drop_passthrough,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
PHRASES_SCHEMA = "phrase_id bigint, terms array<string>"


def terms(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(TERM_PATTERN, (text or "").encode().lower().decode()))


def contains_subsequence(words, phrase) -> bool:
    remaining = iter(words)
    return all(term in remaining for term in phrase)


def find_shortest_spans(words, phrase, slop: int) -> list[tuple[int, int]]:
    """Find by brute force the minimal spans that contain the phrase with at most `slop` extra words."""
    sizes = range(len(phrase), len(phrase) + slop + 1)
    candidate_spans = [
        (start, start + size)
        for size in sizes
        for start in range(len(words) - size + 1)
    ]
    return [
        (start, end)
        for start, end in candidate_spans
        if contains_subsequence(words[start:end], phrase)
        and not contains_subsequence(words[start + 1 : end], phrase)
        and not contains_subsequence(words[start : end - 1], phrase)
    ]


def reference_contamination(
    docs: list[tuple], items: list[tuple], window_words: int
) -> list[tuple]:
    """Return (doc_id, n_words, n_hit, spans, item_ids) for each document, using a brute-force n-gram lookup."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = terms(text)
        for offset in range(max(len(words) - window_words + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                words[offset : offset + window_words], set()
            ).add(item_id)
    results = []
    sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text, *_ in docs:
        words, hit_positions, matched_ids = terms(text), set(), set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if ngram_item_ids := item_ids_by_ngram.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ngram_item_ids
        runs = [
            list(positions)
            for is_hit, positions in groupby(
                range(len(words)), hit_positions.__contains__
            )
            if is_hit
        ]
        item_ids = sorted(
            matched_ids, key=lambda item_id: (item_id is not None, item_id)
        )
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                [[run[0], run[-1] + 1] for run in runs],
                item_ids,
            )
        )
    return results


def reference_span_removal(
    docs: list[tuple], items: list[tuple], window_words: int
) -> list[tuple]:
    """Return the rows with contaminated spans redacted, working backwards so that word offsets stay valid."""
    redacted = []
    for (doc_id, text, *other_fields), (*_, spans, _) in zip(
        docs, reference_contamination(docs, items, window_words), strict=True
    ):
        offsets = [
            word.span()
            for word in re.finditer(
                TERM_PATTERN, (text or "").encode().lower().decode()
            )
        ]
        for start, end in reversed(spans):
            text = f"{text[: offsets[start][0]]}[removed]{text[offsets[end - 1][1] :]}"
        redacted.append((doc_id, text, *other_fields))
    return redacted


def select_exact_matches(contamination):
    spans = "transform(spans, span -> array(span.start, span.end))"
    return contamination.selectExpr("doc_id", "n_words", "n_hit", spans, "item_ids")


def generate_random_texts(seed: int, count: int, max_words: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["a", "B", "c", "é", "É", "7"]
    weights = [8, 5, 3, 2, 1, 1]
    return [
        (key, ", ".join(rng.choices(words, weights, k=rng.randint(0, max_words))))
        for key in range(count)
    ]


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_matches_brute_force(spark, tmp_path, slop):
    docs = generate_random_texts(1, 60, 25)
    phrases = [(key, terms(text)) for key, text in generate_random_texts(2, 60, 5)]
    index = write_index(
        documents(spark, docs), str(tmp_path / "index"), segment_bytes=200
    )
    assert index.documents().select("segment").distinct().count() > 6
    matches = index.find(
        spark.createDataFrame([*phrases, (-1, ["a", "absent"])], PHRASES_SCHEMA), slop
    )
    expected = [
        (phrase_id, doc_id, start, end, end - start - len(phrase))
        for phrase_id, phrase in phrases
        for doc_id, text in docs
        for start, end in find_shortest_spans(terms(text), phrase, slop)
    ]
    assert_rows(matches.drop("segment", "document"), expected)


def test_contamination_matches_brute_force(spark, tmp_path, as_if_large):
    docs = generate_random_texts(3, 200, 40)
    items = generate_random_texts(4, 8, 30) + [(8, "7 É"), (9, "é;é;é")]
    index = write_index(
        documents(spark, docs), str(tmp_path / "index"), segment_bytes=1000
    )
    contamination = find_contamination(
        index, spark.createDataFrame(items, ITEMS_SCHEMA), window_words=6
    )
    assert_rows(
        select_exact_matches(contamination), reference_contamination(docs, items, 6)
    )


def test_redacts_each_row_despite_duplicate_ids(spark, tmp_path):
    items = [*generate_random_texts(4, 8, 30), (8, "What is 😀?")]
    rows = [(key % 70, text) for key, text in generate_random_texts(5, 100, 40)]
    rows.append((100, '"WHAT, is 😀?" I ask: what is 😀'))
    docs = documents(spark, rows)
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    contamination = find_contamination(
        write_index(docs, str(tmp_path / "index")), benchmark, window_words=6
    )
    expected = reference_span_removal(rows, items, 6)
    assert (
        expected[-1] == (100, '"[removed]?" I ask: [removed]')
        and 10 < len(set(expected) - set(rows)) < 90
    )
    assert_rows(
        redact_contaminated(docs, contamination, benchmark, window_words=6).select(
            "doc_id", "text"
        ),
        expected,
    )


def test_reworded_item_is_near_match_and_matches_do_not_cross_documents(
    spark, tmp_path
):
    texts = [
        "So: WHAT is the-boiling point?",
        "what is (roughly) the boiling point",
        "what is the",
        "boiling point",
    ]
    docs = documents(spark, enumerate(texts)).coalesce(1)
    benchmark = spark.createDataFrame([(5, "What is the boiling point")], ITEMS_SCHEMA)
    contamination = find_contamination(
        write_index(docs, str(tmp_path / "index")), benchmark
    )
    expected = [(0, 5, [5], []), (1, 0, [], [5]), (2, 0, [], []), (3, 0, [], [])]
    assert_rows(
        contamination.select("doc_id", "n_hit", "item_ids", "near_item_ids"), expected
    )
    assert_rows(
        drop_contaminated(docs, contamination).select("doc_id"), [(1,), (2,), (3,)]
    )
    assert drop_contaminated(docs, contamination, max_hit_share=0.9).count() == 4


def test_handles_high_frequency_term_in_document_and_items(spark, tmp_path):
    index = write_index(
        documents(spark, [(1, "ha " * 300_000 + "end")]), str(tmp_path / "index")
    )
    benchmark = spark.createDataFrame(
        [(item_id, "ha " * (9 + item_id)) for item_id in range(40)], ITEMS_SCHEMA
    )
    contamination = find_contamination(index, benchmark, slop=0)
    assert_rows(
        select_exact_matches(contamination),
        [(1, 300_001, 300_000, [[0, 300_000]], list(range(40)))],
    )


def test_write_index_stores_all_terms_without_shuffle(spark, tmp_path):
    with recorded_plans() as plans:
        write_index(
            documents(spark, [(1, "to be, or"), (2, "not TO be")]).coalesce(1),
            str(tmp_path / "index"),
        )
    assert not find_plan_nodes(plans[0], "Exchange")
    postings = (
        PositionalIndex(spark, str(tmp_path / "index")).postings().drop("segment")
    )
    assert_rows(
        postings,
        [("to", 2, [0, 4]), ("be", 2, [1, 5]), ("or", 1, [2]), ("not", 1, [3])],
    )


def test_edge_case_rows(spark, odd_documents, tmp_path):
    passage = EDGE_CASE_DOCUMENTS[0][1]
    items = [
        (1, passage),
        (1, passage),
        (1, "345"),
        (None, "ΟΔΟΣ"),
        (2, None),
        (3, "?!"),
        (4, LONG_TEXT[-20_000:]),
    ]
    benchmark = with_conflicting_columns(
        spark.createDataFrame(items, ITEMS_SCHEMA)
    ).selectExpr("*", "0 AS terms")
    contamination = find_contamination(
        write_index(odd_documents, str(tmp_path / "index")), benchmark
    )
    assert_rows(
        select_exact_matches(contamination),
        reference_contamination(EDGE_CASE_DOCUMENTS, items, 10),
    )
    clean_rows = verify_and_drop_passthrough(
        drop_contaminated(odd_documents, contamination)
    )
    assert sorted(clean_rows, key=repr) == sorted(
        (row for row in EDGE_CASE_DOCUMENTS if row[0] not in (1, 2, 6, 7, -8)), key=repr
    )
    redacted_rows = verify_and_drop_passthrough(
        redact_contaminated(odd_documents, contamination, benchmark)
    )
    assert sorted(redacted_rows, key=repr) == sorted(
        reference_span_removal(EDGE_CASE_DOCUMENTS, items, 10), key=repr
    )


def test_empty_corpus_or_benchmark(spark, no_documents, tmp_path):
    benchmark = spark.createDataFrame([(1, "a b")], ITEMS_SCHEMA)
    contamination = find_contamination(
        write_index(no_documents, str(tmp_path / "none")), benchmark
    )
    assert (
        contamination.isEmpty()
        and redact_contaminated(no_documents, contamination, benchmark).isEmpty()
    )
    index = write_index(documents(spark, [(1, "a b")]), str(tmp_path / "one"))
    assert_rows(find_contamination(index, benchmark.limit(0)), [(1, 2, 0, [], [], [])])
