"""Tests for grouping spelling variants. All misspellings are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Mapping

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetvitals.llm.corpus import read_corpus
from fleetvitals.llm.queries import spelling_variants
from fleetvitals.llm.reduced_alphabet import Alphabets
from fleetvitals.llm.spelling import (
    LATIN_WORD_PATTERN,
    SpellingConfig,
    group_spellings,
    normalize_spellings,
    extract_word_occurrences,
)
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    verify_and_drop_passthrough,
)

ROOTS_SCHEMA = "word string, root string"


def generate_single_edits(word: str, letters: set[str]) -> set[str]:
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    insertions = {head + letter + tail for head, tail in splits for letter in letters}
    return (
        insertions
        | {
            head + letter + tail[1:]
            for head, tail in splits
            for letter in ("", *letters)
        }
    ) - {word}


def reference_spelling_groups(
    counts: Mapping[str, int], config: SpellingConfig = SpellingConfig()
) -> list[tuple]:
    """Compute the expected spelling groups by enumerating all single-character edits."""
    vocab = {
        word: n
        for word, n in counts.items()
        if n >= config.min_count and len(word) >= config.min_length
    }
    letters = set("".join(vocab))
    parents = {}
    neighbour_counts = {}
    for word, n in vocab.items():
        neighbours = sorted(
            generate_single_edits(word, letters) & vocab.keys(),
            key=lambda other: (-vocab[other], other),
        )
        neighbour_counts[word] = len(neighbours)
        parents[word] = (
            neighbours[0]
            if neighbours and vocab[neighbours[0]] >= config.min_ratio * n
            else None
        )

    def find_root(word: str) -> str:
        return word if parents[word] is None else find_root(parents[word])

    return [
        (
            word,
            parents[word],
            find_root(word),
            n,
            neighbour_counts[word],
            vocab.get(parents[word]),
        )
        for word, n in vocab.items()
    ]


def count_words(texts) -> Counter:
    return Counter(
        word.encode().lower().decode()
        for text in texts
        for word in re.findall(LATIN_WORD_PATTERN, text or "")
    )


def make_occurrences_df(spark, counts: Mapping[str | None, int]):
    return spark.createDataFrame(
        [(word,) for word in Counter(counts).elements()], "word string"
    )


@settings(database=None, deadline=None)
@given(
    st.text("abcé😀", max_size=80),
    st.dictionaries(st.integers(1, 64), st.integers(2, 16)),
)
def test_neighbour_keys_cover_all_single_edits_for_any_alphabet_size(word, sizes):
    alphabets = Alphabets(sizes)
    ((_, letters),) = alphabets.by_length([word])
    neighbourhood = set(alphabets.neighbour_keys(letters)[0])
    for _, edited in alphabets.by_length(
        list(generate_single_edits(word, set("abz😀")))
    ):
        assert set(alphabets.own_keys(edited)) <= neighbourhood


def test_shorter_words_use_larger_alphabets():
    assert Alphabets.for_vocabulary({5: 10**6, 8: 30_000, 30: 9}, 8, 16).sizes == {
        5: 16,
        8: 5,
        30: 2,
    }


def test_grouping_requires_double_frequency_breaks_ties_by_code_point_and_resolves_roots(
    spark,
):
    counts = {
        "colour": 24,
        "color": 12,
        "colar": 6,
        "collar": 3,
        "colours": 13,
        "lone": 9,
        "rarely": 2,
        None: 5,
    }
    ties = {"tenés": 6, "tenos": 6, "tenas": 3}
    assert_rows(
        group_spellings(make_occurrences_df(spark, counts | ties)),
        [
            ("colour", None, "colour", 24, 2, None),
            ("colours", None, "colours", 13, 1, None),
            ("color", "colour", "colour", 12, 2, 24),
            ("colar", "color", "colour", 6, 2, 12),
            ("collar", "colar", "colour", 3, 1, 6),
            ("tenés", None, "tenés", 6, 2, None),
            ("tenos", None, "tenos", 6, 2, None),
            ("tenas", "tenos", "tenos", 3, 2, 6),
        ],
    )


@pytest.mark.parametrize("max_symbols", [2, 16])
def test_dense_vocabulary_grouping_is_independent_of_alphabet_size(
    spark, as_if_large, max_symbols
):
    rng = random.Random(1)
    counts = {
        "".join(rng.choices("abÉé😀", k=rng.randint(0, 5))): 2 ** rng.randint(0, 5)
        for _ in range(1500)
    }
    config = SpellingConfig(min_length=0, min_count=1, max_symbols=max_symbols)
    assert_rows(
        group_spellings(make_occurrences_df(spark, counts), config),
        reference_spelling_groups(counts, config),
    )


def test_long_words_are_compared_without_truncation(spark):
    word = "".join(random.Random(2).choices("abcdefgh", k=20_000))
    one_edit = word[:-1] + "z"
    two_edits = f"z{word[1:-1]}y"
    groups_df = group_spellings(
        extract_word_occurrences(
            documents(spark, [(1, f"{word} {word} {one_edit} {two_edits} " * 3)])
        )
    )
    assert_rows(
        groups_df.select("word", "form", "n_near"),
        [(word, None, 1), (one_edit, word, 1), (two_edits, None, 0)],
    )


def test_lowercases_only_ascii_letters(spark):
    words_df = extract_word_occurrences(
        documents(spark, [(1, "ÉCOLE d'Été, ΟΔΟΣ x2Y")])
    )
    assert [row.word for row in words_df.collect()] == ["École", "d", "Été", "x", "y"]


def test_sample_corpus_matches_brute_force(spark, sample_corpus):
    texts = [
        row.text for row in read_corpus(spark, sample_corpus, "documents").collect()
    ]
    assert_rows(
        spelling_variants(spark, sample_corpus),
        reference_spelling_groups(count_words(texts)),
    )


def test_handles_edge_case_rows(odd_documents):
    expected = reference_spelling_groups(
        count_words(text for _, text, *_ in EDGE_CASE_DOCUMENTS)
    )
    assert_rows(
        group_spellings(
            extract_word_occurrences(odd_documents).selectExpr(
                "*", "0 AS n", "1 AS word_id"
            )
        ),
        expected,
    )


def test_handles_empty_input(no_documents):
    assert group_spellings(extract_word_occurrences(no_documents)).isEmpty()


def test_normalization_replaces_variants_with_roots_and_preserves_case(
    spark, as_if_large
):
    texts = ["colour " * 8, "Color, COLOR; 😀color9 colorful\n", "color colar", "lone"]
    docs_df = documents(spark, enumerate(texts))
    normalized_df = normalize_spellings(
        docs_df,
        group_spellings(extract_word_occurrences(docs_df), SpellingConfig(min_count=1)),
    )
    expected = [
        texts[0],
        "Colour, COLOUR; 😀colour9 colorful\n",
        "colour colour",
        "lone",
    ]
    assert_rows(normalized_df.select("doc_id", "text"), enumerate(expected))


def test_normalization_handles_edge_case_rows_and_empty_input(
    spark, odd_documents, no_documents
):
    roots = {
        "ing": "ring",
        "ring": "ring",
        "thth": "thoth",
        "zuä": "zuäu",
        "çode": "code",
        "s": "is",
    }
    groups_df = spark.createDataFrame([*roots.items(), (None, None)], ROOTS_SCHEMA)
    expected = [
        (
            doc_id,
            text
            and re.sub(
                LATIN_WORD_PATTERN, lambda match: roots.get(match[0], match[0]), text
            ),
            *rest,
        )
        for doc_id, text, *rest in EDGE_CASE_DOCUMENTS
    ]
    assert expected != EDGE_CASE_DOCUMENTS
    assert sorted(
        verify_and_drop_passthrough(normalize_spellings(odd_documents, groups_df)),
        key=repr,
    ) == sorted(expected, key=repr)
    assert normalize_spellings(no_documents, groups_df).isEmpty()


def test_rejects_min_ratio_that_allows_cycles():
    with pytest.raises(ValueError, match="above 1"):
        SpellingConfig(min_ratio=1)
