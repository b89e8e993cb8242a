import hashlib
import math

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetvitals.llm.fill_in_middle import (
    GRAPHEMES,
    LINES,
    WORDS,
    InfillingConfig,
    fill_in_middle,
    restore_text,
)
from fleetvitals.llm.skip_list import SkipList
from tests.comparison import assert_rows, plan_of
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents


def reference_fill_in_middle(doc_id: int | None, units: list[str]) -> tuple:
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in (0, 8, 16, 24)]
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix, text = map(
        "".join, (units[:start], units[start:end], units[end:], units)
    )
    if not text or regex.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if draws[3] % 100 < 20:
        return (
            doc_id,
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        doc_id,
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(1, 9), max_size=40), st.integers(1, 12), st.integers(0, 1000)
)
def test_skip_list_lookup_matches_prefix_sums_for_any_seed(lengths, repeats, seed):
    lengths = np.array(lengths * repeats, np.int64)
    skip_list = SkipList(lengths, np.random.default_rng(seed))
    assert [skip_list.code_points_before(rank) for rank in range(len(lengths) + 1)] == [
        0,
        *np.cumsum(lengths),
    ]
    with pytest.raises(IndexError):
        skip_list.code_points_before(len(lengths) + 1)


def test_skip_list_height_is_logarithmic_and_each_level_spans_full_text():
    lengths = np.random.default_rng(0).integers(1, 9, 1_000_000)
    levels = SkipList(lengths, np.random.default_rng(1)).lanes
    assert 1 < len(levels) <= math.log(len(lengths), 16) + 2
    assert {
        (level.unit_widths.sum(), level.code_point_widths.sum()) for level in levels
    } == {(len(lengths), lengths.sum())}


def test_text_with_partial_sentinels_round_trips_at_any_split(spark):
    texts = ["<P<S<M", "P>S>M><", "<<>>", "a<S>b", "😀é\r\n", "x"]
    rows = [(i, texts[i % len(texts)]) for i in range(900)]
    examples = fill_in_middle(documents(spark, rows))
    assert_rows(
        examples,
        [reference_fill_in_middle(doc_id, list(text)) for doc_id, text in rows],
    )
    assert_rows(
        examples.select("doc_id", restore_text(F.col("output"), F.col("form"))), rows
    )
    assert "Exchange" not in plan_of(examples)


@pytest.mark.parametrize(
    ("unit_end", "units"),
    [
        (WORDS, [" ", "two  ", "wörds\n", "😀"]),
        (LINES, ["a b\r\n", "\n", "c\r", "end\n"]),
        (GRAPHEMES, ["é", "👩‍🚀", "\r\n", "x"] * 30),
    ],
)
def test_splits_only_at_unit_boundaries(spark, unit_end, units):
    docs = documents(spark, [(doc_id, "".join(units)) for doc_id in range(100)])
    expected = [reference_fill_in_middle(doc_id, units) for doc_id in range(100)]
    assert_rows(fill_in_middle(docs, InfillingConfig(unit_end=unit_end)), expected)


def test_rates_and_sentinels_are_configurable(spark):
    config = InfillingConfig(
        100, 100, seed=7, prefix_mark="[pre]", suffix_mark="[suf]", middle_mark="[mid]"
    )
    examples = fill_in_middle(
        documents(spark, [(doc_id, "keeps <P> and <M>") for doc_id in range(50)]),
        config,
    )
    restored = examples.select(
        "form", restore_text(F.col("output"), F.col("form"), config)
    )
    assert_rows(restored.distinct(), [("spm", "keeps <P> and <M>")])


@pytest.mark.parametrize("mark", ["", "<S>", "<S>>", "x<", "aba"])
def test_rejects_overlapping_sentinels(mark):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(prefix_mark=mark)


def test_edge_case_rows(odd_documents):
    examples = fill_in_middle(odd_documents)
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_DOCUMENTS]
    assert_rows(
        examples,
        [reference_fill_in_middle(doc_id, list(text)) for doc_id, text in texts],
    )
    assert_rows(
        examples.select("doc_id", restore_text(F.col("output"), F.col("form"))), texts
    )


def test_empty_input(no_documents):
    assert fill_in_middle(no_documents).isEmpty()
