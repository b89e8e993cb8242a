import re
import unicodedata
from collections import Counter
from itertools import pairwise

import numpy as np
from pyspark.sql import functions as F

from fleetvitals.llm.corpus import WORD_PATTERN, read_corpus
from fleetvitals.llm.decision_list import DecisionList, Threshold, learn_rules
from fleetvitals.llm.quality_rules import (
    FEATURES,
    apply_quality_rules,
    learn_quality_rules,
)
from fleetvitals.llm.queries import quality_verdicts
from tests.comparison import assert_rows, plan_of
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + count))


def reference_features(text: str) -> dict[str, float]:
    _, n_words, n_chars, n_symbols, n_dup_lines, n_repeated, _ = reference_counts(
        None, text
    )
    words = re.findall(WORD_PATTERN, text)
    n_lines = sum(bool(re.search(WORD_PATTERN, line)) for line in text.split("\n"))
    categories = list(map(unicodedata.category, "".join(words)))
    return {
        "n_words": n_words,
        "mean_word_length": n_chars / n_words,
        "words_per_line": n_words / n_lines,
        "symbol_share": n_symbols / n_chars,
        "capital_share": categories.count("Lu") / n_chars,
        "non_letter_share": sum(category[0] not in "LM" for category in categories)
        / n_chars,
        "dup_line_share": n_dup_lines / n_lines,
        "doubled_share": sum(word == next_word for word, next_word in pairwise(words))
        / n_words,
        "repeat_share": n_repeated / n_words,
    }


def test_sample_corpus_counts_features_and_verdicts_match_reference(
    spark, sample_corpus
):
    docs, labels = (
        read_corpus(spark, sample_corpus, name) for name in ("documents", "labels")
    )
    texts = dict(docs.select("doc_id", "text").collect())
    decision_list = learn_quality_rules(docs, labels)
    counts = [reference_counts(doc_id, text) for doc_id, text in texts.items()]
    features = {
        doc_id: reference_features(texts[doc_id])
        for doc_id, *_, failed in counts
        if not failed
    }

    def passes_rules(doc_id: int) -> bool:
        doc_features = features.get(doc_id)
        return bool(doc_features) and not any(
            all(condition.holds(doc_features[condition.feature]) for condition in rule)
            for rule in decision_list.rules
        )

    verdicts = quality_verdicts(spark, sample_corpus).select(*COUNT_COLUMNS, "kept")
    assert_rows(verdicts, [(*row, passes_rules(row[0])) for row in counts])
    actual_features = (
        apply_quality_rules(docs, decision_list)
        .filter("NOT base_failed")
        .select("doc_id", *FEATURES)
    )
    assert_rows(
        actual_features,
        [
            (doc_id, *map(doc_features.get, FEATURES))
            for doc_id, doc_features in features.items()
        ],
    )


def test_base_rules_at_boundary_values(spark):
    passage = numbered_words(100, 9)
    texts = [
        numbered_words(0, 19),
        numbered_words(0, 20),
        f"{passage} {numbered_words(0, 42)} {passage}",
        f"{passage} {numbered_words(0, 41)} {passage}",
        "a " * 8,
        "a " * 9,
        "x <y>\n \nx <y>\n \nx <y>\r\nx <y>",
    ]
    verdicts = apply_quality_rules(documents(spark, enumerate(texts)), DecisionList())
    assert_rows(
        verdicts.select("doc_id", "n_repeat_words", "n_dup_lines", "kept"),
        [(0, 0, 0, False), (1, 0, 0, True), (2, 18, 0, True), (3, 18, 0, False)]
        + [(4, 0, 0, False), (5, 9, 0, False), (6, 0, 2, False)],
    )


def test_sequential_covering_recovers_conjunction_and_second_rule_despite_label_noise():
    rng = np.random.default_rng(1)
    examples = {name: rng.random(6000) for name in "abcd"}
    true_labels = ((examples["a"] > 0.6) & (examples["b"] <= 0.5)) | (
        examples["c"] > 0.9
    )
    rules = learn_rules(
        examples,
        true_labels ^ (rng.random(6000) < 0.02),
        min_precision=0.8,
        min_support=20,
    ).rules
    flagged = np.any(
        [
            np.all(
                [condition.holds(examples[condition.feature]) for condition in rule],
                axis=0,
            )
            for rule in rules
        ],
        axis=0,
    )
    assert (flagged == true_labels).mean() > 0.99
    assert len(rules) <= 4 and any(
        {"a", "b"} <= {condition.feature for condition in rule} for rule in rules
    )


def test_learns_no_rules_from_constant_features_or_labels():
    assert learn_rules({"a": np.ones(60)}, np.arange(60) % 2 == 0, 0.8, 3).rules == ()
    assert learn_rules({"a": np.arange(60.0)}, np.ones(60, bool), 0.8, 3).rules == ()


def test_reports_first_matching_rule_and_threshold_is_exclusive(spark):
    rules = DecisionList(
        ((Threshold("n_words", True, 30),), (Threshold("n_words", True, 25),))
    )
    verdicts = apply_quality_rules(
        documents(spark, [(size, numbered_words(0, size)) for size in (25, 30, 31)]),
        rules,
    )
    assert_rows(
        verdicts.select("doc_id", "rule"),
        [(25, None), (30, "n_words > 25"), (31, "n_words > 30")],
    )
    assert not re.search("Exchange|Python|Arrow", plan_of(verdicts).split("Scan")[0])


def test_learned_rules_generalize_to_held_out_labels(spark, sample_corpus):
    docs, labels = (
        read_corpus(spark, sample_corpus, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.filter("doc_id % 3 > 0"))
    held_out = (
        apply_quality_rules(docs, rules)
        .filter("NOT base_failed")
        .join(labels.filter("doc_id % 3 = 0"), "doc_id")
    )
    pass_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.2


def test_uses_minimum_label_per_document_and_respects_max_examples(spark):
    docs = documents(
        spark,
        [
            (n, generate_text(n, 40).upper() if n % 2 else generate_text(n, 40))
            for n in range(60)
        ],
    )
    labels = spark.createDataFrame(
        [(n, 1) for n in range(60)] + [(n, 0) for n in range(1, 60, 2)], LABELS_SCHEMA
    )
    ((condition,),) = learn_quality_rules(docs, labels).rules
    assert (condition.feature, condition.above) == ("capital_share", True)
    assert learn_quality_rules(docs, labels, max_examples=2).rules == ()


def test_learns_separate_rule_per_defect_type(spark):
    def repeat_words(text: str) -> str:
        return re.sub(WORD_PATTERN, r"\g<0> \g<0> \g<0>", text)

    transforms = [str, str, str.upper, repeat_words]
    docs = documents(
        spark,
        [
            (n, transforms[n % 4](generate_text(n, 30 + n % 70).replace("\n", " ")))
            for n in range(200)
        ],
    )
    labels = spark.createDataFrame(
        [(n, int(n % 4 < 2)) for n in range(120)], LABELS_SCHEMA
    )
    rules = learn_quality_rules(docs, labels)
    assert {condition.feature for (condition,) in rules.rules} == {
        "capital_share",
        "doubled_share",
    }
    assert_rows(
        apply_quality_rules(docs, rules).select("doc_id", "kept"),
        [(n, n % 4 < 2) for n in range(200)],
    )


def test_edge_case_rows(spark, odd_documents):
    labels = spark.createDataFrame(
        [(1, 1), (1, 1), (None, 0), (3, 0), (6, None), (99, 0)], LABELS_SCHEMA
    )
    verdicts = apply_quality_rules(
        odd_documents, learn_quality_rules(odd_documents, labels)
    )
    expected = [
        reference_counts(doc_id, text) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert_rows(
        verdicts.select(*COUNT_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )


def test_empty_input(spark, no_documents):
    assert apply_quality_rules(
        no_documents,
        learn_quality_rules(no_documents, spark.createDataFrame([], LABELS_SCHEMA)),
    ).isEmpty()
