import re
import zlib
from collections import Counter

import numpy as np

from fleetvitals.llm.corpus import read_corpus
from fleetvitals.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
    letter_profile,
    letter_vector,
    profile,
    extract_trigrams,
)
from fleetvitals.llm.queries import document_languages
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    documents,
    verify_and_drop_passthrough,
    generate_text,
)

TRAINING_SAMPLES = [
    (number, generate_text(number, 200, lang), lang)
    for number in range(8)
    for lang in SYLLABLES
]


def reference_profile(text: str, dimensions: int) -> np.ndarray:
    def rotate_vector(letter: str, shift: int) -> np.ndarray:
        bits = np.unpackbits(
            np.frombuffer(letter_vector(ord(letter), dimensions), np.uint8)
        )
        return np.roll(1 - 2 * bits.astype(int), 8 * shift)

    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    trigrams = zip(normalized, normalized[1:], normalized[2:], strict=False)
    return sum(
        rotate_vector(first, 2) * rotate_vector(middle, 1) * rotate_vector(last, 0)
        for first, middle, last in trigrams
    )


def test_profile_sums_products_of_rotated_letter_vectors():
    assert (
        profile(extract_trigrams("AB, 12 Ä𐐀c!\n" * 50), 128)
        == reference_profile("ab ä𐐨c " * 50, 128)
    ).all()


def test_letter_profile_sums_letter_vectors():
    letter_bits = [
        np.unpackbits(np.frombuffer(letter_vector(ord(letter), 128), np.uint8))
        for letter in "abä" * 200
    ]
    assert (
        letter_profile(extract_trigrams("Ab, 1 Ä!" * 200), 128)
        == sum(1 - 2 * bits.astype(int) for bits in letter_bits)
    ).all()


def test_accuracy_on_held_out_sample_documents(spark, sample_corpus):
    docs = read_corpus(spark, sample_corpus, "documents")
    rows = document_languages(spark, sample_corpus).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.99


def test_classifies_on_full_text_and_rejects_unknown_scripts_at_any_length(spark):
    model = train_language_model(documents(spark, TRAINING_SAMPLES))
    assert (
        train_language_model(
            documents(spark, TRAINING_SAMPLES[::-1]).coalesce(1)
        ).prototypes
        == model.prototypes
    ).all()
    mostly_german = f"{generate_text(50, 3000)} {generate_text(51, 20_000, 'de')}"
    unknown = [(3, "これは日本語の文です" * 5), (4, "日本語")]
    docs = documents(
        spark,
        [
            (1, mostly_german, "en"),
            (2, generate_text(52, 6, "el").upper(), "en"),
            *unknown,
        ],
    )
    assert_rows(
        identify_languages(docs.limit(2), model).drop("score"), [(1, "de"), (2, "el")]
    )
    assert_rows(filter_by_language(docs, model).select("doc_id"), [(1,), (2,)])


def test_filter_is_independent_of_text_length(spark):
    model = train_language_model(documents(spark, TRAINING_SAMPLES))
    known = generate_text(70, 40)
    unknown = "Съешь же ещё этих мягких французских булок, да выпей чаю. " * 2
    docs = documents(
        spark,
        [
            (length, text[:length])
            for text in (known, unknown)
            for length in range(1, 100)
        ],
    )
    assert_rows(
        filter_by_language(docs, model).select("text"),
        [(known[:length],) for length in range(1, 100)],
    )


def test_filters_to_selected_languages_and_writes_rejects(spark, tmp_path):
    model = train_language_model(documents(spark, TRAINING_SAMPLES))
    docs = documents(
        spark, [(1, generate_text(60, 30)), (2, generate_text(61, 30, "de")), (3, None)]
    )
    filtered = filter_by_language(
        docs, model, languages=["de", "el"], rejects_folder=str(tmp_path / "rejects")
    )
    assert_rows(filtered, docs.filter("doc_id = 2").collect())
    expected = identify_languages(docs.filter("doc_id != 2"), model).collect()
    assert_rows(
        spark.read.parquet(str(tmp_path / "rejects")).drop("letter_score"), expected
    )


def test_predictions_match_reference_cosine_similarity(spark, ask_corpus):
    rows = [
        (i, generate_text(i, 1 + i, lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 12)
    ]
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id, _, _ in rows
    }
    training_profiles = [
        (reference_profile(text, 2048), lang)
        for doc_id, text, lang in rows
        if not is_held_out[doc_id]
    ]
    prototypes = {
        lang: sum(vector for vector, label in training_profiles if label == lang)
        for lang in SYLLABLES
    }

    def predict(text: str) -> tuple[str, float]:
        vector = reference_profile(text, 2048)
        cosines = {
            lang: vector
            @ prototype
            / np.linalg.norm(vector)
            / np.linalg.norm(prototype)
            for lang, prototype in prototypes.items()
        }
        return max(cosines, key=cosines.get), float(max(*cosines.values(), 0))

    expected = [
        (doc_id, is_held_out[doc_id], *predict(text)) for doc_id, text, _ in rows
    ]
    assert_rows(
        ask_corpus(document_languages, documents=documents(spark, rows)), expected
    )


def test_ties_resolve_to_first_language_in_sort_order(spark):
    docs = documents(spark, [(1, "the same", "b"), (2, "the same", "a")])
    assert_rows(
        identify_languages(docs, train_language_model(docs)),
        [(1, "a", 1.0), (2, "a", 1.0)],
    )


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    docs = documents(spark, [(1, "words"), (2, "123", "en"), (3, None, "de")])
    model = train_language_model(docs)
    assert_rows(
        identify_languages(docs, model), [(doc_id, "und", 0.0) for doc_id in (1, 2, 3)]
    )
    assert_rows(filter_by_language(docs, model).select("doc_id"), [(1,)])


def test_edge_case_rows(odd_documents):
    model = train_language_model(odd_documents)
    predictions = identify_languages(odd_documents, model).collect()
    assert model.languages == ("de", "el", "en") and len(predictions) == len(
        EDGE_CASE_DOCUMENTS
    )
    undetermined = [(doc_id, "und", 0.0) for doc_id in (None, 3, 4, 5, 7)]
    assert Counter(
        tuple(row) for row in predictions if row.lang_pred == "und"
    ) == Counter(undetermined)
    retained = Counter(
        verify_and_drop_passthrough(filter_by_language(odd_documents, model))
    )
    assert retained == Counter(
        EDGE_CASE_DOCUMENTS[i] for i in (0, 1, 2, 3, 4, 5, 10, 12, 13, 14)
    )


def test_empty_input(no_documents):
    assert identify_languages(
        no_documents, train_language_model(no_documents)
    ).isEmpty()
