from collections import Counter

import pytest

import corpus_pipeline
from fleetvitals.llm.queries import is_held_out
from fleetvitals.sources.storage import materialize
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    verify_and_drop_passthrough,
    generate_text,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, plain_ids):
    clean_rows = [
        (
            n,
            generate_text(n, 80, ("en", "de")[n % 2]),
            ("en", "de")[n % 2],
            "abc"[n % 3],
        )
        for n in range(90)
    ]
    original = generate_text(200, 6000)
    injected_rows = [
        (100, "123 456", "en", "a"),
        (101, *clean_rows[0][1:]),
        (102, original, "en", "a"),
    ]
    injected_rows.append((103, f"{original.upper()} and", "en", "a"))
    documents(spark, clean_rows + injected_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    docs, ids_by_stage = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, run_stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(run_stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        ids_by_stage[name] = sorted(row.doc_id for row in docs.collect())
    assert ids_by_stage["language_id"] == [*range(90), 101, 102, 103]
    assert ids_by_stage["exact_dedup"] == [*range(1, 90), 101, 102, 103]
    assert ids_by_stage["simhash_dedup"] == [*range(1, 90), 101, 102]
    copies = Counter(ids_by_stage["source_mixing"])
    assert set(copies) <= set(ids_by_stage["simhash_dedup"]) and set(
        copies.values()
    ) == {1, 2}

    texts = {row[0]: row[1] for row in clean_rows + injected_rows}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    expected = {
        doc_id: count * len(plain_ids(texts[doc_id]))
        for doc_id, count in copies.items()
    }
    assert dict(packed.groupBy("doc_id").sum("length").collect()) == expected


def test_keeps_labelled_language_when_all_its_documents_are_held_out(spark):
    held_out_docs = documents(
        spark, [(i, "これは日本語の文です" * 9, "ja") for i in range(12)]
    ).filter(is_held_out())
    docs = documents(
        spark, [(100 + i, generate_text(i, 80), "en") for i in range(12)]
    ).union(held_out_docs)
    assert held_out_docs.count() > 0
    assert_rows(STAGES["language_id"](spark, docs, ""), docs.collect())


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stage_does_not_modify_edge_case_rows(spark, odd_documents, name):
    output_rows = verify_and_drop_passthrough(STAGES[name](spark, odd_documents, ""))
    assert set(output_rows) <= set(EDGE_CASE_DOCUMENTS) and {
        EDGE_CASE_DOCUMENTS[4],
        EDGE_CASE_DOCUMENTS[10],
    } <= set(output_rows)


def test_packs_all_edge_case_rows(spark, odd_documents):
    assert STAGES["packing"](spark, odd_documents, "").filter(
        "piece = 0"
    ).count() == len(EDGE_CASE_DOCUMENTS)


@pytest.mark.parametrize("name", STAGES)
def test_empty_input(spark, no_documents, name):
    assert STAGES[name](spark, no_documents, "").isEmpty()
