import math
import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from zstandard import ZstdError

from fleetvitals.llm import tokens
from fleetvitals.llm.corpus import read_corpus
from fleetvitals.llm.queries import stored_tokens
from fleetvitals.llm.token_store import write_tokens
from fleetvitals.llm.tokens import ID_TYPE, TokenModel, encode_documents
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \t\n'sSΣİ\u0301\u00a0e1!", "'ll", "<|endoftext|>"]
)
CHARACTERS = (
    EDGE_CASE_FRAGMENTS
    | st.characters(max_codepoint=0x5FF)
    | st.characters(codec="utf-8")
)
TEXTS = st.lists(st.lists(CHARACTERS).map("".join), min_size=1)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_word_cache_preserves_token_ids_under_eviction(token_model, plain_ids, texts):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    with patch.object(tokens, "_REMEMBERED_BYTES", 2000):
        assert [
            tuple(ids) for _, ids in encode_documents(iter([batch]), token_model)
        ] == list(map(plain_ids, texts))


def test_encoding_matches_tokenizer_for_all_fast_path_characters(
    token_model, plain_ids
):
    text = " ".join(
        f"{char} a{char} {char}a, {char}{char}'s" for char in map(chr, range(0x600))
    )
    ((_, ids),) = encode_documents(
        iter([pa.record_batch({"doc_id": [1], "text": [text]})]), token_model
    )
    assert tuple(ids) == plain_ids(text)


def test_whitespace_sensitive_tokenizer_encodes_full_text_and_supports_large_ids(
    spark, tmp_path
):
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "Two  spaces\nand a line"
    with pytest.raises(ValueError, match="White space matters"):
        TokenModel.from_file(path, end_id=0, word_by_word=True)
    store = write_tokens(
        documents(spark, [(5, text)]),
        str(tmp_path),
        TokenModel.from_file(path, end_id=70_000),
    )
    assert store.ids_of(5).tolist() == [
        *Tokenizer.from_file(str(path)).encode(text).ids,
        70_000,
    ]


def test_sample_corpus_round_trips_across_shards(
    spark, sample_corpus, plain_ids, as_if_large
):
    docs = read_corpus(spark, sample_corpus, "documents").orderBy("doc_id").collect()
    ids_per_doc = [np.array(plain_ids(doc.text), ID_TYPE) for doc in docs]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc.doc_id, next(offsets), len(ids), zlib.crc32(ids))
        for doc, ids in zip(docs, ids_per_doc, strict=True)
    ]
    assert_rows(stored_tokens(spark, sample_corpus), expected)


def test_dictionary_compression_shrinks_short_documents_and_detects_corruption(
    spark, tmp_path, token_model, plain_ids, as_if_large
):
    docs_df = documents(spark, [(2 * i, generate_text(i, 40)) for i in range(1500)])
    store = write_tokens(
        docs_df, str(tmp_path / "with"), token_model, sample_documents=500
    )
    write_tokens(docs_df, str(tmp_path / "without"), token_model, dictionary_bytes=0)
    sizes = [
        sum(file.stat().st_size for file in (tmp_path / name).glob("*.tokens"))
        for name in ("with", "without")
    ]
    assert sizes[0] < 0.85 * sizes[1]
    assert all(
        tuple(store.ids_of(2 * i)) == plain_ids(generate_text(i, 40))
        for i in (0, 777, 1499)
    )
    assert all(store.ids_of(missing_id) is None for missing_id in (-1, 777, 3000))

    shard = tmp_path / "with" / "shard-00000.tokens"
    shard.write_bytes(shard.read_bytes()[:70] + b"damaged" + shard.read_bytes()[77:])
    with pytest.raises(ZstdError):
        store.ids_of(0)
    (tmp_path / "with" / "dictionary.zstd").write_bytes(b"another")
    with pytest.raises(ValueError, match="dictionary"):
        store.ids_of(2)


def test_long_document_corpus_trains_dictionary_and_shards_by_byte_size(
    spark, tmp_path, token_model, plain_ids
):
    texts = [generate_text(i, 3500) for i in range(40)]
    store = write_tokens(
        documents(spark, enumerate(texts)),
        str(tmp_path),
        token_model,
        shard_text_bytes=100_000,
    )
    assert (
        min(map(len, texts)) > 20_000
        and (tmp_path / "dictionary.zstd").stat().st_size > 1000
    )
    assert store.shards().count() == math.ceil(sum(map(len, texts)) / 100_000)
    assert_rows(
        store.documents().select("doc_id", "n_tokens"),
        enumerate(len(plain_ids(text)) for text in texts),
    )


def test_reads_all_blocks_of_large_index(spark, tmp_path, token_model):
    docs_df = spark.range(120_000).selectExpr("id AS doc_id", "'' AS text")
    stored_df = write_tokens(docs_df, str(tmp_path), token_model).documents()
    assert stored_df.filter("doc_id = start").count() == 120_000


def test_rejects_output_directory_with_unrelated_files(
    tmp_path, no_documents, token_model
):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_tokens(no_documents, str(tmp_path), token_model)


def test_duplicate_rows_are_distributed_across_shards(
    spark, tmp_path, token_model, plain_ids, as_if_large
):
    store = write_tokens(
        documents(spark, [(7, "a " * 9)] * 900), str(tmp_path), token_model
    )
    assert tuple(store.ids_of(7)) == plain_ids("a " * 9) and store.shards().count() > 1
    assert_rows(store.documents().select("start"), [(10 * i,) for i in range(900)])


def test_handles_edge_case_rows(odd_documents, tmp_path, token_model, plain_ids):
    store = write_tokens(odd_documents, str(tmp_path), token_model)
    rows = store.documents().orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None] * 3 + sorted(
        row[0] for row in EDGE_CASE_DOCUMENTS if row[0] is not None
    )
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    actual = Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, ID_TYPE).tolist())) for row in rows
    )
    assert actual == Counter(
        (doc_id, plain_ids(text)) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    )
    assert tuple(store.ids_of(0)) == plain_ids("two WORDS")


def test_handles_empty_input(no_documents, tmp_path, token_model):
    store = write_tokens(no_documents, str(tmp_path), token_model)
    assert store.documents().isEmpty() and store.ids_of(1) is None
