import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import accumulate, chain, combinations, groupby, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetvitals.llm.bin_search import best_fit_decreasing, improve_packing
from fleetvitals.llm.corpus import read_corpus
from fleetvitals.llm.packing import pack_documents, assemble_sequences
from fleetvitals.llm.queries import packed_pieces
from fleetvitals.llm.tokens import ID_TYPE
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text


def split_into_pieces(
    doc_id: int | None, ids: tuple[int, ...], capacity: int
) -> list[tuple]:
    chunks = [
        np.array(ids[start : start + capacity], ID_TYPE)
        for start in range(0, len(ids), capacity)
    ]
    return [
        (doc_id, i, i * capacity, len(chunk), chunk.tobytes())
        for i, chunk in enumerate(chunks)
    ]


def reference_packed_sequences(rows: list, capacity: int) -> list[list]:
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(pieces) for _, pieces in groupby(sorted_rows, lambda row: row.sequence_id)
    ]
    for pieces in sequences:
        *offsets, total_length = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and total_length <= capacity
    return sequences


def test_local_search_uses_fewer_bins_than_best_fit():
    lengths = [5, 4, 3, 3, 3, 2]
    assert len(best_fit_decreasing(lengths, 10)) == 3
    assert sorted(
        map(sorted, improve_packing(best_fit_decreasing(lengths, 10), 10))
    ) == [[2, 3, 5], [3, 3, 4]]


def test_local_search_reduces_excess_bins_for_pieces_near_one_third_capacity():
    rng = random.Random(0)
    lengths = [rng.randint(1000, 1800) for _ in range(3000)]
    lower_bound = math.ceil(sum(lengths) / 4096)
    initial_bins = best_fit_decreasing(lengths, 4096)
    assert len(improve_packing(initial_bins, 4096)) - lower_bound < 0.7 * (
        len(initial_bins) - lower_bound
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_local_search_preserves_pieces_and_reaches_local_optimum(lengths):
    bins = improve_packing(best_fit_decreasing(lengths, 30), 30)
    assert Counter(chain(*bins)) == Counter(lengths) and all(
        0 < sum(pieces) <= 30 for pieces in bins
    )
    for fuller, emptier in permutations(bins, 2):
        if sum(fuller) > sum(emptier):
            outgoing_sums, incoming_sums = (
                [sum(subset) for n in (0, 1, 2) for subset in combinations(pieces, n)]
                for pieces in (fuller, emptier)
            )
            assert not any(
                0 < incoming - outgoing <= 30 - sum(fuller)
                for outgoing in outgoing_sums
                for incoming in incoming_sums
            )


def test_sample_corpus_packs_into_minimum_number_of_sequences(
    spark, sample_corpus, plain_ids
):
    rows = packed_pieces(spark, sample_corpus).collect()
    docs = read_corpus(spark, sample_corpus, "documents").collect()
    expected = [
        piece
        for doc in docs
        for piece in split_into_pieces(doc.doc_id, plain_ids(doc.text), 4096)
    ]
    assert sorted(row[:5] for row in rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert len(reference_packed_sequences(rows, 4096)) == math.ceil(
        sum(row.length for row in rows) / 4096
    )


def test_packing_across_pools_and_tasks_is_efficient_and_deterministic(
    spark, token_model
):
    docs = documents(spark, [(i, generate_text(i, i % 70)) for i in range(1500)])
    rows = pack_documents(docs, token_model, capacity=256, pool_size=100).collect()
    assert (
        len(reference_packed_sequences(rows, 256))
        <= 1.02 * sum(row.length for row in rows) / 256
    )
    assert {row.doc_id for row in rows} == set(range(1500))
    assert_rows(
        pack_documents(docs.repartition(2), token_model, capacity=256, pool_size=100),
        rows,
    )


def test_duplicate_rows_do_not_skew_partitions(spark, token_model):
    packed = pack_documents(
        documents(spark, [(1, "again")] * 900), token_model, pool_size=100
    )
    partition_sizes = [
        size for _, size in packed.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 900 and max(partition_sizes) < 400


def test_splits_only_documents_exceeding_capacity(spark, token_model):
    packed = pack_documents(
        documents(spark, [(size, "a " * (size - 1)) for size in (8, 9, 16)]),
        token_model,
        8,
    )
    assert_rows(
        packed.select("doc_id", "start", "length"),
        [(8, 0, 8), (9, 0, 8), (9, 8, 1), (16, 0, 8), (16, 8, 8)],
    )


def test_input_of_only_full_pieces_yields_one_sequence_per_piece(spark, token_model):
    rows = pack_documents(
        documents(spark, [(1, "a " * 4799)]), token_model, capacity=8
    ).collect()
    assert len(rows) == len(reference_packed_sequences(rows, 8)) == 600


@pytest.mark.parametrize(("end_id", "n_bytes"), [(65_535, 2), (65_536, 4)])
def test_token_ids_round_trip_through_narrowest_dtype(
    spark, token_model, plain_ids, end_id, n_bytes
):
    model = replace(token_model, end_id=end_id)
    text = generate_text(1, 40)
    assert model.narrowest_id_type().itemsize == n_bytes
    rows = pack_documents(documents(spark, [(1, text)]), model, capacity=16).collect()
    assert sorted(row[:5] for row in rows) == split_into_pieces(
        1, (*plain_ids(text)[:-1], end_id), 16
    )


def test_edge_case_rows(odd_documents, token_model, plain_ids):
    packed = pack_documents(odd_documents, token_model)
    rows = packed.collect()
    expected = [
        piece
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
        for piece in split_into_pieces(doc_id, plain_ids(text), 4096)
    ]
    assert Counter(row[:5] for row in rows) == Counter(expected)
    expected_sequences = [
        (group[0].sequence_id, b"".join(row.ids for row in group))
        for group in reference_packed_sequences(rows, 4096)
    ]
    assert_rows(
        assemble_sequences(packed).select("sequence_id", "ids"), expected_sequences
    )


def test_empty_input(no_documents, token_model):
    assert pack_documents(no_documents, token_model).isEmpty()
