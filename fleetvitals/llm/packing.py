"""Bin-pack tokenized documents into as few training sequences as possible, splitting only oversized documents.

Chunks are hash-partitioned, so every task sees the corpus's length distribution regardless of input order, and
duplicate documents rarely end up together. Each task packs one bounded pool at a time (see ``bin_search``).
Full-length chunks bypass the pool, and token ids are shuffled in the narrowest dtype that fits them.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fleetvitals.llm.bin_search import best_fit_decreasing, improve_packing
from fleetvitals.llm.tasks import (
    Batches,
    map_batches,
    map_rows,
    get_shuffle_partitions,
    get_partition_id,
)
from fleetvitals.llm.tokens import (
    ID_TYPE,
    TokenModel,
    prepare_for_encoding,
    encode_documents,
)

_PIECE_FIELDS = {
    "doc_id": pa.int64(),
    "piece": pa.int32(),
    "start": pa.int64(),
    "length": pa.int64(),
}
_PIECE_SCHEMA = pa.schema({**_PIECE_FIELDS, "ids": pa.binary(), "repeat": pa.int64()})
_SEQUENCES_PER_TASK = 1 << 32
_PIECES_PER_BATCH = 250


def pack_documents(
    docs: DataFrame,
    model: TokenModel,
    capacity: int = 4096,
    pool_size: int = 8192,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Pack (doc_id, text) rows and return one row per chunk: doc_id, piece, start, length, ids, sequence_id, offset.

    A document longer than ``capacity`` is split into full-length chunks and a remainder. ``start`` is the chunk's
    token offset in its document, and ``offset`` is its position in its sequence, which has no gaps. Each task buffers
    ``pool_size`` chunks at a time. ``carry`` maps output column names to per-chunk expressions that are returned
    instead of ``ids``; they are evaluated before the shuffle.

    Every row is packed, including duplicates and rows with a null id, and the result is deterministic. Null or empty
    text encodes to just the end token. Empty input gives empty output. Other columns are ignored.
    """
    carry, id_type = (
        ({"ids": F.col("ids")}, model.narrowest_id_type())
        if carry is None
        else (carry, ID_TYPE)
    )
    chunks = _split_documents(docs, model, capacity, id_type).select(
        *_PIECE_FIELDS,
        *(expr.alias(name) for name, expr in carry.items()),
        F.xxhash64("doc_id", "piece", "ids", "repeat").alias("_draw"),
    )
    # A text's byte length is an approximate upper bound on its token count.
    max_chunks = docs.agg(
        F.count("*") + F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) / capacity
    ).first()[0]
    n_partitions = max(
        1,
        min(
            math.ceil(max_chunks / pool_size), get_shuffle_partitions(docs.sparkSession)
        ),
    )
    partitioned = chunks.repartitionById(
        n_partitions, F.pmod("_draw", F.lit(n_partitions)).cast("int")
    )
    partitioned = partitioned.sortWithinPartitions("_draw").drop("_draw")
    schema = pa.schema(
        [
            *to_arrow_schema(partitioned.schema),
            ("sequence_id", pa.int64()),
            ("offset", pa.int64()),
        ]
    )
    return map_batches(
        partitioned,
        lambda batches: _upcast_token_ids(
            _pack_partition(batches, capacity, pool_size), id_type
        ),
        schema,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into training rows (sequence_id, doc_ids, offsets, n_tokens, ids)."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("members")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
            "n_tokens",
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def _split_documents(
    docs: DataFrame, model: TokenModel, capacity: int, id_type: np.dtype
) -> DataFrame:
    """Tokenize and chunk documents. Each task numbers rows that share an id in a retry-stable order, to salt the hash."""

    def generate_chunks(batches: Batches) -> Iterator[dict]:
        for _, group in groupby(encode_documents(batches, model), itemgetter(0)):
            for duplicate_idx, (doc_id, ids) in enumerate(group):
                for chunk_idx, start in enumerate(range(0, len(ids), capacity)):
                    chunk = ids[start : start + capacity]
                    metadata = {
                        "doc_id": doc_id,
                        "piece": chunk_idx,
                        "start": start,
                        "length": len(chunk),
                    }
                    yield {
                        **metadata,
                        "ids": chunk.astype(id_type, copy=False).tobytes(),
                        "repeat": duplicate_idx,
                    }

    return map_rows(
        prepare_for_encoding(docs).sortWithinPartitions("doc_id", "text"),
        generate_chunks,
        _PIECE_SCHEMA,
    )


def _pack_partition(batches: Batches, capacity: int, pool_size: int) -> Batches:
    """Pack one partition's chunks. Full-length chunks use the upper half of the partition's sequence id range."""
    first_id = get_partition_id() * _SEQUENCES_PER_TASK
    pool = _PackingPool(capacity, pool_size, first_id)
    next_full_id = first_id + _SEQUENCES_PER_TASK // 2
    for batch in batches:
        full_rows = np.flatnonzero(batch["length"].to_numpy() == capacity)
        yield from _build_packed_batches(
            batch,
            full_rows,
            next_full_id + np.arange(len(full_rows)),
            np.zeros_like(full_rows),
        )
        next_full_id += len(full_rows)
        yield from pool.add(batch.filter(pc.less(batch["length"], capacity)))
    yield from pool.settle(is_last=True)


class _PackingPool:
    """Buffer that packs ``size`` chunks at a time. Chunks of the least-filled sequence carry over to the next round."""

    def __init__(self, capacity: int, size: int, first_id: int):
        self._capacity = capacity
        self._size = size
        self._next_id = first_id
        self._batches, self._room = [], size

    def add(self, batch: pa.RecordBatch) -> Batches:
        """Buffer chunks, yielding packed batches whenever the buffer must be flushed to fit more."""
        while len(batch):
            if not self._room:
                yield from self.settle(is_last=False)
            head = batch[: self._room]
            batch = batch[self._room :]
            self._batches.append(head)
            self._room -= len(head)

    def settle(self, is_last: bool) -> Batches:
        """Pack and flush the buffered chunks, holding back the final sequence unless ``is_last`` is set."""
        if not self._batches:
            return
        chunks, self._batches = pa.concat_batches(self._batches), []
        rows, sequence_ids, offsets = _compute_placements(
            chunks["length"].to_pylist(), self._capacity
        )
        n_flushed = (
            len(rows) if is_last else np.searchsorted(sequence_ids, sequence_ids[-1])
        )
        yield from _build_packed_batches(
            chunks,
            rows[:n_flushed],
            sequence_ids[:n_flushed] + self._next_id,
            offsets[:n_flushed],
        )
        self._batches, self._room = [chunks.take(rows[n_flushed:])], self._size
        self._next_id += sequence_ids[-1]


def _build_packed_batches(
    chunks: pa.RecordBatch,
    rows: np.ndarray,
    sequence_ids: np.ndarray,
    offsets: np.ndarray,
) -> Batches:
    for start in range(0, len(rows), _PIECES_PER_BATCH):
        batch_slice = slice(start, start + _PIECES_PER_BATCH)
        batch = chunks.take(rows[batch_slice]).append_column(
            "sequence_id", pa.array(sequence_ids[batch_slice])
        )
        yield batch.append_column("offset", pa.array(offsets[batch_slice]))


def _upcast_token_ids(batches: Batches, id_type: np.dtype) -> Batches:
    """Cast token ids that were shuffled as ``id_type`` back to ``ID_TYPE``."""
    for batch in batches:
        if id_type != ID_TYPE:
            upcast_ids = [
                np.frombuffer(ids, id_type).astype(ID_TYPE).tobytes()
                for ids in batch["ids"].to_pylist()
            ]
            batch = batch.set_column(
                batch.schema.get_field_index("ids"),
                "ids",
                pa.array(upcast_ids, pa.binary()),
            )
        yield batch


def _compute_placements(lengths: list[int], capacity: int) -> np.ndarray:
    """Return each chunk's row index, sequence index and offset in that sequence, as three arrays ordered by sequence."""
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    placements = []
    for sequence_idx, chunk_lengths in enumerate(
        improve_packing(best_fit_decreasing(lengths, capacity), capacity)
    ):
        offset = 0
        for length in chunk_lengths:
            placements.append((rows_by_length[length].pop(), sequence_idx, offset))
            offset += length
    return np.array(placements, np.int64).T
