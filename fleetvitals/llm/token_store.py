"""Sharded binary storage for token IDs, with random access to individual documents.

Each document is a separate zstandard frame. Short frames compress poorly, so all share one trained dictionary.
A store is a folder containing:

    dictionary.zstd       the compression dictionary; empty if the corpus was too small to train one
    shard-00000.tokens    a header with the token ID width and the dictionary's SHA-256, followed by the frames
    shard-00000.index     one fixed-size entry per frame, sorted by doc_id
    shards/               Parquet metadata, one row per shard; written last to mark the store as complete
"""

import hashlib
import math
import struct
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetvitals.llm.shared_files import RangeReader, SharedFolder
from fleetvitals.llm.tasks import (
    Batches,
    map_rows,
    iter_rows,
    get_shuffle_partitions,
    get_partition_id,
)
from fleetvitals.llm.tokens import (
    ID_TYPE,
    TokenModel,
    prepare_for_encoding,
    encode_documents,
)

_MAGIC = b"TOKZSTD1"
_HEADER_STRUCT = struct.Struct("<8sB32s")
_ENTRY_STRUCT = struct.Struct("<?qQQQ")
_DICTIONARY_FILE = "dictionary.zstd"

# The dictionary targets short frames, so longer documents are sampled in chunks of this size.
_SAMPLE_CHUNK_BYTES = 4 << 10
_ENTRIES_PER_READ = 1 << 15
_MIN_SHARD_DOCUMENTS = 100
_MIN_SAMPLES = 16
_MIN_DICTIONARY_BYTES = 256
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 10

_SHARD_SCHEMA = pa.schema(
    dict.fromkeys(
        ["shard", "first_doc_id", "last_doc_id", "n_documents", "n_tokens"], pa.int64()
    )
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_SAMPLE_SCHEMA = pa.schema({"ids": pa.binary()})


class _IndexEntry(NamedTuple):
    has_id: bool
    doc_id: int
    first_token: int
    offset: int
    size: int


def write_tokens(
    docs: DataFrame,
    folder: str,
    model: TokenModel,
    sample_documents: int = 1000,
    dictionary_bytes: int = 110 << 10,
    shard_text_bytes: int = 64 << 20,
) -> "TokenStore":
    """Tokenize (doc_id, text) rows and write them to a new or empty folder shared by all executors.

    Sampling is only used to train the dictionary: at most ``sample_documents`` chunks of up to 4 KB of token IDs, from
    documents of any length. The shard count is chosen so that shards average at most ``shard_text_bytes`` of text.

    Every row is stored in full, including duplicates; null or empty text is encoded as just the end-of-document token.
    Null document IDs sort first, and ties on doc_id are broken by text hash. Empty input produces an empty store.
    Other columns are ignored.
    """
    texts = prepare_for_encoding(docs)
    shared = SharedFolder.create(docs.sparkSession, folder)
    id_type = _narrowest_id_type(model)
    n_texts, n_bytes = docs.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))
    ).first()
    dictionary = _train_dictionary(
        _sample_ids(texts, n_texts, model, id_type, sample_documents), dictionary_bytes
    )
    with shared.writing(_DICTIONARY_FILE) as file:
        file.write(dictionary)

    def write_partition(batches: Batches) -> Iterator[dict]:
        documents = encode_documents(batches, model)
        if first := next(documents, None):
            yield _write_shard(
                shared,
                get_partition_id(),
                chain([first], documents),
                id_type,
                dictionary,
            )

    # The input partition ID is the last sort key, so that even a single heavily duplicated row can span several shards.
    sort_keys = ["doc_id", F.xxhash64("text"), "split"]
    min_shards = min(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(n_texts / _MIN_SHARD_DOCUMENTS),
    )
    n_shards = max(math.ceil(n_bytes / shard_text_bytes), min_shards, 1)
    partitioned = texts.withColumn("split", F.spark_partition_id()).repartitionByRange(
        n_shards, *sort_keys
    )
    shards = map_rows(
        partitioned.sortWithinPartitions(*sort_keys), write_partition, _SHARD_SCHEMA
    )
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.withColumn("first_token", token_offset).write.parquet(f"{folder}/shards")
    return TokenStore(docs.sparkSession, folder)


@dataclass(frozen=True)
class TokenStore:
    """Reader for a folder written by ``write_tokens``. Reads fail on a corrupt frame or a dictionary mismatch."""

    spark: SparkSession
    folder: str

    def shards(self) -> DataFrame:
        """Return one row per shard with its doc_id range, document and token counts, and global token offset."""
        return self.spark.read.parquet(f"{self.folder}/shards")

    def documents(self) -> DataFrame:
        """Return all documents as (doc_id, start, n_tokens, ids), where ``start`` is the global token offset."""
        shared = SharedFolder.at(self.spark, self.folder)
        shards = self.shards()

        def read_shards(batches: Batches) -> Iterator[dict]:
            for shard in iter_rows(batches):
                with _open_shard(shared, shard["shard"]) as reader:
                    for entry in reader.entries():
                        ids = reader.ids(entry)
                        yield {
                            "doc_id": entry.doc_id if entry.has_id else None,
                            "start": shard["first_token"] + entry.first_token,
                            "n_tokens": len(ids),
                            "ids": ids.tobytes(),
                        }

        return map_rows(
            shards.repartition(max(shards.count(), 1)), read_shards, _DOCUMENT_SCHEMA
        )

    def ids_of(self, doc_id: int) -> np.ndarray | None:
        """Return the token IDs of the first document with ``doc_id``, using a binary search and one range read."""
        shard = (
            self.shards()
            .filter(F.col("last_doc_id") >= doc_id)
            .agg(F.min("shard"))
            .first()[0]
        )
        if shard is None:
            return None
        with _open_shard(SharedFolder.at(self.spark, self.folder), shard) as reader:
            entry = reader.first_entry_from(doc_id)
            return reader.ids(entry) if entry.doc_id == doc_id else None


def _narrowest_id_type(model: TokenModel) -> np.dtype:
    max_id = max(
        model.end_id, *Tokenizer.from_str(model.definition).get_vocab().values()
    )
    return np.dtype("<u2" if max_id < 1 << 16 else "<u4")


def _sample_ids(
    texts: DataFrame, n_texts: int, model: TokenModel, id_type: np.dtype, limit: int
) -> list[bytes]:
    def split_into_chunks(batches: Batches) -> Iterator[dict]:
        for _, ids in encode_documents(batches, model):
            data = ids.astype(id_type).tobytes()
            yield from (
                {"ids": data[start : start + _SAMPLE_CHUNK_BYTES]}
                for start in range(0, len(data), _SAMPLE_CHUNK_BYTES)
            )

    # Sample before encoding, and sample each row independently so that a corpus of duplicates still yields a sample.
    sampled = texts.sample(min(2 * limit / max(n_texts, 1), 1.0), seed=0)
    chunks = map_rows(sampled, split_into_chunks, _SAMPLE_SCHEMA).withColumn(
        "draw", F.rand(0)
    )
    return chunks.orderBy("draw").limit(limit).agg(F.collect_list("ids")).first()[0]


def _train_dictionary(samples: list[bytes], max_bytes: int) -> bytes:
    size = min(max_bytes, sum(map(len, samples)) // _SAMPLE_BYTES_PER_DICTIONARY_BYTE)
    if len(samples) < _MIN_SAMPLES or size < _MIN_DICTIONARY_BYTES:
        return b""
    return zstandard.train_dictionary(
        size, samples, k=64, d=6, split_point=1.0
    ).as_bytes()


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _write_shard(
    shared: SharedFolder,
    shard: int,
    documents: Iterable[tuple],
    id_type: np.dtype,
    dictionary: bytes,
) -> dict:
    compressor = zstandard.ZstdCompressor(
        dict_data=_load_dictionary(dictionary), write_checksum=True, write_dict_id=False
    )
    summary = {"shard": shard, "n_documents": 0, "n_tokens": 0}
    with shared.writing(f"shard-{shard:05}.tokens") as frames, shared.writing(
        f"shard-{shard:05}.index"
    ) as index:
        offset = frames.write(
            _HEADER_STRUCT.pack(
                _MAGIC, id_type.itemsize, hashlib.sha256(dictionary).digest()
            )
        )
        for doc_id, ids in documents:
            size = frames.write(compressor.compress(ids.astype(id_type).tobytes()))
            index.write(
                _ENTRY_STRUCT.pack(
                    *_IndexEntry(
                        doc_id is not None,
                        doc_id or 0,
                        summary["n_tokens"],
                        offset,
                        size,
                    )
                )
            )
            offset += size
            summary.setdefault("first_doc_id", doc_id)
            summary["last_doc_id"] = doc_id
            summary["n_documents"] += 1
            summary["n_tokens"] += len(ids)
    return summary


class _ShardReader:
    def __init__(self, frames: RangeReader, index: RangeReader, dictionary: bytes):
        magic, id_bytes, dictionary_hash = _HEADER_STRUCT.unpack(
            frames.read(0, _HEADER_STRUCT.size)
        )
        if magic != _MAGIC or dictionary_hash != hashlib.sha256(dictionary).digest():
            raise ValueError(
                "The shard was not written with the dictionary of its folder."
            )
        self._frames = frames
        self._index = index
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._decompressor = zstandard.ZstdDecompressor(
            dict_data=_load_dictionary(dictionary)
        )

    def entries(self) -> Iterator[_IndexEntry]:
        block_size = _ENTRIES_PER_READ * _ENTRY_STRUCT.size
        for offset in range(0, self._index.size, block_size):
            block = self._index.read(offset, min(block_size, self._index.size - offset))
            yield from map(_IndexEntry._make, _ENTRY_STRUCT.iter_unpack(block))

    def first_entry_from(self, doc_id: int) -> _IndexEntry:
        return self._entry(
            bisect_left(
                range(self._index.size // _ENTRY_STRUCT.size),
                (True, doc_id),
                key=self._entry,
            )
        )

    def ids(self, entry: _IndexEntry) -> np.ndarray:
        frame = self._frames.read(entry.offset, entry.size)
        return np.frombuffer(
            self._decompressor.decompress(frame), self._id_type
        ).astype(ID_TYPE)

    def _entry(self, position: int) -> _IndexEntry:
        return _IndexEntry._make(
            _ENTRY_STRUCT.unpack(
                self._index.read(position * _ENTRY_STRUCT.size, _ENTRY_STRUCT.size)
            )
        )


@contextmanager
def _open_shard(shared: SharedFolder, shard: int) -> Iterator[_ShardReader]:
    with shared.open(f"shard-{shard:05}.tokens") as frames, shared.open(
        f"shard-{shard:05}.index"
    ) as index:
        yield _ShardReader(frames, index, shared.read(_DICTIONARY_FILE))
