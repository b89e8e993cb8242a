"""A persistent positional inverted index of a corpus, with phrase and proximity search.

Each task indexes its documents in *segments* of bounded size. Building the index therefore needs no shuffle, and
posting lists are bounded by the segment size, however frequent the term. The index is a single Parquet table with
two row types, so that a task writes each segment atomically:

    postings    (segment, term, frequency, positions)
    documents   (segment, doc_ids, document_ends), with a null term

A search reads only the index. Each phrase is routed to the segments that contain its rarest term. Within a segment,
the query terms' posting lists are shifted by their offsets and intersected, rarest first (see ``postings``).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetvitals.functions.text import ascii_lower
from fleetvitals.llm.corpus import doc_id, text_or_empty
from fleetvitals.llm.postings import TERM_PATTERN, PostingLists, build_inverted_index
from fleetvitals.llm.tasks import Batches, map_batches, split_batches, get_partition_id
from fleetvitals.operators.lookups import lookup
from fleetvitals.sources.storage import materialize

SEGMENT_BYTES = 8 << 20

# Composite key that uniquely identifies a document within an index, regardless of its doc_id.
DOCUMENT_KEYS = ["segment", "document"]

_SEGMENTS_PER_TASK = 1 << 32
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "frequency": pa.int32(),
        "positions": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "document_ends": pa.list_(pa.int64()),
    }
)
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(
        ["phrase_id", *DOCUMENT_KEYS, "doc_id", "start", "end", "extra_words"],
        pa.int64(),
    )
)

# These options make Parquet store ascending integers as bit-packed deltas.
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}

# Row types, in the order a task must process them within a segment (the ``turn`` column).
_DOCUMENTS, _POSTINGS, _PHRASES = range(3)


def extract_terms(text: Column) -> Column:
    """Tokenize text into an ordered array of terms, using the same rules as the index."""
    return F.regexp_extract_all(
        ascii_lower(F.make_valid_utf8(text)), F.lit(TERM_PATTERN), 0
    )


def write_index(
    docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> "PositionalIndex":
    """Index every word of the (doc_id, text) rows and write the result to a new directory shared by all executors.

    A document is never split across segments, whatever its length. Null text has no words, and invalid UTF-8 is
    replaced. Every row is a separate document, even if its id is null or duplicated. Empty input gives an empty
    index. Other columns are ignored.
    """

    def index_partition(batches: Batches) -> Batches:
        for segment, batch in enumerate(
            _split_into_segments(batches, segment_bytes),
            start=get_partition_id() * _SEGMENTS_PER_TASK,
        ):
            terms, positions, doc_ends = build_inverted_index(batch["text"])
            yield _build_index_batch(
                segment,
                1,
                doc_ids=[batch["doc_id"].to_pylist()],
                document_ends=[doc_ends],
            )
            yield _build_index_batch(
                segment,
                len(terms),
                term=terms,
                frequency=positions.value_lengths(),
                positions=positions,
            )

    texts = docs.select(doc_id(), F.make_valid_utf8(text_or_empty()).alias("text"))
    map_batches(texts, index_partition, _INDEX_SCHEMA).write.options(
        **_DELTA_ENCODING_OPTIONS
    ).parquet(path)
    return PositionalIndex(docs.sparkSession, path)


@dataclass(frozen=True)
class PositionalIndex:
    """Reusable reader for an index directory created by ``write_index``."""

    spark: SparkSession
    folder: str

    def postings(self) -> DataFrame:
        """Return one row (segment, term, frequency, positions) per posting list."""
        return self._rows().where("term IS NOT NULL").drop("doc_ids", "document_ends")

    def documents(self) -> DataFrame:
        """Return one row (segment, document, doc_id, n_words) per indexed document."""
        doc_ends = F.col("document_ends")
        word_counts = F.transform(
            doc_ends, lambda end, i: end - F.coalesce(F.get(doc_ends, i - 1), F.lit(0))
        )
        entries = F.posexplode(
            F.arrays_zip(F.col("doc_ids").alias("doc_id"), word_counts.alias("n_words"))
        )
        exploded = self._segment_heads().select(
            "segment", entries.alias("document", "entry")
        )
        return exploded.select("segment", F.col("document").cast("long"), "entry.*")

    def find(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return one row (phrase_id, segment, document, doc_id, start, end, extra_words) per match of each phrase.

        ``phrases`` must have a unique bigint ``phrase_id`` and a ``terms`` array. A match is a minimal word span
        [start, end) that contains the terms in order, with at most ``slop`` extra words between them. The matches
        with no extra words cover every exact occurrence, including overlapping ones. A phrase with no terms
        matches nothing.
        """
        if slop < 0:
            raise ValueError("slop must not be negative.")
        query_terms = phrases.select(
            "phrase_id", F.posexplode("terms").alias("offset", "term")
        )
        postings = self.postings().join(
            materialize(query_terms.select("term").distinct(), "search-terms"),
            "term",
            "left_semi",
        )
        term_stats = materialize(
            postings.select("term", "segment", "frequency"), "term-directory"
        )
        queries = lookup(
            term_stats.select("term", "segment"),
            _sort_terms_by_frequency(query_terms, term_stats),
            ["term"],
        ).drop("term")
        search_input = (
            self._segment_heads()
            .withColumn("turn", F.lit(_DOCUMENTS))
            .unionByName(
                postings.drop("frequency").withColumn("turn", F.lit(_POSTINGS)),
                allowMissingColumns=True,
            )
            .unionByName(
                queries.withColumn("turn", F.lit(_PHRASES)), allowMissingColumns=True
            )
        )
        partitioned = search_input.repartition("segment").sortWithinPartitions(
            "segment", "turn"
        )
        return map_batches(
            partitioned, lambda batches: _search_segments(batches, slop), _MATCH_SCHEMA
        )

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            self.folder
        )

    def _segment_heads(self) -> DataFrame:
        return (
            self._rows()
            .where("frequency IS NULL")
            .select("segment", "doc_ids", "document_ends")
        )


def _split_into_segments(batches: Batches, segment_bytes: int) -> Batches:
    buffer, buffered_bytes = [], 0
    for batch in split_batches(batches, "text", max(segment_bytes // 8, 1)):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= segment_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _build_index_batch(segment: int, n_rows: int, **columns) -> pa.RecordBatch:
    columns["segment"] = np.full(n_rows, segment)
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in _INDEX_SCHEMA
        ],
        schema=_INDEX_SCHEMA,
    )


def _sort_terms_by_frequency(
    query_terms: DataFrame, term_stats: DataFrame
) -> DataFrame:
    """Return each phrase's ``terms`` and ``offsets`` by ascending corpus frequency, with the rarest as ``term``."""
    frequencies = term_stats.groupBy("term").agg(F.sum("frequency").alias("frequency"))
    # A term missing from the corpus has a null frequency and sorts first, so its phrase is not routed to any segment.
    sorted_terms = F.sort_array(
        F.collect_list(F.struct("frequency", "term", "offset"))
    ).alias("order")
    phrases = (
        lookup(query_terms, frequencies, ["term"], "left")
        .groupBy("phrase_id")
        .agg(sorted_terms)
    )
    return phrases.selectExpr(
        "phrase_id",
        "order[0].term AS term",
        "order.term AS terms",
        "order.offset AS offsets",
    )


def _search_segments(batches: Batches, slop: int) -> Batches:
    """Load one segment's posting lists at a time and match its phrases against them batch by batch."""
    for (segment, row_type), runs in groupby(_runs(batches), itemgetter(0)):
        run_batches = (batch for _, batch in runs)
        if row_type == _DOCUMENTS:
            (header,) = run_batches
            doc_ids = header["doc_ids"].flatten()
            doc_ends = header["document_ends"].flatten().to_numpy()
        elif row_type == _POSTINGS:
            postings = pa.concat_batches(
                [batch.select(["term", "positions"]) for batch in run_batches]
            )
            posting_lists = PostingLists(
                postings["term"], postings["positions"], doc_ends
            )
        else:
            for phrases in run_batches:
                for matches in posting_lists.matches(
                    phrases["terms"], phrases["offsets"], slop
                ):
                    yield _build_match_batch(
                        segment, doc_ids, doc_ends, phrases, matches
                    )


def _runs(batches: Batches) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split sorted batches into runs of rows with the same (segment, turn) key."""
    for batch in filter(len, batches):
        segments = batch["segment"].to_numpy()
        row_types = batch["turn"].to_numpy()
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(segments) | np.diff(row_types)) + 1, len(batch)]
        ):
            yield (segments[start], row_types[start]), batch.slice(start, stop - start)


def _build_match_batch(
    segment: int,
    doc_ids: pa.Array,
    doc_ends: np.ndarray,
    phrases: pa.RecordBatch,
    matches: np.ndarray,
) -> pa.RecordBatch:
    phrase_idx, start, end = matches
    doc_idx = np.searchsorted(doc_ends, start, "right")
    doc_start = np.where(doc_idx > 0, doc_ends[doc_idx - 1], 0)
    extra_words = end - start - phrases["terms"].value_lengths().to_numpy()[phrase_idx]
    key_columns = [
        phrases["phrase_id"].take(phrase_idx),
        np.full(len(phrase_idx), segment),
        doc_idx,
        doc_ids.take(doc_idx),
    ]
    return pa.record_batch(
        [*key_columns, start - doc_start, end - doc_start, extra_words],
        schema=_MATCH_SCHEMA,
    )
