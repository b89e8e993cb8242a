"""Build and intersect the posting lists of one segment of a positional index.

Word positions run consecutively across a segment's documents. A term's posting list holds its positions in
ascending order.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A term is a run of digits, a-z and non-ASCII characters, matched after lowercasing A-Z.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The same rule for UTF-8 bytes: term bytes map to their lowercase form, and delimiters map to zero.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()

_CANDIDATES_PER_STEP = 1 << 18
_LIST_STRIDE = 1 << 34


class InvertedIndex(NamedTuple):
    """A segment's distinct terms, their positions, and each document's exclusive end position."""

    terms: pa.Array
    positions: pa.ListArray
    document_ends: np.ndarray


def build_inverted_index(texts: pa.Array) -> InvertedIndex:
    """Build an inverted index from non-null, valid UTF-8 texts."""
    words, document_ends = _words(texts)
    encoded = pc.dictionary_encode(words)
    term_ids = encoded.indices.to_numpy()
    sort_keys = term_ids.astype(np.int64) << 32
    sort_keys |= np.arange(len(term_ids))
    sort_keys.sort()
    list_offsets = _sizes_to_offsets(
        np.bincount(term_ids, minlength=len(encoded.dictionary))
    )
    return InvertedIndex(
        encoded.dictionary,
        pa.ListArray.from_arrays(list_offsets, sort_keys.astype(np.int32)),
        document_ends,
    )


class PostingLists:
    """A subset of a segment's posting lists, flattened into one sorted array to vectorize binary search across lists."""

    def __init__(
        self, terms: pa.Array, positions: pa.ListArray, document_ends: np.ndarray
    ):
        self._terms = terms
        self._document_ends = document_ends
        self._sizes = pc.list_value_length(positions).to_numpy().astype(np.int64)
        self._firsts = np.cumsum(self._sizes) - self._sizes + 1
        postings = (
            np.repeat(np.arange(len(terms)) * _LIST_STRIDE, self._sizes)
            + positions.flatten().to_numpy()
        )
        self._postings = np.concatenate(
            [[-_LIST_STRIDE], postings, [len(terms) * _LIST_STRIDE]]
        )

    def matches(
        self, terms: pa.ListArray, offsets: pa.ListArray, slop: int
    ) -> Iterator[np.ndarray]:
        """Yield match arrays with rows (phrase index, start, end). Each phrase lists its terms and offsets rarest first.

        A match is a minimal span within one document that contains the phrase's terms in order, with at most
        ``slop`` other words between them.
        """
        list_ids = (
            pc.index_in(terms.flatten(), self._terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        flat_offsets = offsets.flatten().to_numpy()
        lengths = pc.list_value_length(terms).to_numpy()
        for length in np.unique(lengths):
            phrase_idx = np.flatnonzero(lengths == length)
            term_idx = _sizes_to_offsets(lengths)[phrase_idx, None] + np.arange(length)
            has_all_terms = (list_ids[term_idx] >= 0).all(axis=1)
            phrase_idx = phrase_idx[has_all_terms]
            term_idx = term_idx[has_all_terms]
            for chunk in _chunk_candidates(self._sizes[list_ids[term_idx[:, 0]]]):
                spans = self._stretches(
                    list_ids[term_idx[chunk]], flat_offsets[term_idx[chunk]], slop
                )
                yield np.stack([phrase_idx[chunk][spans[0]], spans[1], spans[2]])

    def _stretches(
        self, list_ids: np.ndarray, offsets: np.ndarray, slop: int
    ) -> np.ndarray:
        phrase_idx, start = self._intersected(list_ids, offsets, slop)
        end = start + list_ids.shape[1]
        if slop:
            ordered_list_ids = np.take_along_axis(
                list_ids, offsets.argsort(axis=1), axis=1
            )
            spans = [
                self._shortest(ordered_list_ids, phrase_idx, start - shift, slop)
                for shift in range(slop + 1)
            ]
            phrase_idx, start, end = np.unique(np.concatenate(spans, axis=1), axis=1)
        start_doc, end_doc = np.searchsorted(
            self._document_ends, [start, end - 1], "right"
        )
        return np.stack([phrase_idx, start, end])[:, start_doc == end_doc]

    def _intersected(
        self, list_ids: np.ndarray, offsets: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Generate candidate starts from each phrase's rarest term, keeping those all other terms match within ``slop``."""
        rarest_ids = list_ids[:, 0]
        sizes = self._sizes[list_ids[:, 0]]
        phrase_idx = np.repeat(np.arange(len(list_ids)), sizes)
        postings = self._postings[
            np.arange(len(phrase_idx))
            + (self._firsts[rarest_ids] - _sizes_to_offsets(sizes)[:-1])[phrase_idx]
        ]
        start = postings % _LIST_STRIDE - offsets[phrase_idx, 0]
        for term_idx in range(1, list_ids.shape[1]):
            expected = start + offsets[phrase_idx, term_idx]
            is_match = (
                self._first_from(list_ids[phrase_idx, term_idx], expected - slop)
                <= expected + slop
            )
            phrase_idx = phrase_idx[is_match]
            start = start[is_match]
        return phrase_idx, start

    def _shortest(
        self, list_ids: np.ndarray, phrase_idx: np.ndarray, start: np.ndarray, slop: int
    ) -> np.ndarray:
        """Find minimal spans by scanning forward from ``start`` to the earliest end, then backward to the latest start."""
        end = start
        for term_idx in range(list_ids.shape[1]):
            end = self._first_from(list_ids[phrase_idx, term_idx], end) + 1
            within_slop = end - start <= term_idx + 1 + slop
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
            end = end[within_slop]
        start = end
        for term_idx in reversed(range(list_ids.shape[1])):
            start = self._last_before(list_ids[phrase_idx, term_idx], start)
        return np.stack([phrase_idx, start, end])

    def _first_from(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each list's first position at or after the given one, or a value far past the segment if none exists."""
        bases = list_ids * _LIST_STRIDE
        return (
            self._postings[np.searchsorted(self._postings, bases + positions)] - bases
        )

    def _last_before(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        bases = list_ids * _LIST_STRIDE
        return (
            self._postings[np.searchsorted(self._postings, bases + positions) - 1]
            - bases
        )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning all words in order and the cumulative word count at the end of each text."""
    binary_texts = texts.cast(pa.binary())
    joined = b"\0".join([b"", *binary_texts.to_pylist(), b""]).translate(
        _TERM_TRANSLATION_TABLE
    )
    is_in_word = np.frombuffer(joined, np.uint8) != 0
    boundaries = np.flatnonzero(is_in_word[1:] != is_in_word[:-1])
    starts, ends = boundaries[0::2], boundaries[1::2]
    buffers = map(
        pa.py_buffer, (_sizes_to_offsets(ends - starts), joined.translate(None, b"\0"))
    )
    text_ends = np.cumsum(pc.binary_length(binary_texts).to_numpy() + 1)
    return pa.StringArray.from_buffers(len(starts), *buffers), np.searchsorted(
        starts, text_ends
    )


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to Arrow-style offsets: the start of each run, followed by the end of the last."""
    return np.cumulative_sum(sizes, dtype=np.int32, include_initial=True)


def _chunk_candidates(n_candidates: np.ndarray) -> Iterator[slice]:
    chunk_ids = (np.cumsum(n_candidates) - n_candidates) // _CANDIDATES_PER_STEP
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(n_candidates)]
    return (slice(start, stop) for start, stop in pairwise(bounds))
