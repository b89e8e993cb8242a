"""Encode text as token IDs using a pretrained tokenizer from the ``tokenizers`` library."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetvitals.llm.corpus import doc_id, text_or_empty
from fleetvitals.llm.tasks import Batches, split_batches

# The dtype of token IDs packed into a binary column.
ID_TYPE = np.dtype("<u4")

_TEXT_BYTES_PER_STEP = 4 << 20
_REMEMBERED_BYTES = 24 << 20
_MAX_CACHED_ENDINGS = 1024

# Exclusive upper bound of the main Latin, Greek and Cyrillic Unicode blocks.
_ALPHABET_CODE_POINT_LIMIT = 0x530
_PROBE_TEXT = "It's  a TEST,\tof 12 words:\n\nnaïve ΟΔΟΣ  Жук東京 utf8 e-mail_to@Example.org... (end)."


@dataclass(frozen=True)
class TokenModel:
    """A tokenizer's JSON definition and its end-of-document token ID.

    Set ``word_by_word`` if the tokenizer discards whitespace and encodes each run of letters independently. Each
    worker then caches token IDs per word, which gives the same result several times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    word_by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, word_by_word: bool = False
    ) -> "TokenModel":
        """Load a definition from a local file. It is serialized with the tasks, so executors do not need the file."""
        definition = Path(path).read_text(encoding="utf-8")
        if word_by_word:
            tokenizer = _load_tokenizer(definition)
            if next(
                _WordEncoder(tokenizer)(pa.array([_PROBE_TEXT]))
            ).tolist() != _encode_without_special_tokens(tokenizer, _PROBE_TEXT):
                raise ValueError(
                    f"White space matters to {path}, or letters join what follows them."
                )
        return cls(definition, end_id, word_by_word)

    def narrowest_id_type(self) -> np.dtype:
        """Return the smallest unsigned dtype that fits every vocabulary ID and ``end_id``."""
        max_id = max(
            [
                self.end_id,
                *_load_tokenizer(self.definition)
                .get_vocab(with_added_tokens=True)
                .values(),
            ]
        )
        return np.min_scalar_type(max_id).newbyteorder("<")


def prepare_for_encoding(docs: DataFrame) -> DataFrame:
    """Select (doc_id, text) for ``encode_documents``, converting null text to empty and replacing invalid UTF-8."""
    return docs.select(doc_id(), F.make_valid_utf8(text_or_empty()).alias("text"))


def encode_documents(
    batches: Batches, model: TokenModel
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield (doc_id, token IDs) for each document in a task. The only special token added is ``end_id``."""
    end_token = np.array([model.end_id], ID_TYPE)
    for batch in split_batches(batches, "text", _TEXT_BYTES_PER_STEP):
        for document_id, ids in zip(
            batch["doc_id"].to_pylist(), _get_encoder(model)(batch["text"]), strict=True
        ):
            yield document_id, np.concatenate([ids, end_token])
    pa.default_memory_pool().release_unused()


@lru_cache(maxsize=1)
def _get_encoder(model: TokenModel):
    """Return a callable that encodes an array of texts as token IDs. It is cached per worker and reused across tasks."""
    tokenizer = _load_tokenizer(model.definition)
    if model.word_by_word:
        return _WordEncoder(tokenizer)
    return lambda texts: (
        np.array(_encode_without_special_tokens(tokenizer, text), ID_TYPE)
        for text in texts.to_pylist()
    )


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_without_special_tokens(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _build_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter's code point to its normalized, pre-tokenized form, skipping letters that split a word."""
    letter_map = {}
    for letter in filter(str.isalpha, map(chr, range(_ALPHABET_CODE_POINT_LIMIT))):
        word = (
            tokenizer.normalizer.normalize_str(f"a{letter}a")
            if tokenizer.normalizer
            else f"a{letter}a"
        )
        pre_tokens = (
            tokenizer.pre_tokenizer.pre_tokenize_str(word)
            if tokenizer.pre_tokenizer
            else [(word, None)]
        )
        if len(pre_tokens) == 1:
            letter_map[ord(letter)] = pre_tokens[0][0][1:-1]
    return letter_map


class _WordEncoder:
    """Encodes texts word by word, using a size-bounded cache of token IDs per word."""

    def __init__(self, tokenizer: Tokenizer):
        self._model = tokenizer.model
        self._spellings = _build_letter_map(tokenizer)
        self._stem = re.compile(
            rf"[{''.join(map(chr, self._spellings))}]++(?![^\x00-\x7f])|"
        )
        self._ending_ids = lru_cache(_MAX_CACHED_ENDINGS)(
            partial(_encode_without_special_tokens, tokenizer)
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = pc.dictionary_encode(word_lists.flatten())
        cache_indices = self._places_of(dict_encoded.dictionary)
        ids_per_word = self._word_ids.take(cache_indices).take(dict_encoded.indices)
        self._forget_rare_words()
        ids = ids_per_word.values.to_numpy()
        text_offsets = ids_per_word.offsets.to_numpy()[word_lists.offsets.to_numpy()]
        return (ids[start:stop] for start, stop in pairwise(text_offsets))

    def _places_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any that are missing."""
        # Look up the cached words in the batch, so that the hash table is built on the smaller side.
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1, np.int32)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = pa.array(
            map(self._ids_of, new_words.to_numpy(zero_copy_only=False)),
            self._word_ids.type,
        )
        self._words, self._word_ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._word_ids, new_ids])
        return cache_indices

    def _ids_of(self, word: str) -> list[int]:
        """Encode a word. Its leading letters skip normalization and pre-tokenization, which cost more than the model."""
        prefix = self._stem.match(word)[0]
        tokens = (
            self._model.tokenize(prefix.translate(self._spellings)) if prefix else []
        )
        return [token.id for token in tokens] + self._ending_ids(word[len(prefix) :])

    def _forget_rare_words(self) -> None:
        """Evict the newer half of the cache until it fits the size limit, since frequent words tend to appear early."""
        self._ending_ids.cache_clear()
        while self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
