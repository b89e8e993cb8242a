"""Language identification using hyperdimensional text profiles.

This follows Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter has a random
vector of +1 and -1. A trigram's vector is the product of its letter vectors, each rotated by its position, and
a text's profile is the sum of its trigram vectors. A language's prototype is the sum of its texts' profiles, so
training is a single aggregation, and the model size does not depend on the corpus or its alphabets.

Trigrams discriminate between languages, but a very short text may share almost none with a prototype. A second profile
of single letters, which is reliable at any length, therefore determines whether a text is in any known language.
"""

import hashlib
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fleetvitals.llm.corpus import doc_id, text_or_empty, row_struct
from fleetvitals.llm.tasks import Batches, map_batches, prepare_workers, split_batches
from fleetvitals.operators.evaluation import compute_once
from fleetvitals.sources.storage import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_BITS_PER_LETTER = 21
_GRAMS_PER_STEP = 2048
_TRAINING_BYTES_PER_STEP = 4 << 20
_SPACE_CODE_POINT = ord(" ")

_PARTIAL_SUM_SCHEMA = pa.schema(
    {"lang": pa.string(), "dimension": pa.int64(), "total": pa.int64()}
)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "letter_score": pa.float64()}
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Languages sorted by code point, each with an L2-normalized trigram prototype and letter prototype."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    letter_prototypes: np.ndarray

    def guess(self, text: str) -> tuple[str, float, float]:
        """Return the nearest language by trigrams, its cosine, and the best letter cosine. Both are clipped to [0, 1]."""
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0, 0.0
        trigram_vec, letter_vec = map(
            _l2_normalize,
            _compute_profiles(extract_trigrams(text), self.prototypes.shape[1]),
        )
        cosines = (self.prototypes * trigram_vec).sum(axis=1)
        best_scores = (
            cosines.max(),
            (self.letter_prototypes * letter_vec).sum(axis=1).max(),
        )
        return self.languages[cosines.argmax()], *(
            min(max(float(cosine), 0.0), 1.0) for cosine in best_scores
        )


def train_language_model(docs: DataFrame, dimensions: int = 2048) -> LanguageModel:
    """Train a prototype for each ``lang`` on the full text of all its documents, including duplicates.

    Rows with a null ``lang`` or no letters are ignored.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64.")

    def compute_partial_sums(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _TRAINING_BYTES_PER_STEP):
            trigrams_by_lang = defaultdict(list)
            for lang, text in zip(
                batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True
            ):
                if _has_letter(text):
                    trigrams_by_lang[lang].append(extract_trigrams(text))
            while trigrams_by_lang:
                lang, trigram_arrays = trigrams_by_lang.popitem()
                total = np.concatenate(
                    _compute_profiles(np.concatenate(trigram_arrays), dimensions)
                )
                yield pa.record_batch(
                    [[lang] * len(total), np.arange(len(total)), total],
                    schema=_PARTIAL_SUM_SCHEMA,
                )

    labelled = docs.where(F.col("lang").isNotNull()).select(
        "lang", _valid_utf8_text().alias("text")
    )
    partial_sums = map_batches(labelled, compute_partial_sums, _PARTIAL_SUM_SCHEMA)
    sums = partial_sums.groupBy("lang", "dimension").agg(F.sum("total").alias("total"))
    ordered_totals = F.sort_array(F.collect_list(F.struct("dimension", "total"))).total
    prototypes = dict(
        sorted(sums.groupBy("lang").agg(ordered_totals).take(MAX_LANGUAGES + 1))
    )
    if len(prototypes) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    trigram_prototypes = np.array(
        [_l2_normalize(total[:dimensions]) for total in prototypes.values()]
    )
    letter_prototypes = np.array(
        [_l2_normalize(total[dimensions:]) for total in prototypes.values()]
    )
    return LanguageModel(tuple(prototypes), trigram_prototypes, letter_prototypes)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score) for each (doc_id, text) row, based only on that row's full text.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the first language in code point order. Ids may be null or duplicated. Empty input returns no rows.
    Other columns are ignored.
    """
    return _with_predictions(docs, doc_id(), model).select(
        "doc_id", "guess.lang_pred", "guess.score"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.0,
    min_letter_score: float = 0.1,
    languages: Collection[str] | None = None,
    rejects_folder: str | None = None,
) -> DataFrame:
    """Keep rows, unchanged, that are in one of ``languages`` (default: any known language) and meet both thresholds.

    The same thresholds apply at every text length. Unrelated vectors have a cosine of about 0 +/- ``dimensions ** -0.5``,
    so the defaults mostly reject only texts with no letters or in an unknown script. Raising ``min_score`` also rejects
    unknown languages in a known script, along with very short texts. A model with no languages cannot score texts, so
    it rejects only those with no letters. Ids are not used, and duplicate rows get the same result.

    If ``rejects_folder`` is set, it must be a new path. The (doc_id, lang_pred, score, letter_score) of each rejected
    row is written there from the same scoring pass.
    """
    predictions = _with_predictions(docs, row_struct(), model)
    language = F.col("guess.lang_pred")
    meets_thresholds = (F.col("guess.score") >= min_score) & (
        F.col("guess.letter_score") >= min_letter_score
    )
    is_kept = (language != UNDETERMINED) & meets_thresholds
    if not model.languages:
        is_kept = F.coalesce("row.text", F.lit("")).rlike(r"\p{L}")
    if languages is not None:
        is_kept &= language.isin(list(languages))
    if rejects_folder:
        predictions = materialize(predictions.select("row", "guess"), "guesses")
        predictions.where(~is_kept).select("row.doc_id", "guess.*").write.parquet(
            rejects_folder
        )
    return predictions.where(is_kept).select("row.*")


def extract_trigrams(text: str) -> np.ndarray:
    """Return the lowercase character trigrams, each packed into an integer. Word separators collapse to one space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    in_word = _word_character_mask()[codes]
    prev_in_word = np.concatenate([[True], in_word[:-1]])
    letters = np.where(in_word, codes, _SPACE_CODE_POINT)[
        in_word | prev_in_word
    ].astype(np.int64)
    return (
        letters[:-2] << 2 * _BITS_PER_LETTER
        | letters[1:-1] << _BITS_PER_LETTER
        | letters[2:]
    )


def profile(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Sum the trigram vectors. Vectors are stored as bits, with 1 encoding -1, so their product is an XOR."""
    distinct, counts = np.unique(trigrams, return_counts=True)
    counts = counts.astype(np.min_scalar_type(len(trigrams)))
    negatives = np.zeros(dimensions, counts.dtype)
    for start in range(0, len(distinct), _GRAMS_PER_STEP):
        chunk = slice(start, start + _GRAMS_PER_STEP)
        negatives += np.einsum(
            "g,gd->d",
            counts[chunk],
            np.unpackbits(_bind_trigram_vectors(distinct[chunk], dimensions), axis=1),
        )
    return len(trigrams) - 2 * negatives.astype(np.int64)


def letter_profile(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Sum a text's letter vectors. Each letter is the middle character of exactly one trigram."""
    middle_chars = (trigrams >> _BITS_PER_LETTER & (1 << _BITS_PER_LETTER) - 1).astype(
        np.int32
    )
    letters, counts = np.unique(middle_chars, return_counts=True)
    counts = np.where(letters == _SPACE_CODE_POINT, 0, counts).astype(
        np.min_scalar_type(len(trigrams))
    )
    negatives = np.einsum(
        "l,ld->d", counts, np.unpackbits(_letter_vectors(letters, dimensions), axis=1)
    )
    return int(counts.sum()) - 2 * negatives.astype(np.int64)


@cache
def letter_vector(code_point: int, dimensions: int) -> bytes:
    """Return a letter's random bit vector. It is a hash of the letter, so all tasks agree without a broadcast."""
    return hashlib.shake_128(code_point.to_bytes(4, "big")).digest(dimensions // 8)


def _compute_profiles(
    trigrams: np.ndarray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    return profile(trigrams, dimensions), letter_profile(trigrams, dimensions)


def _letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    packed = b"".join(letter_vector(letter, dimensions) for letter in letters.tolist())
    return np.frombuffer(packed, np.uint8).reshape(len(letters), -1)


def _bind_trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return one packed bit vector per trigram. A letter's vector is rotated by one byte for each letter after it."""
    by_position = np.stack(
        [trigrams >> 2 * _BITS_PER_LETTER, trigrams >> _BITS_PER_LETTER, trigrams]
    ) % (1 << _BITS_PER_LETTER)
    alphabet, letter_indices = np.unique(by_position, return_inverse=True)
    vectors, (first, middle, last) = _letter_vectors(
        alphabet, dimensions
    ), letter_indices.reshape(by_position.shape)
    return (
        np.roll(vectors, 2, axis=1)[first]
        ^ np.roll(vectors, 1, axis=1)[middle]
        ^ vectors[last]
    )


@cache
def _word_character_mask() -> np.ndarray:
    """Return a boolean lookup table of the code points that are letters or combining marks."""
    return np.fromiter(
        (
            unicodedata.category(chr(code))[0] in "LM"
            for code in range(sys.maxunicode + 1)
        ),
        bool,
    )


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _l2_normalize(vector) -> np.ndarray:
    vector = np.asarray(vector, float)
    return vector / (np.linalg.norm(vector) or 1.0)


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _with_predictions(
    docs: DataFrame, passthrough_col: Column, model: LanguageModel
) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array([model.guess(text.as_py()) for text in texts], _PREDICTION_TYPE)

    prepare_workers(docs.sparkSession)
    return compute_once(
        docs.select(passthrough_col, _valid_utf8_text().alias("text")),
        guess=predict("text"),
    )
