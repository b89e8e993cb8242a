"""Group spelling variants in a corpus by mapping each word to a much more frequent word at edit distance 1.

Each word's edit neighbourhood over a reduced alphabet (see ``reduced_alphabet``) is joined to the reduced vocabulary,
and the candidate pairs are verified against the original words. The tasks that read the texts emit only word counts,
so frequent words do not skew later stages.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.text import ascii_lower
from fleetvitals.llm.corpus import doc_id, row_struct
from fleetvitals.llm.reduced_alphabet import (
    MAX_SIZED_LENGTH,
    Alphabets,
    compute_letter_parity,
)
from fleetvitals.llm.tasks import (
    Batches,
    map_batches,
    prepare_workers,
    get_shuffle_partitions,
)
from fleetvitals.operators.lookups import lookup
from fleetvitals.sources.storage import materialize

# ASCII letters plus the upper quarter of Latin-1 (U+00C0 to U+00FF).
LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

_ENTRY_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "other_parity": pa.int64(),
        "other_id": pa.int64(),
        "other": pa.string(),
    }
)
_PROBE_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "is_own_key": pa.bool_(),
        "parity": pa.int64(),
        "word_id": pa.int64(),
    }
)


@dataclass(frozen=True)
class SpellingConfig:
    """Thresholds and tuning parameters for ``group_spellings``.

    A word must have at least ``min_length`` code points and occur at least ``min_count`` times. Its preferred spelling
    (``form``) must be at least ``min_ratio`` times as frequent.

    ``keys_per_word`` and ``max_symbols`` control the size of the reduced alphabets. Higher values mean larger
    neighbourhoods and fewer false positive candidates; they never affect the result.
    """

    min_length: int = 5
    min_count: int = 3
    min_ratio: float = 2
    keys_per_word: float = 8
    max_symbols: int = 16

    def __post_init__(self):
        if self.min_ratio <= 1:
            raise ValueError(
                "min_ratio must be above 1, or two words could be each other's form."
            )


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return one (doc_id, word) row per match of ``pattern`` in each full text, with ASCII letters lowercased.

    Null and empty texts produce no rows. Input rows are not deduplicated, regardless of id. Other columns are ignored.
    """
    tokens = docs.select(
        doc_id(), F.explode(_runs(F.col("text"), pattern)).alias("run")
    )
    return tokens.select("doc_id", _lowercase_ascii(F.col("run")).alias("word"))


def group_spellings(
    occurrences: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return one (word, form, root, n, n_near, form_n) row per distinct ``word`` that is long and frequent enough.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point; ``n_near`` is a word's
    neighbour count. ``form`` is its most frequent neighbour if that is at least ``min_ratio`` times as frequent, and
    null otherwise. Ties are broken by code point order. ``root`` is the end of the chain of forms, which may be the
    word itself.

    Words are never truncated. Null words are skipped. Empty input returns an empty result. Other columns are ignored.
    """
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # Combine the length and count checks to prevent predicate pushdown, so length is checked once per distinct word.
    is_eligible = F.when(
        F.col("n") >= config.min_count, F.length("word") >= config.min_length
    )
    vocabulary = materialize(
        counts.filter(is_eligible).withColumn(
            "word_id", F.monotonically_increasing_id()
        ),
        "vocabulary",
    )

    pairs = materialize(
        find_one_edit_pairs(vocabulary, _build_alphabets(vocabulary, config)),
        "near-words",
    )
    symmetric_pairs = pairs.union(pairs.select("other_id", "word_id"))
    other_words = vocabulary.selectExpr(
        "word_id AS other_id", "struct(-n AS minus_n, word) AS other"
    )
    neighbours = symmetric_pairs.join(other_words, "other_id")
    best_neighbours = neighbours.groupBy("word_id").agg(
        F.min("other").alias("best"), F.count("*").alias("n_near")
    )
    meets_min_ratio = -F.col("best.minus_n") >= config.min_ratio * F.col("n")
    words = vocabulary.join(best_neighbours, "word_id", "left").select(
        "word",
        F.when(meets_min_ratio, F.col("best.word")).alias("form"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        F.when(meets_min_ratio, -F.col("best.minus_n")).alias("form_n"),
    )
    words = materialize(words, "forms")
    words_with_roots = words.join(
        _resolve_roots(words.filter("form IS NOT NULL")), "word", "left"
    )
    return words_with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def normalize_spellings(
    docs: DataFrame, groups: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Replace each word in ``text`` that appears in ``groups`` with its root, preserving capitalization.

    ``groups`` holds rows from ``group_spellings``. Edit distance cannot distinguish a typo from a rarer valid word, so
    pass only rows you trust, such as those with ``form_n >= 50 * n``. Each text is joined only to the variants it
    contains, so no task needs the full mapping.

    All rows are returned and texts are never truncated. Ids are not used, and duplicate rows get identical results.
    All other text, including null and empty values, and all other columns are unchanged. Empty input returns an empty
    result.
    """

    @F.arrow_udf("string")
    def apply_replacements(inputs: pa.Array) -> pa.Array:
        return pa.array(
            (
                _replace_spellings(**record.as_py()) if record.is_valid else None
                for record in inputs
            ),
            pa.string(),
        )

    prepare_workers(docs.sparkSession)
    variants = materialize(
        groups.filter("word != root").select("word", "root"), "variants"
    )
    # Hash collisions are harmless: colliding texts only share a variant list, which does not affect either result.
    keyed_docs = docs.select(row_struct(), F.xxhash64("text").alias("key"))
    tokens = _runs(F.col("row.text"), pattern)
    doc_tokens = keyed_docs.select(
        "key", F.explode(F.array_distinct(tokens)).alias("run")
    ).withColumn("word", _lowercase_ascii(F.col("run")))
    roots = (
        lookup(doc_tokens, variants, ["word"])
        .groupBy("key")
        .agg(F.collect_set(F.struct("run", "root")).alias("roots"))
    )
    udf_input = F.struct(
        F.split("row.text", pattern).alias("gaps"), tokens.alias("runs"), "roots"
    )
    text = F.coalesce(
        apply_replacements(F.when(F.col("roots").isNotNull(), udf_input)), "row.text"
    )
    normalized = lookup(keyed_docs, roots, ["key"], "left").select(
        F.col("row").withField("text", text).alias("row")
    )
    return normalized.select("row.*")


def find_one_edit_pairs(vocabulary: DataFrame, alphabets: Alphabets) -> DataFrame:
    """Return one (word_id, other_id) row per pair of (word_id, word) rows at edit distance 1.

    Neighbourhoods are shuffled as integers only, so a very long word is not copied for each of its neighbours.
    """

    def build_index_entries(batches: Batches) -> Batches:
        for batch in batches:
            for indices, letters in alphabets.by_length(batch["word"].to_pylist()):
                key_columns = alphabets.own_keys(letters), compute_letter_parity(
                    letters
                )
                yield pa.record_batch(
                    [*key_columns, *batch.take(indices).columns], schema=_ENTRY_SCHEMA
                )

    def generate_probes(batches: Batches) -> Batches:
        for batch in batches:
            for indices, letters in alphabets.by_length(batch["word"].to_pylist()):
                keys = np.sort(alphabets.neighbour_keys(letters), axis=1)
                own_keys = alphabets.own_keys(letters)
                is_first_occurrence = (
                    np.diff(keys, axis=1, prepend=keys[:, :1] - 1) != 0
                )
                # The neighbour relation is symmetric, so only the word with the lower key needs to probe.
                rows, cols = np.nonzero(
                    is_first_occurrence & (keys >= own_keys[:, None])
                )
                probe_keys = keys[rows, cols]
                word_ids = batch["word_id"].take(indices[rows])
                columns = [
                    probe_keys,
                    probe_keys == own_keys[rows],
                    compute_letter_parity(letters)[rows],
                    word_ids,
                ]
                yield pa.record_batch(columns, schema=_PROBE_SCHEMA)

    # Neighbourhoods are on the order of 100x the vocabulary size, so repartition to generate them across all tasks
    # and use shuffle hash joins to avoid sorting them.
    words = vocabulary.select("word_id", "word").repartition(
        get_shuffle_partitions(vocabulary.sparkSession), "word_id"
    )
    entries = map_batches(words, build_index_entries, _ENTRY_SCHEMA).hint(
        "shuffle_hash"
    )
    candidates = map_batches(words, generate_probes, _PROBE_SCHEMA).join(entries, "key")
    candidates = candidates.filter(
        "(word_id < other_id OR NOT is_own_key) AND bit_count(parity ^ other_parity) <= 2"
    )
    word_pairs = candidates.join(words.hint("shuffle_hash"), "word_id")
    return word_pairs.filter(_is_one_edit_apart(F.col("word"), F.col("other"))).select(
        "word_id", "other_id"
    )


def _runs(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _lowercase_ascii(run: Column) -> Column:
    # Fast path: on pure ASCII, F.lower gives the same result as ascii_lower and is several times faster.
    return F.when(F.octet_length(run) == F.length(run), F.lower(run)).otherwise(
        ascii_lower(run)
    )


def _replace_spellings(
    gaps: list[str], runs: list[str], roots: list[dict[str, str]]
) -> str:
    replacements = {entry["run"]: _match_capitalization(**entry) for entry in roots}
    return "".join(
        gap + replacements.get(run, run)
        for gap, run in zip(gaps, [*runs, ""], strict=True)
    )


def _match_capitalization(run: str, root: str) -> str:
    if len(run) > 1 and run.isupper():
        return root.upper()
    return root[:1].upper() + root[1:] if run[0].isupper() else root


def _is_one_edit_apart(word: Column, other: Column) -> Column:
    return F.levenshtein(word, other, 1) == 1


def _build_alphabets(vocabulary: DataFrame, config: SpellingConfig) -> Alphabets:
    lengths = vocabulary.select(F.length("word").alias("length")).filter(
        F.col("length") <= MAX_SIZED_LENGTH
    )
    counts_by_length = dict(lengths.groupBy("length").count().collect())
    return Alphabets.for_vocabulary(
        counts_by_length, config.keys_per_word, config.max_symbols
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Return (word, root) rows for words that have a form, using pointer jumping.

    Each iteration doubles the distance covered. Word counts strictly increase along a chain, so there are no cycles.
    """
    pointers = words.select("word", F.col("form").alias("root"))
    while True:
        next_hops = materialize(
            lookup(pointers, pointers.toDF("root", "beyond"), ["root"], "left"), "roots"
        )
        pointers = next_hops.select("word", F.coalesce("beyond", "root").alias("root"))
        if next_hops.filter("beyond IS NOT NULL").isEmpty():
            return pointers
