"""Detect benchmark contamination in training documents by searching a positional index for benchmark n-grams."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions.arrays import bind
from fleetvitals.llm.corpus import row_struct
from fleetvitals.llm.positional_index import (
    DOCUMENT_KEYS,
    PositionalIndex,
    extract_terms,
    write_index,
)
from fleetvitals.operators.lookups import lookup
from fleetvitals.sources.storage import create_scratch_folder, materialize

# Matches an index term before ASCII lowercasing.
_RAW_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return (item_id, terms) for each sliding window of ``window_words`` words. Shorter items form a single window."""
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    windows = bind(
        extract_terms(F.col("text")),
        lambda terms: F.transform(
            F.sequence(
                F.lit(1), F.greatest(F.size(terms) - window_words + 1, F.lit(1))
            ),
            lambda start: F.slice(terms, start, window_words),
        ),
    )
    return benchmark.select("item_id", F.explode(windows).alias("terms")).filter(
        F.size("terms") > 0
    )


def find_contamination(
    index: PositionalIndex, benchmark: DataFrame, window_words: int = 10, slop: int = 2
) -> DataFrame:
    """Return one row (doc_id, n_words, n_hit, spans, item_ids, near_item_ids) per indexed document.

    A word is a hit if it is part of an exact match of a window from the (item_id, text) benchmark rows. ``spans`` are
    the maximal runs of hits as zero-based, end-exclusive (start, end) pairs, and ``item_ids`` are the items that match
    exactly. ``near_item_ids`` are the other items with a window that matches with up to ``slop`` inserted words, as
    happens when a question is reformatted. All three arrays are sorted ascending, and empty for a clean document.

    Items and documents are never truncated. Those with null text or no words match nothing. Rows that share an item_id,
    including null, are treated as one item. Each indexed row gets its own result regardless of its id. An empty
    benchmark leaves all documents clean, and an empty index returns no rows. Other columns are ignored.
    """
    windows = materialize(
        build_benchmark_windows(benchmark, window_words).distinct(), "windows"
    )
    # Deduplicate so that shared windows are searched once. Materialize the ids so a task retry cannot change them.
    distinct_windows = windows.select("terms").distinct()
    phrases = materialize(
        distinct_windows.withColumn("phrase_id", F.monotonically_increasing_id()),
        "phrases",
    )
    matches = materialize(index.find(phrases, slop), "matches")
    phrase_items = lookup(windows, phrases, ["terms"]).select("phrase_id", "item_id")
    doc_matches = _collect_matched_items(matches, phrase_items).join(
        _merge_hit_spans(matches.filter("extra_words = 0")), DOCUMENT_KEYS, "left"
    )
    array_cols = (
        F.coalesce(name, F.array()).alias(name)
        for name in ("spans", "item_ids", "near_item_ids")
    )
    joined = index.documents().join(doc_matches, DOCUMENT_KEYS, "left")
    return joined.select(
        "doc_id", "n_words", F.zeroifnull("n_hit").alias("n_hit"), *array_cols
    )


def drop_contaminated(
    docs: DataFrame, contamination: DataFrame, max_hit_share: float = 0.0
) -> DataFrame:
    """Drop all rows whose id has a document with over ``max_hit_share`` of its words hit. The id join is null-safe."""
    return _join_on_doc_id(
        docs, _find_contaminated_ids(contamination, max_hit_share), "left_anti"
    )


def redact_contaminated(
    docs: DataFrame,
    contamination: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    placeholder: str = "[removed]",
) -> DataFrame:
    """Replace each contaminated span with ``placeholder``, so a long document is not lost to one quoted question.

    ``contamination`` is the output of ``find_contamination`` for the same benchmark and window size. It only selects
    candidate ids: their rows get surrogate keys and are searched again, so rows with a null or duplicate id each lose
    only their own spans. Redacted texts are processed in full at any length, and their invalid UTF-8 is replaced. All
    other text, including null and empty, and all other columns are unchanged. Empty input returns no rows. If the
    placeholder contains no word, the words on either side of a span become adjacent and may form a new match.
    """
    contaminated_ids = _find_contaminated_ids(contamination, 0.0)
    surrogate_key = F.monotonically_increasing_id().alias("doc_id")
    candidates = materialize(
        _join_on_doc_id(docs, contaminated_ids, "left_semi").select(
            surrogate_key, row_struct()
        ),
        "suspects",
    )
    index = write_index(
        candidates.select("doc_id", "row.text"),
        f"{create_scratch_folder(docs.sparkSession, 'suspects')}/index",
    )
    hits = find_contamination(index, benchmark, window_words, slop=0).select(
        "doc_id", "spans"
    )
    redacted_text = F.array_join(
        _text_outside_spans(F.make_valid_utf8("row.text"), F.col("spans")), placeholder
    )
    text = F.when(F.size("spans") > 0, redacted_text).otherwise(F.col("row.text"))
    redacted_docs = candidates.join(hits, "doc_id").select(
        F.col("row").withField("text", text).alias("row")
    )
    return _join_on_doc_id(docs, contaminated_ids, "left_anti").union(
        redacted_docs.select("row.*")
    )


def _find_contaminated_ids(contamination: DataFrame, max_hit_share: float) -> DataFrame:
    over_threshold = contamination.filter(
        F.col("n_hit") > max_hit_share * F.col("n_words")
    )
    return materialize(over_threshold.select("doc_id").distinct(), "leaked")


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), how)


def _text_outside_spans(text: Column, spans: Column) -> Column:
    """Return the text segments before, between and after the word spans, including their boundary punctuation."""
    separators = F.split(text, _RAW_TERM_PATTERN)
    terms = F.regexp_extract_all(text, F.lit(_RAW_TERM_PATTERN), 0)
    interleaved = F.array_compact(
        F.flatten(F.zip_with(separators, terms, lambda sep, term: F.array(sep, term)))
    )

    def extract_segments(parts: Column) -> Column:
        def join_segment(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(
                    parts,
                    (2 * start + 1).cast("int"),
                    (2 * (end - start) + 1).cast("int"),
                ),
                "",
            )

        n_words = F.floor(F.size(parts) / 2)
        return F.zip_with(
            F.array_prepend(spans["end"], 0),
            F.array_append(spans["start"], n_words),
            join_segment,
        )

    return bind(interleaved, extract_segments)


def _merge_hit_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches per document. The number of matches is bounded by the document length."""
    doc_window = Window.partitionBy(*DOCUMENT_KEYS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = matches.withColumn("follows_gap", F.col("start") > prev_max_end)
    return (
        with_gap_flag.withColumn("span", F.count_if("follows_gap").over(doc_window))
        .groupBy(*DOCUMENT_KEYS, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOCUMENT_KEYS)
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )


def _collect_matched_items(matches: DataFrame, phrase_items: DataFrame) -> DataFrame:
    min_extra_words = F.min("extra_words").alias("extra_words")
    phrases = matches.groupBy(*DOCUMENT_KEYS, "phrase_id").agg(min_extra_words)
    items = (
        lookup(phrases, phrase_items, ["phrase_id"])
        .groupBy(*DOCUMENT_KEYS, "item_id")
        .agg(min_extra_words)
    )
    is_exact = F.col("extra_words") == 0
    item = F.struct("item_id")
    return items.groupBy(*DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_list(F.when(is_exact, item)))["item_id"].alias(
            "item_ids"
        ),
        F.sort_array(F.collect_list(F.when(~is_exact, item)))["item_id"].alias(
            "near_item_ids"
        ),
    )
