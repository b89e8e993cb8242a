"""Text quality counts and ratios for separating prose from junk. All are computed per row, so no text is shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.arrays import bind
from fleetvitals.llm.corpus import WORD_PATTERN, text_or_empty, words
from fleetvitals.operators.evaluation import compute_once

REPEAT_WINDOW = 8

# Maps each ratio to its (numerator, denominator) columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "doubled_share": ("n_doubled_words", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
}


def compute_text_statistics(
    docs: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``passthrough_cols``, the counts below over the full ``text``, and the ``RATIOS``.

    All statistics are 0 for a text with no words.

    n_words, word_chars        words; total code points in those words
    n_symbols                  occurrences of the characters ``#*$%&|<>``
    n_capitals, n_non_letters  uppercase letters; characters in words that are neither letters nor combining marks
    n_lines, n_dup_lines       lines containing a word; those that duplicate an earlier line
    n_doubled_words            words identical to the preceding word
    n_repeat_words             words covered by an n-gram of ``REPEAT_WINDOW`` words that occurs more than once
    """
    text = F.col("_text")
    tokens = F.col("_words")
    lines = F.col("_lines")
    tokenized = docs.select(
        *passthrough_cols, text_or_empty().alias("_text")
    ).withColumns(
        {
            "_words": words(text),
            "_lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_doubled_words": F.size(
            F.filter(tokens, lambda word, i: word == F.get(tokens, i - 1))
        ),
        "n_repeat_words": _count_repeated_words(tokens),
    }
    with_counts = compute_once(
        tokenized, **{name: count.cast("long") for name, count in counts.items()}
    )
    ratios = {
        name: F.coalesce(F.try_divide(*operands), F.lit(0.0))
        for name, operands in RATIOS.items()
    }
    return with_counts.drop("_text", "_words", "_lines").withColumns(ratios)


def _count_repeated_words(tokens: Column) -> Column:
    n_windows = F.greatest(F.size(tokens) - (REPEAT_WINDOW - 1), F.lit(0))
    shifted_tokens = (
        F.slice(tokens, offset + 1, n_windows) for offset in range(REPEAT_WINDOW)
    )

    def count_from_windows(windows: Column) -> Column:
        # If all window hashes are distinct there are no duplicates, so most texts skip the sort.
        may_have_duplicates = (
            F.size(
                F.array_distinct(
                    F.transform(windows, lambda window: F.xxhash64(window))
                )
            )
            < n_windows
        )
        return F.when(
            may_have_duplicates,
            bind(_find_repeated_window_starts(windows), _count_covered_words),
        ).otherwise(0)

    return bind(F.arrays_zip(*shifted_tokens), count_from_windows)


def _find_repeated_window_starts(windows: Column) -> Column:
    """Return the start indices, in ascending order, of the windows that occur more than once."""

    def to_sortable_struct(window: Column, start: Column) -> Column:
        return F.struct(
            F.xxhash64(window).alias("hash"),
            window.alias("words"),
            start.alias("start"),
        )

    def get_duplicate_starts(sorted_windows: Column) -> Column:
        def has_adjacent_duplicate(window: Column, i: Column) -> Column:
            return (F.get(sorted_windows, i - 1).words == window.words) | (
                F.get(sorted_windows, i + 1).words == window.words
            )

        return F.filter(sorted_windows, has_adjacent_duplicate).start

    return F.sort_array(
        bind(
            F.sort_array(F.transform(windows, to_sortable_struct)), get_duplicate_starts
        )
    )


def _count_covered_words(starts: Column) -> Column:
    non_overlapping_lengths = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(non_overlapping_lengths, F.lit(0), lambda acc, x: acc + x)
