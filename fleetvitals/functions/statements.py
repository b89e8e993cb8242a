"""Normalize the SQL text and column lists reported by monitored servers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetvitals.functions.text import ascii_lower

# Matches a quoted string, possibly truncated by the export, or digits that are not part of an identifier.
_LITERAL = r"'[^']*+(?:''[^']*+)*+'?|[0-9](?<!\w.)[0-9]*+"


def fingerprint(query_text: Column) -> Column:
    """Normalize SQL text so that statements differing only in literals, ASCII case or whitespace compare equal."""
    # Fast path: for pure ASCII, Spark's built-in lower() gives the same result many times faster.
    is_ascii = F.octet_length(query_text) == F.length(query_text)
    lowered = F.when(is_ascii, F.lower(query_text)).otherwise(ascii_lower(query_text))
    return F.trim(
        F.regexp_replace(F.regexp_replace(lowered, _LITERAL, "?"), r"\s++", " ")
    )


def distinct_words(text: Column) -> Column:
    """Return the distinct tokens of ASCII letters, digits and underscores, in ascending order."""
    return _sorted_set(F.regexp_extract_all(text, F.lit(r"\w++"), 0))


def parse_column_set(column_list: Column) -> Column:
    """Parse a list like ``[b], [a]`` into a sorted array of distinct names. Null yields an empty array."""
    return _sorted_set(
        F.regexp_extract_all(
            F.coalesce(column_list, F.lit("")), F.lit(r"\[([^\]]*+)\]"), 1
        )
    )


def _sorted_set(array: Column) -> Column:
    return F.sort_array(F.array_distinct(array))
