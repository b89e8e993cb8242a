"""String helpers that use Unicode rules for whitespace and ASCII rules for letter case."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_text(text: Column) -> Column:
    """Check whether ``text`` contains a non-whitespace character. Returns null for null input."""
    return text.rlike(r"\P{IsWhite_Space}")


def ascii_lower(text: Column) -> Column:
    """Convert A to Z to lowercase, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Convert a to z to uppercase, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def count_occurrences(text: Column, token: str) -> Column:
    """Count the non-overlapping occurrences of the literal ``token`` in ``text``."""
    return (
        (F.length(text) - F.length(F.replace(text, F.lit(token)))) / len(token)
    ).cast("long")
