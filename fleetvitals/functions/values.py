"""Strict parsers for string values in CSV fields and sheet cells.

Spark's casts are too permissive (``1d`` and ``inf`` as doubles, ``N`` as a boolean), so every parser
validates the format first. Input that is malformed or overflows the target type returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetvitals.functions.arrays import bind
from fleetvitals.functions.text import full_match
from fleetvitals.functions.times import try_make_timestamp

_PAD = r"[ \t]*+"
INTEGER = rf"{_PAD}[+-]?[0-9]++{_PAD}"
NUMBER = rf"{_PAD}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]{{1,2}})?{_PAD}"
BOOLEAN = "(?i)true|false"
TIMESTAMP_12H = rf"{_PAD}[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} (?:0?[1-9]|1[0-2]):[0-9]{{2}}:[0-9]{{2}} [AP]M{_PAD}"


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer such as ``007`` or ``+7``."""
    return F.when(full_match(text, INTEGER), text).try_cast("long")


def to_big_integer(text: Column, digits: int = 38) -> Column:
    """Parse an integer of up to ``digits`` significant digits as an exact decimal."""
    return F.when(full_match(text, INTEGER), text).try_cast(f"decimal({digits},0)")


def to_number(text: Column) -> Column:
    """Parse a finite double such as ``5.``, ``.5`` or ``2.5E3``."""
    # The exponent has at most two digits, so only a string of over 200 characters can overflow a double.
    is_finite = (F.octet_length(text) < 200) | (
        F.abs(text.try_cast("double")) < float("inf")
    )
    return F.when(full_match(text, NUMBER) & is_finite, text).try_cast("double")


def to_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` case-insensitively. Surrounding whitespace is not allowed."""
    return F.when(full_match(text, BOOLEAN), text).try_cast("boolean")


def to_clock_time(text: Column) -> Column:
    """A timestamp written as ``7/4/2024 1:05:09 PM``."""

    def build_timestamp(parts: Column) -> Column:
        month, day, year, hour, minute, second = (
            F.get(parts, index) for index in range(6)
        )
        pm_offset = F.when(text.contains("PM"), 12).otherwise(0)
        return try_make_timestamp(
            year, month, day, hour % 12 + pm_offset, minute, second
        )

    parts = F.regexp_extract_all(text, F.lit("[0-9]+"), 0).try_cast("array<int>")
    return F.when(full_match(text, TIMESTAMP_12H), bind(parts, build_timestamp))


PARSERS = {
    "string": lambda text: text,
    "long": to_integer,
    "decimal": to_big_integer,
    "double": to_number,
    "boolean": to_boolean,
    "timestamp": to_clock_time,
}


def parse_as(text: Column, value_type: str) -> Column:
    """Parse ``text`` with the parser registered for ``value_type`` in ``PARSERS``."""
    return PARSERS[value_type](text)
