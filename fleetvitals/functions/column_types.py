"""Infer column types from string values, and format those values for display in reports.

Each value maps to a bitmask of its compatible types. ``bit_and`` over any number of values gives
the types compatible with all of them, so inference is a single mergeable aggregate with no sampling.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetvitals.functions.arrays import bind
from fleetvitals.functions.text import full_match
from fleetvitals.functions.values import (
    BOOLEAN,
    INTEGER,
    NUMBER,
    to_big_integer,
    to_integer,
    to_number,
)

NULL_TEXT = "nan"

# Ordered from most to least specific. A column that matches none of these falls back to 'string'.
_TYPE_BITS = {"long": 1, "decimal": 2, "double": 4, "boolean": 8}


def compatible_type_mask(text: Column) -> Column:
    """Return the bitmask of types that can represent ``text``, or null for null input."""
    long, decimal, double, boolean = _TYPE_BITS.values()
    pattern_mask = F.when(full_match(text, INTEGER), long | decimal | double).when(
        full_match(text, NUMBER), double
    )
    value_mask = (
        F.when(to_integer(text).isNotNull(), long | decimal | double)
        .when(to_big_integer(text).isNotNull(), decimal | double)
        .when(to_number(text).isNotNull(), double)
    )
    # This runs on every cell, so cheap checks go first: no numeric string sorts after the digits,
    # and numbers of up to 18 characters cannot overflow their type.
    n_bytes = F.octet_length(text)
    return (
        F.when(
            text > ":",
            F.when(
                (n_bytes <= len("false")) & full_match(text, BOOLEAN), boolean
            ).otherwise(0),
        )
        .when(n_bytes <= 18, pattern_mask.otherwise(0))
        .when(n_bytes > 18, value_mask.otherwise(0))
    )


def compute_column_profiles(header: Column, records: Column) -> Column:
    """Return a struct (n_values, fitting) for each column of a file: its non-null count and compatible type bitmask."""

    def narrow_mask(type_mask: Column, text: Column) -> Column:
        return F.when(type_mask == 0, 0).otherwise(
            type_mask.bitwiseAND(compatible_type_mask(text))
        )

    def profile_values(values: Column) -> Column:
        type_mask = F.aggregate(
            F.array_distinct(values), F.lit(sum(_TYPE_BITS.values())), narrow_mask
        )
        n_values = F.size(values).cast("long")
        return F.struct(
            n_values.alias("n_values"), F.when(n_values > 0, type_mask).alias("fitting")
        )

    def profile_column(_: Column, index: Column) -> Column:
        return bind(
            F.array_compact(F.transform(records, lambda cells: F.get(cells, index))),
            profile_values,
        )

    return F.transform(header, profile_column)


def merge_column_profiles(partial_profiles: Column) -> Column:
    """Merge an array of ``compute_column_profiles`` results, one per file part, into profiles for the whole file."""

    def merge_pair(left: Column, right: Column) -> Column:
        type_mask = F.coalesce(
            left.fitting.bitwiseAND(right.fitting), left.fitting, right.fitting
        )
        n_values = F.coalesce(left.n_values, F.lit(0)) + right.n_values
        return F.struct(n_values.alias("n_values"), type_mask.alias("fitting"))

    empty_profiles = F.array().cast("array<struct<n_values: bigint, fitting: int>>")
    return F.aggregate(
        partial_profiles,
        empty_profiles,
        lambda acc, profiles: F.zip_with(acc, profiles, merge_pair),
    )


def infer_type_name(type_mask: Column) -> Column:
    """Return the most specific type in a bitmask, or 'empty' if the column had no non-null values."""
    name = F.when(type_mask.isNull(), "empty")
    for candidate, bit in _TYPE_BITS.items():
        name = name.when(type_mask.bitwiseAND(bit) != 0, candidate)
    return name.otherwise("string")


def display(text: Column, column_type: Column) -> Column:
    """Format a cell for a report according to its column type. Never returns null."""
    return (
        F.when(text.isNull(), NULL_TEXT)
        .when(column_type == "long", text.cast("long").cast("string"))
        .when(column_type == "double", _format_plain_decimal(text.cast("double")))
        .when(
            column_type == "boolean",
            F.when(text.cast("boolean"), "True").otherwise("False"),
        )
        .when(column_type == "decimal", text.cast("decimal(38,0)").cast("string"))
        .otherwise(text)
    )


def _format_plain_decimal(number: Column) -> Column:
    """Format ``number`` as the shortest decimal string that round-trips, with no exponent or negative zero."""

    def to_shortest_string(cast_text: Column) -> Column:
        # Distinct decimals of up to 15 digits never map to the same normal double, so such a cast is already shortest.
        # Before Java 19 a longer one may not be: 2e23 prints as 1.9999999999999998E23. For those, fall back to
        # the exact formatter in Jackson, which ships with every Spark distribution.
        is_shortest = (F.octet_length(cast_text) <= 16) & (
            (F.abs(number) >= sys.float_info.min) | (number == 0)
        )
        formatter = F.lit("com.fasterxml.jackson.core.io.NumberOutput")
        return F.when(is_shortest, cast_text).otherwise(
            F.java_method(formatter, F.lit("toString"), number, F.lit(True))
        )

    formatted = bind((number + 0.0).cast("string"), to_shortest_string)
    return bind(
        formatted,
        lambda text: F.when(
            text.contains("E"), _expand_scientific_notation(text)
        ).otherwise(text),
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    """Rewrite ``-1.25E-4`` as ``-0.000125`` and ``2.5E7`` as ``25000000.0``."""
    sign = F.when(scientific.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(scientific, r"\A-|\.|0*E.*", "")
    decimal_pos = F.substring_index(scientific, "E", -1).cast("int") + 1
    fraction = F.substr(digits, decimal_pos + 1)
    below_one = F.concat(F.lit("0."), F.repeat(F.lit("0"), -decimal_pos), digits)
    at_least_one = F.concat(
        F.rpad(digits, decimal_pos, "0"),
        F.lit("."),
        F.when(fraction == "", "0").otherwise(fraction),
    )
    return F.concat(sign, F.when(decimal_pos <= 0, below_one).otherwise(at_least_one))
