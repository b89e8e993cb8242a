"""Array helpers that are not built into Spark."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark's subexpression elimination does not cover lambda bodies, so an expensive expression used
    inside ``transform`` would otherwise be recomputed for every element.
    """
    return F.transform(F.array(value), func)[0]


def elements_at(array: Column, indexes: Column) -> Column:
    """Return the elements at the 0-based ``indexes``, with null for any index that is out of range."""
    return F.transform(indexes, lambda index: F.get(array, index))


def array_indexes(array: Column) -> Column:
    """Return the 0-based indexes of ``array``, or an empty array if it has no elements."""
    return F.transform(array, lambda _, index: index)


def index_of(array: Column, value: Column | str) -> Column:
    """Return the 0-based index of the first occurrence of ``value`` in ``array``, or -1 if not found."""
    return (F.array_position(array, value) - 1).cast("int")


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal, typed even when empty. It is sent to the JVM as one JSON string and constant-folded."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def string_array(values: Sequence[str]) -> Column:
    """A constant ``array<string>``."""
    return literal_array(values, "string")
