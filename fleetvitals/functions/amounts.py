"""Exact summation of numbers parsed from text, so that equal and nearly equal sums compare correctly.

An *amount* is a struct (exact, rest) whose value is the sum of both fields. A number below 10^16 with at most twelve
decimal places is stored in the decimal ``exact``. Any other number, such as ``1E99``, is stored in the double ``rest``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetvitals.functions.values import to_number

_MILLION = 1_000_000


def to_amount(text: Column) -> Column:
    """Parse a numeric string into an amount."""
    number = to_number(text)
    exact = text.try_cast("decimal(28, 12)")
    is_exact = exact.cast("double") == number
    return F.struct(
        F.when(is_exact, exact).otherwise(0).alias("exact"),
        F.when(is_exact, 0.0).otherwise(number).alias("rest"),
    )


def sum_amounts(amount: Column) -> Column:
    """Return an aggregate expression that sums amounts into a single amount."""
    return F.struct(
        F.sum(amount["exact"]).alias("exact"), F.sum(amount["rest"]).alias("rest")
    )


def as_double(amount: Column) -> Column:
    """Convert an amount to the nearest double."""
    return amount["exact"].cast("double") + amount["rest"]


def desc_sort_keys(amount: Column) -> list[Column]:
    """Return descending sort keys, using the exact part to break ties between amounts that are equal as doubles."""
    return [-as_double(amount), -amount["exact"]]


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two amounts. Scaling by a million usually makes both exact doubles, so equal ratios compare equal."""
    numerator, denominator = (
        (x["exact"] * _MILLION).cast("double") + x["rest"] * _MILLION
        for x in (numerator, denominator)
    )
    return numerator / denominator
