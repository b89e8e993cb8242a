"""Arithmetic on ``timestamp_ntz`` columns. All results are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a timestamp literal."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return seconds_between(F.expr(_EPOCH), timestamp)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a timestamp; the inverse of ``epoch_seconds``."""
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 SECOND") * seconds


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def try_make_timestamp(
    year: Column,
    month: Column,
    day: Column,
    hour: Column,
    minute: Column,
    second: Column,
) -> Column:
    """Build a timestamp from its fields, or return null if they are not a valid date and time."""
    return F.when(
        (year > 0) & second.between(0, 59),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def decode_packed_timestamp(yyyymmdd: Column, hhmmss: Column) -> Column:
    """Decode an integer-encoded date and time of day into a timestamp, or null if either is invalid."""

    def unpack_fields(packed: Column) -> list[Column]:
        return [
            (packed / 10000).cast("int"),
            (packed % 10000 / 100).cast("int"),
            (packed % 100).cast("int"),
        ]

    in_range = yyyymmdd.between(0, 9999_12_31) & hhmmss.between(0, 23_59_59)
    return F.when(
        in_range, try_make_timestamp(*unpack_fields(yyyymmdd), *unpack_fields(hhmmss))
    )
