"""Detect groups that are too large for one task and split them into ordered slices.

A slicing is a Column that gives the slice number, in sort order, for rows of large groups and is null for most
other groups, or None if no group is large. It is based on a sample but is deterministic across task retries.
An unrepresentative sample can cause task skew but never affects results.

Sampling reads only the key columns. Pass the cheapest DataFrame that contains the groups, such as the source scan.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.times import epoch_seconds
from fleetvitals.sources.storage import materialize

ROWS_PER_SLICE = 50_000

# Large groups are identified by hash bucket, which bounds the data collected to the driver.
# A small group that collides with such a bucket is also sliced, which is harmless.
_GROUP_BUCKETS = 1 << 16
_SAMPLES_PER_SLICE = 50

Slicing = Column | None


def fits_one_task(max_rows: int | None) -> bool:
    """Return whether groups of up to ``max_rows`` rows can skip slicing and sampling. None means unknown size."""
    return max_rows is not None and max_rows <= ROWS_PER_SLICE


def build_large_group_filter(
    rows: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> Column | None:
    """Return a predicate matching all rows of large groups, with some false positives, or None if none is large."""
    return None if fits_one_task(max_rows) else _in_large_group(rows, keys)


def slice_by_position(
    rows: DataFrame, keys: Sequence[str], position: Column
) -> Slicing:
    """Return the slicing for an integer sort key that is unique within each group."""
    is_large = _in_large_group(rows, keys)
    return (
        None
        if is_large is None
        else F.when(is_large, F.floor(position / ROWS_PER_SLICE))
    )


def slice_by_known_size(
    group_sizes: DataFrame, size: Column, position: Column
) -> Slicing:
    """Like ``slice_by_position``, but read ``size`` from a table with one row per group instead of sampling."""
    return (
        None
        if group_sizes.filter(size > ROWS_PER_SLICE).isEmpty()
        else F.floor(position / ROWS_PER_SLICE)
    )


def slice_by_time(rows: DataFrame, keys: Sequence[str], column: str) -> Slicing:
    """Return the slicing for a time series with at most a few rows per second."""
    return slice_by_position(rows, keys, epoch_seconds(F.col(column)))


def slice_by_range(
    rows: DataFrame, keys: Sequence[str], column: str
) -> tuple[DataFrame, Slicing]:
    """Return the rows, possibly with a helper column, and their slicing for any sort key unique within each group.

    Rows of large groups are range-partitioned according to their count and materialized with their partition ID.
    """
    is_large = _in_large_group(rows, keys)
    if is_large is None:
        return rows, None
    large_group_rows = rows.filter(is_large)
    partitioned = large_group_rows.repartitionByRange(
        math.ceil(large_group_rows.count() / ROWS_PER_SLICE), *keys, column
    )
    with_range_id = materialize(
        partitioned.withColumn("_range", F.spark_partition_id()).hint(
            "rebalance", "_range"
        ),
        "ranges",
    )
    return with_range_id.unionByName(
        rows.filter(~is_large), allowMissingColumns=True
    ), F.col("_range")


def _in_large_group(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    fraction = min(_SAMPLES_PER_SLICE / ROWS_PER_SLICE, 1.0)
    bucket = F.pmod(F.xxhash64(F.lit(0), *keys), F.lit(_GROUP_BUCKETS))
    sample_counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    large_buckets = (
        sample_counts.filter(F.col("count") > ROWS_PER_SLICE * fraction)
        .select(bucket)
        .distinct()
        .collect()
    )
    return (
        bucket.isin([bucket_id for (bucket_id,) in large_buckets])
        if large_buckets
        else None
    )
