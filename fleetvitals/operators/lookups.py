"""Skew-tolerant lookup joins and group aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join whose skewed partitions adaptive query execution (AQE) can always split.

    Spark skips skew join optimization if one side is already partitioned by the join keys (e.g. an aggregate) or
    if the next operator relies on the join's partitioning. A null-safe join hashes derived keys, which avoids
    both cases. It also infers no filters, which allows exchange reuse when both sides have the same source.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row. Unlike a window, this does not shuffle a whole group to one task."""
    aggregated = rows.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return lookup(rows, aggregated, keys)
