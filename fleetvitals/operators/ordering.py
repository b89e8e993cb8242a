"""Skew-tolerant ranks, running totals and previous values that never process a large group in a single task.

The window operators take a ``Slicing``. Each slice is processed independently, and the carry-over from the
group's other slices is joined in from a table with one row per slice. Group keys must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.operators.slicing import Slicing, slice_by_range

# Maximum rank for which Spark pushes a per-group limit below the shuffle
# (the default of spark.sql.optimizer.windowGroupLimitThreshold).
MAX_PUSHED_RANK = 1000

SortOrder = Sequence[Column | str]


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    limit: int,
    rank_col: str,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank in ``rank_col``."""
    if limit > MAX_PUSHED_RANK:
        raise ValueError(
            f"A limit above {MAX_PUSHED_RANK} would sort whole groups; use running_totals."
        )
    rank = (F.rank() if keep_ties else F.row_number()).over(
        Window.partitionBy(*keys).orderBy(*order)
    )
    return (
        rows.withColumn(rank_col, rank)
        .filter(F.col(rank_col) <= limit)
        .withColumn(rank_col, F.col(rank_col).cast("long"))
    )


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    slicing: Slicing,
    running: Mapping[str, Column],
    overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add exact sums of non-null amounts: inclusive cumulative sums (``running``) and group totals (``overall``)."""
    overall = overall or {}
    if slicing is None:
        window = Window.partitionBy(*keys).orderBy(*order)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        group_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return rows.select(
            "*",
            *(
                F.sum(amount).over(cumulative_window).alias(name)
                for name, amount in running.items()
            ),
            *(
                F.sum(amount).over(group_window).alias(name)
                for name, amount in overall.items()
            ),
        )

    rows = rows.withColumn("_slice", slicing)
    slice_keys = [*keys, "_slice"]
    amounts = {**running, **overall}
    carry_over = (
        rows.filter(F.col("_slice").isNotNull())
        .groupBy(*slice_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *slice_keys,
            *(
                F.sum(name)
                .over(_preceding_rows_window(keys, ["_slice"]))
                .alias(f"_{name}")
                for name in running
            ),
            *(
                F.sum(name).over(Window.partitionBy(*keys)).alias(f"_{name}")
                for name in overall
            ),
        )
    )
    return (
        running_totals(rows, slice_keys, order, None, running, overall)
        .join(carry_over, slice_keys, "left")
        .withColumns(
            {name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in running}
        )
        .withColumns({name: F.coalesce(f"_{name}", name) for name in overall})
        .select(*rows.columns[:-1], *amounts)
    )


def running_totals_by_text(
    rows: DataFrame, keys: Sequence[str], column: str, **running: Column
) -> DataFrame:
    """Add ``running_totals`` ordered by a string column that is unique within each group. Slicing is automatic."""
    sliced, slicing = slice_by_range(rows, keys, column)
    return running_totals(sliced, keys, [column], slicing, running).select(
        *rows.columns, *running
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    slicing: Slicing,
    name: str,
    value: Column,
) -> DataFrame:
    """Add the last non-null ``value`` from the preceding rows in each row's group."""
    if slicing is None:
        return rows.withColumn(
            name,
            F.last(value, ignorenulls=True).over(_preceding_rows_window(keys, order)),
        )

    rows = rows.withColumn("_slice", slicing)
    slice_keys = [*keys, "_slice"]
    carry_over = (
        rows.filter(F.col("_slice").isNotNull())
        .groupBy(*slice_keys)
        .agg(
            F.max_by(value, F.when(value.isNotNull(), F.struct(*order))).alias("_last")
        )
        .transform(with_previous, keys, ["_slice"], None, "_carried", F.col("_last"))
    )
    return (
        with_previous(rows, slice_keys, order, None, name, value)
        .join(carry_over, slice_keys, "left")
        .select(*rows.columns[:-1], F.coalesce(name, "_carried").alias(name))
    )


def _preceding_rows_window(keys: Sequence[str], order: SortOrder):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
