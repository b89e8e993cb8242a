"""SQL Server wait statistics across the fleet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.amounts import (
    as_double,
    desc_sort_keys,
    sum_amounts,
    to_amount,
)
from fleetvitals.functions.text import has_text
from fleetvitals.functions.values import to_number
from fleetvitals.operators.lookups import with_group_aggregates
from fleetvitals.operators.ordering import running_totals
from fleetvitals.operators.sheets import select_sheet_columns
from fleetvitals.sources.storage import materialize

_BUCKETS_PER_DOUBLING = 16


def wait_times(sheet_rows: DataFrame) -> DataFrame:
    """Sum the positive ``seconds`` per workbook and ``wait_type`` as exact amounts."""
    return (
        select_sheet_columns(
            sheet_rows, "Top Waits", wait_type="WaitType", seconds="Wait_Sec"
        )
        .filter(has_text(F.col("wait_type")) & (to_number(F.col("seconds")) > 0))
        .withColumn("seconds", to_amount(F.col("seconds")))
        .groupBy("workbook_id", "wait_type")
        .agg(sum_amounts(F.col("seconds")).alias("seconds"))
    )


def rank_waits(sheet_rows: DataFrame) -> DataFrame:
    """Return each wait type's total time, share and cumulative share, accumulated in descending order of time.

    Also counts the workbooks that contain the wait type and those in which it is the top wait.
    """
    sort_keys = [*desc_sort_keys(F.col("seconds")), F.col("wait_type")]
    top_wait_type = F.min_by("wait_type", F.struct(*sort_keys))
    wait_totals = materialize(
        with_group_aggregates(
            wait_times(sheet_rows), ["workbook_id"], leading_type=top_wait_type
        )
        .groupBy("wait_type")
        .agg(
            sum_amounts(F.col("seconds")).alias("seconds"),
            F.count("*").alias("n_workbooks"),
            F.count_if(F.col("wait_type") == F.col("leading_type")).alias("n_leading"),
        ),
        "wait-types",
    )
    # The ordering is global, so always split it into buckets. Log-scale buckets need no sampling.
    seconds = as_double(F.col("seconds"))
    log_bucket = -F.floor(F.log2(seconds) * _BUCKETS_PER_DOUBLING)
    return running_totals(
        wait_totals, [], sort_keys, log_bucket, {"so_far": seconds}, {"total": seconds}
    ).select(
        "wait_type",
        seconds.alias("wait_seconds"),
        "n_workbooks",
        "n_leading",
        (seconds / F.col("total")).alias("share"),
        (F.col("so_far") / F.col("total")).alias("cumulative_share"),
    )
