"""I/O activity and size of database files over time, from ``file_io_stats``."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetvitals.functions.times import month_start
from fleetvitals.operators.ordering import with_previous
from fleetvitals.operators.slicing import slice_by_time

DATABASE_FILE_KEY = ["server_name", "database_name", "file_no"]

_COUNTERS = ["num_of_reads", "num_of_writes", "io_stall_read_ms", "io_stall_write_ms"]


def compute_io_deltas(file_io_stats: DataFrame) -> DataFrame:
    """Compute each file's reads, writes and latency between consecutive collections.

    The counters are cumulative since server startup. If any counter decreased, the server restarted in between
    and the current counter values are used as the deltas.
    """
    slicing = slice_by_time(file_io_stats, DATABASE_FILE_KEY, "collected_at")
    snapshot = F.struct("collected_at", *_COUNTERS)
    intervals = (
        file_io_stats.dropna(subset=[*DATABASE_FILE_KEY, *_COUNTERS])
        .groupBy(*DATABASE_FILE_KEY, "collected_at")
        .agg(*(F.max(name).alias(name) for name in _COUNTERS))
        .transform(
            with_previous,
            DATABASE_FILE_KEY,
            ["collected_at"],
            slicing,
            "previous",
            snapshot,
        )
        .filter(F.col("previous").isNotNull())
        .withColumn(
            "restarted",
            reduce(or_, (F.col(name) < F.col("previous")[name] for name in _COUNTERS)),
        )
    )

    def compute_delta(counter: str) -> Column:
        return F.col(counter) - F.when(F.col("restarted"), 0).otherwise(
            F.col("previous")[counter]
        )

    reads, writes, read_stall, write_stall = map(compute_delta, _COUNTERS)
    return intervals.select(
        *DATABASE_FILE_KEY,
        "collected_at",
        F.col("previous.collected_at").alias("previous_at"),
        "restarted",
        reads.alias("n_reads"),
        writes.alias("n_writes"),
        F.when(reads > 0, read_stall / reads).alias("read_latency_ms"),
        F.when(writes > 0, write_stall / writes).alias("write_latency_ms"),
    )


def compute_monthly_storage(file_io_stats: DataFrame) -> DataFrame:
    """Compute monthly data and log size per instance, plus a fleet total with a null instance.

    Each server's latest collection as of month end is forward-filled, so a missing collection is not a drop in size.
    """
    server_key = ["instance_name", "server_name"]
    valid_stats = file_io_stats.dropna(subset=[*DATABASE_FILE_KEY, "size_mb"]).filter(
        F.col("type_desc").isin("ROWS", "LOG")
    )

    def sum_size(file_type: str) -> Column:
        return F.sum(
            F.when(F.col("type_desc") == file_type, F.col("size_mb")).otherwise(0.0)
        )

    month = month_start(F.col("collected_at"))
    next_collection_month = F.lead("since").over(
        Window.partitionBy(*server_key).orderBy("since")
    )
    last_month = valid_stats.agg(F.max(month)).scalar()
    server_months = (
        valid_stats.groupBy(
            *server_key, "collected_at", "database_name", "file_no", "type_desc"
        )
        .agg(F.max("size_mb").alias("size_mb"))
        .groupBy(*server_key, "collected_at")
        .agg(sum_size("ROWS").alias("data_mb"), sum_size("LOG").alias("log_mb"))
        .groupBy(*server_key, month.alias("since"))
        .agg(
            *(
                F.max_by(name, "collected_at").alias(name)
                for name in ("data_mb", "log_mb")
            )
        )
        .withColumn("replaced_in", next_collection_month)
        .withColumn("until", F.coalesce(F.add_months("replaced_in", -1), last_month))
        .filter("since <= until")
        .withColumn(
            "month_start",
            F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH"))),
        )
    )
    grouping_sets = [["month_start", "instance_name"], ["month_start"]]
    return server_months.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.count("*").alias("n_servers"),
        F.count_if(F.col("since") < F.col("month_start")).alias("n_carried"),
        F.sum("data_mb").alias("data_mb"),
        F.sum("log_mb").alias("log_mb"),
    )
