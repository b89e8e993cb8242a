"""Storage usage of volumes, tables and indexes, attributed to their source server and database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.text import ascii_upper, has_text
from fleetvitals.functions.values import to_boolean, to_integer, to_number
from fleetvitals.ingest.lineage import DATABASE_KEY, SERVER_KEY, get_latest_records
from fleetvitals.operators.lookups import lookup
from fleetvitals.operators.ordering import top_n_per_group
from fleetvitals.sources.storage import materialize

PAGES_PER_MB = 128
REBUILD_MIN_FRAGMENTATION_PERCENT = 30
REBUILD_MIN_PAGES = 1000

_VOLUME_FIELDS = {
    "Volume Info": {"mount": "volume_mount_point", "free_gb": "Available Size (GB)"},
    "File Sizes and Space": {
        "path": "Physical Name",
        "size_mb": "Total Size in MB",
        "growth": "growth",
        "is_percent": "is_percent_growth",
    },
}
_TABLE_FIELDS = {
    "Table Sizes": {
        "schema_name": "Schema Name",
        "table_name": "ObjectName",
        "row_count": "RowCount",
    }
}
_INDEX_FIELDS = {
    "Index Fragmentation": {
        "object_name": "Object Name",
        "index_no": "index_id",
        "fragmentation": "avg_fragmentation_in_percent",
        "n_pages": "page_count",
    },
    "Overall Index Usage - Writes": {
        "object_name": "ObjectName",
        "index_no": "index_id",
        "n_writes": "Writes",
        "n_reads": "Total Reads",
    },
}


def compute_volume_requirements(exports: DataFrame) -> DataFrame:
    """Return each volume's free space, database file count and size, and the space needed for the next autogrowth.

    Files are assigned to their server's mount points by longest prefix match. Each path is truncated to
    every distinct mount point length on that server, which turns the prefix match into an equi-join.
    """
    volume_key = [*SERVER_KEY, "mount_point"]
    records = materialize(get_latest_records(exports, _VOLUME_FIELDS), "volume-records")
    volumes = (
        records.filter(has_text(F.col("mount")))
        .groupBy(*SERVER_KEY, ascii_upper(F.col("mount")).alias("mount_point"))
        .agg((F.min(to_number(F.col("free_gb"))) * 1024).alias("free_mb"))
    )
    prefix_lengths = volumes.select(
        *SERVER_KEY, F.length("mount_point").alias("length")
    ).distinct()
    prefix_matches = (
        _aggregate_database_files(records)
        .join(prefix_lengths, SERVER_KEY)
        .filter(F.col("length") <= F.length("path"))
        .withColumn("mount_point", F.substring("path", 1, F.col("length")))
        .transform(lookup, volumes, volume_key, "left_semi")
    )
    metric_cols = ["n_files", "files_mb", "next_growth_mb"]
    longest_matches = top_n_per_group(
        prefix_matches, [*SERVER_KEY, "path"], [F.desc("length")], 1, "depth_rank"
    )
    usage = longest_matches.groupBy(*volume_key).agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
    return volumes.join(usage, volume_key, "left").fillna(0, metric_cols)


def find_largest_tables(exports: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` tables per instance by row count, with their share of the instance's total rows."""
    table_key = ["server_name", "database_name", "schema_name", "table_name"]
    tables = materialize(
        get_latest_records(exports, _TABLE_FIELDS)
        .dropna(subset=table_key)
        .groupBy("instance_name", *table_key)
        .agg(F.max(to_integer(F.col("row_count"))).alias("row_count"))
        .filter(F.col("row_count") > 0),
        "table-sizes",
    )
    totals = tables.groupBy("instance_name").agg(
        F.sum(F.col("row_count").cast("double")).alias("total")
    )
    return (
        top_n_per_group(
            tables,
            ["instance_name"],
            [F.desc("row_count"), *table_key],
            top_n,
            "size_rank",
        )
        .join(totals, "instance_name")
        .select(
            "instance_name",
            "size_rank",
            *table_key,
            "row_count",
            (F.col("row_count") / F.col("total")).alias("share"),
        )
    )


def recommend_index_actions(exports: DataFrame) -> DataFrame:
    """Recommend dropping indexes that are written but never read, and rebuilding fragmented ones."""
    index_key = [*DATABASE_KEY, "object_name", "index_no"]
    # Index ids 0 and 1 are the heap and the clustered index, which store the table data itself.
    is_unused = (
        (F.col("index_no") > 1) & (F.col("n_reads") == 0) & (F.col("n_writes") > 0)
    )
    is_fragmented = (F.col("fragmentation") >= REBUILD_MIN_FRAGMENTATION_PERCENT) & (
        F.col("n_pages") >= REBUILD_MIN_PAGES
    )
    return (
        get_latest_records(exports, _INDEX_FIELDS)
        .withColumn("index_no", to_integer(F.col("index_no")))
        .groupBy(*index_key)
        .agg(
            F.max(to_number(F.col("fragmentation"))).alias("fragmentation"),
            *(
                F.max(to_integer(F.col(name))).alias(name)
                for name in ("n_pages", "n_writes", "n_reads")
            ),
        )
        .withColumn("advice", F.when(is_unused, "drop").when(is_fragmented, "rebuild"))
        .dropna(subset=[*index_key, "advice"])
    )


def _aggregate_database_files(records: DataFrame) -> DataFrame:
    size_mb = F.col("size_mb")
    growth = F.coalesce(to_number(F.col("growth")), F.lit(0.0))
    next_growth = F.when(
        to_boolean(F.col("is_percent")), size_mb * growth / 100
    ).otherwise(growth / PAGES_PER_MB)
    return (
        records.withColumn("size_mb", to_number(size_mb))
        .filter(size_mb.isNotNull())
        .groupBy(*SERVER_KEY, ascii_upper(F.col("path")).alias("path"))
        .agg(
            F.count("*").alias("n_files"),
            F.sum(size_mb).alias("files_mb"),
            F.sum(next_growth).alias("next_growth_mb"),
        )
    )
