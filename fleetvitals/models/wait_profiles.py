"""Cluster instances by wait profile to find peer groups with the same bottleneck.

A workbook's profile is each wait type's share of its total wait time. K-means runs on the distinct
profiles, weighted by workbook count, so identical profiles are always assigned to the same cluster.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetvitals.functions.amounts import ratio, sum_amounts
from fleetvitals.health.waits import wait_times
from fleetvitals.operators.lookups import lookup, with_group_aggregates
from fleetvitals.operators.ordering import running_totals_by_text
from fleetvitals.sources.storage import create_scratch_folder, materialize, write_table


def cluster_workbooks(
    sheet_rows: DataFrame, n_clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Return each workbook's ``cluster_id`` (the cluster's minimum workbook ID) and ``distance`` to the centroid."""
    waits = with_group_aggregates(
        wait_times(sheet_rows), ["workbook_id"], total=sum_amounts(F.col("seconds"))
    )
    share = ratio(F.col("seconds"), F.col("total"))
    shares = materialize(
        waits.select("workbook_id", "wait_type", share.alias("share")), "wait-shares"
    )
    workbooks = materialize(_build_profiles(shares), "wait-profiles")
    profiles = workbooks.groupBy("profile").agg(
        F.first("features").alias("features"), F.count("*").alias("weight")
    )
    clusters = _assign_clusters(_with_sparse_vectors(profiles), n_clusters, seed)
    members = lookup(workbooks, clusters, ["profile"]).select("workbook_id", "cluster")
    return _compute_centroid_distances(shares, members)


def _build_profiles(shares: DataFrame) -> DataFrame:
    """Return each workbook's ``profile`` hash and its sparse ``features`` over all wait types."""
    type_index = running_totals_by_text(
        shares.select("wait_type").distinct(), [], "wait_type", place=F.lit(1)
    )
    type_index = materialize(
        type_index.withColumn("place", (F.col("place") - 1).cast("int")),
        "wait-type-places",
    )
    sparse_vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(type_index.count()).alias("size"),
        F.col("entries.place").alias("indices"),
        F.col("entries.share").alias("values"),
    )
    return (
        lookup(shares, type_index, ["wait_type"])
        .groupBy("workbook_id")
        .agg(F.sort_array(F.collect_list(F.struct("place", "share"))).alias("entries"))
        .select(
            "workbook_id",
            F.xxhash64("entries").alias("profile"),
            sparse_vector.alias("features"),
        )
    )


def _with_sparse_vectors(profiles: DataFrame) -> DataFrame:
    """Convert ``features`` to sparse vectors via a Parquet round trip, as Spark has no function to build them."""
    folder = create_scratch_folder(profiles.sparkSession, "wait-vectors")
    write_table(profiles, folder)
    schema = (
        StructType()
        .add("profile", "long")
        .add("features", VectorUDT())
        .add("weight", "long")
    )
    return profiles.sparkSession.read.schema(schema).parquet(folder)


def _assign_clusters(profiles: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Return (profile, cluster) with ``n_clusters`` non-empty clusters, or one per profile if there are fewer."""
    if len(profiles.select("profile").take(n_clusters + 1)) <= n_clusters:
        return profiles.select("profile", F.col("profile").alias("cluster"))
    model = KMeans(
        k=n_clusters, seed=seed, weightCol="weight", predictionCol="cluster"
    ).fit(profiles)
    assignments = materialize(
        model.transform(profiles).select("profile", "cluster"), "wait-clusters"
    )

    # K-means may leave a cluster empty. Refilling it from the largest cluster never increases the squared error.
    for new_cluster in range(n_clusters, 2 * n_clusters):
        sizes = assignments.groupBy("cluster").agg(
            F.count("*").alias("size"), F.min("profile").alias("member")
        )
        clusters = sizes.collect()
        if len(clusters) == n_clusters:
            break
        should_move = (
            F.col("profile") == max(clusters, key=lambda cluster: cluster.size).member
        )
        assignments = assignments.withColumn(
            "cluster", F.when(should_move, new_cluster).otherwise(F.col("cluster"))
        )
    return assignments


def _compute_centroid_distances(shares: DataFrame, members: DataFrame) -> DataFrame:
    # Both broadcast tables are small: one row per cluster.
    clusters = members.groupBy("cluster").agg(
        F.min("workbook_id").alias("cluster_id"), F.count("*").alias("size")
    )
    clustered = materialize(
        shares.join(members, "workbook_id").join(F.broadcast(clusters), "cluster"),
        "clustered-waits",
    )
    centroids = clustered.groupBy("cluster_id", "wait_type").agg(
        F.sum(F.col("share") / F.col("size")).alias("mean")
    )
    sum_squares = F.sum(F.pow("mean", 2))
    norms = centroids.groupBy("cluster_id").agg(
        sum_squares.alias("norm"), F.count("*").alias("n_types")
    )

    # Wait types missing from a workbook contribute their squared means: the remainder of the centroid's squared norm.
    remainder = F.when(
        F.count("*") < F.col("n_types"),
        F.greatest(F.col("norm") - sum_squares, F.lit(0.0)),
    ).otherwise(0)
    return (
        clustered.join(centroids, ["cluster_id", "wait_type"])
        .join(F.broadcast(norms), "cluster_id")
        .groupBy("workbook_id", "cluster_id", "norm", "n_types")
        .agg(
            F.sqrt(F.sum(F.pow(F.col("share") - F.col("mean"), 2)) + remainder).alias(
                "distance"
            )
        )
        .drop("norm", "n_types")
    )
