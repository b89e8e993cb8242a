"""Spark session configuration for the command line jobs."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # One instance can account for much of the fleet's data, so skew join optimization is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state has one entry per file or instance and must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Files are passed to the CSV parser in Arrow batches, and parsed records use many times their raw size in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # A job runs dozens of stages. These two settings reduce plan construction and codegen time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Disable the Spark UI: jobs run unattended and their plans expose server names. Timings are in the event log.
    "spark.ui.enabled": "false",
}


def job_session(app_name: str = "fleetvitals") -> SparkSession:
    """Get or create a session with the recommended settings. Master, memory and parallelism come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )
