"""Execution helpers for expression evaluation, metrics, caching, repartitioning and concurrent jobs."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown through a projection copies the projected expression into the filter. Catalyst
    does not do this through a generator, so the columns are added with a single-row generator.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def observe_sums(rows: DataFrame, **amounts: Column) -> tuple[DataFrame, Observation]:
    """Return the observed DataFrame and an Observation that sums each amount during the write. True counts as 1.

    Do not shuffle afterwards: only a job's final stage counts each task exactly once across retries.
    """
    observation = Observation()
    totals = (
        F.coalesce(F.sum(amount.cast("long")), F.lit(0)).alias(name)
        for name, amount in amounts.items()
    )
    return rows.observe(observation, *totals), observation


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def spread(scan: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition a scan with fewer partitions than cores for CPU-heavy work. Larger scans are not shuffled."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(cores, *partition_cols)
        if scan.rdd.getNumPartitions() < cores
        else scan
    )


@contextmanager
def meanwhile(spark: SparkSession, step: Callable) -> Iterator[Future]:
    """Run a step's Spark jobs in a background thread. On exit, wait for the step and re-raise any failure."""
    with ThreadPoolExecutor(1) as pool:
        yield (
            future := pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step)
            )
        )
    future.result()


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ExitStack() as stack:
        futures = [stack.enter_context(meanwhile(spark, step)) for step in steps]
    return [future.result() for future in futures]
