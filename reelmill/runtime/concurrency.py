"""Parallelism helpers for running jobs concurrently and partitioning file scans."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

_MAX_THREADS = 8

# Coalesce small files into tasks of about this size, as long as each core still gets multiple tasks.
_TASK_BYTES = 32 * 1024**2
_TASKS_PER_CORE = 2


def run_concurrently(
    spark: SparkSession, steps: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run the steps concurrently in the caller's job group, wait for all of them, and raise the first failure."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(step))
            for key, step in steps.items()
        }
    return {key: future.result() for key, future in futures.items()}


def use_all_cores(df: DataFrame) -> DataFrame:
    """Repartition a file scan if it has fewer partitions than cores; otherwise return it unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def pin_partitions(df: DataFrame) -> DataFrame:
    """Pin a scan's input splits so that every job uses the same ones. No data is read or persisted.

    Spark otherwise recomputes the splits for each job from the number of cores currently available. It also
    packs at most about 32 files into a task, however small they are, so partitions are coalesced by actual size.
    """
    spark = df.sparkSession
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    jvm_rdd = df._jdf.rdd()
    num_tasks = max(
        size_bytes // _TASK_BYTES,
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    pinned_df = DataFrame(
        spark._jsparkSession.createDataFrame(jvm_rdd, df._jdf.schema()), spark
    )
    return (
        pinned_df.coalesce(num_tasks)
        if num_tasks < jvm_rdd.getNumPartitions()
        else pinned_df
    )
