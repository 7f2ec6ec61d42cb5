"""Spark session configuration and parallel execution of independent jobs."""

import contextvars
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_PARALLEL_JOBS = 8

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # With one partition per season, listing on the driver is faster than running a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Loads and iterative models reuse far more generated classes than the default limit of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("pitwall")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job(item)`` for all items concurrently, so small jobs do not leave the cluster idle.

    Wait for all jobs to finish, then raise the first failure in item order, if any.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = {
            item: pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(job),
                item,
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
