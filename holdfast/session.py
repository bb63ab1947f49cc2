"""SparkSession setup and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JIT skips larger methods, so those stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The study generates more classes than the default cache size of 100 and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every expression makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CONCURRENT_ACTIONS = 12


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession. Configure resources via ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("holdfast")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions in a thread pool and return their results in input order.

    Fitting a model runs many short jobs in sequence, so serial fits underutilize the cluster.
    The threads inherit the caller's job group, tags, scheduler pool and scratch scope.
    """
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], items: Iterable
) -> dict:
    """Return ``{item: action(item)}`` for all items, using :func:`run_concurrently`."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(action, item) for item in items)))
    )
