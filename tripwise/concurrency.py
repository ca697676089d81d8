"""Submit independent Spark jobs concurrently so that one job's short stages do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENCY = 8
_CACHED_BYTES_PER_CORE = 800_000_000


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENCY,
) -> list[Result]:
    """Run the actions in threads that inherit the caller's job group and context. Return results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def max_concurrency_for_cache(spark: SparkSession, cached_bytes: int) -> int:
    """Estimate how many actions, each caching ``cached_bytes``, can run concurrently without cache eviction."""
    cache_budget = spark.sparkContext.defaultParallelism * _CACHED_BYTES_PER_CORE
    return min(max(cache_budget // max(cached_bytes, 1), 1), MAX_CONCURRENCY)
