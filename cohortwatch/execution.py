"""Helpers for running Spark actions: concurrency, caching and size-limited collects."""

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from cohortwatch.errors import SizeLimitError
from cohortwatch.session import ensure_checkpoint_dir

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_THREADS = 12


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply a Spark action to each of ``items`` concurrently and return the results in order.

    The actions must be independent. Threads inherit the caller's job group and tags, so job
    cancellation still works. On failure, pending actions are cancelled and the error is raised.
    """
    pool = ThreadPoolExecutor(_MAX_THREADS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the given actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def lazy_once(action: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that runs ``action`` on first call and memoises the result."""
    lock = threading.Lock()
    cached_action = cache(action)

    def get_result() -> Result:
        with lock:
            return cached_action()

    return get_result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared checkpoint directory to survive executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` if most cores would be idle. Use before expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``rows``, raising ``SizeLimitError`` rather than truncating above ``limit``."""
    collected_rows = rows.limit(limit + 1).collect()
    if len(collected_rows) > limit:
        raise SizeLimitError(f"more than {limit} {description}")
    return collected_rows
