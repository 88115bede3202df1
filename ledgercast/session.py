"""Spark session setup for the CLI, and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import contextmanager
from itertools import islice

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split partitions skewed by high-volume accounts, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs and micro-batches rerun the same plans; the default of 100 entries would force recompilation each time.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("ledgercast").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def parallel_map[T, R](
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = 8,
) -> list[R]:
    """Apply ``func`` to each item on up to ``max_workers`` threads, returning the results in input order.

    The threads inherit the caller's job group and tags, so cancelling the caller's jobs cancels theirs too.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def parallel_map_unordered[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterator[T], max_workers: int
) -> Iterator[tuple[T, R]]:
    """Like ``parallel_map``, but consume items only as threads free up and yield ``(item, result)`` as each completes."""
    with ThreadPoolExecutor(max_workers) as pool:
        running = {}
        while True:
            for item in islice(items, max_workers - len(running)):
                running[pool.submit(inheritable_thread_target(spark)(func), item)] = (
                    item
                )
            if not running:
                return
            for future in wait(running, return_when=FIRST_COMPLETED).done:
                yield running.pop(future), future.result()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps with ``parallel_map`` and return their results."""
    return parallel_map(spark, lambda step: step(), steps)
