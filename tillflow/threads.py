"""Concurrent submission of independent Spark jobs, to use cores that would otherwise be idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def start(
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable[[], T]
) -> Future[T]:
    """Submit `action` in the caller's job group, so that stopping a stream cancels it too."""
    return pool.submit(inheritable_thread_target(spark)(action))


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run actions concurrently and return their results. All finish before any error is raised."""
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor() as pool:
        futures = [start(pool, spark, action) for action in actions]
    return [future.result() for future in futures]
