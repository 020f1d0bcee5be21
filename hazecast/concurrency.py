"""Concurrent submission of independent Spark jobs, so the cluster does not idle between short stages."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], T]], max_workers: int = 6
) -> list[T]:
    """Run the steps in threads that inherit the caller's job group, and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
