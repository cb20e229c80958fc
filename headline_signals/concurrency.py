"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 4


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the tasks concurrently, so that stragglers do not leave executors idle, and return their results.

    If a task fails, the others finish before the error is raised, because their persisted output speeds up a rerun.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
