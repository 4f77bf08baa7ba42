"""Concurrent submission of independent Spark jobs, so that large tables do not block small ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run jobs in a thread pool and return their results in input order.

    A failed job does not cancel the others. After all jobs finish, the first error is raised with any other errors
    attached as exception notes.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    errors = [error for future in futures if (error := future.exception())]
    if errors:
        for other_error in errors[1:]:
            errors[0].add_note(f"Also failed: {other_error}")
        raise errors[0]
    return [future.result() for future in futures]
