"""Helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tripdock.errors import PartialFailure

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def map_concurrently(
    func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map an I/O-bound function over ``items`` in a thread pool, propagating the first error."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return list(pool.map(func, items))


def run_jobs_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` once per distinct item and return the results keyed by item.

    Jobs run concurrently, so small months can use the cores that a large one leaves idle. A
    failure does not cancel other jobs: ``PartialFailure`` is raised after all have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap the job once per item so each thread gets its own copy of Spark's local properties.
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in dict.fromkeys(items)
        }
    errors = {
        item: error for item, future in futures.items() if (error := future.exception())
    }
    results = {
        item: future.result() for item, future in futures.items() if item not in errors
    }
    if errors:
        raise PartialFailure(errors, results) from next(iter(errors.values()))
    return results
