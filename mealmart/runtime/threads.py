"""Submit independent Spark jobs concurrently so that small tables do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_CONCURRENCY = 8


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    concurrency: int = DEFAULT_CONCURRENCY,
) -> list[Result]:
    """Apply `action` to the items concurrently and return the results in input order.

    The jobs inherit the caller's job group, so cancelling the caller cancels them too.
    """
    if concurrency == 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(concurrency) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions concurrently and return the results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
