"""Submit independent writes concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_WRITES = 4

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    items: Mapping[str, Item],
    action: Callable[[str, Item], Result],
) -> dict[str, Result]:
    """Run ``action(name, item)`` concurrently for all items, wait for completion and re-raise the first failure.

    The actions inherit the caller's Spark job group and scratch scope.
    """
    if len(items) < 2:
        return {name: action(name, item) for name, item in items.items()}
    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), name, item
            )
            for name, item in items.items()
        }
    return {name: future.result() for name, future in futures.items()}
