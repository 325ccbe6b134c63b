"""Run independent Spark actions concurrently so that small stages do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 4,
) -> list[Result]:
    """Apply ``action`` to each item using up to ``parallelism`` threads and return the results in input order.

    Spark jobs inherit the caller's job group and tags, so cancelling the caller's jobs cancels them too.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        # Each wrapper gets its own copy of the caller's local properties, which must not be shared between threads.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
