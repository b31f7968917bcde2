"""Concurrent submission of independent Spark jobs, so that one job can use the resources another leaves idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENCY = 4


def run_concurrently(spark: SparkSession, *funcs: Callable[[], object]) -> list:
    """Run the callables in threads that inherit the caller's job group and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENCY) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]
