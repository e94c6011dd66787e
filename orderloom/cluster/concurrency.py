"""Run independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 16


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions concurrently, so that straggler tasks do not leave the cluster idle.

    Waits for all actions, then returns their results or raises the first error, in input order.
    """
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
