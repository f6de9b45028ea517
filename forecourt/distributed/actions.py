"""Submitting Spark actions that do not depend on each other at the same time."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions in a thread pool and return their results in submission order.

    Processing a job's small auxiliary tables sequentially would leave most of the cluster idle.
    Each action inherits the caller's job group and scratch scope. Exceptions propagate only after
    all actions have finished, so no writes continue in the background.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
