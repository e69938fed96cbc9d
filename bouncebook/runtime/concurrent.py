"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently and return their results in input order.

    This lets a small job use the cores that a large one leaves idle. The steps inherit the caller's
    context and job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
