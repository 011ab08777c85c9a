"""Submit independent Spark jobs concurrently, so that small jobs do not block each other."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 16

Result = TypeVar("Result")


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run the steps concurrently and return their results in input order.

    If a step fails, its exception is raised only after all steps have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


class ResultCache:
    """Thread-safe cache of named results. One thread computes each while other callers block."""

    def __init__(self):
        self._results = {}
        self._locks: dict[str, Lock] = {}

    def __call__(self, name: str, compute: Callable[[], Result]) -> Result:
        with self._locks.setdefault(name, Lock()):
            if name not in self._results:
                self._results[name] = compute()
            return self._results[name]
