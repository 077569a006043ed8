"""Helpers for running independent Spark actions concurrently, so small actions don't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run actions concurrently and return their results in order. Errors are raised only after all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def memoize_by_key(func: Callable[[str], Any]) -> Callable[[str], Any]:
    """Memoize ``func`` with a lock per key, so concurrent requests for the same key share a single call."""
    cached_func, locks = cache(func), {}

    def wrapper(key: str):
        with locks.setdefault(key, Lock()):
            return cached_func(key)

    return wrapper
