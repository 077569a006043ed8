"""Shared helpers for load jobs."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from primaledger.concurrency import run_concurrently
from primaledger.errors import InputError
from primaledger.operators.rows import profile, union_by_name
from primaledger.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


class JobResult(NamedTuple):
    """The output of a job. The DataFrames are lazy, so the summary is only computed if it is used."""

    table: DataFrame
    summary: DataFrame
    rows_written: int | None = None
    rejects: DataFrame | None = None


class InputRejectedError(InputError):
    """Raised when a load rejects its input. ``result`` contains an empty table and the rejects with their reasons."""

    def __init__(self, message: str, rows: DataFrame, rejects: DataFrame | None):
        super().__init__(message)
        self.result = JobResult(rows.limit(0), profile(rows.limit(0)), 0, rejects)


def run_loads(
    spark: SparkSession, loaders: Mapping[str, Callable[[], JobResult]]
) -> dict[str, JobResult]:
    """Run loads concurrently.

    A load that rejects its input leaves its table unchanged and returns no rows, without failing the other loads.
    """

    def run_load(job: Callable[[], JobResult]) -> JobResult:
        try:
            return job()
        except InputRejectedError as error:
            log.warning("%s", error)
            return error.result

    return dict(
        zip(
            loaders,
            run_concurrently(
                spark, *(partial(run_load, job) for job in loaders.values())
            ),
        )
    )


def union_rejects(results: Mapping[str, JobResult]) -> DataFrame:
    """Union the rejects of several loads into one DataFrame."""
    return union_by_name(
        *(result.rejects for result in results.values() if result.rejects is not None)
    )


def store_rejects(
    target: Warehouse, table: str, rejects: Sequence[DataFrame], mode: str = "replace"
) -> DataFrame | None:
    """Write a load's rejects to ``<table>_rejects``."""
    return (
        target.write(union_by_name(*rejects), f"{table}_rejects", mode).table
        if rejects
        else None
    )


def load(
    target: Warehouse,
    table: str,
    rows: DataFrame,
    mode: str = "replace",
    *,
    usable: DataFrame | None = None,
    rejects: Sequence[DataFrame] = (),
    partition_by: Sequence[str] = (),
    summarise: Callable[[DataFrame], DataFrame] = profile,
) -> JobResult:
    """Write ``rows`` to ``table`` and ``rejects`` to ``<table>_rejects``.

    Invalid input only fails the load if ``usable`` is empty, which raises ``InputRejectedError`` and leaves the table
    unchanged. A load may otherwise create an empty table, but overwriting an existing table with no rows raises the
    same error.
    """
    if mode == "replace" and target.holds(table):
        usable = rows
    if usable is not None and usable.isEmpty():
        message = f"No usable input for {table}" + (
            f"; see {table}_rejects" if rejects else ""
        )
        raise InputRejectedError(
            message, rows, store_rejects(target, table, rejects, mode)
        )
    write_result, stored_rejects = run_concurrently(
        target.spark,
        lambda: target.write(rows, table, mode, partition_by),
        lambda: store_rejects(target, table, rejects, mode),
    )
    return JobResult(
        write_result.table,
        summarise(write_result.table),
        write_result.rows_written,
        stored_rejects,
    )
