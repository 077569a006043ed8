"""Comparing results as multisets of rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from primaledger.sources.schemas import TABLES

# Sums of filed amounts often end exactly on a half, where the order of addition decides the last digit.
ROUNDED_SUMS = {"valor_mm", "valor_mm_usd", "valor_mm_local"}


def _row_sort_key(row: Sequence) -> tuple:
    exact = [
        (value is None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return (
        str(exact),
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )


def _values_match(name: str, actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return math.isclose(
            actual,
            expected,
            rel_tol=1e-11,
            abs_tol=1.01e-4 if name in ROUNDED_SUMS else 1e-9,
        )
    return actual == expected


def assert_rows(frame: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``frame`` has exactly these rows, in any order."""
    actual = sorted(map(tuple, frame.collect()), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, frame.columns, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB, in this process, with a view of each input table in a folder."""
    database = duckdb.connect()
    for name in TABLES:
        if files := [
            *Path(folder).glob(f"{name}.parquet"),
            *Path(folder).glob(f"{name}/**/*.parquet"),
        ]:
            database.execute(
                f"CREATE VIEW {name} AS FROM read_parquet({list(map(str, files))})"
            )
    return database


def assert_matches_sql(frame: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``frame`` has the columns, types and rows that DuckDB gets from ``sql`` on a folder of tables."""
    with connect(folder) as database:
        result = database.execute(sql)
        types = {"VARCHAR": "string", "INTEGER": "int"}
        assert frame.dtypes == [
            (name, types.get(str(kind), str(kind).lower()))
            for name, kind, *_ in result.description
        ]
        expected = result.fetchall()
        assert expected, "The SQL gives no rows, so agreeing with it shows nothing"
        assert_rows(frame, expected)
