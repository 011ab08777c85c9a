"""Helpers for comparing Spark results with DuckDB results computed from the same files."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from demandlens.queries import sql

_NESTED_TYPES = (dict, list, tuple)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(str(path)).create_view(path.stem)
    return conn


def fetch_rows(conn: duckdb.DuckDBPyConnection, query: str) -> list[dict]:
    """Run a SQL query and return its rows as dictionaries."""
    result = conn.sql(query)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def run_named_query(conn: duckdb.DuckDBPyConnection, name: str) -> list[dict]:
    """Run one of the library's SQL queries by name and return its rows."""
    return fetch_rows(conn, sql.build_statement(name))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows of a DataFrame as dictionaries."""
    return [row.asDict(recursive=True) for row in df.collect()]


def same(found, wanted) -> bool:
    """Recursively compare two values for equality, with a floating-point tolerance."""
    if (
        type(found) is type(wanted)
        and not isinstance(found, _NESTED_TYPES)
        and found == wanted
    ):
        return True
    if isinstance(found, float) and isinstance(wanted, int | float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(found, Mapping) and isinstance(wanted, Mapping):
        return found.keys() == wanted.keys() and all(
            same(found[k], wanted[k]) for k in found
        )
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(same, found, wanted))
    return type(found) is type(wanted) and found == wanted


def assert_same_rows(
    found: DataFrame | Iterable[dict], wanted: DataFrame | Iterable[dict]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    found, wanted = (
        sorted(
            collect_dicts(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (found, wanted)
    )
    for actual_row, expected_row in zip(found, wanted):
        assert same(
            actual_row, expected_row
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(found) == len(wanted), f"found {len(found)} rows, wanted {len(wanted)}"


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_values = [
        repr(value) for value in values if not isinstance(value, float | dict)
    ]
    rounded_floats = [
        f"{value + 0.0:.6e}" for value in values if isinstance(value, float)
    ]
    return exact_values, rounded_floats, repr(values)
