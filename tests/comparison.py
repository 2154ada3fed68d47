"""Helpers for order-insensitive row comparison, DuckDB reference queries and plan inspection."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.classic import dataframe as classic

from fundsieve.sources.warehouse import TABLE_SCHEMAS


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that the DataFrame's columns and rows match the result of ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert_rows_equal(actual_df, expected.fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates. Only floats use a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for found, wanted in zip(actual, expected):
        assert _values_match(found, wanted), f"found {found}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


@contextmanager
def stored_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written or checkpointed inside the block."""
    plans: list[str] = []

    def with_plan_capture(method):
        def wrapper(df, *args):
            plans.append(get_physical_plan(df))
            return method(df, *args)

        return wrapper

    write = with_plan_capture(classic.DataFrame.write.fget)
    checkpoint = with_plan_capture(classic.DataFrame.checkpoint)
    with patch.multiple(
        classic.DataFrame, write=property(write), checkpoint=checkpoint
    ):
        yield plans


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(_normalize_value, rows), key=_sort_key)


def _normalize_value(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (1, Decimal(f"{value:.8g}"))
    return (0,) if value is None else (1, value)


def _values_match(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
