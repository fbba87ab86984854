"""Compare Spark results with DuckDB's as unordered collections of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from stackroom.crosscheck import with_ctes

ARCHIVE_TABLES = (
    "raw_authors",
    "raw_reviews",
    "raw_books",
    "raw_users",
    "review_feed",
    "landing_files",
)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each archive table."""
    connection = duckdb.connect()
    for table in ARCHIVE_TABLES:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def current_reviews(data_dir: str) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_ctes("FROM current_reviews")).df()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{str(got):.500} != {str(wanted):.500}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        "" if isinstance(value, float) and math.isfinite(value) else repr(value)
        for value in row
    ]
    return exact_values, [
        round(value, 7)
        for value in row
        if isinstance(value, float) and math.isfinite(value)
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
