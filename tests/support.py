"""Helpers for comparing DataFrames with expected rows and with DuckDB queries."""

import json
import math
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyhouse.operators.joins import HOT_KEY_ROWS_SETTING

# Disable broadcast joins and lower the hot key threshold so that a few rows trigger salting.
FORCE_SALTED_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "5",
}
JSON_COLUMNS = ("properties", "geodata")


def day(day_of_march: int) -> date:
    return date(2023, 3, day_of_march)


def march_datetime(day_of_march: int, time_of_day: str = "12:00") -> datetime:
    return datetime.fromisoformat(f"{day(day_of_march)} {time_of_day}")


def assert_rows(actual: DataFrame, expected: Iterable[tuple] | DataFrame) -> None:
    """Assert that the rows are equal, ignoring order and within a floating-point tolerance."""
    if isinstance(expected, DataFrame):
        expected = expected.select(*actual.columns).collect()
    _assert_same_rows(actual.collect(), list(expected))


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that the schema and rows match the result of ``sql`` on the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as conn:
        expected_rel = conn.sql(sql)
        actual_rel = conn.from_arrow(actual.toArrow())
        assert actual_rel.columns == expected_rel.columns
        assert actual_rel.types == expected_rel.types
        _assert_same_rows(_fetch_rows(actual_rel), _fetch_rows(expected_rel))


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each raw table in ``data_dir``."""
    conn = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        conn.read_parquet(str(file_pattern)).create_view(path.stem)
    return conn


def list_parquet_files(directory: Path | str) -> set[Path]:
    """Return the Parquet files under ``directory``. Each write generates new file names."""
    return {path for path in Path(directory).rglob("*.parquet") if path.is_file()}


def is_sorted(path: Path, *columns: str) -> bool:
    """Return whether a Parquet file is sorted by ``columns``, ascending with nulls first."""
    rows = pq.ParquetFile(path).read(list(columns)).to_pylist()
    sort_keys = [[(value is not None, value) for value in row.values()] for row in rows]
    return sort_keys == sorted(sort_keys)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df: DataFrame) -> list[list[str]]:
    """Return the column names of each shuffle exchange in the physical plan of ``df``."""

    def walk(node) -> list[list[str]]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk(node.initialPlan())
        node_shuffles = (
            [list(node.schema().fieldNames())] if node.nodeName() == "Exchange" else []
        )
        children = (node.children().apply(i) for i in range(node.children().size()))
        return node_shuffles + [
            columns for child in children for columns in walk(child)
        ]

    return walk(df._jdf.queryExecution().executedPlan())


def _fetch_rows(relation: duckdb.DuckDBPyRelation) -> list[tuple]:
    """Fetch all rows, parsing JSON columns so that comparisons ignore whitespace and escaping."""
    column_names = relation.columns
    return [
        tuple(
            (
                json.loads(value)
                if name in JSON_COLUMNS and isinstance(value, str)
                else value
            )
            for name, value in zip(column_names, row)
        )
        for row in relation.fetchall()
    ]


def _assert_same_rows(actual: list, expected: list) -> None:
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple((key, _normalize_value(value[key])) for key in sorted(value))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so that rounding can't reorder rows."""
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
