"""Helpers for comparing Spark results with the reference SQL definitions, run by DuckDB on the same files."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallystar.plans.definitions import load_sql_definition, with_shared_ctes
from tallystar.sources.dataset import SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{Path(data_dir) / table}.parquet'"
        )
    return connection


def run_query(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against a dataset's tables and the shared CTEs, and return its rows."""
    return connect(data_dir).sql(with_shared_ctes(query)).fetchall()


def fetch_expected_rows(data_dir: str, name: str) -> list[tuple]:
    return connect(data_dir).sql(load_sql_definition(name)).fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        # Spark and DuckDB may differ in the last bit when casting a decimal to a double.
        return math.isclose(left, right, rel_tol=1e-15) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_definition(result: DataFrame, data_dir: str, name: str) -> None:
    """Assert that the result matches the schema and rows of the named SQL definition."""
    expected_schema = (
        connect(data_dir).sql(f"DESCRIBE {load_sql_definition(name)}").fetchall()
    )
    assert result.dtypes == [
        (column[0], _SPARK_TYPES[column[1]]) for column in expected_schema
    ]
    assert_same_rows(result.collect(), fetch_expected_rows(data_dir, name))


def assert_consecutive_keys(keys: Iterable[int], after: int = 0) -> None:
    """Assert that the keys start at ``after + 1`` and have no gaps or duplicates."""
    keys = sorted(keys)
    assert keys == list(range(after + 1, after + 1 + len(keys)))


def assert_one_to_one(pairs: Iterable[tuple]) -> None:
    """Assert that keys and values map one-to-one, and that null maps only to null."""
    pairs = set(pairs)
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({value for _, value in pairs})
    )
    assert all((key is None) == (value is None) for key, value in pairs)


def scanned_files(df: DataFrame) -> list[str]:
    """Return the files that a scan actually reads. Unlike ``inputFiles``, this excludes pruned partitions."""
    partitions = df._jdf.queryExecution().toRdd().partitions()
    return sorted(
        {
            file.urlEncodedPath()
            for partition in partitions
            for file in partition.files()
        }
    )
