"""Shared test helpers."""

import math

import duckdb
import pyarrow.parquet as pq
import pytest

from fareline.sources.catalog import TABLE_SCHEMAS, table_path


class Tables:
    """Read the tables in a data folder with DuckDB and PyArrow, independently of Spark."""

    def __init__(self, folder):
        self.folder = folder
        self._connection = duckdb.connect()
        for name in TABLE_SCHEMAS:
            self._connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(folder, name)}'"
            )

    def sql(self, statement):
        return self._connection.sql(statement).to_arrow_table()

    def rows(self, name):
        return pq.read_table(table_path(self.folder, name)).to_pylist()


def parametrize_answer(query):
    """Parametrize a test so the ``answer`` fixture holds this query's result for each dataset."""
    return pytest.mark.parametrize("query", [query], ids=[query.__name__])


def collect_records(df):
    return df.toArrow().to_pylist()


def _flat(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return [item for element in value for item in _flat(element)]
    return [value]


def _order(values):
    """Sort by non-float values first so rounding differences do not change the row order."""
    non_floats = [repr(value) for value in values if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in values if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        is_close = math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
        return is_close or (math.isnan(actual) and math.isnan(expected))
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal as multisets, comparing floats within a tolerance."""
    assert len(actual) == len(expected)
    sorted_rows = (sorted(map(_flat, rows), key=_order) for rows in (actual, expected))
    for left, right in zip(*sorted_rows):
        rows_match = len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
        assert rows_match, f"{left} != {right}"
