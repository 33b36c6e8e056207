"""Helpers for comparing Spark results with Python rows and DuckDB output."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmine.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples, rounding the sort key to tolerate floating-point error."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return sorted(table, key=_sort_key)


def to_dict(table: DataFrame | pa.Table) -> dict:
    """Return the last column keyed by the others, using tuple keys if there are several."""
    rows = to_sorted_rows(table)
    mapping = {(row[0] if len(row) == 2 else row[:-1]): row[-1] for row in rows}
    assert len(mapping) == len(rows), "a key occurs twice"
    return mapping


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted


def _sort_key(row: tuple) -> list[tuple]:
    def normalize_value(value: object) -> tuple:
        if value is None or value != value:
            return (0, value is None)
        is_fractional = hasattr(value, "as_integer_ratio") and not isinstance(
            value, int
        )
        return (1, round(float(value), 6) if is_fractional else value)

    return list(map(normalize_value, row))
