"""Compare query results against the output of their reference SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from skyledger.queries.definitions import build_reference_sql
from skyledger.sources.tables import TABLE_SCHEMAS


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables in `folder` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _sort_table(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "nested" if pa.types.is_nested(field.type) else str(field.type))
        for field in table.schema
    ]


def assert_matches_reference_sql(
    result: pa.Table, query_name: str, folder: str | Path
) -> int:
    """Assert that the columns, types and rows of `result` match the reference SQL output, and return the row count."""
    actual = _sort_table(_strip_timezones(result))
    expected = _sort_table(
        _strip_timezones(
            connect_duckdb(folder).sql(build_reference_sql(query_name)).to_arrow_table()
        )
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for column in actual.column_names:
        if not actual[column].equals(expected[column]):
            for index, pair in enumerate(
                zip(
                    actual[column].to_pylist(),
                    expected[column].to_pylist(),
                    strict=True,
                )
            ):
                assert _values_match(
                    *pair
                ), f"{actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"
    return actual.num_rows
