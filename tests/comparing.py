"""Helpers for comparing Spark results against DuckDB."""

import math
from collections.abc import Sequence

import duckdb
import pyarrow as pa

from fundloom.sources import raw


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw table in `folder`."""
    connection = duckdb.connect(config={"memory_limit": "8GB", "temp_directory": ""})
    connection.execute("SET TimeZone = 'UTC'")
    for table in raw.ALL_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
        )
    return connection


def assert_same_rows(
    result: pa.Table, expected: pa.Table, ignored_columns: Sequence[str] = ()
) -> None:
    """Assert that schemas and rows match, ignoring row order, float rounding and `ignored_columns` in `result`."""
    actual = result.drop_columns(ignored_columns)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
