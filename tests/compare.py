"""Helpers for running SQL statements in DuckDB and comparing results."""

from __future__ import annotations

import importlib
import importlib.util
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spokehouse.queries.catalog import all_queries
from spokehouse.sources.schemas import RAW_SCHEMAS


def get_sql_statements() -> dict[str, str]:
    """Return the SQL statement of every query that has one, keyed by query name."""
    statements = {}
    for name, query in all_queries().items():
        module = f"{query.__module__}_sql"
        if importlib.util.find_spec(module):
            statements[name] = getattr(
                importlib.import_module(module), name.upper(), None
            )
    return {name: sql for name, sql in statements.items() if sql}


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in RAW_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: Path | str) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in run_sql(sql, data_dir).columns)))


def to_arrow_table(df: DataFrame) -> pa.Table:
    """Convert ``df`` to an Arrow table with timezone-naive UTC timestamps."""
    table = df.toArrow()
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns of ``df`` (all by default) as sorted tuples, nulls first."""
    table = to_arrow_table(df.select(*columns) if columns else df)
    tuples = zip(*(column.to_pylist() for column in table.columns))
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_tables_equal(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a 1e-9 float tolerance."""
    actual_table = to_arrow_table(actual)
    expected_table = (
        to_arrow_table(expected) if isinstance(expected, DataFrame) else expected
    )
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.schema.types == expected_table.schema.types
    assert actual_table.num_rows == expected_table.num_rows

    fields = sorted(
        actual_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields]
    actual_table = actual_table.sort_by(sort_keys)
    expected_table = expected_table.sort_by(sort_keys)
    for field in fields:
        left, right = actual_table[field.name], expected_table[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left, right, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not left.equals(right):
            diff_index = next(
                i for i in range(len(left)) if not left[i].equals(right[i])
            )
            assert (
                actual_table.slice(diff_index, 1).to_pylist()
                == expected_table.slice(diff_index, 1).to_pylist()
            )
