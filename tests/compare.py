"""Helpers for comparing query results with DuckDB results on the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding errors."""
    left, right = (
        _sort_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert _column_types(left) == _column_types(right)
    assert left.num_rows == right.num_rows
    for field in left.schema:
        if pa.types.is_floating(field.type):
            assert (
                left[field.name].is_null().equals(right[field.name].is_null())
            ), field.name
            np.testing.assert_allclose(
                left[field.name], right[field.name], 1e-9, 1e-9, err_msg=field.name
            )
        else:
            assert (
                left[field.name].to_pylist() == right[field.name].to_pylist()
            ), field.name


def _column_types(table: pa.Table) -> list[tuple[str, object]]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])
