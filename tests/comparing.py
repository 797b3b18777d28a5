"""Helpers for comparing a Spark result with an expected table, ignoring row order."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strikelens.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns first, so that rounding differences can't change the order."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [
        f.name
        for f in table.schema
        if f.name not in float_columns and not pa.types.is_nested(f.type)
    ]
    sort_keys = pa.table(
        {
            **{n: table[n] for n in exact_columns},
            **{n: pc.round(table[n], 6) for n in float_columns},
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _get_type_family(data_type: pa.DataType) -> str:
    return str(data_type).split("[")[0].split("<")[0]


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
    column_tolerances: dict[str, float] | None = None,
) -> None:
    """Assert equal columns, types and rows. Floats may differ by ``tolerance`` plus a relative 1e-9."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, _get_type_family(f.type)) for f in actual.schema] == [
        (f.name, _get_type_family(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name].cast(field.type)
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            atol = (column_tolerances or {}).get(field.name, tolerance)
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                1e-9,
                atol,
                False,
                field.name,
            )
        elif not actual_col.equals(expected_col):
            assert (
                actual_col.to_pylist() == expected_col.to_pylist()
            ), f"values differ in {field.name}"


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as a list of tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
