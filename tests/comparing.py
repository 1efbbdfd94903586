"""Helpers for comparing Spark results with DuckDB."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airtally.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a data folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float scalar columns, then by floats rounded to ignore floating-point error."""
    exact_keys, float_keys = {}, {}
    for name, values in zip(table.column_names, table.columns):
        if pa.types.is_floating(values.type):
            float_keys[name] = values.to_numpy().round(8) + 0.0
            float_keys[f"{name} is null"] = values.is_null()
        elif not pa.types.is_nested(values.type):
            exact_keys[name] = values
    sort_keys = pa.table({**exact_keys, **float_keys, "row": np.arange(len(table))})
    return table.take(
        sort_keys.sort_by([(name, "ascending") for name in sort_keys.column_names])[
            "row"
        ]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual, expected = (
        _sort_for_comparison(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for name in expected.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_nested(expected_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-11, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name
