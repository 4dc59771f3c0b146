"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tests.builders import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            tolerance = 1e-9 if field.name.endswith(("lat", "lon")) else 1e-6
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=tolerance, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            row_idx = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            raise AssertionError(
                f"{actual.slice(row_idx, 1).to_pylist()} != {expected.slice(row_idx, 1).to_pylist()}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_cols
    }
    sort_keys |= {
        name: table[name].cast(pa.float32(), safe=False) for name in float_cols
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def shuffled_columns(*formatted_plans: str) -> set[str]:
    """Return the names of all input columns of the plans' Exchange (shuffle) nodes."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(formatted_plans))
    return set(re.findall(r"(\w+)#", " ".join(inputs)))
