"""Helpers for building tables and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyarrow import parquet

from nudgeworks.plans import shared_sql


def run_duckdb_query(data_dir, statement) -> pa.Table:
    """Run SQL in DuckDB with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(statement).to_arrow_table()


def load_table(data_dir, name) -> pa.Table:
    return parquet.read_table(f"{data_dir}/{name}.parquet")


def write_table(table: pa.Table, path: Path) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    parquet.write_table(table, path)
    return str(path)


def write_files(directory: Path, contents: dict[str, str]) -> str:
    for name, text in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def column_to_numpy(table: pa.Table, name: str) -> np.ndarray:
    return np.array(table[name].to_pylist())


def load_valid_rows(data_dir) -> pa.Table:
    """Return the valid indicator rows ordered by ``row_id``, with features ``x`` and class code ``actual``."""
    return run_duckdb_query(data_dir, f"FROM {shared_sql.VALID_ROWS} ORDER BY row_id")


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    assert [(f.name, _normalise_type(f.type)) for f in actual.schema] == [
        (f.name, _normalise_type(f.type)) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_row_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            list(actual_row.values()), list(expected_row.values()), tolerance
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _normalise_type(arrow_type):
    return (
        [_normalise_type(arrow_type.value_type)]
        if pa.types.is_list(arrow_type)
        else arrow_type
    )


def _row_sort_key(row: dict) -> str:
    return repr(
        [value for value in row.values() if not isinstance(value, (float, list))]
    )


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
