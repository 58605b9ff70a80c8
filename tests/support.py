"""Helpers for writing test input tables and comparing job output against DuckDB SQL."""

import math
import os
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyvane.sources.schemas import SCHEMAS

TINY_DIR = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
SMALL_DIR = f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Convert tuples to an Arrow table using the declared schema of the named input table."""
    schema = to_arrow_schema(SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(
    folder: Path, like: str | None = None, **tables: list[tuple] | pa.Table
) -> str:
    """Write tables to ``folder`` as Parquet, copying the remaining ones from ``like`` if given."""
    folder.mkdir(parents=True, exist_ok=True)
    if like:
        tables = {
            name: pq.read_table(f"{like}/{name}.parquet") for name in SCHEMAS
        } | tables
    for name, rows in tables.items():
        table = rows if isinstance(rows, pa.Table) else to_arrow_table(name, rows)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query with each table in ``input_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def sort_key(value):
    """Return a sort key for any value, rounding floats so numerical error does not reorder rows."""
    if isinstance(value, dict):
        exact_first = sorted(
            value.values(), key=lambda field: isinstance(field, (float, list))
        )
        return 2, repr([sort_key(field) for field in exact_first])
    if isinstance(value, list):
        return 2, repr([sort_key(item) for item in value])
    return 1, f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)


def is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, dict) and isinstance(right, dict):
        return is_close(list(left.values()), list(right.values()))
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(is_close, left, right))
    return left == right


def assert_matches_sql(result_df: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    actual = result_df.toArrow()
    expected = run_sql(sql, input_dir)
    assert actual.column_names == expected.column_names
    for actual_col, expected_col in zip(actual.schema, expected.schema):
        assert (
            actual_col.type.id == expected_col.type.id
        ), f"{actual_col} is not {expected_col}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    sorted_rows = [
        sorted(table.to_pylist(), key=sort_key) for table in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows):
        assert is_close(actual_row, expected_row), f"{actual_row} is not {expected_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC-AUC by counting negatives scored below each positive, with ties as half."""
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    below, at_or_below = (
        np.searchsorted(negatives, positives, side) for side in ("left", "right")
    )
    return (below + at_or_below).sum() / (2 * len(positives) * len(negatives))
