"""Helpers for comparing results as multisets: row order is ignored, but duplicates count."""

import importlib
import importlib.util
import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gatehold.catalog import JOBS
from gatehold.runtime import create_local_df
from gatehold.schemas import INPUT_TABLES, INT, TEXT, schema


def get_reference_sql(job: str) -> str | None:
    """Return the DuckDB query from the job's companion ``_sql`` module, if any."""
    module_name = f"{JOBS[job].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.upper(), None)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB on the tables in ``data_dir``, each a Parquet file or directory."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            patterns = [
                f"{data_dir}/{name}.parquet",
                f"{data_dir}/{name}.parquet/*.parquet",
            ]
            if files := [
                file for (file,) in conn.sql(f"FROM glob({patterns})").fetchall()
            ]:
                conn.read_parquet(files).create_view(name)
        return conn.sql(sql).to_arrow_table()


def apply_column_function(spark, column_fn, texts) -> list:
    """Apply a column function to ``texts`` and return the results in input order."""
    df = create_local_df(spark, schema(number=INT, text=TEXT), list(enumerate(texts)))
    return [
        value for _, value in sorted(df.select("number", column_fn(df.text)).collect())
    ]


def as_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Return rows as tuples, sorted by a key that tolerates floating-point error."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = (
        zip(*(c.to_pylist() for c in table.columns))
        if isinstance(table, pa.Table)
        else table
    )
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual, expected) -> None:
    actual_rows = as_rows(actual)
    expected_rows = as_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or _is_close(
            row, expected_row
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, job: str, data_dir: str) -> None:
    expected = run_sql(get_reference_sql(job), data_dir)
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    assert [_comparable_type(t) for t in actual.schema.types] == [
        _comparable_type(t) for t in expected.schema.types
    ]
    assert_same_rows(actual, expected)


def _comparable_type(arrow_type: pa.DataType):
    return [arrow_type.value_type] if pa.types.is_list(arrow_type) else arrow_type


def _sort_key(value):
    if isinstance(value, float):
        return f"{value + 0.0:.7g}"
    return (
        str([_sort_key(item) for item in value])
        if isinstance(value, list)
        else repr(value)
    )


def _is_close(one, other) -> bool:
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
