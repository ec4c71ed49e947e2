"""Helpers for comparing Spark results with expected rows or DuckDB query results."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tastegrid.sources.tables import SCHEMAS
from tests.naive import Vectors


def run_sql(
    sql: str, data_dir: str, tables: Collection[str] = tuple(SCHEMAS)
) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [
        field.name
        for field in actual.schema
        if field.name not in float_cols and not pa.types.is_list(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            assert left.type.value_type == right.type.value_type, name
            left = left.cast(right.type)
        assert left.type == right.type, name
        if name in float_cols:
            assert left.is_null() == right.is_null(), name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-10, atol=1e-12, err_msg=name
            )
        else:
            assert left == right, name


def collect_sorted_rows(frame: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    return sorted(
        map(tuple, frame.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def vectors_of(frame: DataFrame) -> Vectors:
    """Collect the ``features`` vectors, keyed by the first column, which must be a unique id."""
    rows = frame.collect()
    vectors = {row[0]: np.array(row.features) for row in rows}
    assert len(vectors) == len(rows)
    return vectors


def assert_same_vectors(
    actual: Vectors, expected: Vectors, tolerance: float = 1e-9
) -> None:
    """Assert that the ids match and their vectors are element-wise equal within ``tolerance``."""
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected],
        list(expected.values()),
        rtol=0,
        atol=tolerance,
    )


def run_concurrently(func: Callable, inputs: Collection) -> dict:
    """Map each input to its result using a thread pool. Jobs on tiny tables mostly wait, so this is much faster."""
    with ThreadPoolExecutor(4) as pool:
        return dict(zip(inputs, pool.map(func, inputs)))


@contextmanager
def sql_settings(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
