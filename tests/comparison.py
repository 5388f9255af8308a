"""Helpers for comparing results with expected rows, ignoring row order and floating-point noise."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB, with every Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def run_queries_concurrently(
    spark: SparkSession, data_dir: str, *queries: Callable
) -> Callable[[Callable], pa.Table]:
    """Run small queries concurrently to save time; return a function that gets a query's rows or raises its error."""
    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }
    return lambda query: futures[query].result()


def _to_arrow_table(data: DataFrame | pd.DataFrame | pa.Table) -> pa.Table:
    if isinstance(data, DataFrame):
        return data.toArrow()
    return (
        pa.Table.from_pandas(data, preserve_index=False)
        if isinstance(data, pd.DataFrame)
        else data
    )


def _to_comparable(value, digits: int) -> tuple:
    if isinstance(value, list | tuple):
        return 3, [_to_comparable(item, digits) for item in value]
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.{digits}g}"))
    return (0, 0) if value is None else (2, value)


def _sort_key(row: tuple) -> tuple:
    """Return a key that sorts by rounded values first, so floating-point noise only breaks ties."""
    return _to_comparable(row, 9), _to_comparable(row, 17)


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same columns and rows, including duplicates, in any order."""
    actual, expected = _to_arrow_table(actual), _to_arrow_table(expected)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    columns = actual.column_names
    actual_rows, expected_rows = (
        list(zip(*(table[name].to_pylist() for name in columns)))
        for table in (actual, expected)
    )
    if sorted(map(repr, actual_rows)) == sorted(map(repr, expected_rows)):
        return
    pairs = zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    )
    mismatches = [pair for pair in pairs if not _values_match(*pair, tolerance)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows of {columns} differ, first {mismatches[0]}"


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_approx_quantile(
    values: pd.Series, actual: float, quantile: float, tolerance: float
) -> None:
    """Assert that ``actual`` is one of the values and its rank is within tolerance * n + 1 of quantile * n."""
    sorted_values = np.sort(values.dropna())
    ranks = np.flatnonzero(np.isclose(sorted_values, actual, rtol=1e-9, atol=0)) + 1
    assert (
        np.abs(ranks - quantile * len(sorted_values)).min()
        <= tolerance * len(sorted_values) + 1
    )


def assert_beats_median_baseline(
    df: pd.DataFrame, prediction_col: str, label_col: str = "close_price"
) -> None:
    """Assert an exact 80/20 train/test split, and a test MAE at most 70% of the training-median baseline's."""
    train, test = (df[df.split == split] for split in ("train", "test"))
    assert (len(train), len(test)) == (len(df) - len(df) // 5, len(df) // 5)
    assert np.isfinite(df[prediction_col]).all()
    assert (test[prediction_col] - test[label_col]).abs().mean() <= 0.7 * (
        train[label_col].median() - test[label_col]
    ).abs().mean()
