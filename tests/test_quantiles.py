"""Tests for exact and approximate quantiles against a sort-based reference."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from equity_engine.operators.quantiles import (
    QUARTILES,
    select_quantiles,
    select_uniform_quantile,
)
from equity_engine.plans.audits import (
    approx_quartiles_by_year,
    approx_raw_table_profile,
)
from equity_engine.plans.preparation import prepare
from equity_engine.plans.preparation_sql import FEATURE_ROWS, FEATURES
from equity_engine.workspace import create_small_df
from tests.comparison import assert_approx_quantile, assert_same_rows, run_sql

FRACTIONS = (Fraction(0), *QUARTILES, Fraction(4, 5), Fraction(1))


def exact_quantile(values, fraction: Fraction) -> float:
    sorted_values = sorted(
        value for value in values if value is not None and not math.isnan(value)
    )
    return sorted_values[max(math.ceil(len(sorted_values) * fraction), 1) - 1]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.floats(), max_size=40))
def test_quantiles_are_exact_for_arbitrary_doubles(spark, values):
    values = [*values, 1.0]
    actual = select_quantiles(
        create_small_df(spark, zip(values), "x double"), ["x"], FRACTIONS
    )
    assert [quantile.value for quantile in actual] == [
        exact_quantile(values, fraction) for fraction in FRACTIONS
    ]


@pytest.fixture(scope="module")
def crowded():
    rng = np.random.default_rng(1)
    return pd.DataFrame(
        {
            "year": rng.integers(0, 2, 3_000).astype("int32"),
            "neighbours": 1 + rng.integers(0, 500, 3_000) * np.finfo(float).eps,
            "tailed": rng.standard_cauchy(3_000) ** 5,
            "mostly_zero": np.where(
                rng.random(3_000) < 0.7, 0.0, 1e9 + rng.random(3_000)
            ),
        }
    )


def test_grouped_quantiles_are_exact_after_multiple_refinement_passes(spark, crowded):
    actual = select_quantiles(
        spark.createDataFrame(crowded),
        list(crowded)[1:],
        FRACTIONS,
        by=F.col("year"),
        parts=8,
    )
    assert len(actual) == 2 * 3 * len(FRACTIONS)
    for quantile in actual:
        values = crowded[crowded.year == quantile.group][quantile.column]
        assert quantile.value == exact_quantile(values, quantile.fraction)
        assert (quantile.below, quantile.equal) == (
            (values < quantile.value).sum(),
            (values == quantile.value).sum(),
        )


def test_approx_quantiles_are_within_tolerance(spark, crowded):
    for quantile in select_quantiles(
        spark.createDataFrame(crowded),
        list(crowded),
        QUARTILES,
        tolerance=0.02,
        parts=8,
    ):
        assert_approx_quantile(
            crowded[quantile.column], quantile.value, float(quantile.fraction), 0.02
        )


def test_prepare_scales_features_by_approx_quartiles(spark, sample_dir, folder):
    scaled_df, quartiles = prepare(spark, sample_dir, folder)
    expected = run_sql(sample_dir, FEATURE_ROWS).to_pandas()
    assert quartiles.features == FEATURES
    for name, q1, q3 in zip(FEATURES, quartiles.q1, quartiles.q3):
        assert_approx_quantile(expected[name], q1, 0.25, 1e-4)
        assert_approx_quantile(expected[name], q3, 0.75, 1e-4)
        expected[name] = (
            ((expected[name] - q1) / (q3 - q1)).fillna(0) if q3 > q1 else 0.0
        )
    assert_same_rows(scaled_df, expected)


def test_quartiles_by_year_are_cumulative(spark, sample_dir):
    features = run_sql(sample_dir, FEATURE_ROWS).to_pandas()
    years = pd.to_datetime(features.epoch_seconds, unit="s").dt.year
    actual = approx_quartiles_by_year(spark, sample_dir).collect()
    assert len(actual) == years.nunique() * len(FEATURES)
    for row in actual:
        values = features[years <= row.through_year][row.feature]
        assert row.n_values == values.count()
        assert_approx_quantile(values, row.q1, 0.25, 1e-3)
        assert_approx_quantile(values, row.q3, 0.75, 1e-3)


def test_column_profiles(spark, odd_dir):
    actual = approx_raw_table_profile(spark, odd_dir).collect()
    assert len(actual) == 57
    for row in actual:
        values = pd.read_parquet(f"{odd_dir}/{row.kind}.parquet")[row.column_name]
        assert (row.total_rows, row.missing_rows) == (len(values), values.isna().sum())
        assert row.distinct_values == pytest.approx(values.nunique(), rel=0.05)


@pytest.mark.parametrize("power", [1, 0.1, 10])
def test_uniform_quantile_is_exact_for_uniform_and_skewed_values(spark, power):
    values = (np.random.default_rng(0).random(5_000) ** power).tolist()
    actual = select_uniform_quantile(
        create_small_df(spark, zip(values), "x double"), "x", Fraction(4, 5)
    )
    assert actual[3:] == (exact_quantile(values, Fraction(4, 5)), 5_000, 3_999, 1)
