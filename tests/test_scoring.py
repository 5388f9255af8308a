"""Tests for scoring and evaluating saved models against the reference network and pandas."""

import numpy as np
import pandas as pd
import pytest

from equity_engine.plans import evaluation
from equity_engine.plans.preparation_sql import FEATURE_ROWS, KEYED_FEATURE_ROWS
from equity_engine.plans.retraining import republish_models
from equity_engine.sources.tables import Table
from equity_engine.streaming.monitoring import stream_model_error
from tests.comparison import (
    assert_approx_quantile,
    assert_same_rows,
    run_sql,
    run_queries_concurrently,
)
from tests.textbook import ReferenceModel, forward_pass


@pytest.fixture(scope="module")
def models(odd_dir):
    versions = pd.read_parquet(f"{odd_dir}/model_versions.parquet").model_version
    return [ReferenceModel(odd_dir, version) for version in sorted(versions)]


def score(odd_dir: str, model: ReferenceModel) -> pd.DataFrame:
    pdf = run_sql(odd_dir, KEYED_FEATURE_ROWS).to_pandas()
    pdf = pdf.assign(
        prediction=model.score(pdf),
        model_version=model.version,
        trade_month=pdf.trade_date.str[:7],
    )
    return pdf.assign(
        error=(pdf.prediction - pdf.close_price).abs(),
        label=pdf.close_price.replace(0, np.nan),
    )


@pytest.fixture(scope="module")
def scored(odd_dir, models):
    return score(odd_dir, models[-1])


@pytest.fixture(scope="module")
def result_of(spark, odd_dir):
    return run_queries_concurrently(
        spark,
        odd_dir,
        evaluation.score_feature_rows,
        evaluation.evaluate_custom_loss,
        evaluation.approx_error_quantiles,
        evaluation.compare_model_versions,
        evaluation.feature_ablation,
        republish_models,
        stream_model_error,
    )


def test_predictions_match_reference_model(result_of, scored):
    expected = scored[["symbol", "trade_date", "close_price", "prediction"]]
    assert_same_rows(result_of(evaluation.score_feature_rows), expected)


def test_holdout_metrics(spark, odd_dir, folder, models, scored):
    holdout = scored[
        scored.trade_date > f"{models[-1].description.registered_at:%Y-%m-%d}"
    ]
    rollup_input = pd.concat([holdout, holdout.assign(symbol=None)])
    expected = (
        rollup_input.assign(
            ratio=(100 * rollup_input.prediction / rollup_input.label).abs(),
            is_zero=rollup_input.close_price == 0,
        )
        .groupby("symbol", dropna=False, as_index=False)
        .agg(
            n_rows=("error", "size"),
            zero_labels=("is_zero", "sum"),
            loss=("error", "mean"),
            accuracy=("ratio", "mean"),
            mean_prediction=("prediction", "mean"),
            mean_label=("close_price", "mean"),
        )
    )
    (features_df, model), metrics_table = evaluation.load_features_and_model(
        spark, odd_dir
    ), Table(spark, folder)
    assert_same_rows(
        evaluation.evaluate_since_registration(features_df, model, metrics_table),
        expected,
    )
    assert metrics_table.read()["model_version", "n_rows"].collect() == [
        (models[-1].version, len(holdout))
    ]


def test_losses_by_year(result_of, scored):
    error = scored.error
    losses = {
        "absolute": error,
        "squared": error**2,
        "huber": np.where(error <= 1, error**2 / 2, error - 0.5),
        "relative": error / scored.label.abs(),
    }
    losses_pdf = pd.DataFrame(
        {"trade_year": scored.trade_date.str[:4].astype(int), **losses}
    )
    groups = losses_pdf.melt("trade_year", var_name="loss_name").groupby(
        ["trade_year", "loss_name"], as_index=False
    )
    assert_same_rows(
        result_of(evaluation.evaluate_custom_loss),
        groups.value.agg(n_rows="count", loss="mean"),
    )


def test_error_quantiles(result_of, scored):
    actual = result_of(evaluation.approx_error_quantiles).to_pandas().to_records()
    assert {row.trade_month: row.n_rows for row in actual} == scored.groupby(
        "trade_month"
    ).size().to_dict()
    for row in actual:
        for percentile in (50, 90, 99):
            errors = scored.error[scored.trade_month == row.trade_month]
            assert_approx_quantile(
                errors, row[f"p{percentile}"], percentile / 100, 1e-3
            )


def test_versions_are_ranked_per_symbol(result_of, odd_dir, models):
    expected = (
        pd.concat(score(odd_dir, model) for model in reversed(models))
        .groupby(["symbol", "model_version"], sort=False, as_index=False)
        .agg(
            n_rows=("error", "size"),
            loss=("error", "mean"),
            worst_error=("error", "max"),
            mean_prediction=("prediction", "mean"),
        )
    )
    expected["loss_rank"] = (
        expected.loss.round(6).groupby(expected.symbol).rank(method="first").astype(int)
    )
    assert_same_rows(result_of(evaluation.compare_model_versions), expected)


def test_ablation(result_of, odd_dir, models):
    pdf = run_sql(odd_dir, FEATURE_ROWS).to_pandas()
    model = models[-1]

    def compute_ablated_loss(feature):
        inputs = model.inputs(pdf) * [name != feature for name in model.features]
        return np.abs(
            forward_pass(model.weights, inputs[None]).ravel() - pdf.close_price
        ).mean()

    expected = pd.DataFrame(
        {
            "feature": model.features,
            "n_rows": len(pdf),
            "base_loss": compute_ablated_loss(None),
        }
    )
    expected["ablated_loss"] = expected.feature.map(compute_ablated_loss)
    assert_same_rows(result_of(evaluation.feature_ablation), expected)


def test_ablation_plan_has_single_predict_call(spark, odd_dir, capsys):
    evaluation.feature_ablation(spark, odd_dir).explain("formatted")
    assert capsys.readouterr().out.count("predict(") == 1


def test_republishing_models_preserves_predictions(result_of, odd_dir, models):
    pdf = run_sql(odd_dir, FEATURE_ROWS).to_pandas()
    expected = pd.DataFrame(
        {
            "model_version": model.version,
            **model.description[["model_name", "lstm_layers", "feature_names"]],
            "n_parameters": sum(tensor.size for tensor in model.weights.values()),
            "n_rows": len(pdf),
            **pd.Series(model.score(pdf))
            .agg(["mean", "min", "max"])
            .add_suffix("_prediction"),
        }
        for model in models
    )
    assert_same_rows(result_of(republish_models), expected)


def test_streamed_monthly_errors(result_of, scored):
    expected = scored.groupby(["symbol", "trade_month"], as_index=False).agg(
        n_rows=("error", "size"),
        n_days=("trade_date", "nunique"),
        loss=("error", "mean"),
        worst_error=("error", "max"),
    )
    assert_same_rows(result_of(stream_model_error), expected)
