"""Tests for the linear baseline and for fine-tuning, retraining and promoting saved models."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from equity_engine.model import per_symbol
from equity_engine.model.linear import fit_lad_regression
from equity_engine.model.registry import Registry, load_served_model
from equity_engine.model.shards import Shards
from equity_engine.model.training import TrainingSettings, untrained_model
from equity_engine.operators.samples import with_samples
from equity_engine.operators.scaling import Quartiles
from equity_engine.plans import retraining
from equity_engine.plans.preparation import stored_feature_rows
from equity_engine.plans.preparation_sql import EXACTLY_SCALED_ROWS, FEATURE_ROWS
from equity_engine.sources.tables import Table
from equity_engine.workspace import map_concurrently, materialize, create_small_df
from tests.comparison import assert_same_rows, run_sql, to_sorted_tuples
from tests.textbook import ReferenceModel, gradient_step


def compute_holdout_mae(pdf: pd.DataFrame, prediction_col: str) -> float:
    return (pdf[prediction_col] - pdf.close_price)[pdf.split == "test"].abs().mean()


def test_fine_tuning_starts_from_saved_weights_and_registers_final_weights(
    spark, odd_dir, folder
):
    reference_model = ReferenceModel(odd_dir)
    features_pdf = run_sql(odd_dir, FEATURE_ROWS).to_pandas()
    registry = Registry(spark, folder)
    model = load_served_model(spark, odd_dir)
    first_step, _, last_step = retraining.fine_tune(
        stored_feature_rows(spark, odd_dir), model, registry, steps=2
    ).collect()
    assert first_step.loss == pytest.approx(
        np.abs(reference_model.score(features_pdf) - features_pdf.close_price).mean()
    )

    tuned_model = registry.load(model.name, model.version + 1)
    reference_model.weights = tuned_model.weights
    assert tuned_model.quartiles == model.quartiles
    assert (
        last_step.mean_prediction
        == pytest.approx(reference_model.score(features_pdf).mean())
        and last_step.loss < first_step.loss
    )


def test_skewed_symbol_matches_sequential_sgd_regardless_of_segment_size(spark, folder):
    rng = np.random.default_rng(0)
    quartiles = Quartiles(("a", "b", "c"), (0.0,) * 3, (1.0,) * 3)
    row_counts = {"HOT": 10_500, "WARM": 1_300, "ONE": 1}
    settings = replace(retraining.PER_SYMBOL_SETTINGS, epochs=2)
    records = [
        (symbol, str(n), *rng.normal(1, 1, 4).tolist())
        for symbol, n_rows in row_counts.items()
        for n in range(n_rows)
    ]
    df = create_small_df(
        spark,
        records,
        "symbol string, trade_date string, a double, b double, c double, close_price double",
    )
    df, model = materialize(df, "rows"), untrained_model(quartiles, settings)

    def run_fine_tuning(segment_size: int) -> pd.DataFrame:
        return retraining.fine_tune_per_symbol(
            df, model, f"{folder}/{segment_size}", settings, segment_size
        ).toPandas()

    unsegmented_pdf, *segmented_pdfs = map_concurrently(
        spark, run_fine_tuning, (20_000, 4_000, 1_000)
    ).values()
    for segmented_pdf in segmented_pdfs:
        assert_same_rows(segmented_pdf, unsegmented_pdf)

    schedule_pdf = (
        with_samples(df, quartiles)
        .select("*", F.inline(per_symbol.build_epoch_schedule(settings)))
        .toPandas()
    )
    expected_weights = model.weights
    train_pdf = unsegmented_pdf.query("symbol == 'HOT' and split == 'train'")
    for _, epoch_pdf in (
        schedule_pdf.merge(train_pdf).sort_values("turn").groupby("epoch_no")
    ):
        for batch in (
            epoch_pdf[start : start + 64] for start in range(0, len(epoch_pdf), 64)
        ):
            expected_weights = gradient_step(
                expected_weights,
                np.stack(batch.features),
                batch.close_price.to_numpy(),
                0.001,
            )
    saved_model = retraining.load_symbol_model(spark, f"{folder}/1000", "HOT")
    for name, tensor in expected_weights.items():
        np.testing.assert_allclose(
            saved_model.weights[name], tensor, atol=1e-9, err_msg=name
        )
    with pytest.raises(KeyError, match="ODD"):
        retraining.load_symbol_model(spark, f"{folder}/1000", "ODD")


def test_linear_fit_raises_when_not_converged(spark):
    samples_df = spark.range(50).selectExpr(
        "array(double(id)) AS features", "array(sqrt(id)) AS labels"
    )
    with Shards(samples_df, 1) as shards, pytest.raises(
        ArithmeticError, match="2 passes"
    ):
        fit_lad_regression(shards, 1, max_passes=2)


@pytest.mark.parametrize(("learning_rate", "promoted"), [(0.0, False), (0.01, True)])
def test_registers_model_only_if_strictly_better(
    spark, odd_dir, folder, learning_rate, promoted
):
    model = load_served_model(spark, odd_dir)
    registry = Registry(spark, folder)
    settings = TrainingSettings(
        epochs=1, learning_rate=learning_rate, precision="float64", shards=1
    )
    result_df = retraining.retrain_and_promote(
        stored_feature_rows(spark, odd_dir), model, registry, settings
    )
    assert to_sorted_tuples(result_df.select("promoted").distinct()) == [(promoted,)]
    assert registry.versions(model.name) == [model.version + 1] * promoted
    assert Table(spark, folder, "challenges").read().count() == 2


@pytest.mark.parametrize("precision", ["float64", "float32"])
def test_small_symbol_models_are_stored_compactly_without_shuffle(
    spark, folder, capsys, precision
):
    rng = np.random.default_rng(0)
    quartiles = Quartiles(("a", "b", "c"), (0.0,) * 3, (1.0,) * 3)
    settings = replace(retraining.PER_SYMBOL_SETTINGS, precision=precision)
    values = rng.normal(1, 1, (20, 4))
    records = [("A", f"{n:02}", *row) for n, row in enumerate(values.tolist())]
    df = create_small_df(
        spark,
        records,
        "symbol string, trade_date string, a double, b double, c double, close_price double",
    )
    scored_df = retraining.fine_tune_per_symbol(
        df, untrained_model(quartiles, settings), folder, settings
    )
    scored_df.explain()
    assert "Exchange" not in capsys.readouterr().out

    saved_model = retraining.load_symbol_model(spark, folder, "A")
    parameters = saved_model.row_network().flatten(saved_model.weights)
    predictions = scored_df.toPandas().sort_values("trade_date").own_prediction
    np.testing.assert_array_equal(
        predictions, saved_model.row_network().predict(parameters, values[:, :3])[:, 0]
    )
    stored_deltas = Table(spark, folder, "symbol_models").read().first().changes
    assert len(stored_deltas) < 0.85 * parameters.astype(precision).nbytes


def test_fine_tuning_matches_reference_step_without_sorting_by_hash(
    spark, folder, monkeypatch
):
    values = np.random.default_rng(0).normal(size=(5_000, 3))
    df = create_small_df(
        spark, values.tolist(), "a double, b double, close_price double"
    )
    df = materialize(df.repartition(5), "features")
    model = replace(
        untrained_model(
            Quartiles(("a", "b"), (0.0, 0.0), (1.0, 1.0)), TrainingSettings()
        ),
        version=1,
    )
    monkeypatch.delattr("equity_engine.model.shards.random_key")
    registry = Registry(spark, folder)
    loss_curve_df = retraining.fine_tune(
        df, model, registry, steps=1, learning_rate=0.1
    )
    assert to_sorted_tuples(loss_curve_df["step_no", "n_rows"]) == [
        (0, 5_000),
        (1, 5_000),
    ]
    expected = gradient_step(model.weights, values[:, :2], values[:, 2], 0.1)
    for name, tensor in registry.load(model.name, 2).weights.items():
        np.testing.assert_allclose(
            tensor, expected[name], rtol=0, atol=1e-12, err_msg=name
        )
