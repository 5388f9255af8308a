"""Tests for distributed training: numerical correctness on small datasets, holdout accuracy, and restarts."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator

from equity_engine.model import training as descent
from equity_engine.model import transport
from equity_engine.model.estimators import PriceRegressor, QuartileScaler
from equity_engine.model.registry import (
    Registry,
    load_catalog,
    load_served_model,
    model_from_frame,
    model_to_frame,
)
from equity_engine.model.shards import Shards, shard_count
from equity_engine.model.training import (
    TrainingSettings,
    train_full_batch,
    get_training_history,
    run_epochs,
    shard_samples,
    train,
    untrained_model,
)
from equity_engine.operators.samples import with_samples
from equity_engine.operators.scaling import Quartiles
from equity_engine.plans.preparation import prepare
from equity_engine.plans.preparation_sql import FEATURE_ROWS
from equity_engine.sources import files
from equity_engine.sources.tables import Table
from equity_engine.workspace import create_small_df
from tests.comparison import assert_same_rows
from tests.textbook import forward_pass

UNIT_QUARTILES = Quartiles(("a", "b", "c"), (0.0,) * 3, (1.0,) * 3)
FAST_SETTINGS = TrainingSettings(epochs=2, batch_size=16, shards=3)
INPUTS = np.random.default_rng(0).normal(size=(300, 3))
CLOSES = 3 + 2 * INPUTS[:, 0]


@pytest.fixture(scope="module")
def rows(spark):
    records = np.column_stack([INPUTS, CLOSES]).tolist()
    return create_small_df(
        spark, records, "a double, b double, c double, close_price double"
    )


@pytest.fixture
def start():
    return untrained_model(UNIT_QUARTILES, FAST_SETTINGS)


@pytest.fixture(scope="module")
def clean_folder(spark, odd_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("clean"))
    prepare(spark, odd_dir, path)
    return path


def with_dead_layer(model):
    """Return a copy of the model with a dead ReLU layer that always outputs zero."""
    return replace(
        model,
        weights={
            **model.weights,
            "dense3_b": np.full_like(model.weights["dense3_b"], -1e9),
        },
    )


def lose_power(*_):
    raise OSError("power cut")


def assert_same_weights(left, right, tolerance=0.0):
    assert left.weights.keys() == right.weights.keys()
    for name, tensor in left.weights.items():
        np.testing.assert_allclose(
            tensor, right.weights[name], rtol=0, atol=tolerance, err_msg=name
        )


def test_tree_aggregation_sums_all_shards(rows):
    with Shards(
        with_samples(rows, UNIT_QUARTILES), count=11, batch_size=8, fan_in=3
    ) as shards:
        total = shards.total(
            lambda factors, shard: shard.features.sum(axis=0) * factors, np.arange(3.0)
        )
    np.testing.assert_allclose(total, INPUTS.sum(axis=0) * np.arange(3.0))


def test_full_batch_step_matches_finite_difference_gradient(rows, start):
    def compute_loss(weights):
        return np.abs(forward_pass(weights, INPUTS[None]).ravel() - CLOSES).mean()

    with shard_samples(
        rows, start, len(INPUTS), replace(FAST_SETTINGS, shards=4)
    ) as shards:
        updated, metrics = train_full_batch(shards, start, steps=1, learning_rate=0.5)
        averaged = train(
            shards,
            start,
            replace(FAST_SETTINGS, epochs=1, batch_size=1_000, learning_rate=0.5),
        )
    assert [step.loss for step in metrics] == pytest.approx(
        [compute_loss(start.weights), compute_loss(updated.weights)]
    )
    assert_same_weights(averaged, updated, 1e-12)
    for name, tensor in start.weights.items():
        delta = np.random.default_rng(1).normal(size=tensor.shape) * 1e-8
        loss_diff = (
            compute_loss({**start.weights, name: tensor + delta})
            - compute_loss({**start.weights, name: tensor - delta})
        ) / 2
        assert ((tensor - updated.weights[name]) / 0.5 * delta).sum() == pytest.approx(
            loss_diff, rel=1e-3, abs=1e-15
        )


def test_training_depends_on_seed_but_not_partitioning(rows, start):
    def train_model(df, **overrides):
        with shard_samples(df, start, len(INPUTS), FAST_SETTINGS) as shards:
            return train(shards, start, replace(FAST_SETTINGS, **overrides))

    baseline = train_model(rows)
    assert_same_weights(baseline, train_model(rows.repartition(5)))
    assert get_training_history(baseline) != get_training_history(
        train_model(rows, seed=1)
    )
    epoch_stats = [
        (epoch.n_rows, epoch.mean_label) for epoch in get_training_history(baseline)
    ]
    assert epoch_stats == [(300, pytest.approx(CLOSES.mean()))] * 2


def test_shard_count_depends_only_on_data_size():
    assert [shard_count(n_rows, 14) for n_rows in (0, 5_000, 10**6, 2**30)] == [
        1,
        3,
        8,
        4_096,
    ]


def test_training_raises_if_every_initialization_yields_constant_predictions(
    rows, start, monkeypatch
):
    monkeypatch.setattr(
        descent,
        "untrained_model",
        lambda *args: with_dead_layer(untrained_model(*args)),
    )
    with shard_samples(
        rows, start, len(INPUTS), FAST_SETTINGS
    ) as shards, pytest.raises(ArithmeticError, match="5 random"):
        train(shards, with_dead_layer(start), replace(FAST_SETTINGS, epochs=1))


def test_training_reinitializes_weights_after_constant_predictions(rows, start):
    dead_relu_model = with_dead_layer(start)
    with shard_samples(rows, dead_relu_model, len(INPUTS)) as shards:
        model = train(shards, dead_relu_model, FAST_SETTINGS)
    assert (
        model.training["draw"] > 0
        and len(get_training_history(model)) == FAST_SETTINGS.epochs
    )
    assert np.ptp(forward_pass(model.weights, INPUTS[None])) > 0


def test_training_raises_on_divergence(rows, start):
    with shard_samples(rows, start, len(INPUTS)) as shards, pytest.raises(
        FloatingPointError, match="learning rate"
    ):
        train(
            shards,
            start,
            replace(FAST_SETTINGS, learning_rate=1e30, precision="float32"),
        )


def test_evicted_shards_are_recomputed_deterministically(spark, rows, start):
    with shard_samples(rows, start, len(INPUTS), FAST_SETTINGS) as shards:
        expected = train(shards, start, FAST_SETTINGS)
        for actual in run_epochs(shards, start, FAST_SETTINGS):
            spark.catalog.clearCache()
    assert_same_weights(actual, expected)


def test_stages_work_in_saved_spark_ml_pipeline(rows, folder):
    stages = [
        QuartileScaler(inputCols=UNIT_QUARTILES.features),
        PriceRegressor(inputCols=UNIT_QUARTILES.features, maxIter=4, batchSize=4),
    ]
    pipeline_model = Pipeline(stages=stages).fit(rows)
    pipeline_model.save(f"{folder}/fitted")
    scored_df = PipelineModel.load(f"{folder}/fitted").transform(rows)
    assert_same_rows(scored_df, pipeline_model.transform(rows))
    mae = RegressionEvaluator(labelCol="close_price", metricName="mae").evaluate(
        scored_df
    )
    assert mae < 0.5 * np.abs(CLOSES - np.median(CLOSES)).mean()


def test_registered_model_round_trips_and_cannot_be_overwritten(spark, folder, start):
    registry = Registry(spark, folder)
    model = replace(start, name="../odd name")
    loaded = registry.register(model, registry.next_version(model.name, above=3))
    assert_same_weights(loaded, model)
    assert (loaded.name, loaded.version, loaded.quartiles, loaded.training) == (
        model.name,
        4,
        UNIT_QUARTILES,
        model.training,
    )
    assert (
        registry.next_version(model.name) == 5
        and len(list(Path(folder).iterdir())) == 1
    )
    with pytest.raises(FileExistsError):
        registry.register(model, 4)


def test_rejects_corrupt_or_oversized_models(spark, start, odd_dir):
    model_df = model_to_frame(spark, start)
    with pytest.raises(ValueError, match="dense2_w"):
        model_from_frame(model_df.where("tensor != 'dense2_w'"))
    with pytest.raises(ValueError, match="shape"):
        model_from_frame(model_df.withColumn("n_rows", model_df.n_rows + 1))
    max_parameters = max(model.n_parameters for model in load_catalog(spark, odd_dir))
    try:
        spark.conf.set(transport.MAX_PARAMETERS_SETTING, max_parameters)
        assert len(load_catalog(spark, odd_dir)) == 3
        spark.conf.set(transport.MAX_PARAMETERS_SETTING, 100)
        with pytest.raises(ValueError, match="limit"):
            start.predictor(spark)
    finally:
        spark.conf.unset(transport.MAX_PARAMETERS_SETTING)


def test_interrupted_promotion_keeps_serving_previous_model(
    spark, folder, start, monkeypatch
):
    registry = Registry(spark, folder)
    registry.serve(registry.register(start, 1))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(files, "move", lose_power)
        registry.serve(replace(start, version=2))
    assert load_served_model(spark, folder).version == 1


def test_logged_epoch_processes_each_row_once(spark, rows, start):
    rows_processed = spark.sparkContext.accumulator(0)
    original_gradient = FAST_SETTINGS.loss.slope
    step_logs = {}

    def counting_gradient(predictions, labels):
        rows_processed.add(len(labels))
        return original_gradient(predictions, labels)

    settings = replace(
        FAST_SETTINGS, loss=replace(FAST_SETTINGS.loss, slope=counting_gradient)
    )
    with shard_samples(rows, start, len(INPUTS), settings) as shards:
        train(shards, start, settings, on_steps=step_logs.setdefault)
    assert [steps_df.count() for steps_df in step_logs.values()] == [
        len(INPUTS)
    ] * FAST_SETTINGS.epochs
    assert rows_processed.value == len(INPUTS) * FAST_SETTINGS.epochs


def test_constant_prediction_check_short_circuits_when_first_shard_varies(
    spark, rows, start, monkeypatch
):
    rows_processed = spark.sparkContext.accumulator(0)

    class CountingNetwork(type(start.row_network())):
        def predict(self, parameters, inputs):
            rows_processed.add(len(inputs))
            return super().predict(parameters, inputs)

    monkeypatch.setattr(type(start), "row_network", lambda _: CountingNetwork(3, 1, 1))
    with shard_samples(rows, start, len(INPUTS), FAST_SETTINGS) as shards:
        assert not descent.has_constant_predictions(shards, start)
        assert rows_processed.value < len(INPUTS) / 2
        assert descent.has_constant_predictions(shards, with_dead_layer(start))
        assert rows_processed.value >= len(INPUTS)
