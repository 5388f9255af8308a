"""Tests for the correctness and memory usage of gradient descent on a single shard."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from equity_engine.model import shards, training
from equity_engine.model.network import RowNetwork, init_weights, tensor_shapes
from equity_engine.model.training import (
    TrainingSettings,
    train_shard_epoch,
    take_steps,
    untrained_model,
)
from equity_engine.model.transport import to_arrays
from equity_engine.operators.ranking import POSITION
from equity_engine.operators.scaling import Quartiles
from tests.textbook import gradient_step

MODEL = untrained_model(
    Quartiles(tuple("abcdefghijkl"), (0.0,) * 12, (1.0,) * 12), TrainingSettings()
)
NETWORK = MODEL.row_network()
INITIAL_WEIGHTS = NETWORK.flatten(MODEL.weights)


def make_random_samples(n_samples: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    return rng.normal(size=(n_samples, 12)), rng.normal(size=(n_samples, 1))


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_large_batch_matches_reference_step_with_bounded_memory():
    features, labels = make_random_samples(1_500)
    (_, small_batch_peak), ((trained_parameters, _), large_batch_peak) = (
        measure_peak_memory(
            take_steps,
            NETWORK,
            INITIAL_WEIGHTS,
            features,
            labels,
            TrainingSettings(batch_size=size),
            None,
        )
        for size in (64, 1_000)
    )
    assert large_batch_peak < 2 * small_batch_peak

    expected = MODEL.weights
    for batch in (slice(1_000), slice(1_000, None)):
        expected = gradient_step(expected, features[batch], labels[batch, 0], 0.01)
    for name, tensor in NETWORK.restore(trained_parameters, MODEL.weights).items():
        np.testing.assert_allclose(
            tensor, expected[name], rtol=0, atol=1e-12, err_msg=name
        )


def test_epoch_copies_shard_only_for_shuffling():
    features, labels = make_random_samples(100_000)
    arrow_table = pa.table(
        {
            POSITION: np.arange(len(labels)),
            "features": to_arrays(features),
            "labels": to_arrays(labels),
        }
    )
    packed_shards = list(shards._pack_shards(iter(arrow_table.to_batches(10_000))))

    def run_epoch():
        [shard] = shards._unpack_shards(packed_shards)
        train_shard_epoch(NETWORK, INITIAL_WEIGHTS, shard, TrainingSettings(), 0)
        return shard

    shard, peak_bytes = measure_peak_memory(run_epoch)
    assert peak_bytes < 2 * features.nbytes
    np.testing.assert_array_equal(shard.features, features)
    np.testing.assert_array_equal(shard.labels, labels)


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("precision", ["float64", "float32"])
@pytest.mark.parametrize(
    ("n_features", "n_labels", "size"),
    [(12, 3, 64), (15, 1, 64), (16, 2, 7), (3, 1, 2)],
)
def test_single_layer_fast_path_matches_general_path_exactly(
    monkeypatch, n_features, n_labels, size, precision
):
    network = RowNetwork(n_features, n_labels, 1)
    rng = np.random.default_rng(1)
    initial_parameters = network.flatten(
        init_weights(tensor_shapes(n_features, n_labels, 1), rng)
    ).astype(precision)
    features = rng.normal(size=(149, n_features))
    labels = rng.normal(size=(149, n_labels))
    features[3, 0], labels[5, 0] = 1e12, np.nan
    args = (
        network,
        initial_parameters,
        features,
        labels,
        TrainingSettings(batch_size=size, precision=precision),
        None,
    )

    with monkeypatch.context() as patch:
        patch.delattr(RowNetwork, "tracer")
        trained_parameters, predictions = take_steps(*args)
    assert all(
        delta.any()
        for delta in network.views(trained_parameters - initial_parameters).values()
    )

    monkeypatch.setattr(training, "is_single_layer", lambda _: False)
    expected_parameters, expected_predictions = take_steps(*args)
    np.testing.assert_array_equal(trained_parameters, expected_parameters, strict=True)
    np.testing.assert_array_equal(predictions, expected_predictions, strict=True)
