"""The network's arithmetic, against the textbook form and against finite differences."""

import tracemalloc

import numpy as np
import pytest

from equity_engine.model.network import (
    RowNetwork,
    banded_product,
    random_weights,
    tensor_shapes,
)
from equity_engine.model.recurrence import SequenceNetwork
from tests.textbook import run_network

FEATURES, LABELS = 4, 2
DRIFT = (0.0, 0.3, 0.0, 0.0)


@pytest.fixture(params=[1, 2])
def layers(request):
    return request.param


@pytest.fixture
def weights(layers):
    return random_weights(
        tensor_shapes(FEATURES, LABELS, layers), np.random.default_rng(3)
    )


@pytest.fixture
def inputs():
    return np.random.default_rng(4).normal(size=(200, FEATURES))


def test_the_number_of_parameters():
    assert (
        sum(rows * columns for rows, columns in tensor_shapes(9, 1, 1).values())
        == 218_728
    )


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("size", [1, 1e12])
def test_rows_score_as_in_the_textbook(layers, weights, inputs, size):
    network = RowNetwork(FEATURES, LABELS, layers)
    expected = run_network(weights, size * inputs[None])[0]
    assert np.ptp(expected, axis=0).all()
    np.testing.assert_allclose(
        network.predict(network.flatten(weights), size * inputs), expected, atol=1e-12
    )


def test_sequences_of_mixed_lengths_run_as_in_the_textbook(layers, weights, inputs):
    network = SequenceNetwork(FEATURES, LABELS, layers, DRIFT)
    lengths = np.arange(200) % 5
    lengths[7] = 40
    days = (
        first + np.outer(np.arange(length), DRIFT)
        for first, length in zip(inputs, lengths)
        if length
    )
    expected = np.concatenate(
        [run_network(weights, sequence[:, None])[:, 0] for sequence in days]
    )
    np.testing.assert_allclose(
        network.unroll(network.flatten(weights), inputs, lengths), expected, atol=1e-12
    )


def test_single_rows_leave_the_recurrent_weights_and_the_forget_gate_alone(
    layers, weights
):
    network = RowNetwork(FEATURES, LABELS, layers)
    restored = network.restore(network.flatten(weights) + 1, weights)
    np.testing.assert_array_equal(restored["lstm1_wh"], weights["lstm1_wh"])
    np.testing.assert_allclose(
        (restored["lstm1_wx"] - weights["lstm1_wx"]).reshape(4, -1).mean(axis=1),
        [1, 0, 1, 1],
    )


@pytest.mark.parametrize("dropout", [0.0, 0.3])
@pytest.mark.parametrize("steps", [None, 5])
def test_gradients_match_finite_differences(layers, weights, inputs, steps, dropout):
    sizes = FEATURES, LABELS, layers
    network = SequenceNetwork(*sizes, DRIFT, steps) if steps else RowNetwork(*sizes)
    parameters = network.flatten(weights)
    rng = np.random.default_rng(5)

    def trace(vector):
        return network.trace(
            network.views(vector), inputs[:9], dropout, np.random.default_rng(6)
        )

    predictions, backward = trace(parameters)
    slope = rng.normal(size=predictions.shape)
    gradient = np.full_like(parameters, np.nan)
    backward(slope, network.views(gradient))
    for name, shape in network.shapes().items():
        nudge = np.zeros_like(parameters)
        network.views(nudge)[name][...] = rng.normal(size=shape) * 1e-7
        change = (
            (trace(parameters + nudge)[0] - trace(parameters - nudge)[0]) * slope
        ).sum() / 2
        assert change != 0 and gradient @ nudge == pytest.approx(
            change, rel=1e-4, abs=0
        ), name


def test_training_sees_the_same_sequences_as_forecasting(layers, weights, inputs):
    network = SequenceNetwork(FEATURES, LABELS, layers, DRIFT, steps=6)
    parameters = network.flatten(weights)
    traced, _ = network.trace(network.views(parameters), inputs[:3])
    np.testing.assert_allclose(
        traced.ravel(), network.unroll(parameters, inputs[:3], np.full(3, 6)).ravel()
    )


@pytest.mark.parametrize(("layers", "wide_arrays"), [(1, 1), (2, 5)])
def test_further_batches_reuse_the_memory_of_the_first_and_nothing_else(
    layers, wide_arrays
):
    network = RowNetwork(12, 1, layers)
    rng = np.random.default_rng(7)
    parameters = network.flatten(random_weights(tensor_shapes(12, 1, layers), rng))
    (earlier, batch), slope = rng.normal(size=(2, 64, 12)), rng.normal(size=(64, 1))
    gradient, expected_gradient = np.empty((2, len(parameters)))
    expected, backward = network.trace(network.views(parameters), batch)
    backward(slope, network.views(expected_gradient))

    trace = network.tracer(network.views(parameters))
    gradients = network.views(gradient)
    trace(earlier)[1](slope, gradients)
    tracemalloc.start()
    predictions, backward = trace(batch)
    backward(slope, gradients)
    _, allocated = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert allocated < wide_arrays * 64 * 300 * 8
    np.testing.assert_array_equal(predictions, expected)
    np.testing.assert_array_equal(gradient, expected_gradient)


@pytest.mark.parametrize("n_rows", [5, 24, 302])
def test_a_banded_product_is_the_plain_one(n_rows):
    rng = np.random.default_rng(8)
    left = rng.normal(size=(3, n_rows, 20))
    right = rng.normal(size=(20, 7))
    np.testing.assert_allclose(
        banded_product(left, right, np.full((3, n_rows, 7), np.nan)),
        left @ right,
        atol=1e-12,
    )


def test_a_further_batch_of_sequences_takes_no_new_memory_for_its_history():
    network = SequenceNetwork(FEATURES, 1, 1, DRIFT, steps=32)
    rng = np.random.default_rng(9)
    parameters = network.flatten(random_weights(tensor_shapes(FEATURES, 1, 1), rng))
    (earlier, batch), slope = rng.normal(size=(2, 16, FEATURES)), rng.normal(
        size=(16, 32)
    )
    gradient, expected_gradient = np.empty((2, len(parameters)))
    network.trace(network.views(parameters), batch)[1](
        slope, network.views(expected_gradient)
    )

    trace = network.tracer(network.views(parameters))
    gradients = network.views(gradient)
    trace(earlier)[1](slope, gradients)
    tracemalloc.start()
    trace(batch)[1](slope, gradients)
    _, allocated = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert allocated < 32 * 16 * 100 * 8
    np.testing.assert_array_equal(gradient, expected_gradient)
