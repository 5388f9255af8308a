"""The arithmetic that one task does on one batch of rows.

With F features, the network is a stack of LSTM layers of H = 25 F units, followed by four dense
layers of widths F, H, F and the number of labels, with a ReLU after each of the first three.
Gates are stored in the order input, forget, candidate, output.

The time goes into passes over arrays of H columns. A layer therefore keeps its arrays from batch to batch and
overwrites them, so that they stay in the processor's cache, and adds H biases within its matrix product.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, reduce
from operator import iadd
from typing import NamedTuple

import numpy as np

HIDDEN_PER_FEATURE = 25
GATES = 4
DENSE_LAYERS = 4
LSTM_BIASES = 2

Weights = dict[str, np.ndarray]
Shapes = dict[str, tuple[int, int]]

# Takes the loss's slope at a layer's output, fills in the layer's gradients, and returns the slope at its input.
# It uses up the activations of the latest batch, so it can be called once after each.
Backward = Callable[[np.ndarray, Weights], np.ndarray | None]

# Takes a batch, and returns its predictions and the way back through all layers.
Tracer = Callable[[np.ndarray], tuple[np.ndarray, Backward]]

# Small enough for a batch's activations to stay in the processor's cache.
ROWS_PER_CHUNK = 64

CACHE_LINE_BYTES = 64

# With AVX-512, OpenBLAS does a product of up to this many multiplications without first copying its factors.
_SMALL_PRODUCT = 1_000_000
_AVX_512 = {"AVX512_SKX", "X86_V4"}
_ROWS_PER_BLOCK = 12


class Layer(NamedTuple):
    """A layer for batches of one size. What either function returns is overwritten by the next batch."""

    forward: Callable[[np.ndarray], np.ndarray]
    backward: Backward


def tensor_shapes(n_features: int, n_labels: int, lstm_layers: int) -> Shapes:
    """Name and shape of every tensor; a bias has one column."""
    hidden = HIDDEN_PER_FEATURE * n_features
    shapes = {}
    for layer in range(1, lstm_layers + 1):
        columns = {
            "wx": n_features if layer == 1 else hidden,
            "wh": hidden,
            "bx": 1,
            "bh": 1,
        }
        shapes |= {
            f"lstm{layer}_{part}": (GATES * hidden, width)
            for part, width in columns.items()
        }
    widths = (hidden, n_features, hidden, n_features, n_labels)
    for layer in range(1, DENSE_LAYERS + 1):
        shapes |= {
            f"dense{layer}_w": (widths[layer], widths[layer - 1]),
            f"dense{layer}_b": (widths[layer], 1),
        }
    return shapes


def init_weights(shapes: Shapes, rng: np.random.Generator) -> Weights:
    """Uniform starting weights, scaled to keep the signal's variance from layer to layer (He et al., 2015)."""

    def bound(name: str) -> float:
        layer, part = name.split("_")
        matrix = {"b": "w", "bx": "wh", "bh": "wh"}.get(part, part)
        return np.sqrt({"w": 6, "wx": 3}.get(part, 1) / shapes[f"{layer}_{matrix}"][1])

    return {
        name: rng.uniform(-1, 1, shape) * bound(name) for name, shape in shapes.items()
    }


def tanh(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """tanh by way of exp, which NumPy computes several times faster. An overflow saturates correctly."""
    result = _logistic(np.multiply(values, -2, out=out), height=2)
    result -= 1
    return result


def activate_gates(sums: np.ndarray) -> np.ndarray:
    """Turn each gate's sums into its values, in place: tanh for the candidate, second from last, else the sigmoid."""
    candidate = sums[-2]
    candidate *= 2
    _logistic(np.negative(sums, out=sums), height=1)
    candidate *= 2
    candidate -= 1
    return sums


def _logistic(negated: np.ndarray, height: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        np.exp(negated, out=negated)
    negated += 1
    return np.divide(height, negated, out=negated)


def append_bias_inputs(values: np.ndarray, count: int) -> np.ndarray:
    """The rows followed by ``count`` ones, which meet a layer's biases in its matrix product."""
    padded = np.empty((len(values), values.shape[1] + count), values.dtype)
    padded[:, :-count], padded[:, -count:] = values, 1
    return padded


def allocate_aligned(
    dtype: np.dtype | str, *shape: int, fill: float | np.ndarray = 0
) -> np.ndarray:
    """An array that begins on a cache line, so that no vector instruction straddles two."""
    size = math.prod(shape) * np.dtype(dtype).itemsize
    memory = np.empty(size + CACHE_LINE_BYTES, np.uint8)
    values = (
        memory[-memory.ctypes.data % CACHE_LINE_BYTES :][:size]
        .view(dtype)
        .reshape(shape)
    )
    values[...] = fill
    return values


def blocked_matmul(left: np.ndarray, right: np.ndarray, out: np.ndarray) -> np.ndarray:
    """``left @ right``, a few rows at a time where that is faster: a batch is too thin to repay copying a matrix."""
    *_, n_rows, depth = left.shape
    instructions = np.show_config("dicts")["SIMD Extensions"].get("found", ())
    if _ROWS_PER_BLOCK * depth * right.shape[
        -1
    ] > _SMALL_PRODUCT or _AVX_512.isdisjoint(instructions):
        return np.matmul(left, right, out)
    whole = n_rows - n_rows % _ROWS_PER_BLOCK

    def bands(rows: np.ndarray) -> np.ndarray:
        return rows[..., :whole, :].reshape(
            *rows.shape[:-2], whole // _ROWS_PER_BLOCK, _ROWS_PER_BLOCK, rows.shape[-1]
        )

    np.matmul(bands(left), right[..., None, :, :], bands(out))
    np.matmul(left[..., whole:, :], right, out[..., whole:, :])
    return out


def transposed(values: np.ndarray) -> np.ndarray:
    """A copy with the last two axes swapped in memory."""
    return allocate_aligned(values.dtype, *values.mT.shape, fill=values.mT)


def dense_head(weights: Weights, n_rows: int) -> Layer:
    """From the last LSTM layer's output to the predictions, which are a new array for every batch."""
    w1, w2, w3, w4 = (
        weights[f"dense{layer}_w"] for layer in range(1, DENSE_LAYERS + 1)
    )
    b1, b3, b4 = (weights[f"dense{layer}_b"].T for layer in (1, 3, 4))
    (narrow, wide), precision, inputs = w1.shape, w1.dtype, None
    first, third = (allocate_aligned(precision, n_rows, narrow) for _ in range(2))
    second, fired = allocate_aligned(precision, n_rows, wide), allocate_aligned(
        "bool", n_rows, wide
    )
    padded, ones = allocate_aligned(
        precision, n_rows, narrow + 1, fill=1
    ), allocate_aligned(precision, n_rows, 1, fill=1)
    # NumPy vectorises the maximum of two arrays, but not that of an array and a number.
    narrow_zeros, wide_zeros = np.zeros_like(first), allocate_aligned(precision, wide)

    def forward(values: np.ndarray) -> np.ndarray:
        nonlocal inputs
        inputs = values
        padded[:, :-1] = np.maximum(
            np.add(np.matmul(values, w1.T, first), b1, first), narrow_zeros, out=first
        )
        np.maximum(np.matmul(padded, weights["dense2"], second), wide_zeros, out=second)
        np.maximum(
            np.add(np.matmul(second, w3.T, third), b3, third), narrow_zeros, out=third
        )
        return third @ w4.T + b4

    def backward(slope: np.ndarray, gradients: Weights) -> np.ndarray:
        np.matmul(slope.T, third, gradients["dense4_w"])
        np.matmul(slope.T, ones, gradients["dense4_b"])
        slope = np.multiply(slope @ w4, np.sign(third, third), third)
        np.matmul(slope.T, second, gradients["dense3_w"])
        np.matmul(slope.T, ones, gradients["dense3_b"])
        np.greater(second, 0.0, fired)
        np.multiply(np.matmul(slope, w3, second), fired, second)
        np.matmul(padded.T, second, gradients["dense2"])
        slope = np.multiply(np.matmul(second, w2, third), np.sign(first, first), first)
        np.matmul(slope.T, inputs, gradients["dense1_w"])
        np.matmul(slope.T, ones, gradients["dense1_b"])
        return np.matmul(slope, w1, second)

    return Layer(forward, backward)


def _dropout(share: float, rng: np.random.Generator) -> Layer:
    kept = None

    def forward(values: np.ndarray) -> np.ndarray:
        nonlocal kept
        kept = (rng.random(values.shape, np.float32) >= share) * (
            1 / values.dtype.type(1 - share)
        )
        return values * kept

    return Layer(forward, lambda slope, _: np.multiply(slope, kept, slope))


def input_gradients(
    weights: Weights,
    layer: int,
    padded: np.ndarray,
    gate_slopes: np.ndarray,
    gradients: Weights,
) -> np.ndarray | None:
    """Fill in the gradients of an LSTM layer's input weights and biases, and pass the slope to the layer below."""
    if layer == 1:
        np.matmul(padded.T, gate_slopes, gradients["lstm1"])
        return None
    inputs = transposed(padded)
    below = np.zeros_like(inputs[:-LSTM_BIASES])
    part = np.empty_like(inputs[:-LSTM_BIASES])
    for matrix, slopes, gradient in zip(
        weights[f"lstm{layer}_wx"], gate_slopes, gradients[f"lstm{layer}"]
    ):
        blocked_matmul(inputs, slopes, gradient)
        below += blocked_matmul(matrix.T, transposed(slopes), part)
    return transposed(below)


@dataclass(frozen=True)
class RowNetwork:
    """The network when every row is a sequence of one step.

    From a zero state the recurrent weights and the forget gate have no effect and get no gradient.
    Leaving them out shrinks a one-layer network about sixteenfold, and only this smaller part
    travels to the tasks, as one flat vector of parameters.
    """

    n_features: int
    n_labels: int
    lstm_layers: int

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """The tensors that make up the parameter vector; those of an LSTM layer have a leading axis of gates."""
        shapes = {}
        for name, (rows, columns) in tensor_shapes(
            self.n_features, self.n_labels, self.lstm_layers
        ).items():
            if name.startswith("dense"):
                shapes[name] = rows, columns
            elif gates := self._used_gates(name):
                shapes[name] = len(gates), rows // GATES, columns
        return shapes

    def _used_gates(self, name: str) -> list[int]:
        return [] if name.endswith("_wh") else [0, 2, 3]

    def _locate(self, weights: Weights, name: str) -> tuple[np.ndarray, list[int]]:
        """A full tensor as a stack of blocks, and which of these the parameter vector holds."""
        if name.startswith("dense"):
            return weights[name].reshape(1, -1), [0]
        return weights[name].reshape(GATES, -1), self._used_gates(name)

    def flatten(self, weights: Weights) -> np.ndarray:
        """The parameter vector of a model's full weights."""
        parameters = np.empty(
            sum(map(math.prod, self.shapes().values())),
            np.result_type(*weights.values()),
        )
        views = self.views(parameters)
        for name, shape in self.shapes().items():
            blocks, used = self._locate(weights, name)
            views[name][...] = blocks[used].reshape(shape)
        return parameters

    def views(self, parameters: np.ndarray) -> Weights:
        """The vector's tensors by name, sharing its memory.

        A layer of H units is also there under its own name, as one matrix with a row per input and per bias.
        """
        shapes, views, taken = self.shapes(), {}, 0

        def take(*shape: int) -> np.ndarray:
            nonlocal taken
            start, taken = taken, taken + math.prod(shape)
            return parameters[start:taken].reshape(shape)

        lstm = {
            f"lstm{layer}": ("wx", "bx", "bh")
            for layer in range(1, self.lstm_layers + 1)
        }
        for layer, (matrix, *biases) in (lstm | {"dense2": ("w", "b")}).items():
            *gates, units, width = shapes[f"{layer}_{matrix}"]
            views[layer] = take(*gates, width + len(biases), units)
            parts = np.split(
                views[layer].mT, range(width, width + len(biases)), axis=-1
            )
            views |= {
                f"{layer}_{name}": part for name, part in zip((matrix, *biases), parts)
            }
        return views | {
            name: take(*shape) for name, shape in shapes.items() if name not in views
        }

    def restore(self, parameters: np.ndarray, weights: Weights) -> Weights:
        """The full weights with the vector written back; those given are not changed."""
        restored = weights | {name: weights[name].copy() for name in self.shapes()}
        views = self.views(parameters)
        for name in self.shapes():
            blocks, used = self._locate(restored, name)
            blocks[used] = views[name].reshape(len(used), -1)
        return restored

    def predict(self, parameters: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """One row of predictions per row of inputs, in the parameters' precision and without dropout.

        The last chunk is filled up, because a matrix product of another shape can differ in its last digit.
        """
        trace = self.tracer(
            self.views(
                allocate_aligned(parameters.dtype, len(parameters), fill=parameters)
            )
        )
        n_chunks = max(1, math.ceil(len(inputs) / ROWS_PER_CHUNK))
        chunks = np.resize(
            inputs.astype(parameters.dtype, copy=False),
            (n_chunks, ROWS_PER_CHUNK, self.n_features),
        )
        return np.concatenate([trace(chunk)[0] for chunk in chunks], dtype=np.float64)[
            : len(inputs)
        ]

    def trace(
        self,
        weights: Weights,
        values: np.ndarray,
        dropout: float = 0.0,
        rng: np.random.Generator | None = None,
    ) -> tuple[np.ndarray, Backward]:
        """Predictions for a batch, and the function that takes the loss's slope back through the layers."""
        return self.tracer(weights, dropout, rng)(values)

    def tracer(
        self,
        weights: Weights,
        dropout: float = 0.0,
        rng: np.random.Generator | None = None,
    ) -> Tracer:
        """``trace`` for one batch after another in the same memory. It sees changes to the weights' values."""

        @cache
        def layers_for(n_rows: int) -> list[Layer]:
            layers = []
            for layer in range(1, self.lstm_layers + 1):
                if layer > 1 and dropout:
                    layers.append(_dropout(dropout, rng))
                layers.append(self._lstm(weights, layer, n_rows))
            return [*layers, dense_head(weights, n_rows)]

        def trace(values: np.ndarray) -> tuple[np.ndarray, Backward]:
            layers = layers_for(len(values))
            for layer in layers:
                values = layer.forward(values)

            def backward(slope: np.ndarray, gradients: Weights) -> None:
                for layer in reversed(layers):
                    slope = layer.backward(slope, gradients)

            return values, backward

        return trace

    def _lstm(self, weights: Weights, layer: int, n_rows: int) -> Layer:
        matrices = weights[f"lstm{layer}"]
        (n_gates, width, units), precision = matrices.shape, matrices.dtype
        padded = allocate_aligned(precision, n_rows, width, fill=1)
        scaled = allocate_aligned(precision, n_rows, width)
        admit, candidate, emit = gates = allocate_aligned(
            precision, n_gates, n_rows, units
        )
        squashed, outputs = (
            allocate_aligned(precision, n_rows, units) for _ in range(2)
        )
        to_admit, to_candidate, to_emit = matrices
        one, two, minus_two = (np.array(number, precision) for number in (1, 2, -2))

        @np.errstate(over="ignore")
        def forward(inputs: np.ndarray) -> np.ndarray:
            """The sigmoid is 1 / (1 + exp(-x)), and tanh is 2 / (1 + exp(-2 x)) - 1."""
            padded[:, :-LSTM_BIASES] = inputs
            np.negative(padded, scaled)
            np.divide(
                one,
                np.add(np.exp(np.matmul(scaled, to_emit, emit), emit), one, emit),
                emit,
            )
            np.divide(
                one,
                np.add(np.exp(np.matmul(scaled, to_admit, admit), admit), one, admit),
                admit,
            )
            np.matmul(np.add(scaled, scaled, scaled), to_candidate, candidate)
            finish_tanh(candidate)
            finish_tanh(
                np.multiply(
                    np.multiply(admit, candidate, squashed), minus_two, squashed
                )
            )
            return np.multiply(emit, squashed, outputs)

        def finish_tanh(values: np.ndarray) -> None:
            np.subtract(
                np.divide(two, np.add(np.exp(values, values), one, values), values),
                one,
                values,
            )

        def backward(slope: np.ndarray, gradients: Weights) -> np.ndarray | None:
            """Each gate's values give way to the slope at its sums."""
            by_output = np.multiply(outputs, slope, outputs)
            slope *= emit
            np.multiply(np.subtract(one, emit, emit), by_output, emit)
            slope -= np.multiply(squashed, by_output, squashed)
            slope *= admit
            by_cell = np.multiply(slope, candidate, squashed)
            np.multiply(np.subtract(one, admit, admit), by_cell, admit)
            np.subtract(slope, np.multiply(candidate, by_cell, candidate), candidate)
            return input_gradients(weights, layer, padded, gates, gradients)

        return Layer(forward, backward)
