"""The recurrent network for daily sequences, which carries LSTM state from one day to the next.

A company's financial statements stay constant over a forecast and only the date changes. A sequence is
therefore defined by its first day's inputs and an increment, ``drift``, added for each subsequent day.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import islice
from typing import NamedTuple

import numpy as np

from equity_engine.model.network import (
    GATES,
    HIDDEN_PER_FEATURE,
    LSTM_BIASES,
    Backward,
    Layer,
    RowNetwork,
    Tracer,
    Weights,
    activate_gates,
    allocate_aligned,
    blocked_matmul,
    dense_head,
    input_gradients,
    tanh,
    transposed,
    append_bias_inputs,
)

# Up to this many sequences, separate matrix-vector products are faster than one matrix product.
_SMALL_BATCH_THRESHOLD = 5
_SEQUENCES_PER_BATCH = 64
_DAYS_PER_CHUNK = 512


class PredictionChunk(NamedTuple):
    """Concatenated predictions from ``first_day`` on, with ``lengths[i]`` days for sequence index ``sequences[i]``."""

    sequences: np.ndarray
    first_day: int
    lengths: np.ndarray
    predictions: np.ndarray


def _lstm_step(
    recurrent_weights: np.ndarray,
    preactivations: np.ndarray,
    hidden: np.ndarray,
    cell: np.ndarray,
) -> tuple:
    """Return a layer's next hidden state, cell state and tanh(cell). Activates ``preactivations`` in place."""
    if len(hidden) <= _SMALL_BATCH_THRESHOLD:
        preactivations += np.matvec(recurrent_weights[:, None], hidden)
    elif hidden.any():
        preactivations += blocked_matmul(
            recurrent_weights,
            transposed(hidden),
            np.empty(preactivations.mT.shape, preactivations.dtype),
        ).mT
    in_gate, forget_gate, candidate, out_gate = activate_gates(preactivations)
    cell = forget_gate * cell
    cell += in_gate * candidate
    cell_tanh = tanh(cell)
    return out_gate * cell_tanh, cell, cell_tanh


@dataclass(frozen=True)
class SequenceNetwork(RowNetwork):
    """A network that uses all tensors. In training, each row represents ``steps`` days, with labels for each day."""

    drift: tuple[float, ...]
    steps: int = 1

    def _used_gates(self, name: str) -> list[int]:
        return list(range(GATES))

    def unroll(
        self, parameters: np.ndarray, initial_inputs: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the daily predictions for short sequences, concatenated in input order."""
        starts = np.cumsum(lengths) - lengths
        predictions = np.empty((lengths.sum(), self.n_labels))
        for sequence_indices, first_day, counts, values in self.stretches(
            parameters, initial_inputs, lengths, _DAYS_PER_CHUNK
        ):
            offsets = (
                starts[sequence_indices] + first_day - (np.cumsum(counts) - counts)
            )
            predictions[np.repeat(offsets, counts) + np.arange(len(values))] = values
        return predictions

    def stretches(
        self,
        parameters: np.ndarray,
        initial_inputs: np.ndarray,
        lengths: np.ndarray,
        days_per_chunk: int,
    ) -> Iterator[PredictionChunk]:
        """Yield predictions for sequences of any length, in chunks of at most ``days_per_chunk`` days per sequence.

        An empty sequence appears in exactly one chunk. Sequences of similar length are batched together,
        so that each day costs one matrix product per batch.
        """
        weights = self.views(parameters)
        batch_size = _SEQUENCES_PER_BATCH
        for batch_indices in np.split(
            np.argsort(-lengths), range(batch_size, len(lengths), batch_size)
        ):
            daily_predictions = self._lockstep(
                weights, initial_inputs[batch_indices], lengths[batch_indices]
            )
            for first_day in range(
                0, lengths[batch_indices].max(initial=1), days_per_chunk
            ):
                sequence_indices = batch_indices[
                    np.maximum(lengths[batch_indices], 1) > first_day
                ]
                counts = np.minimum(
                    lengths[sequence_indices] - first_day, days_per_chunk
                )
                chunk = np.empty(
                    (len(sequence_indices), counts.max(initial=0), self.n_labels)
                )
                for day, values in enumerate(islice(daily_predictions, days_per_chunk)):
                    chunk[: len(values), day] = values
                yield PredictionChunk(
                    sequence_indices,
                    first_day,
                    counts,
                    chunk[np.arange(chunk.shape[1]) < counts[:, None]],
                )

    def _lockstep(
        self, weights: Weights, initial_inputs: np.ndarray, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each day's predictions for the active sequences. Sequences must be sorted by descending length."""
        dtype = weights["dense1_w"].dtype
        daily_increments = np.array(self.drift)
        zeros = np.zeros((len(lengths), HIDDEN_PER_FEATURE * self.n_features), dtype)
        states = dict.fromkeys(range(1, self.lstm_layers + 1), (zeros, zeros))
        get_head = lru_cache(maxsize=1)(partial(dense_head, weights))
        for day in range(lengths.max(initial=0)):
            n_active = np.count_nonzero(lengths > day)
            values = (initial_inputs[:n_active] + day * daily_increments).astype(
                dtype, copy=False
            )
            for layer, (hidden, cell) in states.items():
                preactivations = (
                    append_bias_inputs(values, LSTM_BIASES) @ weights[f"lstm{layer}"]
                )
                values, cell, _ = _lstm_step(
                    weights[f"lstm{layer}_wh"],
                    preactivations,
                    hidden[:n_active],
                    cell[:n_active],
                )
                states[layer] = values, cell
            yield get_head(n_active).forward(values)

    def tracer(
        self,
        weights: Weights,
        dropout: float = 0.0,
        rng: np.random.Generator | None = None,
    ) -> Tracer:
        trace_time_major = super().tracer(weights, dropout, rng)

        def trace(values: np.ndarray) -> tuple[np.ndarray, Backward]:
            batch_size = len(values)
            daily_inputs = (
                values
                + np.outer(np.arange(self.steps), self.drift).astype(values.dtype)[
                    :, None
                ]
            )
            daily_predictions, backward = trace_time_major(
                daily_inputs.reshape(-1, self.n_features)
            )

            def backward_batch_major(grad: np.ndarray, gradients: Weights) -> None:
                backward(
                    grad.reshape(batch_size, self.steps, -1)
                    .swapaxes(0, 1)
                    .reshape(daily_predictions.shape),
                    gradients,
                )

            return (
                daily_predictions.reshape(self.steps, batch_size, -1)
                .swapaxes(0, 1)
                .reshape(batch_size, -1),
                backward_batch_major,
            )

        return trace

    def _lstm(self, weights: Weights, layer: int, n_rows: int) -> Layer:
        recurrent_weights = weights[f"lstm{layer}_wh"]
        dtype, hidden_size, batch_size = (
            recurrent_weights.dtype,
            recurrent_weights.shape[1],
            n_rows // self.steps,
        )
        gates = allocate_aligned(dtype, self.steps, GATES, batch_size, hidden_size)
        grad_gates = allocate_aligned(dtype, GATES, n_rows, hidden_size)
        # Index 0 holds the zero initial state.
        hidden, cells, cell_tanh = allocate_aligned(
            dtype, 3, self.steps + 1, batch_size, hidden_size
        )
        recurrent_weights_t, grad_step_gates_t = allocate_aligned(
            dtype, hidden_size, GATES * hidden_size
        ), allocate_aligned(dtype, GATES, hidden_size, batch_size)
        padded = None

        def forward(inputs: np.ndarray) -> np.ndarray:
            nonlocal padded
            padded = append_bias_inputs(inputs, LSTM_BIASES)
            for day, values in enumerate(
                padded.reshape(self.steps, batch_size, -1), start=1
            ):
                preactivations = np.matmul(
                    values, weights[f"lstm{layer}"], gates[day - 1]
                )
                hidden[day], cells[day], cell_tanh[day] = _lstm_step(
                    recurrent_weights, preactivations, hidden[day - 1], cells[day - 1]
                )
            return hidden[1:].reshape(n_rows, hidden_size)

        def backward(grad: np.ndarray, gradients: Weights) -> np.ndarray | None:
            for gate_weights, block in zip(
                recurrent_weights, np.split(recurrent_weights_t, GATES, axis=1)
            ):
                block[...] = gate_weights.T
            grad_from_next_day = allocate_aligned(dtype, hidden_size, batch_size)
            grad_cell = allocate_aligned(dtype, batch_size, hidden_size)
            for day in range(self.steps, 0, -1):
                day_slice = slice((day - 1) * batch_size, day * batch_size)
                (in_gate, forget_gate, candidate, out_gate), grad_step_gates = (
                    gates[day - 1],
                    grad_gates[:, day_slice],
                )
                grad_hidden = grad[day_slice] + grad_from_next_day.T
                grad_cell += grad_hidden * (out_gate - hidden[day] * cell_tanh[day])
                grad_candidate = grad_cell * in_gate
                grad_cell *= forget_gate
                np.multiply(grad_candidate * candidate, 1 - in_gate, grad_step_gates[0])
                np.multiply(
                    grad_cell * cells[day - 1], 1 - forget_gate, grad_step_gates[1]
                )
                np.multiply(
                    grad_candidate, 1 - candidate * candidate, grad_step_gates[2]
                )
                np.multiply(grad_hidden * hidden[day], 1 - out_gate, grad_step_gates[3])
                if day > 1:
                    grad_step_gates_t[...] = grad_step_gates.mT
                    blocked_matmul(
                        recurrent_weights_t,
                        grad_step_gates_t.reshape(-1, batch_size),
                        grad_from_next_day,
                    )
            previous_hidden = hidden[1:-1].reshape(-1, hidden_size)
            np.matmul(
                grad_gates[:, batch_size:].mT,
                previous_hidden,
                gradients[f"lstm{layer}_wh"],
            )
            return input_gradients(weights, layer, padded, grad_gates, gradients)

        return Layer(forward, backward)
