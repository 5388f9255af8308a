"""The network written out as in a textbook, sharing no code with the library."""

from pathlib import Path

import numpy as np
import pandas as pd


def sigmoid(values):
    return 0.5 + 0.5 * np.tanh(values / 2)


def run_network(weights: dict, days: np.ndarray) -> np.ndarray:
    """Outputs by day, sequence and label, for inputs by day, sequence and feature."""
    layers = sorted({name.split("_")[0] for name in weights if name.startswith("lstm")})
    hidden = {}
    cell = dict.fromkeys(layers, 0.0)
    outputs = []
    for values in days:
        for layer in layers:
            z = (
                values @ weights[f"{layer}_wx"].T
                + weights[f"{layer}_bx"].T
                + weights[f"{layer}_bh"].T
            )
            if layer in hidden:
                z = z + hidden[layer] @ weights[f"{layer}_wh"].T
            i, f, g, o = np.split(z, 4, axis=1)
            cell[layer] = sigmoid(f) * cell[layer] + sigmoid(i) * np.tanh(g)
            values = hidden[layer] = sigmoid(o) * np.tanh(cell[layer])
        for dense in range(1, 5):
            values = (
                values @ weights[f"dense{dense}_w"].T + weights[f"dense{dense}_b"].T
            )
            values = np.maximum(values, 0) if dense < 4 else values
        outputs.append(values)
    return np.array(outputs)


def gradient_step(
    weights: dict, inputs: np.ndarray, labels: np.ndarray, rate: float
) -> dict:
    """A one-layer network after one step of descent on the mean absolute error of one-step sequences."""
    z = inputs @ weights["lstm1_wx"].T + weights["lstm1_bx"].T + weights["lstm1_bh"].T
    i, _, g, o = (
        gate(part)
        for gate, part in zip(
            (sigmoid, sigmoid, np.tanh, sigmoid), np.split(z, 4, axis=1)
        )
    )
    squashed = np.tanh(i * g)
    layers = [o * squashed]
    for dense in range(1, 5):
        values = (
            layers[-1] @ weights[f"dense{dense}_w"].T + weights[f"dense{dense}_b"].T
        )
        layers.append(np.maximum(values, 0) if dense < 4 else values)

    slope, gradients = np.sign(layers[4] - labels[:, None]) / len(labels), {}
    for dense in range(4, 0, -1):
        gradients[f"dense{dense}_w"], gradients[f"dense{dense}_b"] = (
            slope.T @ layers[dense - 1],
            slope.sum(0)[:, None],
        )
        slope = (
            slope
            @ weights[f"dense{dense}_w"]
            * (layers[dense - 1] > 0 if dense > 1 else 1)
        )
    at_cell = slope * o * (1 - squashed**2)
    at_z = np.hstack(
        [
            at_cell * g * i * (1 - i),
            0 * i,
            at_cell * i * (1 - g**2),
            slope * squashed * o * (1 - o),
        ]
    )
    gradients |= {
        "lstm1_wx": at_z.T @ inputs,
        "lstm1_bx": at_z.sum(0)[:, None],
        "lstm1_bh": at_z.sum(0)[:, None],
    }
    return {
        name: tensor - rate * gradients.get(name, 0) for name, tensor in weights.items()
    }


class TextbookModel:
    """A model of a catalog, read with pandas; by default the newest."""

    def __init__(self, data_dir: str, version: int | None = None):
        versions = pd.read_parquet(Path(data_dir, "model_versions.parquet")).set_index(
            "model_version"
        )
        self.version = version or versions.index.max()
        self.description = versions.loc[self.version]
        self.features = list(self.description.feature_names)
        tensors = pd.read_parquet(Path(data_dir, "model_weights.parquet"))
        self.weights = {
            row.tensor: row.weights.reshape(row.n_rows, row.n_cols)
            for row in tensors[tensors.model_version == self.version].itertuples()
        }

    def inputs(self, rows: pd.DataFrame, scale: bool = True) -> np.ndarray:
        values = rows[self.features].to_numpy(float)
        q1 = self.description.feature_q1
        q3 = self.description.feature_q3
        return (
            np.nan_to_num((values - q1) / np.where(q3 == q1, np.nan, q3 - q1))
            if scale
            else values
        )

    def score(self, rows: pd.DataFrame) -> np.ndarray:
        """Each row on its own."""
        return run_network(self.weights, self.inputs(rows)[None]).ravel()

    def forecast(self, days: pd.DataFrame, scale: bool = True) -> np.ndarray:
        """The rows as one sequence."""
        return run_network(self.weights, self.inputs(days, scale)[:, None]).ravel()
