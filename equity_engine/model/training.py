"""Data-parallel training with parameter averaging.

In each epoch, every shard runs stochastic gradient descent (SGD) on its own rows from the same
starting weights, and the results are averaged, weighted by row count (McDonald, Hall and Mann, 2010).
Each epoch therefore takes one Spark stage. With a single shard, this is equivalent to serial SGD.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from equity_engine.functions.numbers import precision_type
from equity_engine.model.losses import ABSOLUTE_ERROR, Loss
from equity_engine.model.network import (
    ROWS_PER_CHUNK,
    RowNetwork,
    allocate_aligned,
    init_weights,
    tensor_shapes,
)
from equity_engine.model.price_model import DEFAULT_NAME, PriceModel
from equity_engine.model.shards import Shard, Shards, shard_count
from equity_engine.model.single_layer import is_single_layer, steppers
from equity_engine.operators.samples import BATCH_SIZE, pack_columns
from equity_engine.operators.scaling import Quartiles
from equity_engine.schemas import LABEL

# Training fails once this many random initializations have ended in constant predictions.
MAX_INIT_ATTEMPTS = 5

# Callback that receives the epoch number and that epoch's step log.
StepListener = Callable[[int, DataFrame], None]

_STEP_LOG_SCHEMA = (
    "step_no int, slot_no int, logged_at timestamp_ntz, predicted double, actual double"
)


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters of a training run.

    ``precision`` applies to both training and the resulting model's predictions. ``shards`` overrides
    the default of ``shard_count``. Either way, a given seed produces the same model on any cluster.
    """

    epochs: int = 100
    batch_size: int = BATCH_SIZE
    shuffle: bool = True
    learning_rate: float = 0.01
    lstm_layers: int = 1
    lstm_dropout: float = 0.0
    loss: Loss = ABSOLUTE_ERROR
    seed: int = 0
    precision: str = "float64"
    shards: int | None = None

    def __post_init__(self):
        precision_type(self.precision)
        if (
            min(self.epochs, self.batch_size, self.lstm_layers) < 1
            or not 0 <= self.lstm_dropout < 1
        ):
            raise ValueError(
                "epochs, batch_size and lstm_layers must be positive, and lstm_dropout in [0, 1)"
            )

    def describe(self) -> dict[str, object]:
        """Return the settings as a serializable dict to save with the model."""
        return {**vars(self), "loss": self.loss.name}


DEFAULT_TRAINING_SETTINGS = TrainingSettings()


class EpochMetrics(NamedTuple):
    """Metrics for one epoch, computed from the predictions made before each batch's update.

    Accuracy is averaged over batches; the other metrics are averaged over rows.
    """

    epoch_no: int
    n_rows: int
    loss: float | None = None
    accuracy: float | None = None
    mean_prediction: float | None = None
    mean_label: float | None = None


def get_training_history(model: PriceModel) -> list[EpochMetrics]:
    """Return the metrics for each completed epoch of the model's training run."""
    return [EpochMetrics(*epoch) for epoch in model.training.get("history", ())]


def untrained_model(
    quartiles: Quartiles,
    settings: TrainingSettings,
    labels: Sequence[str] = (LABEL,),
    name: str = DEFAULT_NAME,
    draw: int = 0,
) -> PriceModel:
    """Create a randomly initialized model sized for the number of features."""
    n_layers = settings.lstm_layers
    rng = np.random.default_rng([settings.seed, draw])
    weights = init_weights(
        tensor_shapes(len(quartiles.features), len(labels), n_layers), rng
    )
    return PriceModel(
        weights,
        quartiles,
        tuple(labels),
        n_layers,
        settings.lstm_dropout,
        training={"draw": draw},
        name=name,
    )


def copy_for_training(model: PriceModel) -> PriceModel:
    """Return an unregistered copy of a model to warm-start a new training run."""
    return replace(
        model,
        version=None,
        registered_at=None,
        training={"parent_version": model.version},
    )


def shard_samples(
    df: DataFrame,
    model: PriceModel,
    n_rows: int,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
    *,
    scale: bool = True,
    mix: bool = True,
) -> Shards:
    """Pack the model's inputs and labels from ``df`` into shards. Only mini-batch training needs ``mix``."""
    samples_df = df.select(
        model.inputs(df, scale=scale).alias("features"),
        pack_columns(model.labels).alias("labels"),
    )
    n_shards = shard_count(
        n_rows, len(model.features) + len(model.labels), settings.shards
    )
    return Shards(samples_df, n_shards, settings.batch_size, mix=mix)


def train_shard_epoch(
    network: RowNetwork,
    parameters: np.ndarray,
    shard: Shard,
    settings: TrainingSettings,
    epoch_no: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Train one epoch on a shard. Return the updated parameters, and predictions and labels in training order."""
    rng = np.random.default_rng([settings.seed, epoch_no, shard.number])
    features, labels = shard.features, shard.labels
    if settings.shuffle:
        indices = rng.permutation(len(labels))
        features = features.take(indices, axis=0)
        labels = labels.take(indices, axis=0)
    return *take_steps(network, parameters, features, labels, settings, rng), labels


def take_steps(
    network: RowNetwork,
    parameters: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    settings: TrainingSettings,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Run mini-batch SGD in input order. Return the updated parameters and each row's pre-update prediction.

    A NaN label marks a non-trading day in a sequence and does not contribute to the loss.
    """
    precision = settings.precision
    batch_size = settings.batch_size
    features, parameters = features.astype(precision, copy=False), allocate_aligned(
        precision, len(parameters), fill=parameters
    )
    predictions = np.empty_like(labels)
    label_mask = ~np.isnan(labels)
    weights = network.views(parameters)
    batch_starts = range(0, len(labels), batch_size)
    all_labeled = label_mask.all()
    batch_rates = settings.learning_rate / np.add.reduceat(
        label_mask.sum(axis=1), batch_starts
    )

    def compute_loss_gradient(row_slice: slice, rate: float) -> np.ndarray:
        gradient = settings.loss.slope(predictions[row_slice], labels[row_slice]) * rate
        return (
            gradient if all_labeled else np.where(label_mask[row_slice], gradient, 0)
        ).astype(precision, copy=False)

    if is_single_layer(weights) and batch_size <= ROWS_PER_CHUNK:
        with steppers(weights) as get_stepper:
            for start, rate in zip(batch_starts, batch_rates):
                batch, stepper = slice(start, start + batch_size), get_stepper(
                    min(batch_size, len(labels) - start)
                )
                predictions[batch] = stepper.predict(features[batch])
                stepper.step(compute_loss_gradient(batch, rate))
        return parameters, predictions

    forward = network.tracer(weights, settings.lstm_dropout, rng)
    batch_grad, chunk_grad = (
        allocate_aligned(precision, len(parameters)) for _ in range(2)
    )
    batch_grad_views = network.views(batch_grad)
    chunk_grad_views = network.views(chunk_grad)
    # Accumulate gradients over cache-sized chunks. Dropout is sampled per batch, so it disables chunking.
    chunk_size = batch_size if settings.lstm_dropout else ROWS_PER_CHUNK
    for start, rate in zip(batch_starts, batch_rates):
        end = min(start + batch_size, len(labels))
        for chunk_start in range(start, end, chunk_size):
            chunk = slice(chunk_start, min(chunk_start + chunk_size, end))
            predictions[chunk], backward = forward(features[chunk])
            backward(
                compute_loss_gradient(chunk, rate),
                batch_grad_views if chunk_start == start else chunk_grad_views,
            )
            if chunk_start > start:
                batch_grad += chunk_grad
        parameters -= batch_grad
    return parameters, predictions


class _MetricTotals(NamedTuple):
    """Counts and sums that are aggregated across shards to compute an epoch's metrics."""

    rows: float
    labels: float
    batches: float
    loss: float
    accuracy: float
    prediction: float
    label: float

    def metrics(self, epoch_no: int) -> EpochMetrics:
        loss, prediction, label = (
            total / self.labels for total in (self.loss, self.prediction, self.label)
        )
        accuracy = self.accuracy / self.batches if self.batches else None
        return EpochMetrics(epoch_no, int(self.rows), loss, accuracy, prediction, label)


def _compute_metric_totals(
    predictions: np.ndarray, labels: np.ndarray, settings: TrainingSettings
) -> _MetricTotals:
    label_mask = ~np.isnan(labels)
    nonzero_mask = label_mask & (labels != 0)
    ratios = np.divide(
        100 * predictions, labels, out=np.zeros_like(labels), where=nonzero_mask
    )
    batch_starts = np.arange(0, len(labels), settings.batch_size)
    ratio_sums, ratio_counts = (
        np.add.reduceat(values.sum(axis=1), batch_starts)
        for values in (ratios, nonzero_mask)
    )
    accuracies = np.abs(ratio_sums[ratio_counts > 0] / ratio_counts[ratio_counts > 0])
    predicted = predictions[label_mask]
    actual = labels[label_mask]
    loss = settings.loss.value(predicted, actual).sum()
    return _MetricTotals(
        len(labels),
        len(actual),
        len(accuracies),
        loss,
        accuracies.sum(),
        predicted.sum(),
        actual.sum(),
    )


def _compute_epoch_sums(
    network: RowNetwork,
    settings: TrainingSettings,
    epoch_no: int,
    parameters: np.ndarray,
    shard: Shard,
) -> np.ndarray:
    return _pack_epoch_sums(
        *train_shard_epoch(network, parameters, shard, settings, epoch_no), settings
    )


def _pack_epoch_sums(
    parameters: np.ndarray,
    predictions: np.ndarray,
    labels: np.ndarray,
    settings: TrainingSettings,
) -> np.ndarray:
    return np.concatenate(
        [
            _compute_metric_totals(predictions, labels, settings),
            len(labels) * parameters.astype(np.float64),
        ]
    )


def _train_epoch_with_log(
    network: RowNetwork,
    settings: TrainingSettings,
    epoch_no: int,
    parameters: np.ndarray,
    shard: Shard,
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Like ``_compute_epoch_sums``, but also return a per-row log. Parallel batches get consecutive step numbers."""
    updated_parameters, predictions, labels = train_shard_epoch(
        network, parameters, shard, settings, epoch_no
    )
    batch_indices, slot_indices = np.divmod(
        np.arange(len(labels), dtype=np.int32), settings.batch_size
    )
    return _pack_epoch_sums(
        updated_parameters, predictions, labels, settings
    ), pa.record_batch(
        {
            "step_no": batch_indices * settings.shards
            + shard.number // settings.batch_size,
            "slot_no": slot_indices,
            "logged_at": pa.repeat(datetime.now(UTC).replace(tzinfo=None), len(labels)),
            "predicted": predictions[:, 0],
            "actual": labels[:, 0],
        }
    )


def run_epochs(
    shards: Shards,
    model: PriceModel,
    settings: TrainingSettings,
    network: RowNetwork | None = None,
    on_steps: StepListener | None = None,
) -> Iterator[PriceModel]:
    """Yield the model after each remaining epoch. Each model includes its history, so it can serve as a checkpoint.

    If ``on_steps`` is given, it receives the predictions logged during the training pass.
    """
    network = network or model.row_network()
    settings = replace(
        settings,
        lstm_layers=model.lstm_layers,
        lstm_dropout=model.lstm_dropout,
        shards=shards.count,
    )
    for epoch_no in range(len(get_training_history(model)), settings.epochs):
        epoch_args = (network, settings, epoch_no)
        parameters = network.flatten(model.weights)
        if on_steps:
            totals, steps_df = shards.total_and_rows(
                partial(_train_epoch_with_log, *epoch_args),
                parameters,
                _STEP_LOG_SCHEMA,
            )
            on_steps(epoch_no, steps_df)
        else:
            totals = shards.total(partial(_compute_epoch_sums, *epoch_args), parameters)
        weights = model.weights
        metrics = EpochMetrics(epoch_no, 0)
        if totals is not None:
            if not np.isfinite(totals).all():
                raise FloatingPointError(
                    f"Training diverged in epoch {epoch_no}; lower the learning rate"
                )
            metric_totals, weighted_parameter_sum = np.split(
                totals, [len(_MetricTotals._fields)]
            )
            metrics = _MetricTotals(*metric_totals.tolist()).metrics(epoch_no)
            weights = network.restore(weighted_parameter_sum / metrics.n_rows, weights)
        training = {
            **model.training,
            **settings.describe(),
            "history": [*get_training_history(model), metrics],
        }
        model = replace(
            model,
            weights=weights,
            learning_rate=settings.learning_rate,
            training=training,
        )
        yield model


def train_with_restarts(
    shards: Shards,
    model: PriceModel,
    settings: TrainingSettings,
    network: RowNetwork | None = None,
    on_steps: StepListener | None = None,
) -> Iterator[PriceModel]:
    """Like ``run_epochs``, but restart with new weights if a random initialization ends in constant predictions."""
    while True:
        for model in run_epochs(shards, model, settings, network, on_steps):
            yield model
        if "draw" not in model.training or not has_constant_predictions(shards, model):
            return
        if (attempts := model.training["draw"] + 1) >= MAX_INIT_ATTEMPTS:
            raise ArithmeticError(
                f"{attempts} random starts all ended in constant predictions; lower the learning rate"
            )
        model = untrained_model(
            model.quartiles, settings, model.labels, model.name, attempts
        )


def train(
    shards: Shards,
    model: PriceModel,
    settings: TrainingSettings,
    network: RowNetwork | None = None,
    on_steps: StepListener | None = None,
) -> PriceModel:
    """Run ``train_with_restarts`` to completion and return the final model."""
    return deque(
        train_with_restarts(shards, model, settings, network, on_steps), maxlen=1
    ).pop()


def has_constant_predictions(shards: Shards, model: PriceModel) -> bool:
    """Return whether predictions are constant despite varying inputs, e.g. due to dead ReLUs in a narrow layer."""
    network = model.row_network()

    def predictions_vary(parameters: np.ndarray, shard: Shard) -> bool:
        baseline = network.predict(parameters, shard.features[:1])
        chunks = np.array_split(shard.features, len(shard.features) // 256 + 1)
        return any(
            not np.allclose(
                network.predict(parameters, chunk), baseline, rtol=1e-9, atol=0
            )
            for chunk in chunks
        )

    if shards.any(predictions_vary, network.flatten(model.weights)):
        return False
    return shards.any(
        lambda _, shard: np.ptp(shard.features, axis=0).any(), np.empty(0)
    )


class FitMetrics(NamedTuple):
    """Full-dataset metrics for fixed weights, with the gradient of the mean loss if requested."""

    n_rows: int
    loss: float | None = None
    mean_prediction: float | None = None
    gradient: np.ndarray | None = None


def _compute_fit_sums(
    network: RowNetwork,
    loss: Loss,
    gradient: bool,
    parameters: np.ndarray,
    shard: Shard,
) -> np.ndarray:
    parameters, total_grad, chunk_grad = (
        allocate_aligned("float64", len(parameters), fill=fill)
        for fill in (parameters, 0, 0)
    )
    forward = network.tracer(network.views(parameters))
    chunk_grad_views = network.views(chunk_grad)
    predictions = np.empty_like(shard.labels)
    for start in range(0, len(predictions), ROWS_PER_CHUNK):
        chunk = slice(start, start + ROWS_PER_CHUNK)
        predictions[chunk], backward = forward(shard.features[chunk])
        if gradient:
            backward(
                loss.slope(predictions[chunk], shard.labels[chunk]), chunk_grad_views
            )
            total_grad += chunk_grad
    sums = (
        predictions.size,
        loss.value(predictions, shard.labels).sum(),
        predictions.sum(),
    )
    return np.concatenate([sums, total_grad if gradient else ()])


def evaluate_fit(
    shards: Shards,
    model: PriceModel,
    loss: Loss = ABSOLUTE_ERROR,
    *,
    gradient: bool = False,
) -> FitMetrics:
    """Evaluate the model in a single pass, in float64 with dropout disabled."""
    network = model.row_network()
    totals = shards.total(
        partial(_compute_fit_sums, network, loss, gradient),
        network.flatten(model.weights),
    )
    if totals is None:
        return FitMetrics(0)
    means = totals / totals[0]
    return FitMetrics(
        int(totals[0]) // len(model.labels),
        *means[1:3].tolist(),
        means[3:] if gradient else None,
    )


def train_full_batch(
    shards: Shards, model: PriceModel, steps: int, learning_rate: float
) -> tuple[PriceModel, list[FitMetrics]]:
    """Run full-batch gradient descent, which is exact regardless of sharding.

    Return the final model and the metrics after 0 through ``steps`` updates.
    """
    network, history = model.row_network(), []
    for step_no in range(steps + 1):
        metrics = evaluate_fit(shards, model, gradient=step_no < steps)
        history.append(metrics._replace(gradient=None))
        if metrics.gradient is not None:
            updated_parameters = (
                network.flatten(model.weights) - learning_rate * metrics.gradient
            )
            model = replace(
                model, weights=network.restore(updated_parameters, model.weights)
            )
    return (
        replace(
            model,
            learning_rate=learning_rate,
            training={**model.training, "full_batch_steps": steps},
        ),
        history,
    )
