"""Training loss functions. A custom loss is defined by two NumPy functions of predictions and labels."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from equity_engine.operators.metrics import RowLoss, absolute_loss

Elementwise = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Loss:
    """An elementwise loss (``value``) and its gradient with respect to the prediction (``slope``).

    ``expression`` is an optional native Spark equivalent of ``value`` that avoids a Python UDF during evaluation.
    """

    name: str
    value: Elementwise
    slope: Elementwise
    expression: RowLoss | None = None

    def column(self, prediction: Column, label: Column) -> Column:
        """Return the per-row loss as a Spark column."""
        if self.expression:
            return self.expression(prediction, label)
        loss_fn = self.value

        @F.arrow_udf("double")
        def row_loss(predictions: pa.Array, labels: pa.Array) -> pa.Array:
            return pa.array(
                loss_fn(
                    predictions.to_numpy(zero_copy_only=False),
                    labels.to_numpy(zero_copy_only=False),
                )
            )

        return row_loss(prediction, label.cast("double"))


ABSOLUTE_ERROR = Loss(
    "absolute_error",
    value=lambda prediction, label: np.abs(prediction - label),
    slope=lambda prediction, label: np.sign(prediction - label),
    expression=absolute_loss,
)


def quantile_loss(quantile: float) -> Loss:
    """Build the asymmetric pinball loss, which is minimised by predicting the given ``quantile`` of the labels."""

    def compute_gradient(prediction: np.ndarray, label: np.ndarray) -> np.ndarray:
        return np.where(label > prediction, -quantile, 1 - quantile)

    def compute_loss(prediction: np.ndarray, label: np.ndarray) -> np.ndarray:
        return compute_gradient(prediction, label) * (prediction - label)

    def build_loss_expr(prediction: Column, label: Column) -> Column:
        return F.when(label > prediction, -quantile).otherwise(1 - quantile) * (
            prediction - label.cast("double")
        )

    return Loss(f"quantile_{quantile}", compute_loss, compute_gradient, build_loss_expr)
