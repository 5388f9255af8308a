"""The price model, its preprocessing metadata, and methods for scoring rows and daily sequences."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_engine.functions.dates import SECONDS_PER_DAY
from equity_engine.model.network import RowNetwork, Weights, tensor_shapes
from equity_engine.model.recurrence import SequenceNetwork
from equity_engine.model.transport import broadcast_parameters, to_arrays, to_matrix
from equity_engine.operators.samples import ArrayFunction, pack_columns
from equity_engine.operators.scaling import Quartiles
from equity_engine.schemas import TIME_FEATURE, LABEL

DEFAULT_NAME = "close_net"


@dataclass(frozen=True, eq=False)
class PriceModel:
    """Model weights bundled with feature names, order and quartiles, so that scoring always matches training."""

    weights: Weights = field(repr=False)
    quartiles: Quartiles
    labels: tuple[str, ...] = (LABEL,)
    lstm_layers: int = 1
    lstm_dropout: float = 0.0
    learning_rate: float = 0.01
    training: Mapping[str, object] = field(default_factory=dict)
    name: str = DEFAULT_NAME
    version: int | None = None
    registered_at: datetime | None = None

    def __post_init__(self):
        expected = tensor_shapes(len(self.features), len(self.labels), self.lstm_layers)
        actual = {name: tensor.shape for name, tensor in self.weights.items()}
        if mismatched := sorted(
            name for name in expected | actual if expected.get(name) != actual.get(name)
        ):
            raise ValueError(
                f"Model {self.name} version {self.version} has absent or misshapen tensors: {mismatched}"
            )

    @property
    def features(self) -> tuple[str, ...]:
        """The model's feature names, in input order."""
        return self.quartiles.features

    @property
    def n_parameters(self) -> int:
        """The total number of weights and biases."""
        return sum(tensor.size for tensor in self.weights.values())

    @property
    def precision(self) -> str:
        """The floating-point precision used for both training and inference."""
        return self.training.get("precision", "float64")

    def shared_parameters(self, spark: SparkSession, network: RowNetwork) -> Broadcast:
        """Broadcast the parameters that ``network`` needs to the executors."""
        return broadcast_parameters(
            spark, network.flatten(self.weights).astype(self.precision, copy=False)
        )

    def row_network(self) -> RowNetwork:
        """Build the network for scoring rows independently."""
        return RowNetwork(len(self.features), len(self.labels), self.lstm_layers)

    def sequence_network(
        self, *, scale: bool = True, steps: int = 1
    ) -> SequenceNetwork:
        """Build the network for daily sequences. The date feature advances one scaled or unscaled day per step."""

        def get_daily_increment(name: str) -> float:
            divisor = self.quartiles.spread(name) if scale else 1.0
            return (
                SECONDS_PER_DAY / divisor if name == TIME_FEATURE and divisor else 0.0
            )

        daily_increments = tuple(map(get_daily_increment, self.features))
        return SequenceNetwork(
            len(self.features),
            len(self.labels),
            self.lstm_layers,
            daily_increments,
            steps,
        )

    def inputs(self, df: DataFrame, *, scale: bool = True) -> Column:
        """Return the feature array column for ``df``, using the raw values if ``scale`` is False."""
        self.quartiles.require_features(df)
        return self.quartiles.vector() if scale else pack_columns(self.features)

    def predictor(self, spark: SparkSession) -> ArrayFunction:
        """Build a vectorised UDF that maps a feature array to an array with one prediction per label."""
        network = self.row_network()
        parameters = self.shared_parameters(spark, network)

        @F.arrow_udf("array<double>")
        def predict(inputs: pa.Array) -> pa.Array:
            return to_arrays(network.predict(parameters.value, to_matrix(inputs)))

        return predict

    def ablator(self, spark: SparkSession) -> ArrayFunction:
        """Build a vectorised UDF returning the first label's baseline prediction, then one with each feature zeroed.

        Features that are already 0 reuse the baseline prediction and need no extra forward pass.
        """
        network = self.row_network()
        parameters = self.shared_parameters(spark, network)

        @F.arrow_udf("array<double>")
        def predict(inputs: pa.Array) -> pa.Array:
            features = to_matrix(inputs)
            predictions = np.repeat(
                network.predict(parameters.value, features)[:, :1],
                1 + network.n_features,
                axis=1,
            )
            for index, nonzero_mask in enumerate(features.T != 0):
                ablated = features[nonzero_mask]
                ablated[:, index] = 0
                predictions[nonzero_mask, 1 + index] = network.predict(
                    parameters.value, ablated
                )[:, 0]
            return to_arrays(predictions)

        return predict

    def prediction(self, df: DataFrame, *, scale: bool = True) -> Column:
        """Return a column predicting the first label, treating each row of ``df`` as a single-step sequence."""
        return self.predictor(df.sparkSession)(self.inputs(df, scale=scale))[0]

    def score(self, df: DataFrame, *, scale: bool = True) -> DataFrame:
        """Add a ``prediction`` column to ``df``."""
        return df.withColumn("prediction", self.prediction(df, scale=scale))

    def price_path(
        self, start_df: DataFrame, n_days: Column, *, scale: bool = True
    ) -> Column:
        """Forecast a short sequence of ``n_days`` daily prices for each row, starting on that row's date."""
        network = self.sequence_network(scale=scale)
        parameters = self.shared_parameters(start_df.sparkSession, network)

        @F.arrow_udf("array<double>")
        def unroll(inputs: pa.Array, day_counts: pa.Array) -> pa.Array:
            lengths = day_counts.to_numpy()
            return to_arrays(
                network.unroll(parameters.value, to_matrix(inputs), lengths)[:, 0],
                lengths,
            )

        return unroll(self.inputs(start_df, scale=scale), n_days)
