"""``pyspark.ml`` stages wrapping the scaler and the network, for use in a ``Pipeline`` or ``CrossValidator``."""

from posixpath import join

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasSeed,
    HasStepSize,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from equity_engine.model.price_model import PriceModel
from equity_engine.model.registry import model_from_frame, model_to_frame
from equity_engine.model.training import (
    TrainingSettings,
    shard_samples,
    train,
    untrained_model,
)
from equity_engine.operators.scaling import DEFAULT_TOLERANCE, Quartiles, fit_quartiles
from equity_engine.schemas import LABEL


class QuartileScalerModel(
    Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Scales the input columns in place with fitted quartiles."""

    q1 = Param(
        Params._dummy(),
        "q1",
        "first quartile of each input column",
        TypeConverters.toListFloat,
    )
    q3 = Param(
        Params._dummy(),
        "q3",
        "third quartile of each input column",
        TypeConverters.toListFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fitted_params = (
            tuple(self.getOrDefault(param))
            for param in (self.inputCols, self.q1, self.q3)
        )
        return Quartiles(*fitted_params).apply(dataset)


class QuartileScaler(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits (x - Q1) / (Q3 - Q1). Unlike ``RobustScaler`` it shifts by the first quartile, not the median."""

    tolerance = Param(
        Params._dummy(),
        "tolerance",
        "allowed rank error, 0 for exact",
        TypeConverters.toFloat,
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(tolerance=DEFAULT_TOLERANCE)._set(**params)

    def _fit(self, dataset: DataFrame) -> QuartileScalerModel:
        quartiles = fit_quartiles(
            dataset, self.getInputCols(), self.getOrDefault(self.tolerance)
        )
        return QuartileScalerModel()._set(
            inputCols=quartiles.features, q1=quartiles.q1, q3=quartiles.q3
        )


class PriceRegressorModel(
    Model, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Scores each row independently with a trained ``network``."""

    def __init__(self, network: PriceModel | None = None):
        super().__init__()
        self.network = network

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getPredictionCol(), self.network.prediction(dataset)
        )

    def write(self) -> DefaultParamsWriter:
        return _NetworkWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _NetworkReader(cls)


class PriceRegressor(
    Estimator,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasMaxIter,
    HasStepSize,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Trains the network on input columns that are already scaled; ``maxIter`` is the number of epochs."""

    batchSize = Param(
        Params._dummy(), "batchSize", "rows per gradient step", TypeConverters.toInt
    )

    def __init__(self, **params):
        super().__init__()
        defaults = {
            param: getattr(TrainingSettings(), name)
            for name, param in _SETTING_PARAMS.items()
        }
        self._setDefault(labelCol=LABEL, **defaults)._set(**params)

    def _fit(self, dataset: DataFrame) -> PriceRegressorModel:
        settings = TrainingSettings(
            **{
                name: self.getOrDefault(param)
                for name, param in _SETTING_PARAMS.items()
            }
        )
        features = tuple(self.getInputCols())
        identity_scaler = Quartiles(
            features, (0.0,) * len(features), (1.0,) * len(features)
        )
        initial_model = untrained_model(identity_scaler, settings, [self.getLabelCol()])
        with shard_samples(dataset, initial_model, dataset.count(), settings) as shards:
            return self._copyValues(
                PriceRegressorModel(train(shards, initial_model, settings))
            )


_SETTING_PARAMS = {
    "epochs": "maxIter",
    "learning_rate": "stepSize",
    "batch_size": "batchSize",
    "seed": "seed",
}


class _NetworkWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        model_to_frame(self.sparkSession, self.instance.network).write.parquet(
            join(path, "network")
        )


class _NetworkReader(DefaultParamsReader):
    def load(self, path: str) -> PriceRegressorModel:
        stage = super().load(path)
        stage.network = model_from_frame(
            self.sparkSession.read.parquet(join(path, "network"))
        )
        return stage
