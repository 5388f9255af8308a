"""Aggregate expressions for loss and accuracy metrics.

"Accuracy" is the prediction as a percentage of the label, so 100 is ideal. The ratio is undefined
for a label of 0, so those rows are excluded from accuracy and counted separately.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equity_engine.functions.numbers import is_present
from equity_engine.operators.samples import TEST, TRAIN
from equity_engine.schemas import LABEL

LOG_KEY = ["train_run_id", "run_phase", "epoch_no", "step_no", "slot_no"]

# Maps (prediction, label) to a per-row loss, or to null where the loss is undefined.
RowLoss = Callable[[Column, Column], Column]


class Metrics:
    """Metric aggregates over the rows matching ``where``. Rows missing a prediction or a label are skipped."""

    def __init__(
        self,
        prediction: str = "prediction",
        label: str = LABEL,
        where: Column | None = None,
    ):
        predicate = F.lit(True) if where is None else where
        is_valid = is_present(F.col(prediction)) & is_present(F.col(label))
        predicted, actual = (
            F.when(predicate & is_valid, F.col(name)) for name in (prediction, label)
        )
        ratio = F.try_divide(100 * predicted, actual)
        self.error = F.abs(predicted - actual)
        self._aggregates = {
            "n_rows": F.count(actual),
            "skipped_rows": F.count_if(predicate & ~is_valid),
            "zero_labels": F.count_if(actual == 0),
            "loss": F.avg(self.error),
            "worst_error": F.max(self.error),
            "accuracy": F.avg(F.abs(ratio)),
            "batch_accuracy": F.abs(F.avg(ratio)),
            "mean_prediction": F.avg(predicted),
            "mean_label": F.avg(actual),
        }

    def pick(self, *names: str, **aliases: str) -> list[Column]:
        """Return the named aggregates, followed by those aliased as ``column_name="aggregate"``."""
        names_by_alias = {**{name: name for name in names}, **aliases}
        return [
            self._aggregates[name].alias(alias)
            for alias, name in names_by_alias.items()
        ]


def build_log_metrics(where: Column | None = None) -> Metrics:
    """Build ``Metrics`` over the columns of a prediction log."""
    return Metrics("predicted", "actual", where)


def compute_batch_metrics(
    log_df: DataFrame, *, has_duplicates: bool = True
) -> DataFrame:
    """Compute loss and accuracy per training batch. Accuracy averages signed ratios, which can cancel out.

    For a log written exactly once, ``has_duplicates=False`` skips deduplication so only partial aggregates are shuffled.
    """
    train_df = log_df.filter(F.col("run_phase") == TRAIN)
    train_df = train_df.dropDuplicates(LOG_KEY) if has_duplicates else train_df
    return train_df.groupBy("train_run_id", "epoch_no", "step_no").agg(
        *build_log_metrics().pick(
            "n_rows", "skipped_rows", "zero_labels", "loss", accuracy="batch_accuracy"
        )
    )


def compute_run_metrics(log_df: DataFrame) -> DataFrame:
    """Compute each run's test metrics and final-epoch training loss in a single pass over the log."""
    phase = F.col("run_phase")
    phase_metrics_df = (
        log_df.dropDuplicates(LOG_KEY)
        .groupBy(
            "train_run_id",
            phase,
            F.when(phase == TRAIN, F.col("epoch_no")).alias("train_epoch"),
        )
        .agg(
            *build_log_metrics().pick(
                "n_rows",
                "skipped_rows",
                "zero_labels",
                "loss",
                "accuracy",
                "mean_prediction",
                "mean_label",
            )
        )
    )

    def get_test_metric(name: str) -> Column:
        return F.max(F.when(phase == TEST, F.col(name)))

    return phase_metrics_df.groupBy("train_run_id").agg(
        F.zeroifnull(get_test_metric("n_rows")).alias("test_rows"),
        F.zeroifnull(get_test_metric("skipped_rows")).alias("skipped_rows"),
        F.zeroifnull(get_test_metric("zero_labels")).alias("zero_labels"),
        get_test_metric("loss").alias("test_loss"),
        get_test_metric("accuracy").alias("test_accuracy"),
        get_test_metric("mean_prediction").alias("mean_prediction"),
        get_test_metric("mean_label").alias("mean_label"),
        F.max("train_epoch").alias("last_epoch"),
        F.max_by("loss", "train_epoch").alias("last_train_loss"),
    )


def absolute_loss(prediction: Column, label: Column) -> Column:
    """Return the absolute error (L1 loss), which is used to train the network."""
    return F.abs(prediction - label)


def squared_loss(prediction: Column, label: Column) -> Column:
    """Return the squared error, which penalizes large errors most heavily."""
    return (prediction - label) * (prediction - label)


def huber_loss(prediction: Column, label: Column) -> Column:
    """Return the Huber loss: quadratic for errors up to 1 and linear above that."""
    error = absolute_loss(prediction, label)
    return F.when(error <= 1, error * error / 2).otherwise(error - 0.5)


def relative_loss(prediction: Column, label: Column) -> Column:
    """Return the absolute error relative to the label's magnitude, or null if the label is 0."""
    return F.try_divide(absolute_loss(prediction, label), F.abs(label))


STANDARD_LOSSES = {
    "absolute": absolute_loss,
    "squared": squared_loss,
    "huber": huber_loss,
    "relative": relative_loss,
}


def compute_mean_losses(
    predictions_df: DataFrame, loss_functions: Mapping[str, RowLoss], by: Column
) -> DataFrame:
    """Return one row per group and loss function, with the count and mean of its non-null losses."""
    row_losses = {
        name: loss_function(F.col("prediction"), F.col(LABEL))
        for name, loss_function in loss_functions.items()
    }
    loss_aggs = (
        F.struct(
            F.lit(name).alias("loss_name"),
            F.count(loss).alias("n_rows"),
            F.avg(loss).alias("loss"),
        )
        for name, loss in row_losses.items()
    )
    return (
        predictions_df.groupBy(by)
        .agg(F.array(*loss_aggs).alias("losses"))
        .select("*", F.inline("losses"))
        .drop("losses")
    )
