"""Model evaluation: score historical prices with saved models and compute metrics from training logs."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equity_engine.functions.dates import month_text, year_text
from equity_engine.model.price_model import PriceModel
from equity_engine.model.registry import load_catalog, load_served_model
from equity_engine.operators.features import DEFAULT_SPEC, KEYED_SPEC, FeatureSpec
from equity_engine.operators.metrics import (
    STANDARD_LOSSES,
    Metrics,
    RowLoss,
    absolute_loss,
    compute_mean_losses,
    compute_batch_metrics,
    compute_run_metrics,
)
from equity_engine.operators.sketches import (
    sketch_columns,
    get_sketch_count,
    get_sketch_quantiles,
)
from equity_engine.plans.preparation import spread_feature_rows
from equity_engine.schemas import BAR_KEY, LABEL
from equity_engine.sources.tables import Table, read_table
from equity_engine.workspace import run_concurrently, materialize, new_scratch_path

HOLDOUT_METRICS = (
    "n_rows",
    "zero_labels",
    "loss",
    "accuracy",
    "mean_prediction",
    "mean_label",
)


def load_features_and_model(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = KEYED_SPEC
) -> tuple[DataFrame, PriceModel]:
    """Load the features (keyed by symbol and trade date by default) and the served model concurrently."""
    return run_concurrently(
        spark,
        partial(spread_feature_rows, spark, data_dir, spec),
        partial(load_served_model, spark, data_dir),
    )


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol, trade date, closing price and prediction for each feature row."""
    features_df, model = load_features_and_model(spark, data_dir)
    return model.score(features_df).select(*BAR_KEY, LABEL, "prediction")


def score_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full price history with the latest model, treating rows independently as in training."""
    return Table(spark, new_scratch_path(spark, "scores")).replace(
        score_history(spark, data_dir)
    )


def evaluate_since_registration(
    features_df: DataFrame, model: PriceModel, metrics_table: Table
) -> DataFrame:
    """Compute per-symbol and overall metrics for trade dates after the model was registered.

    The overall row has a null symbol in the result and is also appended to ``metrics_table``.
    """
    holdout_df = features_df.filter(
        F.col("trade_date") > model.registered_at.date().isoformat()
    )
    scored_df = materialize(
        model.score(holdout_df).select("symbol", LABEL, "prediction"), "holdout"
    )
    metrics = Metrics().pick(*HOLDOUT_METRICS)
    model_id_cols = F.lit(model.name).alias("model_name"), F.lit(model.version).cast(
        "long"
    ).alias("model_version")
    overall_df = metrics_table.append(scored_df.agg(*model_id_cols, *metrics)).select(
        *HOLDOUT_METRICS
    )
    return (
        scored_df.groupBy("symbol")
        .agg(*metrics)
        .unionByName(overall_df, allowMissingColumns=True)
    )


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest model on holdout data dated after its registration."""
    return evaluate_since_registration(
        *load_features_and_model(spark, data_dir),
        Table(spark, new_scratch_path(spark, "metrics")),
    )


def evaluate_custom_loss(
    spark: SparkSession, data_dir: str, losses: Mapping[str, RowLoss] = STANDARD_LOSSES
) -> DataFrame:
    """Compute the latest model's mean loss per year for each of the given loss functions."""
    year = year_text(F.col("trade_date")).cast("int").alias("trade_year")
    return compute_mean_losses(score_history(spark, data_dir), losses, year)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latest model's monthly p50, p90 and p99 absolute error, scoring and sketching in one pass."""
    error = absolute_loss(F.col("prediction"), F.col(LABEL)).alias("error")
    errors_df = score_history(spark, data_dir).select(
        month_text(F.col("trade_date")).alias("trade_month"), error
    )
    return sketch_columns(errors_df, "trade_month", ["error"]).select(
        "trade_month",
        get_sketch_count().alias("n_rows"),
        *get_sketch_quantiles(p50=0.5, p90=0.9, p99=0.99),
    )


def score_with_models(
    features_df: DataFrame, models: Sequence[PriceModel], *keep_cols: str
) -> DataFrame:
    """Score with all models in one pass, returning ``keep_cols`` and ``prediction`` per row and ``model_version``."""
    predictions = {
        f"prediction_{index}": model.prediction(features_df)
        for index, model in enumerate(models)
    }
    scores = (
        F.struct(F.lit(model.version), name) for model, name in zip(models, predictions)
    )
    typed_scores = (
        score.cast("struct<model_version: bigint, prediction: double>")
        for score in scores
    )
    return features_df.withColumns(predictions).select(
        *keep_cols, F.inline(F.array(*typed_scores))
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank model versions by loss within each symbol, breaking ties in favor of the newer version."""
    features_df, models = run_concurrently(
        spark,
        partial(spread_feature_rows, spark, data_dir, KEYED_SPEC),
        partial(load_catalog, spark, data_dir),
    )
    scored_df = score_with_models(features_df, models, "symbol", LABEL)
    metrics_df = scored_df.groupBy("symbol", "model_version").agg(
        *Metrics().pick("n_rows", "loss", "worst_error", "mean_prediction")
    )
    rank_window = Window.partitionBy("symbol").orderBy(
        F.round("loss", 6), F.desc("model_version")
    )
    return metrics_df.withColumn("loss_rank", F.row_number().over(rank_window))


def ablate_features(features_df: DataFrame, model: PriceModel) -> DataFrame:
    """Compute the baseline loss and the loss with each input feature set to 0 in turn, in a single pass."""
    predictions = model.ablator(features_df.sparkSession)(
        model.inputs(features_df)
    ).alias("predictions")

    def compute_loss(index: int) -> Column:
        return F.avg(absolute_loss(F.col("predictions")[index], F.col(LABEL)))

    reports = (
        F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("n_rows"),
            compute_loss(0).alias("base_loss"),
            compute_loss(index).alias("ablated_loss"),
        )
        for index, name in enumerate(model.features, start=1)
    )
    return (
        features_df.select(predictions, LABEL)
        .agg(F.array(*reports).alias("reports"))
        .select(F.inline("reports"))
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature importance for the latest model by ablation."""
    return ablate_features(*load_features_and_model(spark, data_dir, DEFAULT_SPEC))


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and accuracy for each logged training batch."""
    return compute_batch_metrics(read_table(spark, data_dir, "prediction_log"))


def run_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics and the final training loss for each logged run."""
    return compute_run_metrics(read_table(spark, data_dir, "prediction_log"))
