"""Jobs that fine-tune, retrain and migrate saved models."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_engine.model import per_symbol
from equity_engine.model.price_model import PriceModel
from equity_engine.model.registry import (
    Registry,
    get_latest_version,
    load_catalog,
    load_served_model,
    model_from_frame,
    model_to_frame,
)
from equity_engine.model.training import (
    TrainingSettings,
    train_full_batch,
    shard_samples,
    copy_for_training,
    train,
)
from equity_engine.operators.features import (
    DEFAULT_SPEC,
    KEYED_SPEC,
    FeatureSpec,
    feature_rows,
)
from equity_engine.operators.metrics import Metrics
from equity_engine.operators.samples import (
    TEST,
    TRAIN,
    random_split,
    split_groups,
    with_samples,
)
from equity_engine.plans.backfill import merge_responses
from equity_engine.plans.evaluation import HOLDOUT_METRICS, score_with_models
from equity_engine.plans.ingestion import ingest_logged_runs
from equity_engine.plans.preparation import (
    prepare,
    spread_feature_rows,
    stored_feature_rows,
)
from equity_engine.plans.training import SHORT_RUN, report_card, train_model
from equity_engine.schemas import BAR_KEY, TIME_FEATURE, LABEL, STATEMENT_KINDS
from equity_engine.sources.tables import Table, read_raw_tables, read_table
from equity_engine.workspace import (
    run_concurrently,
    materialize,
    new_scratch_path,
    scratch_space,
    create_small_df,
)

PER_SYMBOL_SETTINGS = TrainingSettings(epochs=10, learning_rate=0.001)
RETRAINING_SETTINGS = TrainingSettings(epochs=3)

_FEATURE_REPORT_SCHEMA = (
    "feature string, is_new boolean, q1 double, q3 double, "
    "n_rows bigint, model_version bigint, test_loss double, baseline_loss double"
)


def _load_stored_features_and_model(
    spark: SparkSession,
    raw_folder: str,
    model_folder: str,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> tuple[DataFrame, PriceModel]:
    return run_concurrently(
        spark,
        partial(stored_feature_rows, spark, raw_folder, spec),
        partial(load_served_model, spark, model_folder),
    )


def fine_tune(
    features_df: DataFrame,
    model: PriceModel,
    registry: Registry,
    steps: int = 10,
    learning_rate: float = 0.001,
) -> DataFrame:
    """Run full-batch gradient steps on materialized features, register the model, and return per-step metrics."""
    with shard_samples(features_df, model, features_df.count(), mix=False) as shards:
        tuned_model, step_metrics = train_full_batch(
            shards, copy_for_training(model), steps, learning_rate
        )
    registry.register(tuned_model, registry.next_version(model.name, model.version))
    loss_curve = (
        (step_no, m.n_rows, m.loss, m.mean_prediction)
        for step_no, m in enumerate(step_metrics)
    )
    return create_small_df(
        registry.spark,
        loss_curve,
        "step_no int, n_rows bigint, loss double, mean_prediction double",
    )


def fine_tune_full_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the latest model for ten deterministic gradient steps and return its loss curve."""
    return fine_tune(
        *_load_stored_features_and_model(spark, data_dir, data_dir),
        Registry(spark, new_scratch_path(spark, "models")),
    )


def fine_tune_per_symbol(
    features_df: DataFrame,
    model: PriceModel,
    folder: str,
    settings: TrainingSettings = PER_SYMBOL_SETTINGS,
    rows_per_shard: int = per_symbol.ROWS_PER_SHARD,
) -> DataFrame:
    """Fine-tune and save one model per symbol in ``folder``, then score each row with its shared and tuned models.

    Expects materialized feature rows with their key columns. 20% of each symbol's rows are held out as 'test'.
    """
    spark = features_df.sparkSession
    symbol_models = Table(features_df.sparkSession, folder, "symbol_models")
    shared_model = replace(
        model, training={**model.training, "adaptation": settings.describe()}
    )
    split_df, n_tasks, _ = run_concurrently(
        spark,
        lambda: materialize(
            split_groups(features_df, "symbol", rows_per_shard, settings.seed), "split"
        ),
        lambda: per_symbol.task_count(features_df, features_df.count()),
        lambda: Table(spark, folder, "shared_model").replace(
            model_to_frame(spark, shared_model)
        ),
    )
    samples_df = with_samples(split_df, model.quartiles)
    train_df = samples_df.filter(F.col("split") == TRAIN)
    output_columns = (*BAR_KEY, LABEL, "split")
    with scratch_space(spark):
        small_symbol_models_df, large_symbol_models_df = run_concurrently(
            spark,
            lambda: symbol_models.replace(
                per_symbol.train_small_symbols(
                    samples_df, model, settings, n_tasks, output_columns
                )
            ),
            partial(
                per_symbol.train_large_symbols,
                train_df,
                model,
                settings,
                rows_per_shard,
            ),
        )
        scored_df = small_symbol_models_df.select(F.inline(per_symbol.SCORES))
        if large_symbol_models_df is None:
            return scored_df
        large_symbol_models_df = symbol_models.append(large_symbol_models_df)

    multi_shard_df = samples_df.filter(F.col("shards") > 1).select(
        *output_columns, "shard", "features"
    )
    multi_shard_df = per_symbol.score_with_symbol_models(
        multi_shard_df, large_symbol_models_df, model, settings.precision, n_tasks
    )
    return scored_df.unionByName(multi_shard_df.drop("shard"))


def load_symbol_model(spark: SparkSession, folder: str, symbol: str) -> PriceModel:
    """Load the model that ``fine_tune_per_symbol`` saved for a symbol."""
    model_row = (
        Table(spark, folder, "symbol_models")
        .read()
        .filter(F.col("symbol") == symbol)
        .first()
    )
    if model_row is None:
        raise KeyError(f"No model for symbol {symbol!r} in {folder}")
    shared_model = model_from_frame(Table(spark, folder, "shared_model").read())
    network = shared_model.row_network()
    precision = shared_model.training["adaptation"]["precision"]
    parameters = per_symbol.apply_weight_delta(
        model_row["changes"], network.flatten(shared_model.weights), precision
    )
    return replace(
        shared_model, weights=network.restore(parameters, shared_model.weights)
    )


def train_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the latest model per symbol and return the shared and per-symbol predictions for each row."""
    features_df, model = _load_stored_features_and_model(
        spark, data_dir, data_dir, KEYED_SPEC
    )
    return fine_tune_per_symbol(
        features_df, model, new_scratch_path(spark, "symbol_models")
    )


def retrain_and_promote(
    features_df: DataFrame,
    served_model: PriceModel,
    registry: Registry,
    settings: TrainingSettings = RETRAINING_SETTINGS,
) -> DataFrame:
    """Continue training the served model on materialized features; promote it only if test loss is strictly lower.

    Both models' test metrics are appended to the registry's ``challenges`` table.
    """
    split = random_split(features_df, settings.seed)
    with shard_samples(
        split.side(TRAIN), served_model, split.train_rows, settings
    ) as shards:
        models = {
            "old_prediction": served_model,
            "new_prediction": train(shards, copy_for_training(served_model), settings),
        }
    prediction_columns = (
        model.prediction(features_df).alias(name) for name, model in models.items()
    )
    scored_df = materialize(
        split.rows.select(TIME_FEATURE, "cik", LABEL, "split", *prediction_columns),
        "challenge",
    )

    test_df = scored_df.filter(F.col("split") == TEST).unpivot(
        LABEL, list(models), "model", "prediction"
    )
    served_version = F.lit(served_model.version).cast("long").alias("served_version")
    metrics_df = test_df.groupBy("model").agg(
        served_version, *Metrics().pick(*HOLDOUT_METRICS)
    )
    losses = dict(
        Table(registry.spark, registry.folder, "challenges")
        .append(metrics_df)["model", "loss"]
        .collect()
    )
    should_promote = (
        bool(losses) and losses["new_prediction"] < losses["old_prediction"]
    )
    if should_promote:
        registry.serve(
            registry.register(
                models["new_prediction"],
                registry.next_version(served_model.name, served_model.version),
            )
        )
    return scored_df.withColumn("promoted", F.lit(should_promote))


def retrain_after_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all runs, continue training the latest model on the merged data, and compare the old and new models."""
    raw_folder = new_scratch_path(spark, "raw")
    ingest_logged_runs(spark, data_dir, raw_folder)
    return retrain_and_promote(
        *_load_stored_features_and_model(spark, raw_folder, data_dir),
        Registry(spark, new_scratch_path(spark, "models")),
    )


def retrain_with_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the statement schemas to include new provider fields, train a model, and report its features.

    Statements missing a new measure are dropped as incomplete. If no rows remain, no model is registered.
    """
    raw_folder, clean_folder, model_folder = (
        new_scratch_path(spark, purpose) for purpose in ("raw", "clean", "models")
    )
    raw_tables = read_raw_tables(spark, data_dir)
    statements = {kind: raw_tables[kind] for kind in STATEMENT_KINDS}
    merge_responses(
        read_table(spark, data_dir, "api_responses"), statements, raw_folder, widen=True
    )
    n_rows = prepare(
        spark,
        raw_tables | read_raw_tables(spark, raw_folder, STATEMENT_KINDS),
        clean_folder,
    ).rows.count()
    report_rows = []
    if n_rows:
        latest_version = get_latest_version(spark, data_dir)
        model, predictions_df, _ = train_model(
            spark, clean_folder, model_folder, SHORT_RUN, above_version=latest_version
        )
        metrics = report_card(predictions_df)
        existing_columns = feature_rows(raw_tables).columns
        report_rows = [
            (
                name,
                name not in existing_columns,
                q1,
                q3,
                n_rows,
                model.version,
                metrics.test_loss,
                metrics.baseline_loss,
            )
            for name, q1, q3 in zip(
                model.features, model.quartiles.q1, model.quartiles.q3
            )
        ]
    return create_small_df(spark, report_rows, _FEATURE_REPORT_SCHEMA)


def migrate_models(
    models: Sequence[PriceModel], registry: Registry
) -> list[PriceModel]:
    """Register models under their existing names and versions, serve the latest, and return the reloaded models."""
    migrated_models = run_concurrently(
        registry.spark,
        *(partial(registry.register, model, model.version) for model in models),
    )
    latest_model = max(migrated_models, key=lambda model: model.version)
    registry.serve(latest_model)
    if registry.served() != (latest_model.name, latest_model.version):
        raise OSError(
            f"The metadata file in {registry.folder} does not read back as written"
        )
    return migrated_models


def republish_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all saved models to a new registry and summarise each reloaded model's predictions on the features."""
    models = migrate_models(
        load_catalog(spark, data_dir),
        Registry(spark, new_scratch_path(spark, "models")),
    )
    metadata_df = create_small_df(
        spark,
        (
            (
                model.version,
                model.name,
                model.lstm_layers,
                model.features,
                model.n_parameters,
            )
            for model in models
        ),
        "model_version bigint, model_name string, lstm_layers int, feature_names array<string>, n_parameters bigint",
    )
    prediction_stats_df = (
        score_with_models(spread_feature_rows(spark, data_dir), models)
        .groupBy("model_version")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("prediction").alias("mean_prediction"),
            F.min("prediction").alias("min_prediction"),
            F.max("prediction").alias("max_prediction"),
        )
    )
    return metadata_df.join(prediction_stats_df, "model_version", "left").fillna(
        {"n_rows": 0}
    )
