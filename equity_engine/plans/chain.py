"""End-to-end pipeline in a single Spark application: ingest, prepare, train and forecast."""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from posixpath import join
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_engine.model.price_model import DEFAULT_NAME
from equity_engine.model.registry import (
    Registry,
    get_latest_version,
    load_catalog,
    load_served_model,
)
from equity_engine.model.training import DEFAULT_TRAINING_SETTINGS, TrainingSettings
from equity_engine.operators.features import DEFAULT_SPEC, FeatureSpec, RawTables
from equity_engine.operators.joins import union_by_name
from equity_engine.plans.forecasting import forecast
from equity_engine.plans.ingestion import ingest, read_runs_and_responses
from equity_engine.plans.preparation import prepare
from equity_engine.plans.retraining import migrate_models
from equity_engine.plans.training import SHORT_RUN, report_card, train_model
from equity_engine.sources import files
from equity_engine.sources.providers import LoggedProvider, Provider
from equity_engine.sources.tables import Table, read_raw_tables, read_table
from equity_engine.workspace import run_concurrently, map_concurrently, new_scratch_path

LEAN_SPEC = DEFAULT_SPEC.dropping("cik", "preferred_stock")

_MODEL_METRIC_TYPES = {
    "train_rows": "long",
    "test_loss": "double",
    "baseline_loss": "double",
}
_FORECAST_COLUMNS = ("request_id", "symbol", "forecast_date", "price", "model_version")


class Folders(NamedTuple):
    """Stage output folders. The first three persist across runs; ``run`` holds one run's progress and forecasts."""

    raw: str
    clean: str
    models: str
    run: str

    @classmethod
    def under(cls, root: str, run_name: str = "run") -> "Folders":
        """Build the four folder paths under ``root``."""
        return cls(
            *(
                join(root, name)
                for name in ("raw", "clean", "models", join("runs", run_name))
            )
        )


def run_pipeline(
    runs: DataFrame,
    provider: Provider,
    requests: DataFrame,
    folders: Folders,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
    *,
    name: str = DEFAULT_NAME,
    spec: FeatureSpec = DEFAULT_SPEC,
    start_from: RawTables | None = None,
    above_version: int = 0,
    after_ingest: Sequence[Callable[[], object]] = (),
) -> DataFrame:
    """Run the four stages, each on the previous stage's output, and return the forecasts.

    The model is registered under ``name``, and ``spec`` lists the columns to drop. ``settings.precision``
    applies to preparation, training and forecasting. The ``after_ingest`` jobs depend only on the raw
    tables; on every call they run concurrently with the later stages, using otherwise idle cores.

    A failed stage aborts the downstream stages. Rerunning with the same run folder skips completed
    stages and does not register a duplicate model, even if training was interrupted just after registration.
    """
    spark = requests.sparkSession
    raw_dir, clean_dir, models_dir, run_dir = folders
    spec = replace(spec, precision=settings.precision)
    tag = f"chain-{hashlib.sha256(run_dir.encode()).hexdigest()[:16]}"
    stages = {
        "ingest": partial(
            ingest, spark, runs, provider, raw_dir, start_from=start_from, tag=tag
        ),
        "prepare": partial(prepare, spark, raw_dir, clean_dir, spec),
        "train": partial(
            train_model,
            spark,
            clean_dir,
            models_dir,
            settings,
            name=name,
            above_version=above_version,
            tag=tag,
        ),
        "forecast": partial(
            forecast, requests, raw_dir, models_dir, run_dir, spec=spec
        ),
    }

    def run_pending_stages(*stage_names: str) -> None:
        for stage_name in stage_names:
            marker_path = join(run_dir, "finished", stage_name)
            if not files.exists(spark, marker_path):
                stages[stage_name]()
                files.write_text(spark, marker_path, "")

    run_pending_stages("ingest")
    run_concurrently(
        spark,
        partial(run_pending_stages, "prepare", "train", "forecast"),
        *after_ingest,
    )
    return Table(spark, run_dir, "forecasts").read()


def _run_pipeline_from_logs(
    spark: SparkSession, data_dir: str, folders: Folders, **options
) -> DataFrame:
    """Call ``run_pipeline`` on the tables in ``data_dir`` and add the new model's metrics to every forecast."""
    (runs, responses), requests = read_runs_and_responses(spark, data_dir), read_table(
        spark, data_dir, "forecast_requests"
    )
    raw_tables = read_raw_tables(spark, data_dir)
    forecasts = run_pipeline(
        runs,
        LoggedProvider(responses),
        requests,
        folders,
        SHORT_RUN,
        start_from=raw_tables,
        **options,
    )
    registry = Registry(spark, folders.models)
    metrics = report_card(registry.table(*registry.served(), "predictions").read())
    return forecasts.withColumns(
        {
            metric: F.lit(metrics[metric]).cast(data_type)
            for metric, data_type in _MODEL_METRIC_TYPES.items()
        }
    )


def fetch_train_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on newly ingested data and return the forecasts with the model version, test loss and baseline loss."""
    folders = Folders.under(new_scratch_path(spark, "chain"))
    forecasts = _run_pipeline_from_logs(
        spark, data_dir, folders, above_version=get_latest_version(spark, data_dir)
    )
    return forecasts.select(*_FORECAST_COLUMNS, "test_loss", "baseline_loss")


def serve_named_models(
    spark: SparkSession,
    data_dir: str,
    name: str = "lean_net",
    spec: FeatureSpec = LEAN_SPEC,
) -> DataFrame:
    """Run the pipeline to register ``name`` alongside the stored models, and forecast with each one's latest version."""
    folders = Folders.under(new_scratch_path(spark, "chain"))
    stored_models = load_catalog(spark, data_dir)
    migrate_models(stored_models, Registry(spark, folders.models))
    requests = read_table(spark, data_dir, "forecast_requests")
    output_dirs = {
        model.name: new_scratch_path(spark, "forecasts")
        for model in stored_models
        if model.name != name
    }
    forecast_jobs = [
        partial(
            forecast,
            requests,
            folders.raw,
            folders.models,
            output_dirs[model_name],
            name=model_name,
        )
        for model_name in output_dirs
    ]
    new_model_forecasts = _run_pipeline_from_logs(
        spark, data_dir, folders, name=name, spec=spec, after_ingest=forecast_jobs
    )

    def load_forecasts(model_name: str) -> DataFrame:
        forecasts = (
            new_model_forecasts
            if model_name == name
            else Table(spark, output_dirs[model_name], "forecasts").read()
        )
        return forecasts.withColumn(
            "n_features",
            F.lit(len(load_served_model(spark, folders.models, model_name).features)),
        )

    forecasts_by_model = map_concurrently(spark, load_forecasts, (name, *output_dirs))
    return union_by_name(forecasts_by_model.values()).select(
        "model_name", *_FORECAST_COLUMNS, "n_features", *_MODEL_METRIC_TYPES
    )
