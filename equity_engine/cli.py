"""Ingest market data, prepare it, train the price network and forecast prices on Spark."""

import argparse
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from equity_engine.functions.numbers import PRECISIONS
from equity_engine.model.price_model import DEFAULT_NAME
from equity_engine.model.step_log import StepLog
from equity_engine.model.training import DEFAULT_TRAINING_SETTINGS, TrainingSettings
from equity_engine.operators.features import FeatureSpec
from equity_engine.operators.scaling import DEFAULT_TOLERANCE
from equity_engine.plans.chain import Folders, run_pipeline
from equity_engine.plans.forecasting import forecast, forecast_live
from equity_engine.plans.ingestion import ingest, create_ingest_runs
from equity_engine.plans.preparation import prepare
from equity_engine.plans.training import train_model
from equity_engine.session import session_builder
from equity_engine.sources.providers import (
    ExportProvider,
    LiveProvider,
    LoggedProvider,
    Provider,
)
from equity_engine.sources.service import API_KEY_ENV_VAR, RemoteService
from equity_engine.sources.tables import read_raw_tables, read_table

_HYPERPARAMETERS = (
    "epochs",
    "batch_size",
    "learning_rate",
    "lstm_layers",
    "lstm_dropout",
    "seed",
    "shards",
)


def _load_ingest_runs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return (
        create_ingest_runs(spark, *options.symbols)
        if options.symbols
        else read_table(spark, options.runs, "ingest_runs")
    )


def _service(options: argparse.Namespace) -> RemoteService:
    return RemoteService(options.service_url, calls_per_minute=options.calls_per_minute)


def _build_provider(spark: SparkSession, options: argparse.Namespace) -> Provider:
    if options.service_url:
        return LiveProvider(_service(options), options.landing)
    if options.exports:
        return ExportProvider(read_table(spark, options.exports, "csv_exports"))
    return LoggedProvider(read_table(spark, options.responses, "api_responses"))


def _load_existing_tables(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, DataFrame] | None:
    return read_raw_tables(spark, options.start_from) if options.start_from else None


def _build_training_settings(options: argparse.Namespace) -> TrainingSettings:
    return TrainingSettings(
        **{
            name: getattr(options, name)
            for name in (*_HYPERPARAMETERS, "shuffle", "precision")
        }
    )


def _build_feature_spec(options: argparse.Namespace) -> FeatureSpec:
    spec = (
        FeatureSpec(precision=options.precision)
        .dropping(*options.drop)
        .keeping(*options.keep_prices)
    )
    return replace(spec, cash_flow_drop=(*spec.cash_flow_drop, *options.drop_cash_flow))


def _build_serving_kwargs(options: argparse.Namespace) -> dict[str, object]:
    return {
        "name": options.model_name,
        "spec": _build_feature_spec(options),
        "stateful": not options.stateless,
    }


def _ingest(spark: SparkSession, options: argparse.Namespace) -> str:
    """Fetch statements and prices, and merge them into the raw tables."""
    runs = _load_ingest_runs(spark, options)
    provider = _build_provider(spark, options)
    added = ingest(
        spark,
        runs,
        provider,
        options.raw,
        start_from=_load_existing_tables(spark, options),
    )
    return "Added rows: " + ", ".join(
        f"{kind} {rows.count()}" for kind, rows in added.items()
    )


def _prepare(spark: SparkSession, options: argparse.Namespace) -> str:
    """Turn the raw tables into the scaled table that training reads."""
    tolerance = 0 if options.exact else DEFAULT_TOLERANCE
    rows, quartiles = prepare(
        spark,
        options.raw,
        options.clean,
        _build_feature_spec(options),
        tolerance=tolerance,
    )
    return f"Wrote {rows.count()} rows with {len(quartiles.features)} features"


def _train(spark: SparkSession, options: argparse.Namespace) -> str:
    """Train, test and register the next version of the model."""
    step_log = (
        StepLog(options.step_log, options.train_run_id) if options.step_log else None
    )
    model, _, metrics = train_model(
        spark,
        options.clean,
        options.models,
        _build_training_settings(options),
        name=options.model_name,
        step_log=step_log,
    )
    test_loss = metrics.filter("phase = 'test'").first()["loss"]
    return f"Registered {model.name} version {model.version} with test loss {test_loss}"


def _forecast(spark: SparkSession, options: argparse.Namespace) -> str:
    """Forecast daily prices for a table of requests."""
    requests = read_table(spark, options.requests, "forecast_requests")
    prices = forecast(
        requests,
        options.raw,
        options.models,
        options.output,
        **_build_serving_kwargs(options),
    )
    return f"Wrote {prices.count()} prices"


def _live(spark: SparkSession, options: argparse.Namespace) -> str:
    """Forecast from statements that are fetched now."""
    requests = read_table(spark, options.requests, "forecast_requests")
    prices = forecast_live(
        requests,
        _service(options),
        options.models,
        options.output,
        **_build_serving_kwargs(options),
    )
    return f"Wrote {prices.count()} prices"


def _chain(spark: SparkSession, options: argparse.Namespace) -> str:
    """Ingest, prepare, train and forecast in turn; repeating a run name continues that run."""
    inputs = (
        _load_ingest_runs(spark, options),
        _build_provider(spark, options),
        read_table(spark, options.requests, "forecast_requests"),
    )
    folders = Folders.under(options.root, options.run_name)
    chosen = {
        "name": options.model_name,
        "spec": _build_feature_spec(options),
        "start_from": _load_existing_tables(spark, options),
    }
    return f"Wrote {run_pipeline(*inputs, folders, _build_training_settings(options), **chosen).count()} prices"


def _source_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    wanted, source = (
        parser.add_mutually_exclusive_group(required=True) for _ in range(2)
    )
    wanted.add_argument(
        "--symbols",
        nargs="+",
        help="comma-separated lists, each loaded whole or not at all",
    )
    wanted.add_argument(
        "--runs", metavar="FOLDER", help="folder with the table ingest_runs"
    )
    source.add_argument(
        "--service-url", help=f"the remote service; executors need {API_KEY_ENV_VAR}"
    )
    source.add_argument(
        "--responses", metavar="FOLDER", help="folder with the table api_responses"
    )
    source.add_argument(
        "--exports", metavar="FOLDER", help="folder with the table csv_exports"
    )
    parser.add_argument(
        "--calls-per-minute", type=float, default=RemoteService.calls_per_minute
    )
    parser.add_argument(
        "--landing",
        metavar="FOLDER",
        help="keep fetched responses here, so that a rerun continues",
    )
    parser.add_argument(
        "--start-from", metavar="FOLDER", help="raw tables with which new ones begin"
    )
    return parser


def _training_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    for name in _HYPERPARAMETERS:
        default = getattr(DEFAULT_TRAINING_SETTINGS, name)
        parser.add_argument(
            f"--{name.replace('_', '-')}", type=type(default), default=default
        )
    parser.add_argument(
        "--shuffle",
        action=argparse.BooleanOptionalAction,
        default=DEFAULT_TRAINING_SETTINGS.shuffle,
    )
    parser.add_argument("--model-name", default=DEFAULT_NAME)
    return parser


def _precision_option() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--precision", choices=PRECISIONS, default=DEFAULT_TRAINING_SETTINGS.precision
    )
    return parser


def _feature_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False, parents=[_precision_option()])
    lists = {
        "--drop": "further statement columns that are no features",
        "--drop-cash-flow": "further columns to drop from the cash flow alone",
        "--keep-prices": "columns of the bars that are features too",
    }
    for flag, purpose in lists.items():
        parser.add_argument(flag, nargs="+", default=(), metavar="COLUMN", help=purpose)
    return parser


def _serving_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False, parents=[_feature_options()])
    parser.add_argument(
        "--model-name",
        help="use this model's highest version instead of the served model",
    )
    parser.add_argument(
        "--stateless", action="store_true", help="score each day on its own"
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """One command per job, with the folders that it reads and writes as positional arguments."""
    parser = argparse.ArgumentParser(prog="equity_engine", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        job, *folders: str, parents: Sequence[argparse.ArgumentParser] = ()
    ) -> argparse.ArgumentParser:
        name = job.__name__.lstrip("_")
        purpose = job.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        added.set_defaults(job=job)
        for folder in folders:
            added.add_argument(folder, metavar=f"{folder.upper()}_FOLDER")
        return added

    command(_ingest, "raw", parents=[_source_options()])
    preparing = command(_prepare, "raw", "clean", parents=[_feature_options()])
    preparing.add_argument("--exact", action="store_true", help="use exact quartiles")
    training = command(
        _train, "clean", "models", parents=[_training_options(), _precision_option()]
    )
    training.add_argument(
        "--step-log",
        metavar="FOLDER",
        help="write prediction_log and batch_metrics here",
    )
    training.add_argument(
        "--train-run-id", type=int, default=1, help="the run's id in that log"
    )
    command(
        _forecast, "requests", "raw", "models", "output", parents=[_serving_options()]
    )
    live = command(_live, "requests", "models", "output", parents=[_serving_options()])
    live.add_argument(
        "--service-url",
        required=True,
        help=f"the remote service; executors need {API_KEY_ENV_VAR}",
    )
    live.add_argument(
        "--calls-per-minute", type=float, default=RemoteService.calls_per_minute
    )
    chaining = command(
        _chain,
        "requests",
        "root",
        parents=[_source_options(), _training_options(), _feature_options()],
    )
    chaining.add_argument("--run-name", required=True)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and print what it did."""
    options = build_parser().parse_args(arguments)
    print(options.job(session_builder().getOrCreate(), options))
