"""Tests for running the pipeline jobs in sequence, in one Spark application and through the CLI."""

from threading import Barrier

import pytest

from equity_engine import cli
from equity_engine.model.registry import Registry, load_catalog, load_served_model
from equity_engine.plans import chain
from equity_engine.plans.chain import Folders, run_pipeline
from equity_engine.plans.forecasting import forecast
from equity_engine.plans.preparation import prepare
from equity_engine.plans.retraining import migrate_models
from equity_engine.sources.tables import Table
from tests.builders import make_request, table
from tests.comparison import to_sorted_tuples


def simulate_crash(*_, **__):
    raise OSError("power cut")


def test_pipeline_uses_custom_model_name_dropped_columns_and_precision(
    spark, odd_dir, folder, left_behind
):
    folders = Folders.under(folder, "monday")
    migrate_models(load_catalog(spark, odd_dir), Registry(spark, folders.models))
    source_args = [
        "--runs",
        odd_dir,
        "--responses",
        odd_dir,
        "--start-from",
        odd_dir,
        "--run-name",
        "monday",
    ]
    model_args = [
        "--epochs",
        "1",
        "--model-name",
        "lean",
        "--precision",
        "float32",
        "--drop",
        "cik",
        "eps",
    ]
    options = cli.build_parser().parse_args(
        ["chain", odd_dir, folder, *source_args, *model_args]
    )
    options.job(spark, options)

    model = load_served_model(spark, folders.models)
    assert (model.name, model.version, model.precision, len(model.features)) == (
        "lean",
        1,
        "float32",
        10,
    )
    assert {
        data_type
        for _, data_type in spark.read.parquet(f"{folders.clean}/clean").dtypes
    } == {"float"}
    forecasts_df = spark.read.parquet(f"{folders.run}/forecasts")
    assert to_sorted_tuples(
        forecasts_df.selectExpr("model_name", "price = float(price)").distinct()
    ) == [("lean", True)]

    requests_df = table(spark, "forecast_requests", [make_request(1, "ODD")])
    other_forecasts_df = forecast(
        requests_df, folders.raw, folders.models, f"{folder}/others", name="close_net"
    )
    assert (
        to_sorted_tuples(other_forecasts_df["model_name", "model_version"])
        == [("close_net", 3)] * 3
        and not left_behind()
    )


def test_each_command_reads_previous_command_output(spark, odd_dir, folder):
    raw_dir, clean_dir, models_dir, output_dir = Folders.under(folder)
    commands = {
        "Added rows": [
            "ingest",
            raw_dir,
            "--runs",
            odd_dir,
            "--responses",
            odd_dir,
            "--start-from",
            odd_dir,
        ],
        "with 12 features": ["prepare", raw_dir, clean_dir, "--exact"],
        "close_net version 1": [
            "train",
            clean_dir,
            models_dir,
            "--epochs",
            "1",
            "--no-shuffle",
        ],
        "prices": ["forecast", odd_dir, raw_dir, models_dir, output_dir, "--stateless"],
    }
    for expected_message, args in commands.items():
        options = cli.build_parser().parse_args(args)
        assert expected_message in options.job(spark, options)
    assert load_served_model(spark, models_dir).training["shuffle"] is False
    assert not Table(spark, output_dir, "forecasts").read().isEmpty()


def test_after_ingest_jobs_run_concurrently_with_training(spark, folder, monkeypatch):
    barrier, call_order = Barrier(2, timeout=20), []
    folders = Folders.under(folder)
    df = spark.range(1)
    monkeypatch.setattr(chain, "ingest", lambda *_, **__: call_order.append("ingest"))
    monkeypatch.setattr(chain, "prepare", lambda *_: None)
    monkeypatch.setattr(chain, "train_model", lambda *_, **__: barrier.wait())
    monkeypatch.setattr(
        chain,
        "forecast",
        lambda *_, **__: Table(spark, folders.run, "forecasts").replace(df),
    )

    def after_ingest_job():
        call_order.append("job")
        barrier.wait()

    assert (
        run_pipeline(df, None, df, folders, after_ingest=[after_ingest_job]).count()
        == 1
    )
    assert call_order == ["ingest", "job"]
