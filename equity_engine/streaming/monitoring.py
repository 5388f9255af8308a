"""Streaming monitoring metrics: provider health, learning curves, and the served model's error."""

from functools import partial
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from equity_engine.functions.dates import month_text
from equity_engine.model.price_model import PriceModel
from equity_engine.model.registry import load_served_model
from equity_engine.operators.features import (
    KEYED_SPEC,
    build_complete_statements,
    join_bars_to_statements,
    filter_valid_bars,
)
from equity_engine.operators.joins import build_key_filter
from equity_engine.operators.metrics import LOG_KEY, absolute_loss, build_log_metrics
from equity_engine.schemas import LABEL, STOCK
from equity_engine.sources.payloads import is_readable, is_successful
from equity_engine.sources.tables import read_raw_tables, read_table
from equity_engine.streaming.replay import replay
from equity_engine.streaming.sinks import (
    UpsertTable,
    foreach_batch_idempotent,
    is_replayed_batch,
)
from equity_engine.workspace import (
    run_concurrently,
    materialize,
    new_scratch_path,
    repartition_if_small,
)

HEALTH_KEY = ("hour_start", "kind")
CURVE_KEY = ("train_run_id", "run_phase", "epoch_no")
ERROR_KEY = ("symbol", "trade_month")

_TOO_MANY_REQUESTS = 429


def _truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour; ``date_trunc`` would convert it through the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def watch_provider(responses: DataFrame, hourly: UpsertTable) -> DataStreamWriter:
    """Count responses by outcome per hour and kind. Payloads are validated and dropped before the shuffle."""
    status = F.col("http_status")
    validated_df = responses.withColumn(
        "unreadable", F.when(is_successful(), ~is_readable())
    ).drop("payload")
    counts_df = (
        validated_df.dropDuplicates(["response_id"])
        .groupBy(_truncate_to_hour(F.col("fetched_at")).alias("hour_start"), "kind")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(is_successful()).alias("succeeded"),
            F.count_if(status == _TOO_MANY_REQUESTS).alias("throttled"),
            F.count_if(status.isNull()).alias("broken"),
            F.count_if(~is_successful() & (status != _TOO_MANY_REQUESTS)).alias(
                "other_errors"
            ),
            F.count_if(F.col("attempt_no") > 1).alias("retries"),
            F.count_if("unreadable").alias("unreadable"),
        )
    )
    return foreach_batch_idempotent(counts_df, hourly.update, "update")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider's hourly counts of successes, throttling, errors, retries and unreadable payloads."""
    hourly = UpsertTable(spark, new_scratch_path(spark, "provider_health"), HEALTH_KEY)
    replay(
        read_table(spark, data_dir, "api_responses"),
        partial(watch_provider, hourly=hourly),
    )
    return hourly.read()


def watch_training(log: DataFrame, curves: UpsertTable) -> DataStreamWriter:
    """Aggregate logged predictions by run, phase and epoch, and upsert the metrics into ``curves``."""
    metrics = build_log_metrics().pick(
        "n_rows", "skipped_rows", "loss", "mean_prediction", "mean_label"
    )
    epochs_df = (
        log.dropDuplicates(LOG_KEY)
        .groupBy(*CURVE_KEY)
        .agg(*metrics, F.max("logged_at").alias("last_logged_at"))
    )
    return foreach_batch_idempotent(epochs_df, curves.update, "update")


def stream_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learning curves of all logged training runs."""
    curves = UpsertTable(spark, new_scratch_path(spark, "learning_curves"), CURVE_KEY)
    replay(
        read_table(spark, data_dir, "prediction_log"),
        partial(watch_training, curves=curves),
    )
    return curves.read()


def model_error_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the monthly error table that ``watch_model`` maintains under ``folder``."""
    return UpsertTable(spark, join(folder, "monthly_error"), ERROR_KEY)


def watch_model(
    stock: DataFrame, statements: DataFrame, model: PriceModel, folder: str
) -> DataStreamWriter:
    """Join deduplicated incoming bars to the distinct complete ``statements``, score them and upsert monthly error.

    Only deduplication uses streaming state. The join and scoring run as a batch over the new bars
    and the statements for their symbols, and the results are merged into the stored monthly
    aggregates. ``day_bits`` is a bitmask of the days seen in each month.
    """
    error_table = model_error_table(stock.sparkSession, folder)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        if is_replayed_batch(error_table, batch_df, tag):
            return
        bars_df = materialize(batch_df, "bars")
        trade_date = F.col("trade_date")
        symbol_filter = build_key_filter(bars_df, "symbol")
        trade_month = month_text(trade_date).alias("trade_month")
        error = absolute_loss(F.col("prediction"), F.col(LABEL))
        errors_df = model.score(
            repartition_if_small(
                join_bars_to_statements(bars_df, symbol_filter(statements), KEYED_SPEC)
            )
        ).select(
            "symbol",
            trade_month,
            F.lit(1).alias("n_rows"),
            error.alias("loss"),
            error.alias("worst_error"),
            F.call_function(
                "shiftleft", F.lit(1), F.dayofmonth(trade_date.cast("date")) - 1
            ).alias("day_bits"),
        )
        if error_table.exists():
            existing_df = error_table.read(symbol_filter).drop("n_days")
            errors_df = errors_df.unionByName(
                existing_df.join(
                    bars_df.select("symbol", trade_month).distinct(),
                    list(ERROR_KEY),
                    "left_semi",
                )
            )
        monthly_df = errors_df.groupBy(*ERROR_KEY).agg(
            F.sum("n_rows").alias("n_rows"),
            F.bit_count(F.bit_or("day_bits")).cast("long").alias("n_days"),
            (F.sum(F.col("loss") * F.col("n_rows")) / F.sum("n_rows")).alias("loss"),
            F.max("worst_error").alias("worst_error"),
            F.bit_or("day_bits").alias("day_bits"),
        )
        error_table.update(monthly_df, tag)

    # Adding 0.0 normalizes a close of -0.0 to 0.0; the state store would otherwise treat them as distinct.
    return foreach_batch_idempotent(
        filter_valid_bars(stock).withColumn(LABEL, F.col(LABEL) + 0.0).dropDuplicates(),
        write_batch,
    )


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stored bars and return the latest model's monthly error per symbol."""
    folder = new_scratch_path(spark, "model_error")
    tables = read_raw_tables(spark, data_dir)
    statements, model = run_concurrently(
        spark,
        lambda: materialize(build_complete_statements(tables).distinct(), "statements"),
        partial(load_served_model, spark, data_dir),
    )
    replay(
        tables[STOCK],
        partial(watch_model, statements=statements, model=model, folder=folder),
    )
    return model_error_table(spark, folder).read().drop("day_bits")
