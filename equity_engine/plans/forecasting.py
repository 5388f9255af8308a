"""Forecasting: serve batch requests, forecast all symbols, and backtest against closing prices."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equity_engine.functions.dates import format_date, parse_day
from equity_engine.model.forecasts import (
    SCALED,
    Outputs,
    answer_requests,
    daily_prices,
    forecast_days,
    independent_prices,
    response_documents,
)
from equity_engine.model.price_model import PriceModel
from equity_engine.model.registry import load_served_model
from equity_engine.operators.features import DEFAULT_SPEC, FeatureSpec
from equity_engine.operators.fundamentals import current_fundamentals
from equity_engine.operators.joins import join_skewed
from equity_engine.operators.merging import merge_rows
from equity_engine.operators.metrics import Metrics
from equity_engine.operators.quality import daily_closes
from equity_engine.operators.ranking import get_top_n_per_group
from equity_engine.plans.preparation import latest_fundamentals
from equity_engine.schemas import LABEL, RAW_SCHEMAS, STATEMENT_KINDS, STOCK
from equity_engine.sources.payloads import land_responses, explode_records
from equity_engine.sources.providers import LiveProvider, Schemas
from equity_engine.sources.requests import parse_requests, rejected_requests
from equity_engine.sources.service import RemoteService
from equity_engine.sources.tables import Table, read_raw_tables, read_table
from equity_engine.workspace import (
    run_concurrently,
    materialize,
    new_scratch_path,
    scratch_space,
)

HORIZON_DAYS = 78
TOP_GAINS = 20

_MODEL_ID_COLUMNS = ("model_name", "model_version")


def validate_requests(requests: DataFrame, output_folder: str) -> DataFrame:
    """Parse and materialize the requests, recording invalid ones in the ``rejected_requests`` table."""
    parsed_df = materialize(parse_requests(requests), "requests")
    merge_rows(
        Table(requests.sparkSession, output_folder, "rejected_requests"),
        rejected_requests(parsed_df),
    )
    return parsed_df.drop("payload")


def _load_forecast_inputs(
    requests: DataFrame,
    raw_folder: str,
    model_folder: str,
    output_folder: str,
    name: str | None = None,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> tuple[DataFrame, DataFrame, PriceModel]:
    """Load the validated requests, latest fundamentals and model concurrently."""
    spark = requests.sparkSession
    model, parsed_df, fundamentals = run_concurrently(
        spark,
        partial(load_served_model, spark, model_folder, name),
        partial(validate_requests, requests, output_folder),
        lambda: current_fundamentals(
            read_raw_tables(spark, raw_folder, STATEMENT_KINDS), spec
        ),
    )
    return parsed_df, fundamentals, model


def serve_forecasts(
    requests: DataFrame,
    raw_folder: str,
    model_folder: str,
    output_folder: str,
    outputs: Outputs = SCALED,
) -> DataFrame:
    """Validate the requests and generate forecasts from the latest statements using the served model."""
    return answer_requests(
        *_load_forecast_inputs(requests, raw_folder, model_folder, output_folder),
        outputs,
    )


def forecast(
    requests: DataFrame,
    raw_folder: str,
    model_folder: str,
    output_folder: str,
    *,
    name: str | None = None,
    spec: FeatureSpec = DEFAULT_SPEC,
    scale: bool = True,
    stateful: bool = True,
) -> DataFrame:
    """Overwrite the ``forecasts`` table with one price per valid request and calendar day, tagged with its model.

    Uses the highest version of model ``name`` if given, otherwise the served model. The days in a request
    are scored as one sequence, or independently if ``stateful=False``.
    """
    with scratch_space(requests.sparkSession):
        inputs = _load_forecast_inputs(
            requests, raw_folder, model_folder, output_folder, name, spec
        )
        return _write_forecasts(*inputs, output_folder, scale=scale, stateful=stateful)


def _write_forecasts(
    parsed_df: DataFrame,
    fundamentals: DataFrame,
    model: PriceModel,
    folder: str,
    *,
    scale: bool = True,
    stateful: bool = True,
) -> DataFrame:
    if stateful:
        prices_df = daily_prices(
            answer_requests(parsed_df, fundamentals, model, {"price": scale})
        ).drop("day_no")
    else:
        prices_df = independent_prices(parsed_df, fundamentals, model, scale=scale)
    model_id_cols = F.lit(model.name).alias("model_name"), F.lit(model.version).cast(
        "long"
    ).alias("model_version")
    return Table(parsed_df.sparkSession, folder, "forecasts").replace(
        prices_df.select(*model_id_cols, "*")
    )


def write_json_responses(
    requests: DataFrame, raw_folder: str, model_folder: str, output_folder: str
) -> DataFrame:
    """Overwrite the ``responses`` table with one JSON line per request, holding prices by date or a failure reason."""
    with scratch_space(requests.sparkSession):
        documents_df = response_documents(
            serve_forecasts(requests, raw_folder, model_folder, output_folder)
        )
        return Table(
            requests.sparkSession, output_folder, "responses", file_format="json"
        ).replace(documents_df)


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")


def parse_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its parsed fields or rejection reason."""
    return validate_requests(
        _read_requests(spark, data_dir), new_scratch_path(spark, "requests")
    )


def forecast_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one price per valid request and calendar day using the latest model."""
    return forecast(
        _read_requests(spark, data_dir),
        data_dir,
        data_dir,
        new_scratch_path(spark, "forecasts"),
    ).drop(*_MODEL_ID_COLUMNS)


def answer_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a response for every request, including invalid ones."""
    return write_json_responses(
        _read_requests(spark, data_dir),
        data_dir,
        data_dir,
        new_scratch_path(spark, "forecasts"),
    )


def forecast_prices_unscaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from both scaled and unscaled features to measure the impact of mistakenly skipping scaling."""
    outputs = {"unscaled_price": False, "scaled_price": True}
    forecasts_df = serve_forecasts(
        _read_requests(spark, data_dir),
        data_dir,
        data_dir,
        new_scratch_path(spark, "forecasts"),
        outputs,
    )
    return daily_prices(forecasts_df, *outputs).drop("day_no")


def forecast_prices_stateless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each day independently, so its price does not depend on the request's start date."""
    folder = new_scratch_path(spark, "forecasts")
    return forecast(
        _read_requests(spark, data_dir), data_dir, data_dir, folder, stateful=False
    ).drop(*_MODEL_ID_COLUMNS)


def fetched_fundamentals(
    responses: DataFrame,
    schemas: Schemas,
    period: str = "annual",
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build fundamentals from the latest parseable response for each requested symbol and statement kind."""
    decoded_df = land_responses(
        responses, {kind: schemas[kind] for kind in STATEMENT_KINDS}, period
    )

    def extract_statements(kind: str) -> DataFrame:
        valid_df = decoded_df.filter(
            F.col("readable") & (F.col("kind") == kind)
        ).withColumnRenamed("symbol", "asked")
        latest_df = get_top_n_per_group(
            valid_df, ["asked"], [F.desc("fetched_at"), F.desc("response_id")]
        )
        return (
            explode_records(latest_df, kind, "asked")
            .withColumn("symbol", F.col("asked"))
            .drop("asked")
        )

    return current_fundamentals(
        {kind: extract_statements(kind) for kind in STATEMENT_KINDS}, spec
    )


def forecast_live(
    requests: DataFrame,
    service: RemoteService,
    model_folder: str,
    output_folder: str,
    *,
    name: str | None = None,
    spec: FeatureSpec = DEFAULT_SPEC,
    stateful: bool = True,
) -> DataFrame:
    """Like ``forecast``, but fetch statements from the live service, once per requested symbol."""
    model = load_served_model(requests.sparkSession, model_folder, name)
    with scratch_space(requests.sparkSession):
        parsed_df = validate_requests(requests, output_folder)
        symbols_df = (
            parsed_df.filter(F.col("status") == "ok").select("symbol").distinct()
        )
        kind_col = F.explode(F.lit(list(STATEMENT_KINDS))).alias("kind")
        fetch_result = LiveProvider(service).fetch(
            symbols_df.select(F.lit(0).cast("long").alias("run_id"), "symbol", kind_col)
        )
        schemas = fetch_result.payload_schemas(RAW_SCHEMAS)
        fundamentals = fetched_fundamentals(
            fetch_result.responses, schemas, service.period, spec
        )
        return _write_forecasts(
            parsed_df, fundamentals, model, output_folder, stateful=stateful
        )


def forecast_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from the latest provider responses for each symbol, without waiting for ingestion."""
    folder = new_scratch_path(spark, "forecasts")
    parsed_df, fundamentals, model = run_concurrently(
        spark,
        partial(validate_requests, _read_requests(spark, data_dir), folder),
        partial(
            fetched_fundamentals,
            read_table(spark, data_dir, "api_responses"),
            RAW_SCHEMAS,
        ),
        partial(load_served_model, spark, data_dir),
    )
    return _write_forecasts(parsed_df, fundamentals, model, folder).drop(
        *_MODEL_ID_COLUMNS
    )


def compare_with_closes(forecasts_df: DataFrame, stock_df: DataFrame) -> DataFrame:
    """Compute forecast error against final closing prices, grouped by day number within the forecast range."""
    closes_df = daily_closes(stock_df).withColumnRenamed("trade_date", "forecast_date")
    joined_df = join_skewed(
        forecasts_df, closes_df, ["symbol", "forecast_date"], "left"
    )
    return joined_df.groupBy("day_no").agg(
        F.count("*").alias("n_forecasts"),
        *Metrics("price").pick(
            n_matched="n_rows",
            loss="loss",
            mean_price="mean_prediction",
            mean_actual="mean_label",
        ),
    )


def backtest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the requested forecasts against actual closing prices."""
    forecasts_df = serve_forecasts(
        _read_requests(spark, data_dir),
        data_dir,
        data_dir,
        new_scratch_path(spark, "forecasts"),
    )
    return compare_with_closes(
        daily_prices(forecasts_df), read_table(spark, data_dir, STOCK)
    )


def get_last_market_day(stock_df: DataFrame) -> Column:
    """Return the latest valid trade date (null if there is none) as a literal, to allow predicate pushdown."""
    dates_df = stock_df.select("trade_date").distinct()
    return F.lit(
        dates_df.agg(format_date(F.max(parse_day(F.col("trade_date"))))).first()[0]
    ).cast("date")


def _load_market_forecast_inputs(
    spark: SparkSession, raw_folder: str, model_folder: str
) -> tuple[DataFrame, PriceModel, Column]:
    return run_concurrently(
        spark,
        partial(latest_fundamentals, spark, raw_folder),
        partial(load_served_model, spark, model_folder),
        lambda: get_last_market_day(read_table(spark, raw_folder, STOCK)),
    )


def forecast_market(
    raw_folder: str, model_folder: str, table: Table, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Overwrite ``table`` with forecasts for all symbols over the ``horizon_days`` after the last market day."""
    fundamentals, model, last_day = _load_market_forecast_inputs(
        table.spark, raw_folder, model_folder
    )
    return table.replace(
        forecast_days(
            fundamentals,
            model,
            F.date_add(last_day, 1),
            F.date_add(last_day, horizon_days),
        )
    )


def forecast_all_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 78 days for every symbol."""
    return forecast_market(
        data_dir, data_dir, Table(spark, new_scratch_path(spark, "outlook"))
    )


def top_forecast_gains(
    spark: SparkSession,
    data_dir: str,
    horizon_days: int = HORIZON_DAYS,
    top_n: int = TOP_GAINS,
) -> DataFrame:
    """Return the ``top_n`` symbols by forecast gain over ``horizon_days``, relative to the last market day's close."""
    fundamentals, model, last_day = _load_market_forecast_inputs(
        spark, data_dir, data_dir
    )
    last_bars_df = read_table(spark, data_dir, STOCK).filter(
        F.col("trade_date") == format_date(last_day)
    )
    closes_df = daily_closes(last_bars_df).filter(F.col(LABEL) > 0)
    target_date = F.date_add(last_day, horizon_days)
    gains_df = closes_df.join(
        forecast_days(fundamentals, model, target_date, target_date), "symbol"
    ).select(
        "symbol",
        F.col(LABEL).alias("last_close"),
        F.col("price").alias("forecast_price"),
        (F.col("price") / F.col(LABEL) - 1).alias("gain"),
    )
    sort_cols = [F.round("gain", 6).desc(), "symbol"]
    top_gains_df = gains_df.orderBy(*sort_cols).limit(top_n)
    return top_gains_df.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("gain_rank"), "*"
    )
