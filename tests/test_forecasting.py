"""Tests comparing forecasts with the reference model run separately on each request."""

import json
from functools import partial
from pathlib import Path

import pandas as pd
import pytest

from equity_engine import cli
from equity_engine.plans import forecasting
from equity_engine.plans.forecasting_sql import PARSED_REQUESTS
from equity_engine.plans.preparation_sql import LATEST_FUNDAMENTALS
from equity_engine.plans.stages_sql import FORECAST_INPUTS, REQUESTED_DAYS
from equity_engine.schemas import RAW_SCHEMAS, service_name
from equity_engine.sources.service import RemoteService
from equity_engine.sources.tables import Table, read_table
from equity_engine.streaming.serving import stream_forecasts
from tests.builders import make_request, make_response, make_statement, table
from tests.comparison import (
    assert_same_rows,
    run_sql,
    run_queries_concurrently,
    to_sorted_tuples,
)
from tests.textbook import ReferenceModel

FORECAST_KEY = ["request_id", "symbol", "forecast_date"]


@pytest.fixture(scope="module")
def model(odd_dir):
    return ReferenceModel(odd_dir)


@pytest.fixture(scope="module")
def forecasts(odd_dir, model):
    inputs_pdf = (
        run_sql(odd_dir, FORECAST_INPUTS).to_pandas().sort_values("forecast_date")
    )
    return pd.concat(
        group.assign(
            price=model.forecast(group),
            unscaled_price=model.forecast(group, scale=False),
            day_no=range(len(group)),
        )
        for _, group in inputs_pdf.groupby("request_id")
    )


@pytest.fixture(scope="module")
def statuses(odd_dir):
    requests_pdf = (
        run_sql(odd_dir, PARSED_REQUESTS).to_pandas().astype({"n_days": "Int32"})
    )
    is_known_symbol = requests_pdf.symbol.isin(
        run_sql(odd_dir, LATEST_FUNDAMENTALS)["symbol"].to_pylist()
    )
    requests_pdf.loc[
        (requests_pdf.status == "ok") & ~is_known_symbol, ["status", "n_days"]
    ] = ("unknown_symbol", None)
    return requests_pdf[["request_id", "status", "n_days"]]


@pytest.fixture(scope="module")
def result_of(spark, odd_dir):
    return run_queries_concurrently(
        spark,
        odd_dir,
        stream_forecasts,
        forecasting.forecast_prices,
        forecasting.forecast_prices_unscaled,
        forecasting.forecast_prices_stateless,
        forecasting.backtest_forecasts,
        forecasting.forecast_from_responses,
    )


def read_latest_close_prices(data_dir: str) -> pd.DataFrame:
    bars_pdf = pd.read_parquet(f"{data_dir}/stock.parquet").dropna(subset="close_price")
    sorted_pdf = bars_pdf.sort_values(["volume", "close_price"], na_position="first")
    return sorted_pdf.drop_duplicates(["symbol", "trade_date"], keep="last")[
        ["symbol", "trade_date", "close_price"]
    ]


def test_prices_match_reference(result_of, forecasts):
    assert_same_rows(
        result_of(forecasting.forecast_prices), forecasts[[*FORECAST_KEY, "price"]]
    )


def test_unscaled_prices_match_reference(result_of, forecasts):
    expected_pdf = forecasts[[*FORECAST_KEY, "unscaled_price"]].assign(
        scaled_price=forecasts.price
    )
    assert_same_rows(result_of(forecasting.forecast_prices_unscaled), expected_pdf)


def test_stateless_prices_match_reference(result_of, model, forecasts):
    expected_pdf = forecasts[FORECAST_KEY].assign(price=model.score(forecasts))
    assert_same_rows(result_of(forecasting.forecast_prices_stateless), expected_pdf)


def test_writes_one_json_response_per_request(
    spark, odd_dir, folder, forecasts, statuses
):
    responses_df = forecasting.write_json_responses(
        read_table(spark, odd_dir, "forecast_requests"), odd_dir, odd_dir, folder
    )
    assert_same_rows(responses_df.drop("prices"), statuses)
    lines = [
        line
        for path in Path(folder).glob("responses/*.json")
        for line in path.read_text().splitlines()
    ]
    assert len(lines) == len(statuses)
    for response in map(json.loads, lines):
        expected_pdf = forecasts[forecasts.request_id == response["request_id"]]
        assert ("prices" in response) == (response["status"] == "ok")
        assert list(response.get("prices", {})) == list(expected_pdf.forecast_date)
        assert list(response.get("prices", {}).values()) == pytest.approx(
            list(expected_pdf.price)
        )
    is_rejected = ~statuses.status.isin(["ok", "unknown_symbol"])
    assert Table(spark, folder, "rejected_requests").read().count() == is_rejected.sum()


def test_streaming_responses_match_reference(result_of, forecasts, statuses):
    summaries_pdf = forecasts.groupby("request_id").price.agg(
        first_price="first", last_price="last", mean_price="mean"
    )
    assert_same_rows(
        result_of(stream_forecasts), statuses.join(summaries_pdf, on="request_id")
    )


def test_backtest_metrics_match_reference(result_of, odd_dir, forecasts):
    closes_pdf = read_latest_close_prices(odd_dir).rename(
        columns={"trade_date": "forecast_date"}
    )
    joined_pdf = forecasts.merge(closes_pdf, "left", ["symbol", "forecast_date"])
    joined_pdf["error"] = (joined_pdf.price - joined_pdf.close_price).abs()
    joined_pdf["price"] = joined_pdf.price.where(joined_pdf.error.notna())
    expected_pdf = joined_pdf.groupby("day_no", as_index=False).agg(
        n_forecasts=("error", "size"),
        n_matched=("error", "count"),
        loss=("error", "mean"),
        mean_price=("price", "mean"),
        mean_actual=("close_price", "mean"),
    )
    assert expected_pdf.n_matched.sum() > 0
    assert_same_rows(result_of(forecasting.backtest_forecasts), expected_pdf)


def test_all_symbol_forecasts_and_top_gains_match_reference(spark, sample_dir):
    model = ReferenceModel(sample_dir)
    raw_trade_dates = pd.read_parquet(f"{sample_dir}/stock.parquet").trade_date
    last_trade_date, *forecast_dates = pd.date_range(
        pd.to_datetime(raw_trade_dates, format="%Y-%m-%d", errors="coerce").max(),
        periods=79,
    )
    fundamentals_pdf = run_sql(sample_dir, LATEST_FUNDAMENTALS).to_pandas()
    inputs_pdf = pd.concat(
        fundamentals_pdf.assign(
            forecast_date=f"{day:%Y-%m-%d}", epoch_seconds=day.timestamp()
        )
        for day in forecast_dates
    )
    forecasts_pdf = inputs_pdf[["symbol", "forecast_date"]].assign(
        price=model.score(inputs_pdf)
    )
    assert_same_rows(forecasting.forecast_all_symbols(spark, sample_dir), forecasts_pdf)

    closes_pdf = read_latest_close_prices(sample_dir).query(
        f"trade_date == '{last_trade_date:%Y-%m-%d}' and close_price > 0"
    )
    gains_pdf = closes_pdf.merge(
        forecasts_pdf[forecasts_pdf.forecast_date == forecasts_pdf.forecast_date.max()],
        on="symbol",
    )
    gains_pdf = gains_pdf.rename(
        columns={"close_price": "last_close", "price": "forecast_price"}
    )
    top_gains_pdf = gains_pdf.assign(
        gain=gains_pdf.forecast_price / gains_pdf.last_close - 1
    ).nlargest(20, "gain")
    expected_pdf = top_gains_pdf.assign(
        gain_rank=range(1, len(top_gains_pdf) + 1)
    ).drop(columns=["trade_date", "forecast_date"])
    assert_same_rows(forecasting.top_forecast_gains(spark, sample_dir), expected_pdf)


def test_forecast_raises_when_model_is_missing(spark, odd_dir, folder):
    with pytest.raises(FileNotFoundError, match="No saved model"):
        forecasting.forecast(
            table(spark, "forecast_requests", [make_request(1)]),
            odd_dir,
            f"{folder}/models",
            folder,
        )


def test_fundamentals_use_latest_parseable_response(spark):
    responses = [
        make_response(1, "balance_sheet", [make_statement(year="2022")]),
        make_response(
            2,
            "balance_sheet",
            [make_statement(year="2019"), make_statement(total_assets=5)],
        ),
        make_response(3, "balance_sheet", "[{"),
        make_response(
            4, "income", [make_statement(year="2021"), make_statement(eps=7)]
        ),
    ]
    fundamentals_df = forecasting.fetched_fundamentals(
        table(spark, "api_responses", responses), RAW_SCHEMAS
    )
    assert to_sorted_tuples(
        fundamentals_df["symbol", "total_assets", "operating_cash_flow", "eps"]
    ) == [("A", 5, 0, 7)]


def test_forecasts_from_logged_responses(result_of, spark, odd_dir, model):
    fundamentals_df = forecasting.fetched_fundamentals(
        read_table(spark, odd_dir, "api_responses"), RAW_SCHEMAS
    )
    requested_days_pdf = run_sql(odd_dir, REQUESTED_DAYS).to_pandas()
    request_groups = (
        requested_days_pdf.merge(fundamentals_df.toPandas())
        .sort_values("forecast_date")
        .groupby("request_id")
    )
    expected_pdf = pd.concat(
        group[FORECAST_KEY].assign(price=model.forecast(group))
        for _, group in request_groups
    )
    assert_same_rows(result_of(forecasting.forecast_from_responses), expected_pdf)


def test_forecasts_from_live_responses(
    spark, odd_dir, folder, model, monkeypatch, left_behind
):
    statement = make_statement(eps=2.5)
    payloads = {
        kind: json.dumps(
            [{service_name(name): statement.get(name) for name in schema.names}]
        )
        for kind, schema in RAW_SCHEMAS.items()
    }
    # The service URL and API key are dummy values.
    make_offline_service = partial(
        RemoteService,
        api_key=lambda: "test-key",
        transport=lambda _, call: (200, payloads[call["kind"]]),
        sleep=lambda _: None,
    )
    monkeypatch.setattr(
        cli, "_service", lambda options: make_offline_service(options.service_url)
    )
    table(spark, "forecast_requests", [make_request(1)]).write.parquet(
        f"{folder}/forecast_requests"
    )
    options = cli.build_parser().parse_args(
        ["live", folder, odd_dir, folder, "--service-url", "https://data.invalid"]
    )
    assert options.job(spark, options) == "Wrote 3 prices" and not left_behind()
    prices_df = spark.read.parquet(f"{folder}/forecasts")
    inputs_pdf = pd.DataFrame(
        {**statement, "epoch_seconds": 1609459200 + 86_400 * day} for day in range(3)
    )
    assert [row[-1] for row in to_sorted_tuples(prices_df)] == pytest.approx(
        list(model.forecast(inputs_pdf))
    )
