"""Test that streaming jobs process each row exactly once despite late duplicates and batch replays."""

import re
from functools import partial
from pathlib import Path

from equity_engine.model.registry import load_served_model
from equity_engine.operators.features import build_complete_statements
from equity_engine.operators.fundamentals import current_fundamentals
from equity_engine.plans.backfill import QUARANTINE
from equity_engine.schemas import STATEMENT_KINDS
from equity_engine.sources.tables import Table
from equity_engine.streaming import market_data, monitoring, serving
from equity_engine.streaming.replay import run_available_now
from equity_engine.streaming.sinks import UpsertTable
from equity_engine.workspace import create_small_df
from tests.builders import (
    make_bar,
    make_successful_responses,
    make_raw_tables,
    make_request,
    make_response,
    get_schema,
    make_statement,
    table,
)
from tests.comparison import to_sorted_tuples


def run_with_crash(spark, folder: str, name: str, job, *batches: list[dict]) -> None:
    """Run the job once per batch, simulating a crash between the first run's writes and commit to force a replay."""
    checkpoint = Path(folder, "checkpoint")
    for batch_index, records in enumerate(batches):
        table(spark, name, records).write.mode("append").parquet(f"{folder}/inbox")
        run_available_now(
            spark.readStream.schema(get_schema(name)).parquet(f"{folder}/inbox"),
            job,
            str(checkpoint),
        )
        if batch_index == 0:
            for commit_file in (checkpoint / "commits").iterdir():
                commit_file.unlink()


def make_price_response(response_id: int, *bars: dict) -> dict:
    return make_response(
        response_id, "stock", {"symbol": "A", "historical": list(bars)}
    )


def test_each_bar_is_appended_once(spark, folder):
    first_batch = [make_price_response(1, make_bar()), make_response(2, "stock", "{}")]
    job = partial(market_data.merge_arriving_prices, table_folder=folder)
    run_with_crash(
        spark,
        folder,
        "api_responses",
        job,
        first_batch,
        [*first_batch, make_price_response(3, make_bar(), make_bar(close=11.0))],
    )
    assert to_sorted_tuples(
        Table(spark, folder, "stock").read().select("close_price")
    ) == [(10,), (11,)]
    assert Table(spark, folder, QUARANTINE).read().count() == 1

    run_with_crash(
        spark,
        f"{folder}/second_stream",
        "api_responses",
        job,
        [make_price_response(4, make_bar(), make_bar(close=12.0))],
    )
    assert Table(spark, folder, "stock").read().count() == 3


def test_bars_join_late_statements_and_restatements(spark, folder):
    *statements, bars = make_successful_responses(
        1, 1, "A", [make_statement()], [make_bar(), make_bar(day="2021-06-01")]
    )
    restated = make_response(9, "income", [make_statement(eps=2)])
    job = partial(market_data.produce_feature_rows, folder=folder)
    run_with_crash(
        spark,
        folder,
        "api_responses",
        job,
        [bars, statements[0]],
        statements,
        [restated, bars],
    )
    assert to_sorted_tuples(
        Table(spark, folder, "features").read()["close_price", "eps"]
    ) == [(10, 1), (10, 2)]


def test_new_balance_sheet_joins_income_from_earlier_batch(spark, folder):
    stored = {
        kind: table(spark, kind, [make_statement(), make_statement("B")])
        for kind in STATEMENT_KINDS
    }
    income = make_response(1, "income", [make_statement(year="2021", eps=5)])
    balance_sheets = make_response(
        2, "balance_sheet", [make_statement(year="2021"), make_statement(year="2019")]
    )
    job = partial(market_data.track_fundamentals, stored=stored, folder=folder)
    run_with_crash(spark, folder, "api_responses", job, [income], [balance_sheets])
    fundamentals_df = market_data.open_fundamentals_table(spark, folder).read()
    assert to_sorted_tuples(
        fundamentals_df["symbol", "operating_cash_flow", "eps"]
    ) == [("A", 0, 5), ("B", 1, 1)]


def test_single_symbol_batch_reads_only_matching_rows(
    spark, folder, monkeypatch, left_behind
):
    def spy_on(name: str, tables_arg_index: int) -> None:
        original = getattr(market_data, name)

        def spy(*args):
            tables = args[tables_arg_index].values()
            plans = "".join(
                df._jdf.queryExecution().executedPlan().toString() for df in tables
            )
            symbols = {row.symbol for df in tables for row in df.collect()}
            observed[name] = symbols, re.findall("Generate|Exchange", plans)
            return original(*args)

        monkeypatch.setattr(market_data, name, spy)

    observed = {}
    stored = {
        kind: table(spark, kind, [make_statement("C")]) for kind in STATEMENT_KINDS
    }
    spy_on("extend_features", 1)
    spy_on("current_fundamentals", 0)
    batches = (
        make_successful_responses(
            4 * n, n, symbol, [make_statement(symbol)], [make_bar()]
        )
        for n, symbol in enumerate("AB")
    )
    jobs = partial(market_data.produce_feature_rows), partial(
        market_data.track_fundamentals, stored=stored
    )
    for records in batches:
        table(spark, "api_responses", records).write.mode("append").parquet(
            f"{folder}/inbox"
        )
        for job_index, job in enumerate(jobs):
            stream = spark.readStream.schema(get_schema("api_responses")).parquet(
                f"{folder}/inbox"
            )
            run_available_now(
                stream,
                partial(job, folder=f"{folder}/{job_index}"),
                f"{folder}/{job_index}/checkpoint",
            )
    assert list(observed.values()) == [({"B"}, [])] * 2 and not left_behind()


def test_late_and_duplicate_responses_count_once_in_their_event_hour(spark, folder):
    hourly = UpsertTable(spark, f"{folder}/hourly", monitoring.HEALTH_KEY)
    first_batch = [
        make_response(1, "income", []),
        make_response(100_000, "income", "{"),
    ]
    job = partial(monitoring.watch_provider, hourly=hourly)
    run_with_crash(
        spark,
        folder,
        "api_responses",
        job,
        first_batch,
        [*first_batch, make_response(2, "income", "", status=429)],
    )
    assert to_sorted_tuples(hourly.read()["responses", "throttled", "unreadable"]) == [
        (1, 0, 1),
        (2, 1, 0),
    ]


def test_each_request_is_served_once(spark, odd_dir, folder):
    fundamentals = current_fundamentals(make_raw_tables(spark, [], [make_statement()]))
    model = load_served_model(spark, odd_dir)
    job = partial(
        serving.serve_requests, fundamentals=fundamentals, model=model, folder=folder
    )
    run_with_crash(
        spark,
        folder,
        "forecast_requests",
        job,
        [make_request(1)],
        [make_request(1), make_request(2, end="soon")],
    )
    responses_df = Table(spark, folder, "responses").read()
    assert to_sorted_tuples(responses_df.drop("prices")) == [
        (1, "ok", 3),
        (2, "bad_value", None),
    ]


def test_each_version_of_a_bar_is_scored_once(spark, odd_dir, folder):
    statements = build_complete_statements(
        make_raw_tables(spark, [], [make_statement()])
    )
    model = load_served_model(spark, odd_dir)
    job = partial(
        monitoring.watch_model, statements=statements, model=model, folder=folder
    )
    second_batch = [
        make_bar(close=-0.0, volume=5.0),
        make_bar(close=11.0),
        make_bar(day="2020-06-30"),
    ]
    run_with_crash(spark, folder, "stock", job, [make_bar(close=0.0)], second_batch)
    monthly_errors_df = monitoring.model_error_table(spark, folder).read()
    assert to_sorted_tuples(monthly_errors_df["trade_month", "n_rows", "n_days"]) == [
        ("2020-06", 3, 2)
    ]


def test_upsert_table_preserves_latest_values_after_compaction(spark, folder):
    upsert_table = UpsertTable(spark, folder, ["key"], compact_every=2)
    for batch_id, value in [(0, 0), (1, 1), (0, 99), (2, 2), (3, 3)]:
        upsert_table.update(
            create_small_df(
                spark, [(-1, value), (batch_id, value)], "key int, value int"
            ),
            f"batch-{batch_id}",
        )
    assert to_sorted_tuples(upsert_table.read()) == [
        (-1, 3),
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert Table(spark, folder).read().count() == 5
