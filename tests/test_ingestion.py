"""Tests for ingestion from logged responses, the remote service and custom providers, including restarts."""

import io
import json
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from equity_engine.plans import upkeep
from equity_engine.plans.backlog import Backlog
from equity_engine.plans.ingestion import (
    fetch_and_log,
    ingest,
    land_calls,
    create_ingest_runs,
)
from equity_engine.plans.ingestion_sql import ROWS_PER_SYMBOL
from equity_engine.schemas import KINDS
from equity_engine.sources import service
from equity_engine.sources.calls import plan_calls
from equity_engine.sources.providers import (
    Delivery,
    ExportProvider,
    LiveProvider,
    LoggedProvider,
)
from equity_engine.sources.service import RemoteService
from equity_engine.sources.tables import Table, read_raw_tables
from equity_engine.workspace import create_small_df
from tests.builders import (
    make_bar,
    make_successful_responses,
    make_ingest_run,
    make_response,
    make_statement,
    table,
)
from tests.comparison import assert_same_rows, run_sql, to_sorted_tuples

# The service URL and API key are dummy values.
ADDRESS, KEY = "https://data.invalid/", "test-key"


def make_offline_service(transport, **overrides) -> RemoteService:
    return RemoteService(
        ADDRESS,
        **{"api_key": lambda: KEY, "sleep": lambda _: None, **overrides},
        transport=transport,
    )


def test_ingest_run_is_atomic_and_idempotent(spark, folder):
    responses = [
        *make_successful_responses(1, 1, "A", [make_statement()], [make_bar()]),
        *make_successful_responses(5, 2, "B", [make_statement("B")], [make_bar()]),
    ]
    responses[-1]["payload"] = "{}"
    runs_df = table(
        spark,
        "ingest_runs",
        [make_ingest_run(1, "A,A"), make_ingest_run(2, "B"), make_ingest_run(3, None)],
    )
    provider = LoggedProvider(table(spark, "api_responses", responses))

    for expected_count in (1, 0):
        assert [
            df.count() for df in ingest(spark, runs_df, provider, folder).values()
        ] == [expected_count] * 4
    assert [
        to_sorted_tuples(df.select("symbol"))
        for df in read_raw_tables(spark, folder).values()
    ] == [[("A",)]] * 4
    assert to_sorted_tuples(Table(spark, folder, "rejected").read()) == [
        (2, "B", "stock", "unreadable stock payload for symbol 'B'"),
        (3, None, None, "no symbol list"),
    ]


def test_retry_policy_determines_call_outcomes(spark, folder):
    statuses_by_kind = dict(
        zip(
            KINDS,
            ([500, 429, 500, 200], [500, 500, 500, 503, 200], [429, None, 200], [302]),
        )
    )
    responses = [
        make_response(
            10 * kind_index + attempt,
            kind,
            f"body {attempt}",
            status=status,
            attempt_no=attempt,
        )
        for kind_index, kind in enumerate(KINDS)
        for attempt, status in enumerate(statuses_by_kind[kind], start=1)
    ]
    landed_df = land_calls(
        create_ingest_runs(spark, "A"),
        table(spark, "api_responses", responses * 2),
        Table(spark, folder),
    )
    assert to_sorted_tuples(
        landed_df[
            "kind", "outcome", "attempts", "wait_seconds", "payload", "error_body"
        ]
    ) == [
        ("balance_sheet", "ok", 4, 183, "body 4", None),
        ("cash_flow", "exhausted", 4, 183, None, "body 4"),
        ("income", "transport_error", 2, 61, None, None),
        ("stock", "unanswered", 1, 0, None, None),
    ]


def test_urls_include_only_non_default_settings():
    assert RemoteService(ADDRESS).url("stock", "B/ 1", KEY) == (
        "https://data.invalid/api/v3/historical-price-full/B%2F%201?apikey=test-key&serietype=bar"
    )
    query = parse_qs(
        urlsplit(RemoteService(ADDRESS, "quarter", 4).url("income", "A", KEY)).query
    )
    assert query == {"apikey": [KEY], "period": ["quarter"], "limit": ["4"]}


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "Too Many Requests", None, io.BytesIO(b"slow down"))

    monkeypatch.setattr(service, "urlopen", raise_http_error)
    assert service.http_get(ADDRESS, {}) == (429, "slow down")


def test_live_calls_are_retried_rate_limited_and_not_recomputed(spark, folder):
    def append_to_log(filename, line):
        with open(Path(folder, filename), "a") as log_file:
            log_file.write(f"{line}\n")

    def transport(url, call):
        append_to_log("calls", url)
        if call["kind"] == "income":
            raise TimeoutError
        throttled_attempts = {"balance_sheet": 0, "cash_flow": 2, "stock": 9}[
            call["kind"]
        ]
        return (
            (200, "[{}, {}]")
            if call["attempt_no"] > throttled_attempts
            else (429, "slow down")
        )

    client = make_offline_service(
        transport,
        connections=2,
        calls_per_minute=12,
        sleep=lambda seconds: append_to_log("waits", seconds),
    )
    outcomes_df = fetch_and_log(
        plan_calls(create_ingest_runs(spark, "A,A")),
        client,
        Table(spark, folder, "log"),
    )
    for _ in range(2):
        assert to_sorted_tuples(
            outcomes_df["kind", "outcome", "attempts", "n_records"]
        ) == [
            ("balance_sheet", "ok", 1, 2),
            ("cash_flow", "ok", 3, 2),
            ("income", "transport_error", 1, None),
            ("stock", "exhausted", 4, None),
        ]
    assert len(Path(folder, "calls").read_text().split()) == 9
    assert (
        sorted(
            round(float(seconds))
            for seconds in Path(folder, "waits").read_text().split()
        )
        == [10] * 9 + [61] * 3
    )
    assert KEY not in str(Table(spark, folder, "log").read().collect())


def test_interrupted_fetch_repeats_at_most_one_batch(spark, folder):
    call_log_path = Path(folder, "calls")
    outage_flag_path = Path(folder, "outage")

    def transport(url, call):
        with open(call_log_path, "a") as log_file:
            log_file.write(f"{url}\n")
        if outage_flag_path.read_text() and len(call_log_path.read_text().split()) > 25:
            raise RuntimeError("executor lost")
        return 200, "[]"

    calls_df = plan_calls(create_ingest_runs(spark, ",".join("ABCDEFGHIJ")))
    client = make_offline_service(transport, connections=1, calls_per_portion=10)
    landing_dir = f"{folder}/landing"
    outage_flag_path.write_text("yes")
    with pytest.raises(Exception, match="executor lost"):
        service.fetch(client, calls_df, landing_dir)
    landed_count = Table(spark, landing_dir).read().count()
    outage_flag_path.write_text("")
    assert service.fetch(client, calls_df, landing_dir).count() == 40
    assert (
        landed_count >= 10
        and len(call_log_path.read_text().split()) == 26 + 40 - landed_count
    )
    with pytest.raises(FileExistsError, match="other calls"):
        service.fetch(client, calls_df.limit(1), landing_dir)


def test_live_ingest_maps_api_field_names_and_preserves_extra_fields(spark, folder):
    def transport(url, call):
        if call["kind"] == "stock":
            return 200, json.dumps(
                {
                    "symbol": call["symbol"],
                    "historical": [{"date": "2020-06-01", "close": 3}],
                }
            )
        return 200, json.dumps(
            [
                {
                    "symbol": call["symbol"],
                    "calendarYear": "2020",
                    "netIncome": 5,
                    "grossProfit": 6,
                }
            ]
        )

    added_by_kind = ingest(
        spark,
        create_ingest_runs(spark, "A"),
        LiveProvider(make_offline_service(transport)),
        folder,
    )
    assert to_sorted_tuples(
        added_by_kind["stock"]["symbol", "trade_date", "close_price"]
    ) == [("A", "2020-06-01", 3.0)]
    assert to_sorted_tuples(
        added_by_kind["income"]["calendar_year", "net_income", "grossProfit"]
    ) == [("2020", 5.0, 6.0)]

    logged_provider = LoggedProvider(
        table(
            spark,
            "api_responses",
            make_successful_responses(1, 1, "A", [], [make_bar(close=4.0)]),
        )
    )
    assert to_sorted_tuples(
        ingest(spark, create_ingest_runs(spark, "A"), logged_provider, folder)[
            "stock"
        ].select("close_price")
    ) == [(4.0,)]


def test_custom_and_export_providers_share_merge_logic(spark, folder):
    class SingleBarProvider:
        def deliver(self, runs, schemas):
            return Delivery(
                {"stock": table(spark, "stock", [make_bar()])},
                create_small_df(spark, [("late",)], "error string"),
            )

    csv_text = "trade_date;close_price\n2020-06-01;10\n2020-06-02;11\n2020-06-03"
    exports = [
        {"export_id": n, "symbol": symbol, "kind": "stock", "csv_text": csv_text}
        for n, symbol in enumerate("AB")
    ]
    ingest(spark, None, SingleBarProvider(), folder)
    added_by_kind = ingest(
        spark,
        create_ingest_runs(spark, "A"),
        ExportProvider(table(spark, "csv_exports", exports)),
        folder,
    )

    assert to_sorted_tuples(added_by_kind["stock"]["symbol", "trade_date"]) == [
        ("A", "2020-06-02")
    ]
    assert to_sorted_tuples(
        Table(spark, folder, "rejected").read()["export_id", "line", "error"]
    ) == [
        (None, None, "late"),
        (0, "2020-06-03", "1 cells under a header of 2"),
    ]


@pytest.mark.parametrize(("runs_per_wave", "max_steps"), [(2, 1), (10, None)])
def test_backlog_result_is_unaffected_by_restarts(
    spark, folder, runs_per_wave, max_steps
):
    bar1, bar2, bar3 = (make_bar(day=f"2020-06-0{day}") for day in (1, 2, 3))
    responses = [
        *make_successful_responses(1, 1, "A", [make_statement()], [bar2, bar3]),
        *make_successful_responses(5, 2, "A", [make_statement()], [bar1, bar1]),
        *make_successful_responses(9, 3, "A", [], [bar1, bar2]),
    ]
    runs = [
        make_ingest_run(1, "A", 9),
        make_ingest_run(2, "A", 0),
        make_ingest_run(3, "A", 0),
        make_ingest_run(4, "B", 9),
    ]
    runs_df = table(spark, "ingest_runs", runs)
    responses_df = table(spark, "api_responses", responses)

    while Backlog(spark, folder).work(
        runs_df, responses_df, runs_per_wave=runs_per_wave, max_steps=max_steps
    ):
        pass
    assert to_sorted_tuples(Backlog(spark, folder).finished_runs()) == [
        (1, "loaded", 4, 0, 5, 1),
        (2, "loaded", 4, 0, 5, 4),
        (3, "loaded", 4, 0, 2, 1),
        (4, "failed", 4, 4, 0, 0),
    ]
    assert to_sorted_tuples(
        read_raw_tables(spark, folder)["stock"]
    ) == to_sorted_tuples(table(spark, "stock", [bar1, bar2, bar3]))


def test_in_place_ingest_writes_plain_parquet_and_leaves_no_copies(
    spark, odd_dir, monkeypatch, left_behind
):
    original_run_cycle = upkeep.run_cycle
    dir_listings = []

    def run_cycle_spy(runs, provider, folder):
        original_run_cycle(runs, provider, folder)
        dir_listings.append({path.name for path in Path(folder).iterdir()})

    monkeypatch.setattr(upkeep, "run_cycle", run_cycle_spy)
    report_pdf = upkeep.ingest_in_place(
        spark, odd_dir, second_cycle_from="2000-01-01"
    ).toPandas()
    assert (
        dir_listings == [{*KINDS, "clean", "quartiles", "rejected"}] * 3
        and not left_behind()
    )
    cycle1_pdf, cycle2_pdf, cycle3_pdf = (
        cycle_pdf.drop(columns="cycle_no")
        for _, cycle_pdf in report_pdf.groupby("cycle_no")
    )
    assert_same_rows(cycle2_pdf, cycle3_pdf)
    counts_pdf = (
        run_sql(odd_dir, ROWS_PER_SYMBOL)
        .to_pandas()
        .groupby("kind")[["total_rows", "added_rows"]]
        .sum()
    )
    for cycle_pdf, expected in (
        (cycle1_pdf, counts_pdf.total_rows - counts_pdf.added_rows),
        (cycle2_pdf, counts_pdf.total_rows),
    ):
        assert (
            cycle_pdf.set_index("table_name").total_rows.drop("clean").to_dict()
            == expected.to_dict()
        )
