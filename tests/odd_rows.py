"""Edge-case rows to append to the sample tables. All data, including the malformed text, is synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from equity_engine.schemas import KINDS, LOG_SCHEMAS
from tests.builders import (
    NAN,
    NOON,
    make_bar,
    make_successful_responses,
    make_ingest_run,
    make_request,
    make_response,
    make_statement,
)

_INVALID_DATES = [
    None,
    "",
    "2020-6-1",
    "2020-02-30",
    "2020-06-01 ",
    "2020-06-01\n",
    "2020-06-01T00",
    "0000-01-01",
]

_STATEMENTS = [
    make_statement("ODD", accepted_date="2020-03-02 09:00:00"),
    make_statement("ODD", accepted_date="2020-03-02 09:00:00"),
    make_statement(
        "ODD",
        accepted_date="2020-06-01",
        total_assets=2.0,
        operating_cash_flow=2.0,
        revenue=2.0,
    ),
    make_statement(
        "ODD",
        accepted_date="2020-06-01",
        total_assets=NAN,
        operating_cash_flow=None,
        revenue=NAN,
    ),
    make_statement("ODD", cik=" 42 ", accepted_date="soon"),
    make_statement("ODD", "2019", accepted_date="2020-06-02 00:00:00"),
    make_statement("TWIN"),
    make_statement("TWIN", "1969", cik="NaN", accepted_date="1969-01-01"),
    make_statement("TWIN", "2040", cik="7d", preferred_stock=-0.0),
    make_statement("odd", None),
    make_statement("ÖDD", cik=None),
    make_statement(None),
]

_BARS = [
    *(make_bar("ODD", day) for day in _INVALID_DATES),
    *(
        make_bar("ODD", close=close, volume=volume)
        for close, volume in [(10.0, NAN), (11.0, None), (9.0, 5.0), (NAN, 9.0)]
    ),
    *(
        make_bar("ODD", day, 0.0)
        for day in (
            "2020-03-02",
            "2020-03-03",
            "2020-06-02",
            "2020-06-03",
            "2020-06-03",
        )
    ),
    *(make_bar("TWIN", day) for day in ("2020-06-01", "1969-12-31", "2040-02-29")),
    *(make_bar(symbol) for symbol in (None, "", "odd", "ODD ")),
]

_FETCHED_BARS = [
    make_bar("IGNORED", volume="n/a"),
    make_bar(day="2020-06-04", close=12, volume="300"),
    make_bar(day="2020-06-04", close=13, new_field=[1]),
    {},
]
_FETCHED_STATEMENTS = [
    make_statement("ODD", accepted_date="2020-03-02 09:00:00"),
    make_statement(
        "ODD", "2021", auditor="Lee & Co", never_set=None, whole=2.0, eps=1.5e0
    ),
    make_statement("ODD", "2021", auditor=7, eps=True),
]
_QUARTERLY_STATEMENTS = [
    make_statement("ODD", year, fiscal_period=period)
    for year in ("2020", "2021")
    for period in ("Q1", "Q4", "q2")
]

_RESPONSES = [
    *make_successful_responses(1, 1, "ODD", _FETCHED_STATEMENTS, _FETCHED_BARS) * 2,
    *make_successful_responses(
        11,
        2,
        "ODD",
        _FETCHED_STATEMENTS[:2],
        [*_FETCHED_BARS[1:3], make_bar(day="2021-01-04")],
    ),
    *make_successful_responses(21, 4, "ODD", [], []),
    *(
        make_response(
            30 + n, "income", "busy", run=4, symbol="", status=429, attempt_no=n
        )
        for n in range(1, 5)
    ),
    make_response(35, "income", [], run=4, symbol="", attempt_no=5),
    make_response(
        36,
        "stock",
        None,
        run=4,
        symbol="",
        status=None,
        fetched_at=datetime(2024, 3, 10, 2, 30),
    ),
    make_response(37, "cash_flow", [make_statement("ODD"), None], run=4, symbol=""),
    make_response(38, "stock", {"symbol": 7, "historical": []}, run=99),
    make_response(39, "income", _QUARTERLY_STATEMENTS * 2, asked_period="quarter"),
    make_response(
        40, "balance_sheet", [make_statement("NEWCOMER")], run=99, symbol="NEWCOMER"
    ),
]

_CSV_EXPORTS = [
    "trade_date;close_price;close_price;symbol\r\n\r\n2020-06-01;1e2;5;OTHER\n;NaN;;\n2020-06-02;3\n1;2;3;4;5\n",
    "\n\ntrade_date\n2020-06-01\n2020-06-01",
    "trade_date;close_price",
    "",
    None,
]

_LOGGED_PREDICTIONS = [
    ("train", 90, 100),
    ("train", -110, 100),
    ("train", 1, 0),
    ("test", NAN, 1),
    ("Test", 1, 2),
]

EDGE_CASE_ROWS = {
    "balance_sheet": _STATEMENTS,
    "cash_flow": [*_STATEMENTS, make_statement("ODD", "2022")],
    "income": _STATEMENTS,
    "stock": _BARS,
    "ingest_runs": [
        make_ingest_run(2, "ODD,ODD", 0),
        make_ingest_run(1, "ODD", 0),
        make_ingest_run(3, None),
        make_ingest_run(4, "ODD,"),
    ],
    "api_responses": _RESPONSES,
    "csv_exports": [
        {
            "export_id": export_id,
            "symbol": "ODD",
            "kind": "stock",
            "delivered_at": NOON,
            "csv_text": text,
        }
        for export_id, text in enumerate(_CSV_EXPORTS)
    ],
    "forecast_requests": [
        *[make_request(1, "ODD", "2038-01-18", "2038-01-21")] * 2,
        make_request(2, "ODD", "2038-01-18", "2038-01-19"),
        make_request(3, "ODD", "2038-01-18", "2038-01-01"),
        make_request(4, "ÖDD", "2021-01-02", "2021-01-01"),
        make_request(5, "NOBODY"),
        make_request(6, "odd", "2020-02-29", "2020-02-29"),
        make_request(7, "NEWCOMER"),
    ],
    "prediction_log": [
        {
            "train_run_id": 1,
            "epoch_no": 0,
            "step_no": 0,
            "slot_no": slot,
            "logged_at": NOON,
        }
        | dict(zip(("run_phase", "predicted", "actual"), values))
        for slot, values in enumerate(_LOGGED_PREDICTIONS)
    ],
}


def write_with_edge_case_rows(source_dir: str, target_dir: Path) -> None:
    """Copy each table to the target directory, appending its edge-case rows."""
    for table_name in (*KINDS, *LOG_SCHEMAS):
        source_table = pq.read_table(Path(source_dir, f"{table_name}.parquet"))
        edge_case_table = pa.Table.from_pylist(
            EDGE_CASE_ROWS.get(table_name, []), source_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            target_dir / f"{table_name}.parquet",
        )
