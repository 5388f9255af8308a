"""Builders for small in-memory test tables. All companies, figures and payloads are synthetic."""

import json
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from equity_engine.schemas import (
    LOG_SCHEMAS,
    MEASURES,
    RAW_SCHEMAS,
    STATEMENT_KINDS,
    STOCK,
)
from equity_engine.workspace import create_small_df

NAN = float("nan")
NOON = datetime(2024, 3, 1, 12)


def get_schema(name: str) -> StructType:
    return RAW_SCHEMAS.get(name) or StructType.fromDDL(LOG_SCHEMAS[name])


def table(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    """Build a DataFrame with the named table's schema; missing fields are null and extra fields are ignored."""
    schema = get_schema(name)
    return create_small_df(
        spark,
        (tuple(map(record.get, schema.names)) for record in records),
        schema.toDDL(),
    )


def make_statement(symbol="A", year="2020", cik="0000000042", **overrides) -> dict:
    """Build a record valid for any of the three statement kinds, with every measure defaulting to 1."""
    measures = {name: 1.0 for names in MEASURES.values() for name in names}
    return {
        "symbol": symbol,
        "cik": cik,
        "calendar_year": year,
        **measures,
        **overrides,
    }


def make_bar(symbol="A", day="2020-06-01", close=10.0, **overrides) -> dict:
    return {"symbol": symbol, "trade_date": day, "close_price": close, **overrides}


def make_raw_tables(
    spark: SparkSession, bars: list[dict], statements: list[dict], **overrides
) -> dict[str, DataFrame]:
    """Build the four raw tables; each statement kind uses ``statements`` unless overridden."""
    records_by_kind = {
        **dict.fromkeys(STATEMENT_KINDS, statements),
        STOCK: bars,
        **overrides,
    }
    return {
        kind: table(spark, kind, records) for kind, records in records_by_kind.items()
    }


def make_response(
    response_id: int, kind: str, payload, *, run=1, symbol="A", status=200, **overrides
) -> dict:
    """Build an API response fetched ``response_id`` minutes after noon. List and dict payloads are JSON-encoded."""
    return {
        "response_id": response_id,
        "run_id": run,
        "symbol": symbol,
        "kind": kind,
        "asked_period": "annual",
        "attempt_no": 1,
        "http_status": status,
        "fetched_at": NOON + timedelta(minutes=response_id),
        "payload": json.dumps(payload) if isinstance(payload, list | dict) else payload,
        **overrides,
    }


def make_successful_responses(
    first_id: int, run: int, symbol: str, statements: list[dict], bars: list[dict]
) -> list[dict]:
    """Build successful responses to all four API calls for a symbol."""
    payloads = {
        **dict.fromkeys(STATEMENT_KINDS, statements),
        STOCK: {"symbol": symbol, "historical": bars},
    }
    indexed_payloads = enumerate(payloads.items(), start=first_id)
    return [
        make_response(response_id, kind, payload, run=run, symbol=symbol)
        for response_id, (kind, payload) in indexed_payloads
    ]


def make_ingest_run(
    run_id: int, markers: str | None, minute: int | None = None
) -> dict:
    started_at = NOON + timedelta(minutes=run_id if minute is None else minute)
    return {"run_id": run_id, "started_at": started_at, "markers": markers}


def make_request(
    request_id: int, symbol="A", start="2021-01-01", end="2021-01-03"
) -> dict:
    payload = json.dumps({"symbol": symbol, "start_date": start, "end_date": end})
    return {"request_id": request_id, "received_at": NOON, "payload": payload}
