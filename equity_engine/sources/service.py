"""Calling the remote market data service from the executors, within a quota."""

import math
import os
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_engine.schemas import BALANCE_SHEET, CASH_FLOW, INCOME, STOCK
from equity_engine.sources.calls import CALL_KEY, MAX_ATTEMPTS, RETRY_WAIT_SECONDS
from equity_engine.sources.payloads import is_successful
from equity_engine.sources.tables import Table
from equity_engine.workspace import new_scratch_path

API_KEY_ENV_VAR = "MARKET_DATA_API_KEY"
TIMEOUT_SECONDS = 300

# The service's path for each kind; the symbol follows it.
ENDPOINTS = {
    BALANCE_SHEET: "/api/v3/balance-sheet-statement/",
    CASH_FLOW: "/api/v3/cash-flow-statement/",
    INCOME: "/api/v3/income-statement/",
    STOCK: "/api/v3/historical-price-full/",
}

_RESPONSES_PER_BATCH = 32
_RESPONSE_DDL = "run_id bigint, symbol string, kind string, http_status int, fetched_at timestamp_ntz, payload string"
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "http_status": pa.int32(),
        "fetched_at": pa.timestamp("us"),
        "payload": pa.string(),
    }
)

Transport = Callable[[str, dict], tuple[int, str | None]]


def http_get(url: str, call: dict) -> tuple[int, str]:
    """The default transport: status and body of a GET. A broken connection raises."""
    try:
        answer = urlopen(url, timeout=TIMEOUT_SECONDS)
    except HTTPError as refusal:
        answer = refusal
    with answer:
        return answer.status, answer.read().decode("utf-8", errors="replace")


def key_from_environment() -> str:
    """The API key from the executor's environment, so that it never appears in a plan or a log."""
    if API_KEY_ENV_VAR not in os.environ:
        raise RuntimeError(f"Set {API_KEY_ENV_VAR} on the executors")
    return os.environ[API_KEY_ENV_VAR]


@dataclass(frozen=True)
class RemoteService:
    """How to reach the service.

    ``connections`` tasks call it at once and share ``calls_per_minute`` evenly. ``limit`` asks for
    that many of the newest statements, 0 for all. Without ``camel_case``, payload fields are expected
    under the tables' own column names. ``transport`` gets the URL and the call's row.
    """

    base_url: str
    period: str = "annual"
    limit: int = 0
    calls_per_minute: float = 300
    connections: int = 8
    calls_per_portion: int = 3_000
    camel_case: bool = True
    api_key: Callable[[], str] = key_from_environment
    transport: Transport = http_get
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self):
        # The error for a bad URL would quote it, key included, in every executor's log.
        if not self.base_url.startswith(("https://", "http://")):
            raise ValueError("base_url must begin with https:// or http://")

    def url(self, kind: str, symbol: str, key: str) -> str:
        """The address of one call; settings at the service's own defaults are not sent."""
        query = {
            "apikey": key,
            "period": self.period if self.period != "annual" else None,
            "limit": self.limit,
            "serietype": "bar" if kind == STOCK else None,
        }
        sent = urlencode({name: value for name, value in query.items() if value})
        return f"{self.base_url.rstrip('/')}{ENDPOINTS[kind]}{quote(symbol, safe='')}?{sent}"

    def attempt(self, calls: DataFrame, attempt_no: int) -> DataFrame:
        """One response row per call. Every action on the result calls again, so use ``fetch``, which writes it down."""
        attempt = F.lit(attempt_no).alias("attempt_no")
        answers = (
            calls.select("*", attempt)
            .repartition(self.connections)
            .mapInArrow(self._call_all, _RESPONSE_DDL)
        )
        return answers.select(
            F.xxhash64(*CALL_KEY, attempt, "fetched_at").alias("response_id"),
            *CALL_KEY,
            F.lit(self.period).alias("asked_period"),
            attempt,
            *_RESPONSE_ARROW_SCHEMA.names,
        )

    def _call_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = self.api_key()
        for batch in batches:
            for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                calls = batch.slice(start, _RESPONSES_PER_BATCH)
                fetched = [self._call(call, key) for call in calls.to_pylist()]
                answers = pa.RecordBatch.from_pylist(fetched, _RESPONSE_ARROW_SCHEMA)
                yield pa.record_batch(
                    calls.select(CALL_KEY).columns + answers.columns,
                    CALL_KEY + answers.column_names,
                )

    def _call(self, call: dict, key: str) -> dict:
        started = time.monotonic()
        try:
            status, body = self.transport(
                self.url(call["kind"], call["symbol"], key), call
            )
        except (OSError, HTTPException):
            status, body = None, None
        answer = {
            "http_status": status,
            "fetched_at": datetime.now(UTC).replace(tzinfo=None),
            "payload": body,
        }
        turn_seconds = 60 * self.connections / self.calls_per_minute
        self.sleep(max(0.0, turn_seconds - (time.monotonic() - started)))
        return answer


def fetch(
    service: RemoteService, calls: DataFrame, landing_folder: str | None = None
) -> DataFrame:
    """Make the calls and return one response row per attempt.

    Each attempt is a pass over the calls still refused, in portions of about ``calls_per_portion``
    that are written before the next begins. Later jobs thus never call again, and no executor idles
    through a wait. A fetch that was cut off continues after its last whole portion if it is repeated
    with the same ``landing_folder``, which serves this one set of calls.
    """
    landed = Table(
        calls.sparkSession,
        landing_folder or new_scratch_path(calls.sparkSession, "responses"),
    )
    pending, lot = calls, F.xxhash64(*CALL_KEY)
    for attempt_no in range(1, MAX_ATTEMPTS + 1):
        count, fingerprint = pending.agg(F.count("*"), F.hex(F.bit_xor(lot))).first()
        if not count and attempt_no > 1:
            break
        portions = max(1, math.ceil(count / service.calls_per_portion))
        tags = [
            f"attempt-{attempt_no}-{fingerprint}-{number}-of-{portions}"
            for number in range(portions)
        ]
        if not landed.has(tags[0]):
            if attempt_no > 1:
                service.sleep(RETRY_WAIT_SECONDS)
            elif landed.exists():
                raise FileExistsError(
                    f"{landed.path} holds the responses to other calls"
                )
        for number, tag in enumerate(tags):
            landed.append(
                service.attempt(
                    pending.filter(F.pmod(lot, portions) == number), attempt_no
                ),
                tag,
            )
        refused = landed.read().filter(
            (F.col("attempt_no") == attempt_no) & ~is_successful()
        )
        pending = calls.join(refused.select(*CALL_KEY), CALL_KEY, "left_semi")
    return landed.read()
