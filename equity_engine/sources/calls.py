"""Plan provider API calls from symbol lists and resolve each call's outcome from its responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_engine.operators.ranking import get_top_n_per_group
from equity_engine.schemas import KINDS
from equity_engine.sources.payloads import is_successful

# Retry policy: retry a rejected call up to three times, waiting for the per-minute rate limit to reset each time.
MAX_RETRIES = 3
RETRY_WAIT_SECONDS = 61

MAX_ATTEMPTS = MAX_RETRIES + 1
CALL_KEY = ["run_id", "symbol", "kind"]


def explode_run_symbols(runs_df: DataFrame) -> DataFrame:
    """Explode each run's comma-separated ``markers`` into one row per entry, without trimming or deduplicating."""
    return runs_df.select(
        "run_id", F.posexplode(F.split("markers", ",")).alias("position", "symbol")
    )


def plan_calls(runs_df: DataFrame) -> DataFrame:
    """Return one call per run, distinct symbol and kind."""
    symbols_df = (
        explode_run_symbols(runs_df)
        .groupBy("run_id", "symbol")
        .agg(F.count("*").cast("int").alias("times_listed"))
    )
    return symbols_df.select(
        "run_id", "symbol", F.explode(F.lit(list(KINDS))).alias("kind"), "times_listed"
    )


def resolve_call_outcomes(
    calls_df: DataFrame, responses_df: DataFrame, period: str = "annual"
) -> DataFrame:
    """Apply the retry policy to each call's logged responses and return its outcome and final response.

    ``outcome`` is 'ok' at the first status below 300, 'transport_error' on a connection failure (never
    retried), 'exhausted' after four rejected attempts and 'unanswered' if the log ends sooner.
    Payloads are not read, and at most four responses per call reach the aggregation.
    """
    statuses_df = (
        responses_df.filter(F.col("asked_period") == period)
        .select(*CALL_KEY, "attempt_no", "response_id", "http_status")
        .distinct()
    )
    attempts_df = get_top_n_per_group(
        statuses_df,
        CALL_KEY,
        ["attempt_no", "response_id"],
        MAX_ATTEMPTS,
        rank="attempts",
    )
    response = F.struct("attempts", "response_id", "http_status")
    is_status_missing = F.col("http_status").isNull()
    final_response = F.coalesce(
        F.min(F.when(is_status_missing | is_successful(), response)), F.max(response)
    )
    final_responses_df = (
        attempts_df.groupBy(*CALL_KEY)
        .agg(final_response.alias("answer"))
        .select(*CALL_KEY, "answer.*")
    )

    attempts = F.coalesce("attempts", F.lit(0))
    outcome = (
        F.when(is_successful(), "ok")
        .when(is_status_missing & (attempts > 0), "transport_error")
        .when(attempts == MAX_ATTEMPTS, "exhausted")
        .otherwise("unanswered")
    )
    return calls_df.join(final_responses_df, CALL_KEY, "left").select(
        *calls_df.columns,
        outcome.alias("outcome"),
        attempts.alias("attempts"),
        "response_id",
        "http_status",
        (F.greatest(attempts - 1, F.lit(0)) * RETRY_WAIT_SECONDS).alias("wait_seconds"),
    )


def attach_payloads(
    outcomes_df: DataFrame,
    responses_df: DataFrame,
    payload_columns: Sequence[str] = ("payload",),
) -> DataFrame:
    """Left join ``payload_columns`` from each call's final response. Calls without a response get nulls."""
    join_keys = [*CALL_KEY, "response_id"]
    # Force a sort-merge join: payloads compress so well that their on-disk size could trigger a broadcast join.
    payloads_df = (
        responses_df.select(*join_keys, *payload_columns)
        .dropDuplicates(join_keys)
        .hint("merge")
    )
    return outcomes_df.join(payloads_df, join_keys, "left").select(
        *outcomes_df.columns, *payload_columns
    )
