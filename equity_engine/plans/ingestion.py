"""Ingestion: load provider data for lists of symbols into the four raw tables."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from equity_engine.operators.features import RawTables
from equity_engine.operators.joins import join_skewed, union_with_kind
from equity_engine.operators.merging import distinct_rows, merge_rows
from equity_engine.schemas import (
    BALANCE_SHEET,
    CASH_FLOW,
    INCOME,
    KINDS,
    RAW_SCHEMAS,
    STOCK,
)
from equity_engine.sources.calls import (
    CALL_KEY,
    attach_payloads,
    plan_calls,
    resolve_call_outcomes,
)
from equity_engine.sources.payloads import decode_any_records, is_readable
from equity_engine.sources.providers import ExportProvider, LoggedProvider, Provider
from equity_engine.sources.service import RemoteService, fetch
from equity_engine.sources.tables import Table, read_raw_tables, read_table
from equity_engine.workspace import (
    run_concurrently,
    materialize,
    new_scratch_path,
    scratch_space,
    create_small_df,
)

ADOPTED = "adopted"

# The date column and main measure used to summarize a row of each kind.
_SUMMARY_COLUMNS = {
    BALANCE_SHEET: ("report_date", "total_assets"),
    CASH_FLOW: ("report_date", "operating_cash_flow"),
    INCOME: ("report_date", "revenue"),
    STOCK: ("trade_date", "close_price"),
}


def open_tables(
    spark: SparkSession, folder: str, kinds: Iterable[str] = KINDS
) -> dict[str, Table]:
    """Return a table handle for each kind in ``folder``, whether or not the table exists yet."""
    return {kind: Table(spark, folder, kind) for kind in kinds}


def adopt(table: Table, stored: DataFrame | None) -> None:
    """Deduplicate an externally written table, or initialize a missing table with the distinct rows of ``stored``."""
    if table.is_foreign():
        stored = table.read()
    elif stored is None or table.exists():
        return
    with distinct_rows(stored) as deduplicated_df:
        table.replace(deduplicated_df, ADOPTED)


def create_ingest_runs(spark: SparkSession, *symbol_lists: str) -> DataFrame:
    """Create one ingest run per comma-separated symbol list, with run IDs starting at 1."""
    return create_small_df(
        spark, enumerate(symbol_lists, start=1), "run_id bigint, markers string"
    )


def ingest(
    spark: SparkSession,
    runs: DataFrame | None,
    provider: Provider,
    table_folder: str,
    *,
    start_from: RawTables | None = None,
    tag: str | None = None,
) -> dict[str, DataFrame]:
    """Merge the provider's data for ``runs`` into the tables in ``table_folder`` and return the inserted rows.

    Externally written Parquet folders are updated in place. Missing tables are initialized from
    ``start_from``, or start empty. Records the provider rejects, such as the bad calls of a failed run,
    are written to the ``rejected`` table.
    """
    tables = open_tables(spark, table_folder)
    seed_dfs = start_from or {}
    schemas = {
        **RAW_SCHEMAS,
        **{kind: df.schema for kind, df in seed_dfs.items()},
        **{
            kind: table.read().schema
            for kind, table in tables.items()
            if table.exists()
        },
    }
    with scratch_space(spark):
        init_tasks = (
            partial(adopt, table, seed_dfs.get(kind)) for kind, table in tables.items()
        )
        batch, *_ = run_concurrently(
            spark, partial(provider.deliver, runs, schemas), *init_tasks
        )

        merge_tasks = (
            partial(merge_rows, tables[kind], df, tag)
            for kind, df in batch.rows.items()
        )
        write_rejected = partial(
            merge_rows, Table(spark, table_folder, "rejected"), batch.rejected, tag
        )
        return dict(
            zip(batch.rows, run_concurrently(spark, *merge_tasks, write_rejected))
        )


def read_runs_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ingest runs and the API response log from ``data_dir``."""
    return read_table(spark, data_dir, "ingest_runs"), read_table(
        spark, data_dir, "api_responses"
    )


def ingest_logged_runs(
    spark: SparkSession, data_dir: str, table_folder: str
) -> dict[str, DataFrame]:
    """Run ``ingest`` using the runs, logged responses and existing tables in ``data_dir``."""
    runs, responses_df = read_runs_and_responses(spark, data_dir)
    return ingest(
        spark,
        runs,
        LoggedProvider(responses_df),
        table_folder,
        start_from=read_raw_tables(spark, data_dir),
    )


def ingest_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all runs and return total and inserted row counts per table and symbol."""

    def select_symbols(tables: RawTables, is_new: bool) -> DataFrame:
        return union_with_kind(tables).select(
            "kind", "symbol", F.lit(is_new).alias("is_new")
        )

    folder = new_scratch_path(spark, "raw")
    inserted_dfs = ingest_logged_runs(spark, data_dir, folder)
    flagged_df = select_symbols(read_raw_tables(spark, folder), False).unionByName(
        select_symbols(inserted_dfs, True)
    )
    return flagged_df.groupBy("kind", "symbol").agg(
        F.count_if(~F.col("is_new")).alias("total_rows"),
        F.count_if("is_new").alias("added_rows"),
    )


def ingest_custom_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports into empty tables and return the date and main measure of each inserted row."""
    provider = ExportProvider(read_table(spark, data_dir, "csv_exports"))
    inserted_dfs = ingest(spark, None, provider, new_scratch_path(spark, "raw"))
    summary_dfs = {
        kind: df.select("symbol", *_SUMMARY_COLUMNS[kind])
        for kind, df in inserted_dfs.items()
    }
    return union_with_kind(
        {
            kind: df.toDF("symbol", "row_date", "figure")
            for kind, df in summary_dfs.items()
        }
    )


def land_calls(runs: DataFrame, responses_df: DataFrame, table: Table) -> DataFrame:
    """Append one row per resolved call, with its ``payload`` on success or last ``error_body`` if retries ran out."""
    resolved_df = attach_payloads(
        resolve_call_outcomes(plan_calls(runs), responses_df), responses_df
    )
    outcome_by_col = {"error_body": "exhausted", "payload": "ok"}
    return table.append(
        resolved_df.withColumns(
            {
                name: F.when(F.col("outcome") == outcome, F.col("payload"))
                for name, outcome in outcome_by_col.items()
            }
        )
    )


def fetch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, attempt count and wait time of each call in the runs under the retry policy."""
    calls_df = land_calls(
        *read_runs_and_responses(spark, data_dir),
        Table(spark, new_scratch_path(spark, "calls")),
    )
    return calls_df.drop("payload", "error_body")


def fetch_and_log(
    calls_df: DataFrame, service: RemoteService, log_table: Table
) -> DataFrame:
    """Execute the API calls and append every attempt to a response log that ``LoggedProvider`` can replay.

    Returns each call's outcome and payload record count. The count is null if the payload cannot be parsed.
    """
    with scratch_space(log_table.spark):
        responses_df = log_table.append(fetch(service, calls_df))
    resolved_df = attach_payloads(
        resolve_call_outcomes(calls_df.select(*CALL_KEY), responses_df, service.period),
        responses_df,
    )
    n_records = F.when(
        F.col("outcome") == "ok", F.array_size(decode_any_records(StructType()))
    )
    return resolved_df.withColumn("n_records", n_records).drop("response_id", "payload")


def find_unloaded_symbols(runs: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return symbols whose latest run failed, with the number of failed runs since their last successful load.

    ``own_fault`` is true if one of the symbol's own calls failed or returned an unparseable payload in that run.
    """
    calls_df = attach_payloads(
        resolve_call_outcomes(plan_calls(runs), responses_df), responses_df
    )
    is_failed = F.when(F.col("outcome") == "ok", ~is_readable()).otherwise(True)
    run_symbols_df = materialize(
        calls_df.groupBy("run_id", "symbol").agg(
            F.bool_or(is_failed).alias("own_fault")
        ),
        "listings",
    )
    run_outcomes_df = (
        run_symbols_df.groupBy("run_id")
        .agg(F.bool_or("own_fault").alias("failed"))
        .join(runs, "run_id")
    )
    history_df = join_skewed(
        run_symbols_df.filter(F.col("symbol") != ""), run_outcomes_df, ["run_id"]
    )

    run_order = F.struct("started_at", "run_id")
    last_loads_df = (
        history_df.filter(~F.col("failed"))
        .groupBy("symbol")
        .agg(F.max(run_order).alias("loaded"))
    )
    failures_df = join_skewed(
        history_df.filter("failed"), last_loads_df, ["symbol"], "left"
    )
    return (
        failures_df.filter(F.col("loaded").isNull() | (run_order > F.col("loaded")))
        .groupBy("symbol")
        .agg(
            F.max_by("run_id", run_order).alias("last_run_id"),
            F.max("loaded.started_at").alias("last_loaded_at"),
            F.count("*").alias("failed_runs"),
            F.max_by("own_fault", run_order).alias("own_fault"),
        )
    )


def symbols_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols to retry in the next ingest run."""
    return find_unloaded_symbols(*read_runs_and_responses(spark, data_dir))
