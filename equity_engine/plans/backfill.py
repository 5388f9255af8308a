"""Backfills that load all successful landed responses, regardless of their ingest run's status."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_engine.functions.columns import column, none_null
from equity_engine.operators.features import RawTables
from equity_engine.operators.fundamentals import QUARTER_LABELS, get_recent_periods
from equity_engine.operators.joins import union_with_kind, union_by_name
from equity_engine.operators.merging import ACTION, FETCH_COLUMNS, merge_rows, upsert
from equity_engine.operators.quality import is_usable_bar
from equity_engine.plans.ingestion import ADOPTED, adopt, open_tables
from equity_engine.schemas import (
    ALL_MEASURES,
    BAR_KEY,
    FILING_COLUMNS,
    KINDS,
    RAW_SCHEMAS,
    STATEMENT_KEY,
    STATEMENT_KINDS,
    STOCK,
    get_measure_columns,
)
from equity_engine.sources.inference import profile_fields, widen_schemas
from equity_engine.sources.payloads import (
    land_responses,
    payload_field,
    explode_records,
    get_successful_responses,
    get_unreadable_responses,
)
from equity_engine.sources.providers import Schemas
from equity_engine.sources.tables import Table, read_raw_tables, read_table
from equity_engine.workspace import run_concurrently, new_scratch_path, scratch_space

QUARANTINE = "unreadable_payloads"

# When a day has duplicate stored bars, the one that sorts highest on these columns is current.
BAR_PRECEDENCE = ("volume", "close_price", "adj_close")


def _get_raw_schemas(kinds: Iterable[str]) -> Schemas:
    return {kind: RAW_SCHEMAS[kind] for kind in kinds}


def _decode_and_write_kinds(
    responses: DataFrame,
    schemas: Schemas,
    folder: str,
    write_kind: Callable[[DataFrame, str], DataFrame],
    period: str = "annual",
    meanwhile: Iterable[Callable] = (),
) -> dict[str, DataFrame]:
    """Decode the responses once, call ``write_kind(decoded_df, kind)`` per kind and quarantine unreadable payloads."""
    spark = responses.sparkSession
    with scratch_space(spark):
        decoded_df, *_ = run_concurrently(
            spark, partial(land_responses, responses, schemas, period), *meanwhile
        )
        write_quarantine = partial(
            merge_rows,
            Table(spark, folder, QUARANTINE),
            get_unreadable_responses(decoded_df),
        )
        return dict(
            zip(
                schemas,
                run_concurrently(
                    spark,
                    *(partial(write_kind, decoded_df, kind) for kind in schemas),
                    write_quarantine,
                ),
            )
        )


def extract_records(
    responses: DataFrame, kinds: Sequence[str], folder: str
) -> dict[str, DataFrame]:
    """Write all annual statements or bars to one table per kind, keyed by ``response_id`` and ``position``."""

    def write_kind(decoded_df: DataFrame, kind: str) -> DataFrame:
        return Table(responses.sparkSession, folder, kind).replace(
            explode_records(decoded_df, kind, "response_id", "position")
        )

    return _decode_and_write_kinds(
        responses, _get_raw_schemas(kinds), folder, write_kind
    )


def load_price_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all bars from readable price payloads, taking the symbol from the payload envelope."""
    tables = extract_records(
        read_table(spark, data_dir, "api_responses"),
        [STOCK],
        new_scratch_path(spark, "bars"),
    )
    return tables[STOCK].withColumnRenamed("position", "bar_no")


def load_statement_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all statements from readable annual payloads."""
    responses = read_table(spark, data_dir, "api_responses")
    return union_with_kind(
        extract_records(
            responses, STATEMENT_KINDS, new_scratch_path(spark, "statements")
        )
    ).select(
        "response_id",
        F.col("position").alias("statement_no"),
        "kind",
        *STATEMENT_KEY,
        *FILING_COLUMNS,
        *ALL_MEASURES,
    )


def extract_periods(
    responses: DataFrame,
    folder: str,
    period: str = "quarter",
    period_labels: Sequence[str] = QUARTER_LABELS,
    limit: int = 4,
) -> dict[str, DataFrame]:
    """Write each symbol's latest statements for a reporting period to the ``<kind>_<period>`` tables."""

    def write_kind(decoded_df: DataFrame, kind: str) -> DataFrame:
        recent_df = get_recent_periods(
            explode_records(decoded_df, kind, *FETCH_COLUMNS), period_labels, limit
        ).drop(*FETCH_COLUMNS)
        return Table(responses.sparkSession, folder, f"{kind}_{period}").replace(
            recent_df
        )

    return _decode_and_write_kinds(
        responses, _get_raw_schemas(STATEMENT_KINDS), folder, write_kind, period
    )


def load_recent_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four latest quarterly statements per symbol and kind."""
    tables = extract_periods(
        read_table(spark, data_dir, "api_responses"),
        new_scratch_path(spark, "quarters"),
    )
    return union_with_kind(tables).select(
        "kind",
        "symbol",
        "recency",
        "cik",
        "calendar_year",
        "fiscal_period",
        "report_date",
        *ALL_MEASURES,
    )


def infer_payload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field the provider has sent, with its inferred type and first-seen time."""
    return profile_fields(
        get_successful_responses(
            read_table(spark, data_dir, "api_responses"), KINDS, period=None
        )
    )


def merge_responses(
    responses: DataFrame, stored: RawTables, folder: str, *, widen: bool = False
) -> dict[str, DataFrame]:
    """Merge the responses into the tables in ``folder``, initialized from ``stored``, and return the inserted rows.

    ``widen`` enables schema evolution: unknown fields become new columns instead of being ignored.
    """
    tables = open_tables(responses.sparkSession, folder, stored)
    schemas = {
        kind: (table.read() if table.exists() else stored[kind]).schema
        for kind, table in tables.items()
    }
    if widen:
        schemas = widen_schemas(schemas, get_successful_responses(responses, schemas))

    def write_kind(decoded_df: DataFrame, kind: str) -> DataFrame:
        return merge_rows(tables[kind], explode_records(decoded_df, kind))

    init_jobs = (partial(adopt, tables[kind], df) for kind, df in stored.items())
    return _decode_and_write_kinds(
        responses, schemas, folder, write_kind, meanwhile=init_jobs
    )


def merge_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all fetched bars into the price table and return it, flagging inserted rows with ``is_new``."""
    folder = new_scratch_path(spark, "raw")
    stored = read_raw_tables(spark, data_dir, [STOCK])
    inserted_df = merge_responses(
        read_table(spark, data_dir, "api_responses"), stored, folder
    )[STOCK]
    existing_df = Table(spark, folder, STOCK).written(ADOPTED)
    return existing_df.withColumn("is_new", F.lit(False)).unionByName(
        inserted_df.withColumn("is_new", F.lit(True))
    )


def merge_statements_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all fetched statements with schema evolution and report each column's non-null count."""
    folder = new_scratch_path(spark, "raw")
    stored = read_raw_tables(spark, data_dir, STATEMENT_KINDS)
    merge_responses(
        read_table(spark, data_dir, "api_responses"), stored, folder, widen=True
    )

    def profile_completeness(kind: str, df: DataFrame) -> DataFrame:
        column_stats = (
            F.struct(
                F.lit(payload_field(field)).alias("column_name"),
                F.lit(field.name not in stored[kind].columns).alias("is_new"),
                F.count("*").alias("total_rows"),
                F.count(column(field.name)).alias("filled_rows"),
            )
            for field in df.schema
        )
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_with_kind(
        {
            kind: profile_completeness(kind, df)
            for kind, df in read_raw_tables(spark, folder, stored).items()
        }
    )


def _get_upsert_rule(
    kind: str, stored: DataFrame
) -> tuple[Sequence[str], Column, Sequence[str]]:
    """Return a kind's upsert key, eligibility filter, and the columns used to rank and compare row versions."""
    if kind == STOCK:
        return BAR_KEY, is_usable_bar(), BAR_PRECEDENCE
    return (
        STATEMENT_KEY,
        none_null(STATEMENT_KEY),
        ("accepted_date", *get_measure_columns(stored.columns)),
    )


def upsert_responses(
    responses: DataFrame, stored: RawTables, folder: str
) -> dict[str, DataFrame]:
    """Upsert into each table, keeping one row per key and preferring the latest fetch; return rows with their action.

    Rows without a valid key go to ``<kind>_set_aside``. ``stored`` may be read from the tables in ``folder``.
    """
    spark = responses.sparkSession

    def write_kind(decoded_df: DataFrame, kind: str) -> DataFrame:
        key_columns, is_eligible, compare_columns = _get_upsert_rule(kind, stored[kind])
        input_dfs = stored[kind], explode_records(decoded_df, kind, *FETCH_COLUMNS)
        merge_rows(
            Table(spark, folder, f"{kind}_set_aside"),
            union_by_name(df.filter(~is_eligible) for df in input_dfs),
        )
        return Table(spark, folder, kind).replace(
            upsert(
                *(df.filter(is_eligible) for df in input_dfs),
                key_columns,
                compare_columns,
            )
        )

    upserted_by_kind = _decode_and_write_kinds(
        responses, {kind: df.schema for kind, df in stored.items()}, folder, write_kind
    )
    return {
        kind: df.withColumnRenamed(ACTION, "action")
        for kind, df in upserted_by_kind.items()
    }


def upsert_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched statements and return each current version with its action (inserted, updated or kept)."""
    stored = read_raw_tables(spark, data_dir, STATEMENT_KINDS)
    upserted_by_kind = upsert_responses(
        read_table(spark, data_dir, "api_responses"),
        stored,
        new_scratch_path(spark, "current"),
    )
    return union_with_kind(upserted_by_kind).select(
        "kind", *STATEMENT_KEY, "accepted_date", *ALL_MEASURES, "action"
    )


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched bars and return the current bar per symbol and day with its action (inserted, updated or kept)."""
    stored = read_raw_tables(spark, data_dir, [STOCK])
    upserted_by_kind = upsert_responses(
        read_table(spark, data_dir, "api_responses"),
        stored,
        new_scratch_path(spark, "current"),
    )
    return upserted_by_kind[STOCK].select(
        *BAR_KEY, "close_price", "adj_close", "volume", "action"
    )
