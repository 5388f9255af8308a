"""Intermediate outputs of the main jobs, for tracing a row from the provider to a forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_engine.functions.dates import format_date
from equity_engine.model.forecasts import day_grid
from equity_engine.operators.features import (
    DEFAULT_SPEC,
    FeatureSpec,
    build_complete_statements,
    join_bars_to_statements,
    prune_bar_columns,
    prune_statement_columns,
    filter_valid_bars,
)
from equity_engine.operators.fundamentals import (
    filter_fiscal_periods,
    get_latest_statements,
)
from equity_engine.operators.joins import join_skewed, union_with_kind
from equity_engine.operators.ranking import POSITION
from equity_engine.operators.samples import assign_epoch_positions, pack_columns
from equity_engine.operators.scaling import fit_quartiles
from equity_engine.plans.forecasting import parse_forecast_requests
from equity_engine.plans.ingestion import read_runs_and_responses
from equity_engine.plans.preparation import (
    build_feature_table,
    latest_fundamentals,
    stored_feature_rows,
)
from equity_engine.schemas import (
    BALANCE_SHEET,
    CASH_FLOW,
    TIME_FEATURE,
    INCOME,
    RAW_SCHEMAS,
    STATEMENT_KINDS,
    STOCK,
)
from equity_engine.sources.calls import explode_run_symbols
from equity_engine.sources.providers import LoggedProvider
from equity_engine.sources.tables import read_raw_tables, read_table


def split_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each run's symbol list, preserving whitespace, empty entries and duplicates."""
    return explode_run_symbols(read_table(spark, data_dir, "ingest_runs"))


def _load_delivered_rows(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    runs_df, responses_df = read_runs_and_responses(spark, data_dir)
    return (
        LoggedProvider(responses_df)
        .deliver(runs_df, {kind: RAW_SCHEMAS[kind]})
        .rows[kind]
    )


def source_balance_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance sheets from successful runs, before merging."""
    return _load_delivered_rows(spark, data_dir, BALANCE_SHEET)


def source_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cash flow statements from successful runs, before merging."""
    return _load_delivered_rows(spark, data_dir, CASH_FLOW)


def source_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the income statements from successful runs, before merging."""
    return _load_delivered_rows(spark, data_dir, INCOME)


def source_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily bars from successful runs, before merging."""
    return _load_delivered_rows(spark, data_dir, STOCK)


def filter_period(
    spark: SparkSession, data_dir: str, labels: tuple[str, ...] = ("FY",)
) -> DataFrame:
    """Return the stored statements whose fiscal period is in ``labels``."""
    tables = read_raw_tables(spark, data_dir, STATEMENT_KINDS)
    return union_with_kind(
        {kind: filter_fiscal_periods(df, labels) for kind, df in tables.items()}
    )


def latest_statements(spark: SparkSession, data_dir: str, limit: int = 1) -> DataFrame:
    """Return the keys and measures of the latest ``limit`` statements per symbol and kind."""
    tables = read_raw_tables(spark, data_dir, STATEMENT_KINDS)
    return union_with_kind(
        prune_statement_columns(
            {
                kind: get_latest_statements(df, limit=limit)
                for kind, df in tables.items()
            }
        )
    )


def drop_statement_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all statements as join inputs, without filing metadata or overlapping cash flow columns."""
    return union_with_kind(
        prune_statement_columns(read_raw_tables(spark, data_dir, STATEMENT_KINDS))
    )


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete joined statements, with the CIK and all measures as numeric columns."""
    return build_complete_statements(read_raw_tables(spark, data_dir, STATEMENT_KINDS))


def project_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bars, projected to the columns used in preparation."""
    return prune_bar_columns(read_table(spark, data_dir, STOCK))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that are valid for preparation."""
    return filter_valid_bars(read_table(spark, data_dir, STOCK))


def join_prices_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid bar to the statements for its year, keeping key columns and duplicates."""
    tables = read_raw_tables(spark, data_dir)
    spec = FeatureSpec(keep_keys=("symbol", "trade_date", "calendar_year"))
    return join_bars_to_statements(
        filter_valid_bars(tables[STOCK]), build_complete_statements(tables), spec
    )


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, feature and label counts used to size the train/test split and the network."""
    features_df = build_feature_table(spark, data_dir)
    return features_df.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(DEFAULT_SPEC.feature_names(features_df))).alias("n_features"),
        F.lit(len(DEFAULT_SPEC.labels)).alias("n_labels"),
    )


def attach_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each feature's exact scaling quartiles to the feature rows as ``_q1`` and ``_q3`` columns."""
    features_df = stored_feature_rows(spark, data_dir)
    quartiles = fit_quartiles(
        features_df, DEFAULT_SPEC.feature_names(features_df), tolerance=0
    )
    quartile_columns = {}
    for name, q1, q3 in zip(quartiles.features, quartiles.q1, quartiles.q3):
        quartile_columns |= {f"{name}_q1": F.lit(q1), f"{name}_q3": F.lit(q3)}
    return features_df.withColumns(quartile_columns)


def split_features_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each feature row into unscaled ``features`` and ``labels`` arrays, in table column order."""
    features_df = build_feature_table(spark, data_dir)
    features = pack_columns(DEFAULT_SPEC.feature_names(features_df))
    labels = pack_columns(DEFAULT_SPEC.labels)
    return features_df.select(features.alias("features"), labels.alias("labels"))


def epoch_shuffle(
    spark: SparkSession, data_dir: str, epochs: int = 2, seed: int = 0
) -> DataFrame:
    """Return each feature row's shuffled position in every epoch."""
    return assign_epoch_positions(
        stored_feature_rows(spark, data_dir), epochs, seed
    ).withColumnRenamed(POSITION, "position")


def _explode_requested_days(requests_df: DataFrame, *extra_columns: str) -> DataFrame:
    days_df = day_grid(requests_df, F.col("start_date"), F.col("end_date"))
    return days_df.select(
        "request_id",
        "symbol",
        format_date(F.col("day")).alias("forecast_date"),
        TIME_FEATURE,
        *extra_columns,
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid request and calendar day, with the date as a string and as the model's time feature."""
    return _explode_requested_days(parse_forecast_requests(spark, data_dir))


def forecast_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unscaled forecast inputs: each requested day joined to its symbol's latest fundamentals."""
    fundamentals_df = latest_fundamentals(spark, data_dir).drop("calendar_year")
    matched_requests_df = join_skewed(
        parse_forecast_requests(spark, data_dir), fundamentals_df, ["symbol"]
    )
    return _explode_requested_days(
        matched_requests_df, *fundamentals_df.drop("symbol").columns
    )
