"""Data quality audits of the raw tables and feature rows, to run before relying on a model trained on them."""

from pyspark.sql import DataFrame, SparkSession

from equity_engine.model.registry import load_latest_quartiles
from equity_engine.operators import quality
from equity_engine.operators.distributions import (
    describe_features,
    measure_drift,
    running_quartiles,
)
from equity_engine.operators.features import DEFAULT_SPEC
from equity_engine.operators.gaps import find_gaps
from equity_engine.operators.joins import union_with_kind
from equity_engine.operators.point_in_time import measure_lookahead
from equity_engine.plans.preparation import build_feature_table, stored_feature_rows
from equity_engine.schemas import STATEMENT_KINDS, STOCK
from equity_engine.sources.tables import read_raw_tables, read_table


def bar_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored bars dropped during preparation, by symbol and reason."""
    return quality.explain_bar_losses(read_raw_tables(spark, data_dir))


def statement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report statement coverage per company and year, including join fan-out from duplicate keys."""
    return quality.count_statements(read_raw_tables(spark, data_dir, STATEMENT_KINDS))


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value that changed between stored versions of a statement."""
    return quality.list_restatements(read_raw_tables(spark, data_dir, STATEMENT_KINDS))


def conflicting_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trading days with conflicting close prices, which produce contradictory labels."""
    return quality.find_conflicts(read_table(spark, data_dir, STOCK))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each symbol's price history as date ranges to refetch."""
    return find_gaps(read_table(spark, data_dir, STOCK))


def lookahead_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure look-ahead bias by counting prices joined to statements that were not yet public."""
    return measure_lookahead(read_raw_tables(spark, data_dir))


def approx_raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values per raw column to find those that would drop rows or be scaled to zero."""
    return union_with_kind(
        {
            kind: quality.profile_columns(df)
            for kind, df in read_raw_tables(spark, data_dir).items()
        }
    )


def feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training data row count and each feature's scaling statistics."""
    features_df = stored_feature_rows(spark, data_dir)
    return describe_features(features_df, DEFAULT_SPEC.feature_names(features_df))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure yearly feature drift against the quartiles saved with the latest model."""
    return measure_drift(
        stored_feature_rows(spark, data_dir), load_latest_quartiles(spark, data_dir)
    )


def approx_quartiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative scaling statistics as of each year end."""
    features_df = build_feature_table(spark, data_dir)
    return running_quartiles(features_df, DEFAULT_SPEC.feature_names(features_df))
