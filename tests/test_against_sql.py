"""Test every query that has a SQL equivalent against its reference query in DuckDB."""

import pytest

from equity_engine.plans import (
    audits,
    audits_sql,
    backfill,
    backfill_sql,
    backlog,
    datasets,
    datasets_sql,
    evaluation,
    evaluation_sql,
    forecasting,
    forecasting_sql,
    ingestion,
    ingestion_sql,
    preparation,
    preparation_sql,
    stages,
    stages_sql,
)
from equity_engine.streaming import market_data, monitoring, results_sql
from tests.comparison import assert_same_rows, run_sql, run_queries_concurrently

SQL_BY_QUERY = {
    ingestion.ingest_market_data: ingestion_sql.ROWS_PER_SYMBOL,
    ingestion.fetch_with_retries: ingestion_sql.RESOLVED_CALLS,
    ingestion.ingest_custom_provider: ingestion_sql.EXPORTED_ROWS,
    ingestion.symbols_to_refetch: ingestion_sql.UNLOADED_SYMBOLS,
    backlog.resume_ingest: ingestion_sql.RUN_LEDGER,
    backfill.load_price_payloads: backfill_sql.PAYLOAD_BARS,
    backfill.load_statement_payloads: backfill_sql.PAYLOAD_STATEMENTS,
    backfill.merge_prices: backfill_sql.MERGED_PRICES,
    backfill.merge_statements_new_fields: backfill_sql.WIDENED_COLUMN_FILL,
    backfill.infer_payload_schema: backfill_sql.PAYLOAD_FIELDS,
    backfill.load_recent_quarters: backfill_sql.RECENT_QUARTERS,
    backfill.upsert_statements: backfill_sql.CURRENT_STATEMENTS,
    backfill.upsert_prices: backfill_sql.CURRENT_PRICES,
    preparation.build_feature_table: preparation_sql.FEATURE_ROWS,
    preparation.join_statements: preparation_sql.JOINED_STATEMENTS,
    preparation.latest_fundamentals: preparation_sql.LATEST_FUNDAMENTALS,
    preparation.feature_table_float32: preparation_sql.SINGLE_PRECISION_ROWS,
    preparation.feature_table_custom_columns: preparation_sql.CUSTOM_COLUMN_ROWS,
    preparation.training_table_exact: preparation_sql.EXACTLY_SCALED_ROWS,
    preparation.point_in_time_features: preparation_sql.POINT_IN_TIME_ROWS,
    preparation.refresh_feature_table: ingestion_sql.REFRESHED_FEATURE_ROWS,
    datasets.assemble_samples: datasets_sql.MODEL_SAMPLES,
    datasets.transform_samples: datasets_sql.TRANSFORMED_SAMPLES,
    datasets.time_split_scaling: datasets_sql.TIME_SPLIT_ROWS,
    evaluation.batch_metrics: evaluation_sql.BATCH_METRICS,
    evaluation.run_test_metrics: evaluation_sql.RUN_METRICS,
    forecasting.parse_forecast_requests: forecasting_sql.PARSED_REQUESTS,
    audits.feature_quartiles: audits_sql.FEATURE_STATISTICS,
    audits.bar_loss_report: audits_sql.BAR_LOSSES,
    audits.statement_coverage: audits_sql.STATEMENT_COUNTS,
    audits.restatement_history: audits_sql.RESTATED_FIGURES,
    audits.conflicting_bars: audits_sql.CONFLICTING_CLOSES,
    audits.missing_trading_days: audits_sql.TRADING_GAPS,
    audits.lookahead_audit: audits_sql.LOOKAHEAD_DAYS,
    audits.feature_drift: audits_sql.YEARLY_DRIFT,
    market_data.stream_merge_prices: backfill_sql.NEW_BARS,
    market_data.stream_latest_fundamentals: results_sql.CURRENT_FUNDAMENTALS,
    market_data.stream_feature_rows: results_sql.STREAMED_FEATURE_ROWS,
    monitoring.stream_fetch_health: results_sql.HOURLY_HEALTH,
    monitoring.stream_epoch_metrics: results_sql.LEARNING_CURVES,
    stages.split_symbols: stages_sql.LISTED_SYMBOLS,
    stages.source_balance_sheet: stages_sql.DELIVERED_BALANCE_SHEETS,
    stages.source_cash_flow: stages_sql.DELIVERED_CASH_FLOWS,
    stages.source_income: stages_sql.DELIVERED_INCOME,
    stages.source_prices: stages_sql.DELIVERED_BARS,
    stages.filter_period: stages_sql.FULL_YEAR_STATEMENTS,
    stages.latest_statements: stages_sql.NEWEST_STATEMENTS,
    stages.drop_statement_metadata: stages_sql.TRIMMED_STATEMENTS,
    stages.cast_numeric: stages_sql.NUMERIC_COMBINATIONS,
    stages.project_prices: stages_sql.TRIMMED_BARS,
    stages.drop_incomplete: stages_sql.USABLE_BARS,
    stages.join_prices_statements: stages_sql.PAIRED_BARS,
    stages.dataset_shape: stages_sql.DATASET_SHAPE,
    stages.attach_quartiles: stages_sql.ROWS_WITH_QUARTILES,
    stages.split_features_labels: stages_sql.UNSCALED_SAMPLES,
    stages.date_spine: stages_sql.REQUESTED_DAYS,
    stages.forecast_grid: stages_sql.FORECAST_INPUTS,
}


@pytest.fixture(scope="module")
def result_of(spark, odd_dir):
    return run_queries_concurrently(spark, odd_dir, *SQL_BY_QUERY)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(result_of, odd_dir, query):
    expected = run_sql(odd_dir, SQL_BY_QUERY[query])
    assert expected.num_rows > 0
    assert_same_rows(result_of(query), expected)
