"""DuckDB SQL equivalents of the main jobs' intermediate outputs."""

from equity_engine.plans.backfill_sql import UNION_BY_NAME
from equity_engine.plans.forecasting_sql import PARSED_REQUESTS
from equity_engine.plans.ingestion_sql import delivered_rows_sql
from equity_engine.plans.preparation_sql import (
    CIK_NUMBER,
    COMPLETE_COMBINATIONS,
    EPOCH_SECONDS,
    FEATURE_ROWS,
    FEATURES,
    IS_VALID_BAR,
    LATEST_FUNDAMENTALS,
    MEASURE_COLUMNS_SQL,
    expand_template,
    latest_statements_sql,
    quartile_sql,
)
from equity_engine.schemas import (
    BALANCE_SHEET,
    CASH_FLOW,
    INCOME,
    MEASURES,
    STATEMENT_KINDS,
    STOCK,
)

LISTED_SYMBOLS = """
    SELECT run_id, unnest(range(len(pieces)))::INTEGER AS position, unnest(pieces) AS symbol
    FROM (SELECT run_id, string_split(markers, ',') AS pieces FROM ingest_runs)
"""

DELIVERED_BALANCE_SHEETS = delivered_rows_sql(BALANCE_SHEET)
DELIVERED_CASH_FLOWS = delivered_rows_sql(CASH_FLOW)
DELIVERED_INCOME = delivered_rows_sql(INCOME)
DELIVERED_BARS = delivered_rows_sql(STOCK)

FULL_YEAR_STATEMENTS = expand_template(
    "SELECT '@' AS kind, * FROM @ WHERE fiscal_period = 'FY'",
    STATEMENT_KINDS,
    UNION_BY_NAME,
)


def _prune_columns_sql(kind: str, source: str) -> str:
    measure_columns = (
        ("operating_cash_flow", "capital_expenditure")
        if kind == CASH_FLOW
        else MEASURES[kind]
    )
    return f"SELECT '{kind}' AS kind, symbol, cik, calendar_year, {expand_template('@', measure_columns)} FROM {source}"


TRIMMED_STATEMENTS = UNION_BY_NAME.join(
    _prune_columns_sql(kind, kind) for kind in STATEMENT_KINDS
)
NEWEST_STATEMENTS = UNION_BY_NAME.join(
    _prune_columns_sql(kind, f"({latest_statements_sql(kind, 'symbol')})")
    for kind in STATEMENT_KINDS
)

NUMERIC_COMBINATIONS = f"""
    SELECT symbol, calendar_year, {CIK_NUMBER} AS cik, {MEASURE_COLUMNS_SQL}
    FROM (SELECT DISTINCT symbol, calendar_year, cik, {MEASURE_COLUMNS_SQL} FROM ({COMPLETE_COMBINATIONS}))
"""

TRIMMED_BARS = "SELECT symbol, trade_date, close_price FROM stock"
USABLE_BARS = f"{TRIMMED_BARS} WHERE {IS_VALID_BAR}"

PAIRED_BARS = f"""
    SELECT symbol, trade_date, calendar_year, {EPOCH_SECONDS} AS epoch_seconds, close_price, cik, {MEASURE_COLUMNS_SQL}
    FROM (SELECT *, left(trade_date, 4) AS calendar_year FROM ({USABLE_BARS}))
    JOIN ({NUMERIC_COMBINATIONS}) USING (symbol, calendar_year)
"""

DATASET_SHAPE = f"SELECT count(*) AS n_rows, {len(FEATURES)} AS n_features, 1 AS n_labels FROM ({FEATURE_ROWS})"

ROWS_WITH_QUARTILES = f"""
    WITH features AS ({FEATURE_ROWS})
    SELECT * FROM features JOIN (
        SELECT {expand_template(f"coalesce({quartile_sql('@', 1)}, 0) AS @_q1, coalesce({quartile_sql('@', 3)}, 0) AS @_q3", FEATURES)}
        FROM features
    ) ON true
"""

UNSCALED_SAMPLES = f"SELECT [{expand_template('@', FEATURES)}] AS features, [close_price] AS labels FROM ({FEATURE_ROWS})"

REQUESTED_DAYS = f"""
    SELECT request_id, symbol, day::VARCHAR AS forecast_date, epoch(day)::DOUBLE AS epoch_seconds
    FROM (SELECT *, start_date + unnest(range(n_days))::INTEGER AS day FROM ({PARSED_REQUESTS}))
"""

FORECAST_INPUTS = f"""
    SELECT * EXCLUDE (calendar_year) FROM ({REQUESTED_DAYS}) JOIN ({LATEST_FUNDAMENTALS}) USING (symbol)
"""
