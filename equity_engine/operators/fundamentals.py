"""Select the latest financial statements for each symbol."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_engine.functions.columns import column, none_null
from equity_engine.operators.features import (
    DEFAULT_SPEC,
    BAR_STATEMENT_JOIN_KEY,
    FeatureSpec,
    RawTables,
    cast_to_numeric,
    prune_statement_columns,
)
from equity_engine.operators.merging import latest_fetch_first, replace_nan_with_null
from equity_engine.operators.ranking import get_top_n_per_group
from equity_engine.schemas import (
    BALANCE_SHEET,
    CASH_FLOW,
    INCOME,
    STATEMENT_KEY,
    get_measure_columns,
)

QUARTER_LABELS = ("Q1", "Q2", "Q3", "Q4")

# Balance sheets and cash flows are ranked per symbol. Income statements are looked up by the balance sheet's key.
STATEMENT_RANKING_KEYS = {
    BALANCE_SHEET: ("symbol",),
    CASH_FLOW: ("symbol",),
    INCOME: STATEMENT_KEY,
}


def get_latest_statements(
    statements: DataFrame, group_cols: Sequence[str] = ("symbol",), limit: int = 1
) -> DataFrame:
    """Return the latest ``limit`` statements per group.

    Statements are sorted by year, accepted date and then measures, descending with missing values last.
    The ranking depends only on column values, never on load order.
    """
    sort_cols = [
        "calendar_year",
        "accepted_date",
        *get_measure_columns(statements.columns),
        "cik",
    ]
    valid_df = replace_nan_with_null(statements).filter(none_null(group_cols))
    return get_top_n_per_group(
        valid_df, group_cols, [column(name).desc() for name in sort_cols], limit
    )


def current_fundamentals(
    tables: RawTables, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build the input for all forecasts: one numeric row per symbol that has a balance sheet.

    The latest cash flow statement is used only if it matches the latest balance sheet's company and year.
    Missing and unmatched values are filled with 0.
    """
    latest_dfs = prune_statement_columns(
        {
            kind: get_latest_statements(tables[kind], group_cols)
            for kind, group_cols in STATEMENT_RANKING_KEYS.items()
        },
        spec,
    )
    join_keys = list(STATEMENT_KEY)
    joined_df = (
        latest_dfs[BALANCE_SHEET]
        .join(latest_dfs[CASH_FLOW], join_keys, "left")
        .join(latest_dfs[INCOME], join_keys, "left")
    )
    feature_fields = (
        field for field in joined_df.schema if field.name not in BAR_STATEMENT_JOIN_KEY
    )
    return joined_df.select(
        *BAR_STATEMENT_JOIN_KEY,
        *(cast_to_numeric(field, spec.precision) for field in feature_fields)
    ).fillna(0.0)


def filter_fiscal_periods(statements: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the statements whose ``fiscal_period`` exactly matches one of ``labels``."""
    return statements.filter(F.col("fiscal_period").isin(*labels))


def get_recent_periods(
    fetched_df: DataFrame, labels: Sequence[str] = QUARTER_LABELS, limit: int = 4
) -> DataFrame:
    """Return the last fetched version of each symbol's latest ``limit`` periods (all if 0), ranked in ``recency``."""
    period_keys = ["symbol", "calendar_year", "fiscal_period"]
    latest_df = get_top_n_per_group(
        filter_fiscal_periods(fetched_df, labels).filter(none_null(period_keys)),
        period_keys,
        latest_fetch_first(),
    )
    return get_top_n_per_group(
        latest_df,
        ["symbol"],
        [F.desc("calendar_year"), F.desc("fiscal_period")],
        limit,
        rank="recency",
    )
