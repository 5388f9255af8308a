"""DuckDB SQL equivalents of the preparation jobs, plus fragments shared by the other queries."""

from collections.abc import Iterable

from equity_engine.schemas import ALL_MEASURES, TIME_FEATURE, MEASURES

FEATURES = (TIME_FEATURE, "cik", *ALL_MEASURES)


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for every ``@``, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def not_missing_sql(*columns: str) -> str:
    """Build a predicate that is true when none of the numeric columns is null or NaN.

    Parquet statistics exclude NaN, so DuckDB may optimize ``isnan`` away. Comparing as a string avoids this.
    """
    return expand_template(
        "coalesce(CAST(@ AS VARCHAR) NOT LIKE '%nan', false)", columns, " AND "
    )


def nan_to_null_sql(columns: Iterable[str]) -> str:
    """Build a select list that replaces NaN with null in each column."""
    return expand_template(f"CASE WHEN {not_missing_sql('@')} THEN @ END AS @", columns)


def parse_date_sql(expr: str) -> str:
    """Build an expression that parses a strict yyyy-MM-dd date, returning null if it is invalid."""
    format_check = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"(CASE WHEN {format_check} THEN TRY_CAST({expr} AS DATE) END)"


def parse_decimal_sql(expr: str) -> str:
    """Build an expression that parses a decimal string as a double, returning null if it is invalid."""
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS DOUBLE) END)"


def quartile_sql(expr: str, quartile: int) -> str:
    """Build an aggregate that returns the value at rank ceil(quartile * n / 4) of the n non-null values."""
    return f"list_sort(list({expr}) FILTER ({expr} IS NOT NULL))[({quartile} * count({expr}) + 3) // 4]"


def scaled(source_table: str, fit_table: str) -> str:
    """Build a query that scales each feature in ``source_table`` by the exact quartiles of ``fit_table``."""
    quartile_exprs = expand_template(
        f"{quartile_sql('@', 1)} AS @_q1, {quartile_sql('@', 3)} AS @_q3", FEATURES
    )
    scaled_exprs = expand_template(
        "coalesce((@ - @_q1) / nullif(@_q3 - @_q1, 0), 0) AS @", FEATURES
    )
    return f"SELECT r.* REPLACE ({scaled_exprs}) FROM {source_table} r LEFT JOIN (SELECT {quartile_exprs} FROM {fit_table}) ON true"


MEASURE_COLUMNS_SQL = expand_template("@", ALL_MEASURES)
TRADE_DAY = parse_date_sql("trade_date")
EPOCH_SECONDS = f"CAST(epoch({TRADE_DAY}) AS DOUBLE)"
EPOCH_DAY = "(DATE '1970-01-01' + CAST(epoch_seconds / 86400 AS INTEGER))"
CIK_NUMBER = parse_decimal_sql("trim(cik, ' ')")
IS_VALID_BAR = f"(symbol IS NOT NULL AND {not_missing_sql('close_price')} AND {TRADE_DAY} IS NOT NULL)"

_COMBINATIONS = """
    SELECT symbol, cik, calendar_year, total_assets, total_liabilities, b.inventory, preferred_stock,
           operating_cash_flow, capital_expenditure, revenue, i.depreciation_and_amortization, i.net_income, eps,
           [b.accepted_date, c.accepted_date, i.accepted_date] AS accepted
    FROM balance_sheet b
    JOIN cash_flow c USING (symbol, cik, calendar_year)
    JOIN income i USING (symbol, cik, calendar_year)
"""

JOINED_STATEMENTS = f"SELECT * EXCLUDE (accepted) FROM ({_COMBINATIONS})"

COMPLETE_COMBINATIONS = f"""
    SELECT *, CASE WHEN list_count(days) = 3 THEN list_max(days) END AS public_day
    FROM (SELECT *, [{parse_date_sql("left(moment, 10)")} FOR moment IN accepted] AS days FROM ({_COMBINATIONS}))
    WHERE {not_missing_sql(*ALL_MEASURES)}
"""

BAR_STATEMENT_JOIN = f"""
    SELECT * EXCLUDE (cik), {EPOCH_SECONDS} AS epoch_seconds, {CIK_NUMBER} AS cik
    FROM (SELECT *, left(trade_date, 4) AS calendar_year FROM stock WHERE {IS_VALID_BAR})
    JOIN ({COMPLETE_COMBINATIONS}) USING (symbol, calendar_year)
"""

FEATURE_COLUMNS = (TIME_FEATURE, "close_price", "cik", *ALL_MEASURES)
FEATURE_ROWS = f"SELECT DISTINCT {expand_template('@', FEATURE_COLUMNS)} FROM ({BAR_STATEMENT_JOIN})"
KEYED_FEATURE_ROWS = f"SELECT DISTINCT symbol, trade_date, {expand_template('@', FEATURE_COLUMNS)} FROM ({BAR_STATEMENT_JOIN})"
SINGLE_PRECISION_ROWS = f"SELECT DISTINCT {expand_template('CAST(@ AS FLOAT) AS @', FEATURE_COLUMNS)} FROM ({BAR_STATEMENT_JOIN})"

CUSTOM_COLUMN_ROWS = f"""
    SELECT DISTINCT symbol, trade_date, calendar_year, {EPOCH_SECONDS} AS epoch_seconds, close_price, volume, vwap,
           {expand_template("@", (name for name in ALL_MEASURES if name != "preferred_stock"))}
    FROM (SELECT *, left(trade_date, 4) AS calendar_year FROM stock WHERE {IS_VALID_BAR})
    JOIN ({JOINED_STATEMENTS}) USING (symbol, calendar_year)
    WHERE {not_missing_sql("volume", "vwap", *(name for name in ALL_MEASURES if name != "preferred_stock"))}
"""

EXACTLY_SCALED_ROWS = (
    f"WITH features AS ({FEATURE_ROWS}) {scaled('features', 'features')}"
)


def latest_statements_sql(kind: str, partition_by: str, limit: int = 1) -> str:
    """Build a query for the latest ``limit`` statements per group, replacing NaN with null."""
    order_by = expand_template(
        "@ DESC NULLS LAST", ("calendar_year", "accepted_date", *MEASURES[kind], "cik")
    )
    return f"""
        SELECT * FROM (SELECT * REPLACE ({nan_to_null_sql(MEASURES[kind])}) FROM {kind})
        WHERE symbol IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) <= {limit}
    """


LATEST_FUNDAMENTALS = f"""
    SELECT symbol, calendar_year, coalesce({CIK_NUMBER}, 0) AS cik, {expand_template("coalesce(@, 0) AS @", ALL_MEASURES)}
    FROM ({latest_statements_sql("balance_sheet", "symbol")})
    LEFT JOIN (
        SELECT symbol, cik, calendar_year, operating_cash_flow, capital_expenditure
        FROM ({latest_statements_sql("cash_flow", "symbol")})
    ) USING (symbol, cik, calendar_year)
    LEFT JOIN ({latest_statements_sql("income", "symbol, cik, calendar_year")}) USING (symbol, cik, calendar_year)
"""

POINT_IN_TIME_ROWS = f"""
    SELECT symbol, trade_date, close_price, calendar_year, cik, public_day, {MEASURE_COLUMNS_SQL}
    FROM (SELECT DISTINCT symbol, trade_date, close_price FROM stock WHERE {IS_VALID_BAR})
    JOIN ({COMPLETE_COMBINATIONS}) USING (symbol)
    WHERE public_day < {TRADE_DAY}
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date, close_price
        ORDER BY calendar_year DESC, accepted DESC, cik DESC, {expand_template("@ DESC", ALL_MEASURES)}
    ) = 1
"""
