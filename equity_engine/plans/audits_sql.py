"""DuckDB SQL equivalents of the audit plans."""

from equity_engine.plans.datasets_sql import NEWEST_MODEL
from equity_engine.plans.preparation_sql import (
    COMPLETE_COMBINATIONS,
    EPOCH_DAY,
    FEATURE_ROWS,
    FEATURES,
    IS_VALID_BAR,
    JOINED_STATEMENTS,
    KEYED_FEATURE_ROWS,
    BAR_STATEMENT_JOIN,
    TRADE_DAY,
    expand_template,
    nan_to_null_sql,
    not_missing_sql,
    quartile_sql,
)
from equity_engine.schemas import MEASURES, STATEMENT_KINDS

_VOLUME = f"CASE WHEN {not_missing_sql('volume')} THEN volume END"
FINAL_CLOSE = f"first(close_price ORDER BY {_VOLUME} DESC NULLS LAST, close_price DESC)"

_BAR_OUTCOMES = ("bad_bars", "no_statements", "incomplete_statements", "used_bars")

BAR_LOSSES = f"""
    WITH fates AS (
        SELECT symbol, CASE WHEN NOT {IS_VALID_BAR} THEN 'bad_bars' WHEN joined IS NULL THEN 'no_statements'
                            WHEN complete IS NULL THEN 'incomplete_statements' ELSE 'used_bars' END AS fate
        FROM (SELECT *, left(trade_date, 4) AS calendar_year FROM stock)
        LEFT JOIN (SELECT DISTINCT symbol, calendar_year, true AS joined FROM ({JOINED_STATEMENTS}))
            USING (symbol, calendar_year)
        LEFT JOIN (SELECT DISTINCT symbol, calendar_year, true AS complete FROM ({COMPLETE_COMBINATIONS}))
            USING (symbol, calendar_year)
    )
    SELECT symbol, count(*) AS stored_bars, {expand_template("count(*) FILTER (fate = '@') AS @", _BAR_OUTCOMES)},
           coalesce(any_value(made), 0) AS feature_rows
    FROM fates LEFT JOIN (SELECT symbol, count(*) AS made FROM ({KEYED_FEATURE_ROWS}) GROUP BY ALL) USING (symbol)
    GROUP BY symbol
"""

STATEMENT_COUNTS = f"""
    WITH marked AS (
        SELECT symbol, cik, calendar_year, 'b' AS kind, {not_missing_sql(*MEASURES["balance_sheet"])} AS whole
        FROM balance_sheet
        UNION ALL
        SELECT symbol, cik, calendar_year, 'c', {not_missing_sql("operating_cash_flow", "capital_expenditure")} FROM cash_flow
        UNION ALL
        SELECT symbol, cik, calendar_year, 'i', {not_missing_sql(*MEASURES["income"])} FROM income
    ), keyed AS (SELECT *, symbol || cik || calendar_year IS NOT NULL AS matches FROM marked)
    SELECT symbol, cik, calendar_year, count(*) FILTER (kind = 'b') AS balance_rows,
           count(*) FILTER (kind = 'c') AS cash_rows, count(*) FILTER (kind = 'i') AS income_rows,
           {expand_template("count(*) FILTER (kind = '@' AND matches)", "bci", " * ")} AS joined_rows,
           {expand_template("count(*) FILTER (kind = '@' AND matches AND whole)", "bci", " * ")} AS complete_rows
    FROM keyed GROUP BY symbol, cik, calendar_year
"""


def _restatements_sql(kind: str) -> str:
    measures = MEASURES[kind]
    return f"""
        SELECT '{kind}' AS kind, symbol, cik, calendar_year, version_no, unnest([{expand_template("'@'", measures)}]) AS measure,
               accepted_date, unnest(earlier) AS old_value, unnest([{expand_template("@", measures)}]) AS new_value
        FROM (
            SELECT *, row_number() OVER history::INTEGER AS version_no,
                   lag([{expand_template("@", measures)}]) OVER history AS earlier
            FROM (
                SELECT DISTINCT symbol, cik, calendar_year, accepted_date,
                       {nan_to_null_sql(measures)}
                FROM {kind} WHERE symbol || cik || calendar_year IS NOT NULL
            )
            WINDOW history AS (
                PARTITION BY symbol, cik, calendar_year ORDER BY {expand_template("@ NULLS FIRST", ("accepted_date", *measures))}
            )
        )
    """


RESTATED_FIGURES = f"""
    SELECT * FROM ({" UNION ALL ".join(map(_restatements_sql, STATEMENT_KINDS))})
    WHERE version_no > 1 AND old_value IS DISTINCT FROM new_value
"""

CONFLICTING_CLOSES = f"""
    SELECT symbol, trade_date, count(*) AS n_rows, count(DISTINCT close_price) AS n_closes,
           min(close_price) AS min_close, max(close_price) AS max_close, {FINAL_CLOSE} AS final_close
    FROM stock WHERE {IS_VALID_BAR} GROUP BY symbol, trade_date HAVING n_closes > 1
"""

TRADING_GAPS = f"""
    WITH traded AS (SELECT DISTINCT symbol, {TRADE_DAY} AS day FROM stock WHERE {IS_VALID_BAR}),
    steps AS (SELECT symbol, day AS last_day, lead(day) OVER (PARTITION BY symbol ORDER BY day) AS next_day FROM traded)
    SELECT symbol, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS n_days
    FROM steps JOIN (SELECT DISTINCT day FROM traded) ON day > last_day AND day < next_day
    GROUP BY symbol, last_day
"""

LOOKAHEAD_DAYS = f"""
    SELECT symbol, calendar_year, count(DISTINCT trade_date) AS trading_days, earliest AS public_day,
           CASE WHEN earliest IS NOT NULL THEN count(DISTINCT trade_date) FILTER ({TRADE_DAY} <= earliest) END
               AS early_days
    FROM (SELECT *, min(public_day) OVER (PARTITION BY symbol, calendar_year) AS earliest FROM ({BAR_STATEMENT_JOIN}))
    GROUP BY symbol, calendar_year, earliest
"""

_FEATURE_VALUES = f"""
    SELECT year({EPOCH_DAY})::INTEGER AS trade_year, unnest([{expand_template("'@'", FEATURES)}]) AS feature,
           unnest([{expand_template("@", FEATURES)}]) AS value
    FROM ({FEATURE_ROWS})
"""

FEATURE_STATISTICS = f"""
    WITH long AS ({_FEATURE_VALUES})
    SELECT feature, count(*) AS total_rows, count(value) AS n_values, min(value) AS min_value, q1, q3,
           max(value) AS max_value, count(*) FILTER (value < q1) AS below_q1, count(*) FILTER (value > q3) AS above_q3,
           coalesce(q1 = q3 AND min_value <> max_value, false) AS erased
    FROM long
    JOIN (SELECT feature, {quartile_sql("value", 1)} AS q1, {quartile_sql("value", 3)} AS q3 FROM long GROUP BY feature)
        USING (feature)
    GROUP BY feature, q1, q3
"""

YEARLY_DRIFT = f"""
    SELECT trade_year, feature, count(value) AS n_values,
           avg((value < q1)::INTEGER) AS share_below, avg((value > q3)::INTEGER) AS share_above,
           {quartile_sql("value", 1)} AS year_q1, {quartile_sql("value", 3)} AS year_q3
    FROM ({_FEATURE_VALUES})
    JOIN (
        SELECT unnest(feature_names) AS feature, unnest(feature_q1) AS q1, unnest(feature_q3) AS q3
        FROM ({NEWEST_MODEL})
    ) USING (feature)
    GROUP BY trade_year, feature
"""
