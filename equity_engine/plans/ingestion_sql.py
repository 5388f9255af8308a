"""DuckDB SQL queries for the results of ingestion and its downstream steps."""

from equity_engine.plans.backfill_sql import (
    UNION_BY_NAME,
    RESPONSES,
    records_sql,
    table_rows_sql,
)
from equity_engine.plans.preparation_sql import (
    FEATURE_ROWS,
    parse_decimal_sql,
    expand_template,
)
from equity_engine.schemas import KINDS, MEASURES, RAW_SCHEMAS, STOCK

RESOLVED_CALLS = f"""
    WITH listed AS (
        SELECT run_id, symbol, count(*)::INTEGER AS times_listed
        FROM (SELECT run_id, unnest(string_split(markers, ',')) AS symbol FROM ingest_runs) GROUP BY ALL
    ), answers AS (
        SELECT *, row_number() OVER (PARTITION BY run_id, symbol, kind ORDER BY attempt_no, response_id) AS used,
               count(*) OVER (PARTITION BY run_id, symbol, kind) AS logged
        FROM (SELECT DISTINCT * FROM api_responses WHERE asked_period = 'annual')
    ), deciding AS (
        SELECT * FROM answers WHERE http_status IS NULL OR http_status < 300 OR used IN (4, logged)
        QUALIFY row_number() OVER (PARTITION BY run_id, symbol, kind ORDER BY used) = 1
    )
    SELECT run_id, symbol, kind, times_listed,
           CASE WHEN used IS NULL THEN 'unanswered' WHEN http_status IS NULL THEN 'transport_error'
                WHEN http_status < 300 THEN 'ok' WHEN used = 4 THEN 'exhausted' ELSE 'unanswered' END AS outcome,
           coalesce(used, 0)::INTEGER AS attempts, response_id, http_status,
           (61 * coalesce(used - 1, 0))::INTEGER AS wait_seconds
    FROM (SELECT *, unnest([{expand_template("'@'", KINDS)}]) AS kind FROM listed)
    LEFT JOIN deciding USING (run_id, symbol, kind)
"""

_VALIDATED_RUNS = f"""
    judged AS MATERIALIZED (
        SELECT c.*, r.fetched_at, r.body, r.records, c.outcome <> 'ok' OR r.records IS NULL AS bad
        FROM ({RESOLVED_CALLS}) c LEFT JOIN ({RESPONSES}) r USING (response_id)
    ), runs AS MATERIALIZED (
        SELECT run_id, started_at, row_number() OVER (ORDER BY started_at, run_id) AS turn,
               count(kind) AS calls, count(*) FILTER (bad) AS bad_calls, sum(len(records)) AS fetched_rows,
               markers IS NULL OR bad_calls > 0 AS failed
        FROM ingest_runs LEFT JOIN judged USING (run_id) GROUP BY run_id, started_at, markers
    )
"""

_LOADED_CALLS = (
    "SELECT * FROM judged WHERE run_id IN (SELECT run_id FROM runs WHERE NOT failed)"
)


def delivered_rows_sql(kind: str) -> str:
    """Build a query for the rows of ``kind`` fetched by successful runs, including duplicates."""
    return f"WITH {_VALIDATED_RUNS} {table_rows_sql(kind, _LOADED_CALLS)}"


def _first_seen_sql(kind: str) -> str:
    """Build a query for each distinct row's symbol and the sequence number of the first run to load it.

    Pre-existing rows get sequence number 0.
    """
    columns = expand_template("@", RAW_SCHEMAS[kind].names)
    return f"""
        SELECT '{kind}' AS kind, symbol, min(turn) AS turn
        FROM (
            SELECT {columns}, 0 AS turn FROM {kind}
            UNION ALL
            SELECT {columns}, turn FROM ({records_sql(kind, _LOADED_CALLS)}) JOIN runs USING (run_id)
        )
        GROUP BY {columns}
    """


_MERGED = UNION_BY_NAME.join(map(_first_seen_sql, KINDS))

ROWS_PER_SYMBOL = f"""
    WITH {_VALIDATED_RUNS}
    SELECT kind, symbol, count(*) AS total_rows, count(*) FILTER (turn > 0) AS added_rows FROM ({_MERGED}) GROUP BY ALL
"""

RUN_LEDGER = f"""
    WITH {_VALIDATED_RUNS}
    SELECT run_id, CASE WHEN failed THEN 'failed' ELSE 'loaded' END AS status, calls, bad_calls,
           coalesce(CASE WHEN NOT failed THEN fetched_rows END, 0)::BIGINT AS fetched_rows,
           coalesce(added, 0) AS added_rows
    FROM runs LEFT JOIN (SELECT turn, count(*) AS added FROM ({_MERGED}) GROUP BY turn) USING (turn)
"""

UNLOADED_SYMBOLS = f"""
    WITH {_VALIDATED_RUNS}, listings AS (
        SELECT *, max(turn) FILTER (NOT failed) OVER (PARTITION BY symbol) AS loaded_turn
        FROM (SELECT run_id, symbol, bool_or(bad) AS bad FROM judged WHERE symbol <> '' GROUP BY ALL)
        JOIN runs USING (run_id)
    )
    SELECT symbol, arg_max(run_id, turn) AS last_run_id, max(started_at) FILTER (NOT failed) AS last_loaded_at,
           count(*) FILTER (turn > coalesce(loaded_turn, 0)) AS failed_runs, arg_max(bad, turn) AS own_fault
    FROM listings GROUP BY symbol HAVING arg_max(failed, turn)
"""

REFRESHED_FEATURE_ROWS = f"""
    WITH {_VALIDATED_RUNS},
    {", ".join(f"merged_{kind} AS (SELECT * FROM {kind} {UNION_BY_NAME} {table_rows_sql(kind, _LOADED_CALLS)})" for kind in KINDS)}
    SELECT * FROM (WITH {expand_template("@ AS (SELECT DISTINCT * FROM merged_@)", KINDS)} {FEATURE_ROWS})
    EXCEPT
    SELECT * FROM ({FEATURE_ROWS})
"""


def _exported_rows_sql(kind: str) -> str:
    def build_column_expr(name: str, is_string: bool) -> str:
        cell = f"nullif(cells[list_position(header, '{name}')], '')"
        return (
            name
            if name == "symbol"
            else f"{cell if is_string else parse_decimal_sql(cell)} AS {name}"
        )

    select_list = ", ".join(
        build_column_expr(field.name, field.dataType.typeName() == "string")
        for field in RAW_SCHEMAS[kind]
    )
    date_col, measure_col = (
        ("trade_date", "close_price")
        if kind == STOCK
        else ("report_date", MEASURES[kind][0])
    )
    return f"""
        SELECT '{kind}' AS kind, symbol, {date_col} AS row_date, {measure_col} AS figure
        FROM (SELECT DISTINCT {select_list} FROM cut WHERE kind = '{kind}' AND len(cells) = len(header))
    """


EXPORTED_ROWS = rf"""
    WITH cut AS (
        SELECT kind, symbol, string_split(lines[1], ';') AS header, string_split(unnest(lines[2:]), ';') AS cells
        FROM (SELECT *, [text FOR text IN regexp_split_to_array(csv_text, '\r?\n') IF text <> ''] AS lines
              FROM csv_exports)
    )
    {UNION_BY_NAME.join(map(_exported_rows_sql, KINDS))}
"""
