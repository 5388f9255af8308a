"""DuckDB SQL query that parses and validates forecast requests."""

from equity_engine.plans.preparation_sql import parse_date_sql, expand_template
from equity_engine.sources.requests import REQUEST_KEYS

_LAST_VALUE = "list_reverse(json_extract(body, '$.*'))[list_position(list_reverse(json_keys(body)), '@')]"
_TEXT_VALUE = f"CASE WHEN json_type({_LAST_VALUE}) = 'VARCHAR' THEN json_extract_string({_LAST_VALUE}, '$') END"

PARSED_REQUESTS = f"""
    WITH objects AS (
        SELECT DISTINCT request_id, CASE WHEN json_type(valid) = 'OBJECT' THEN valid END AS body
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS valid FROM forecast_requests)
    ), judged AS (
        SELECT *, {parse_date_sql("start_date_text")} AS first_day, {parse_date_sql("end_date_text")} AS last_day,
               CASE WHEN body IS NULL THEN 'malformed'
                    WHEN list_sort(list_distinct(json_keys(body))) <> {sorted(REQUEST_KEYS)} THEN 'wrong_keys'
                    WHEN symbol_text IS NULL OR first_day IS NULL OR last_day IS NULL THEN 'bad_value'
                    ELSE 'ok' END AS status
        FROM (SELECT *, {expand_template(f"{_TEXT_VALUE} AS @_text", REQUEST_KEYS)} FROM objects)
    )
    SELECT request_id, status, symbol_text AS symbol, first_day AS start_date, last_day AS end_date,
           greatest(last_day - first_day + 1, 0)::INTEGER AS n_days
    FROM judged WHERE status = 'ok'
    UNION ALL BY NAME
    SELECT request_id, status FROM judged WHERE status <> 'ok'
"""
