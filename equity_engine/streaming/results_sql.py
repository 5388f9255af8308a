"""DuckDB SQL for the expected contents of the streaming output tables once all input is processed."""

from equity_engine.plans.backfill_sql import (
    UNION_BY_NAME,
    RESPONSES,
    successful_responses_sql,
    table_rows_sql,
)
from equity_engine.plans.evaluation_sql import LOGGED_ROWS
from equity_engine.plans.preparation_sql import (
    FEATURE_ROWS,
    LATEST_FUNDAMENTALS,
    expand_template,
)
from equity_engine.schemas import KINDS, STATEMENT_KINDS

_WITH_STREAMED = ", ".join(
    f"all_{kind} AS (SELECT * FROM {kind} {UNION_BY_NAME} {table_rows_sql(kind, successful_responses_sql())})"
    for kind in STATEMENT_KINDS
)

CURRENT_FUNDAMENTALS = f"""
    WITH {_WITH_STREAMED}
    SELECT * FROM (WITH {expand_template("@ AS (SELECT * FROM all_@)", STATEMENT_KINDS)} {LATEST_FUNDAMENTALS})
"""

STREAMED_FEATURE_ROWS = f"""
    WITH {", ".join(f"{kind} AS (SELECT DISTINCT * FROM ({table_rows_sql(kind, successful_responses_sql())}))" for kind in KINDS)}
    {FEATURE_ROWS}
"""

HOURLY_HEALTH = f"""
    SELECT date_trunc('hour', fetched_at) AS hour_start, kind, count(*) AS responses,
           count(*) FILTER (http_status < 300) AS succeeded, count(*) FILTER (http_status = 429) AS throttled,
           count(*) FILTER (http_status IS NULL) AS broken, responses - succeeded - throttled - broken AS other_errors,
           count(*) FILTER (attempt_no > 1) AS retries,
           count(*) FILTER (http_status < 300 AND records IS NULL) AS unreadable
    FROM ({RESPONSES}) GROUP BY hour_start, kind
"""

LEARNING_CURVES = f"""
    SELECT train_run_id, run_phase, epoch_no, count(label) AS n_rows, count(*) - count(label) AS skipped_rows,
           avg(abs(prediction - label)) AS loss, avg(prediction) AS mean_prediction, avg(label) AS mean_label,
           max(logged_at) AS last_logged_at
    FROM ({LOGGED_ROWS}) GROUP BY train_run_id, run_phase, epoch_no
"""
