"""DuckDB SQL queries that compute metrics for logged training runs."""

from equity_engine.plans.preparation_sql import not_missing_sql

# Deduplicated prediction log. Prediction and label are both null if either is missing.
LOGGED_ROWS = f"""
    SELECT DISTINCT *, CASE WHEN {not_missing_sql("predicted", "actual")} THEN predicted END AS prediction,
           CASE WHEN {not_missing_sql("predicted", "actual")} THEN actual END AS label
    FROM prediction_log
"""

BATCH_METRICS = f"""
    SELECT train_run_id, epoch_no, step_no, count(label) AS n_rows, count(*) - count(label) AS skipped_rows,
           count(*) FILTER (label = 0) AS zero_labels, avg(abs(prediction - label)) AS loss,
           abs(avg(100 * prediction / nullif(label, 0))) AS accuracy
    FROM ({LOGGED_ROWS}) WHERE run_phase = 'train' GROUP BY train_run_id, epoch_no, step_no
"""

RUN_METRICS = f"""
    SELECT train_run_id, count(label) FILTER (tested) AS test_rows,
           count(*) FILTER (tested AND label IS NULL) AS skipped_rows,
           count(*) FILTER (tested AND label = 0) AS zero_labels,
           avg(abs(prediction - label)) FILTER (tested) AS test_loss,
           avg(abs(100 * prediction / nullif(label, 0))) FILTER (tested) AS test_accuracy,
           avg(prediction) FILTER (tested) AS mean_prediction, avg(label) FILTER (tested) AS mean_label, last_epoch,
           avg(abs(prediction - label)) FILTER (run_phase = 'train' AND epoch_no = last_epoch) AS last_train_loss
    FROM (
        SELECT *, run_phase = 'test' AS tested,
               max(epoch_no) FILTER (run_phase = 'train') OVER (PARTITION BY train_run_id) AS last_epoch
        FROM ({LOGGED_ROWS})
    )
    GROUP BY train_run_id, last_epoch
"""
