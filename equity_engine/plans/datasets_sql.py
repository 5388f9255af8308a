"""DuckDB SQL equivalents of the dataset exports."""

from equity_engine.plans.preparation_sql import (
    EPOCH_DAY,
    EXACTLY_SCALED_ROWS,
    FEATURE_ROWS,
    FEATURES,
    expand_template,
    scaled,
)

NEWEST_MODEL = "SELECT * FROM model_versions ORDER BY model_version DESC LIMIT 1"

# Scaled feature vector for a row. Requires the model's feature names and quartiles to be joined to the row.
MODEL_INPUTS = f"""
    [coalesce(
        (CASE feature_names[k] {expand_template("WHEN '@' THEN @", FEATURES, " ")} END - feature_q1[k])
        / nullif(feature_q3[k] - feature_q1[k], 0), 0
     ) FOR k IN range(1, len(feature_names) + 1)]
"""

MODEL_SAMPLES = f"""
    SELECT epoch_seconds, cik, {MODEL_INPUTS} AS features, [close_price] AS labels
    FROM ({FEATURE_ROWS}) JOIN ({NEWEST_MODEL}) ON true
"""

TRANSFORMED_SAMPLES = f"""
    SELECT close_price, [{expand_template("coalesce(@ / nullif(length, 0), 0)", FEATURES)}] AS features,
           [sign(close_price) * ln(1 + abs(close_price))] AS labels
    FROM (SELECT *, sqrt({expand_template("@ * @", FEATURES, " + ")}) AS length FROM ({EXACTLY_SCALED_ROWS}))
"""

TIME_SPLIT_ROWS = f"""
    WITH features AS ({FEATURE_ROWS}), sided AS (
        SELECT strftime({EPOCH_DAY}, '%Y-%m-%d') AS trade_date,
               CASE WHEN epoch_seconds <= (SELECT list_sort(list(epoch_seconds))[(4 * count(*) + 4) // 5] FROM features)
                    THEN 'train' ELSE 'test' END AS split,
               *
        FROM features
    )
    {scaled("sided", "sided WHERE split = 'train'")}
"""
