"""Names and schemas of the four raw tables and the related log tables."""

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

BALANCE_SHEET = "balance_sheet"
CASH_FLOW = "cash_flow"
INCOME = "income"
STOCK = "stock"

STATEMENT_KINDS = (BALANCE_SHEET, CASH_FLOW, INCOME)
KINDS = (*STATEMENT_KINDS, STOCK)

LABEL = "close_price"
TIME_FEATURE = "epoch_seconds"

STATEMENT_KEY = ("symbol", "cik", "calendar_year")
BAR_KEY = ("symbol", "trade_date")

# Filing metadata columns, as opposed to financial measures.
FILING_COLUMNS = (
    "report_date",
    "filing_date",
    "accepted_date",
    "fiscal_period",
    "reported_currency",
    "filing_link",
    "final_link",
)

# The measures of each statement kind, in column order.
MEASURES = {
    BALANCE_SHEET: (
        "total_assets",
        "total_liabilities",
        "inventory",
        "preferred_stock",
    ),
    CASH_FLOW: (
        "operating_cash_flow",
        "capital_expenditure",
        "inventory",
        "depreciation_and_amortization",
        "net_income",
    ),
    INCOME: ("revenue", "depreciation_and_amortization", "net_income", "eps"),
}

# Cash flow measures whose names collide with balance sheet or income statement columns.
CASH_FLOW_OVERLAP = ("inventory", "depreciation_and_amortization", "net_income")

ALL_MEASURES = (
    *MEASURES[BALANCE_SHEET],
    *(name for name in MEASURES[CASH_FLOW] if name not in CASH_FLOW_OVERLAP),
    *MEASURES[INCOME],
)

BAR_COLUMNS = (
    *BAR_KEY,
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adj_close",
    "volume",
    "unadjusted_volume",
    "price_change",
    "change_percent",
    "vwap",
    "date_label",
    "change_over_time",
)

_TEXT_COLUMNS = {*STATEMENT_KEY, *FILING_COLUMNS, *BAR_KEY, "date_label"}


def _build_table_schema(columns: tuple[str, ...]) -> StructType:
    return StructType(
        [
            StructField(name, StringType() if name in _TEXT_COLUMNS else DoubleType())
            for name in columns
        ]
    )


RAW_SCHEMAS = {
    **{
        kind: _build_table_schema((*STATEMENT_KEY, *FILING_COLUMNS, *MEASURES[kind]))
        for kind in STATEMENT_KINDS
    },
    STOCK: _build_table_schema(BAR_COLUMNS),
}

LOG_SCHEMAS = {
    "ingest_runs": "run_id bigint, started_at timestamp_ntz, markers string",
    "api_responses": (
        "response_id bigint, run_id bigint, symbol string, kind string, asked_period string, "
        "attempt_no int, http_status int, fetched_at timestamp_ntz, payload string"
    ),
    "csv_exports": "export_id bigint, symbol string, kind string, delivered_at timestamp_ntz, csv_text string",
    "forecast_requests": "request_id bigint, received_at timestamp_ntz, payload string",
    "prediction_log": (
        "train_run_id bigint, run_phase string, epoch_no int, step_no int, slot_no int, "
        "logged_at timestamp_ntz, predicted double, actual double"
    ),
    "model_versions": (
        "model_version bigint, model_name string, registered_at timestamp_ntz, lstm_layers int, "
        "lstm_dropout double, learning_rate double, feature_names array<string>, "
        "feature_q1 array<double>, feature_q3 array<double>"
    ),
    "model_weights": "model_version bigint, tensor string, n_rows int, n_cols int, weights array<double>",
}


# API field names are the camelCase form of the column names, except for these overrides.
_API_FIELD_NAMES = {
    "report_date": "date",
    "filing_date": "fillingDate",
    "fiscal_period": "period",
    "filing_link": "link",
    "trade_date": "date",
    "open_price": "open",
    "high_price": "high",
    "low_price": "low",
    "close_price": "close",
    "price_change": "change",
    "date_label": "label",
}


def service_name(column: str) -> str:
    """Return the API field name for a schema column."""
    first_word, *remaining_words = column.split("_")
    return _API_FIELD_NAMES.get(
        column, first_word + "".join(map(str.capitalize, remaining_words))
    )


def get_measure_columns(columns: list[str]) -> list[str]:
    """Return a statement table's measure columns, including any added by a provider."""
    return [
        name
        for name in columns
        if name not in STATEMENT_KEY and name not in FILING_COLUMNS
    ]
