"""DuckDB SQL equivalents of the backfill plans."""

from equity_engine.plans.preparation_sql import (
    IS_VALID_BAR,
    MEASURE_COLUMNS_SQL,
    expand_template,
    nan_to_null_sql,
)
from equity_engine.schemas import (
    BAR_COLUMNS,
    FILING_COLUMNS,
    MEASURES,
    RAW_SCHEMAS,
    STATEMENT_KINDS,
    STOCK,
)

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_LATEST_FETCH_ORDER = "fetched_at DESC, response_id DESC, place"
UNION_BY_NAME = " UNION ALL BY NAME "

# Deduplicated responses with their parsed records; the list is null if the payload is unreadable.
RESPONSES = """
    SELECT * EXCLUDE (listed),
           CASE WHEN json_type(listed) = 'ARRAY'
                 AND len([1 FOR item IN json_extract(listed, '$[*]') IF json_type(item) IS DISTINCT FROM 'OBJECT']) = 0
                THEN json_extract(listed, '$[*]') END AS records
    FROM (
        SELECT *, CASE WHEN kind <> 'stock' THEN body
                       WHEN json_type(body, '$.symbol') = 'VARCHAR' THEN json_extract(body, '$.historical')
                  END AS listed
        FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM api_responses)
    )
"""


def successful_responses_sql(period: str = "annual") -> str:
    """Build a query that selects the successful responses for a reporting period."""
    return f"SELECT * FROM ({RESPONSES}) WHERE http_status < 300 AND asked_period = '{period}'"


def _unnest_records_sql(responses_sql: str) -> str:
    return f"""
        SELECT * EXCLUDE (records), unnest(records) AS record, unnest(range(len(records)))::INTEGER AS place
        FROM (
            SELECT response_id, run_id, kind, fetched_at, records, json_extract_string(body, '$.symbol') AS envelope
            FROM ({responses_sql})
        )
    """


def records_sql(kind: str, responses_sql: str) -> str:
    """Build a query that extracts a kind's records from the responses, with lineage columns."""

    def extract_field_sql(name: str, is_string: bool) -> str:
        if kind == STOCK and name == "symbol":
            return "envelope AS symbol"
        string_expr = f"json_extract_string(record, '$.{name}')"
        numeric_expr = f"CASE WHEN json_type(record, '$.{name}') IN {_NUMBER_TYPES} THEN TRY_CAST({string_expr} AS DOUBLE) END"
        return f"{string_expr if is_string else numeric_expr} AS {name}"

    select_list = ", ".join(
        extract_field_sql(field.name, field.dataType.typeName() == "string")
        for field in RAW_SCHEMAS[kind]
    )
    return f"SELECT * EXCLUDE (envelope), {select_list} FROM ({_unnest_records_sql(responses_sql)}) WHERE kind = '{kind}'"


def table_rows_sql(kind: str, responses_sql: str) -> str:
    """Build a query that selects only the raw table's columns from ``records_sql``."""
    return f"SELECT {expand_template('@', RAW_SCHEMAS[kind].names)} FROM ({records_sql(kind, responses_sql)})"


def _all_statements_sql(period: str) -> str:
    return UNION_BY_NAME.join(
        f"({records_sql(kind, successful_responses_sql(period))})"
        for kind in STATEMENT_KINDS
    )


PAYLOAD_BARS = f"SELECT response_id, place AS bar_no, {expand_template('@', BAR_COLUMNS)} FROM ({records_sql(STOCK, successful_responses_sql())})"

PAYLOAD_STATEMENTS = f"""
    SELECT response_id, place AS statement_no, kind, symbol, cik, calendar_year,
           {expand_template("@", FILING_COLUMNS)}, {MEASURE_COLUMNS_SQL}
    FROM ({_all_statements_sql("annual")})
"""

RECENT_QUARTERS = f"""
    SELECT kind, symbol,
           row_number() OVER (PARTITION BY kind, symbol ORDER BY calendar_year DESC, fiscal_period DESC)::INTEGER
               AS recency,
           cik, calendar_year, fiscal_period, report_date, {MEASURE_COLUMNS_SQL}
    FROM (
        SELECT * FROM ({_all_statements_sql("quarter")})
        WHERE fiscal_period IN ('Q1', 'Q2', 'Q3', 'Q4') AND symbol IS NOT NULL AND calendar_year IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY kind, symbol, calendar_year, fiscal_period ORDER BY {_LATEST_FETCH_ORDER}) = 1
    )
    QUALIFY recency <= 4
"""

NEW_BARS = f"({table_rows_sql(STOCK, successful_responses_sql())}) EXCEPT SELECT {expand_template('@', BAR_COLUMNS)} FROM stock"
MERGED_PRICES = f"SELECT DISTINCT *, false AS is_new FROM stock {UNION_BY_NAME} SELECT *, true AS is_new FROM ({NEW_BARS})"

PAYLOAD_FIELDS = f"""
    WITH named AS (
        SELECT kind, fetched_at, record, unnest(list_distinct(json_keys(record))) AS field_name
        FROM ({_unnest_records_sql(f"SELECT * FROM ({RESPONSES}) WHERE http_status < 300")})
    ), classed AS (
        SELECT *, json_extract(record, '/' || field_name) AS value,
               CASE WHEN coalesce(json_type(value), 'NULL') = 'NULL' THEN 'null'
                    WHEN json_type(value) NOT IN {_NUMBER_TYPES} THEN 'other'
                    WHEN TRY_CAST(value AS DOUBLE) % 1 = 0 THEN 'whole' ELSE 'fractional' END AS class
        FROM named
    ), counted AS (
        SELECT kind, field_name, count(*) AS n_present,
               {expand_template("count(*) FILTER (class = '@') AS n_@", ("null", "whole", "fractional", "other"))},
               min(fetched_at) AS first_seen
        FROM classed GROUP BY ALL
    )
    SELECT kind, field_name,
           CASE WHEN n_other > 0 THEN 'string' WHEN n_fractional > 0 THEN 'double'
                WHEN n_whole > 0 THEN 'bigint' ELSE 'void' END AS inferred_type,
           * EXCLUDE (kind, field_name)
    FROM counted
"""


def _column_fill_sql(kind: str) -> str:
    """Build the column completeness query. New fields go in a sorted list, as their names are not known in advance."""
    column_names = RAW_SCHEMAS[kind].names
    is_new_field = f"""name NOT IN ({expand_template("'@'", column_names)})"""
    string_expr = "json_extract_string(record, '/' || name)"
    entry_expr = (
        f"[name, coalesce(TRY_CAST({string_expr} AS DOUBLE)::VARCHAR, {string_expr})]"
    )
    return f"""
        WITH fetched AS ({records_sql(kind, successful_responses_sql())}), merged AS (
            SELECT {expand_template("@", column_names)}, []::VARCHAR[][] AS extra FROM {kind}
            UNION
            SELECT {expand_template("@", column_names)},
                   list_sort([{entry_expr} FOR name IN json_keys(record) IF {is_new_field} AND {string_expr} IS NOT NULL])
            FROM fetched
        ), fill AS (
            {expand_template("SELECT '@' AS name, false AS is_new, count(@) AS filled FROM merged", column_names, " UNION ALL ")}
            UNION ALL
            SELECT name, true, count(entry)
            FROM (SELECT DISTINCT unnest(json_keys(record)) AS name FROM fetched)
            LEFT JOIN (SELECT unnest(extra) AS entry FROM merged) ON entry[1] = name
            WHERE {is_new_field} GROUP BY name
        )
        SELECT '{kind}' AS kind, name AS column_name, is_new,
               (SELECT count(*) FROM merged) AS total_rows, filled AS filled_rows
        FROM fill
    """


WIDENED_COLUMN_FILL = UNION_BY_NAME.join(
    f"({_column_fill_sql(kind)})" for kind in STATEMENT_KINDS
)


def _upsert_sql(
    kind: str,
    key_sql: str,
    filter_sql: str,
    string_columns: tuple[str, ...],
    numeric_columns: tuple[str, ...],
) -> str:
    compare_columns = (*string_columns, *numeric_columns)
    select_list = f"* REPLACE ({nan_to_null_sql(numeric_columns)})"
    return f"""
        WITH stored AS (
            SELECT *, true AS found FROM (SELECT {select_list} FROM {kind} WHERE {filter_sql})
            QUALIFY row_number() OVER (PARTITION BY {key_sql} ORDER BY {expand_template("@ DESC NULLS LAST", compare_columns)}) = 1
        ), fetched AS (
            SELECT {select_list}, true AS found FROM ({records_sql(kind, successful_responses_sql())}) WHERE {filter_sql}
            QUALIFY row_number() OVER (PARTITION BY {key_sql} ORDER BY {_LATEST_FETCH_ORDER}) = 1
        )
        SELECT {key_sql}, {expand_template("CASE WHEN fetched.found THEN fetched.@ ELSE stored.@ END AS @", compare_columns)},
               CASE WHEN stored.found IS NULL THEN 'inserted'
                    WHEN fetched.found AND ({expand_template("fetched.@ IS DISTINCT FROM stored.@", compare_columns, " OR ")})
                    THEN 'updated' ELSE 'kept' END AS action
        FROM stored FULL JOIN fetched USING ({key_sql})
    """


def _upsert_statements_sql(kind: str) -> str:
    key_not_null = (
        "symbol IS NOT NULL AND cik IS NOT NULL AND calendar_year IS NOT NULL"
    )
    upsert_query = _upsert_sql(
        kind,
        "symbol, cik, calendar_year",
        key_not_null,
        ("accepted_date",),
        MEASURES[kind],
    )
    return f"SELECT '{kind}' AS kind, * FROM ({upsert_query})"


CURRENT_PRICES = f"""
    SELECT symbol, trade_date, close_price, adj_close, volume, action
    FROM ({_upsert_sql(STOCK, "symbol, trade_date", IS_VALID_BAR, (), ("volume", "close_price", "adj_close"))})
"""

CURRENT_STATEMENTS = f"""
    SELECT kind, symbol, cik, calendar_year, accepted_date, {MEASURE_COLUMNS_SQL}, action
    FROM ({UNION_BY_NAME.join(map(_upsert_statements_sql, STATEMENT_KINDS))})
"""
