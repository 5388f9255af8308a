"""Parse and validate forecast requests: JSON objects with exactly a symbol, a start date and an end date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from equity_engine.functions.columns import evaluate_once
from equity_engine.functions.dates import count_days, parse_day
from equity_engine.functions.documents import parse_document, string_value

REQUEST_KEYS = ("symbol", "start_date", "end_date")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ID and payload, then apply ``decode_requests``."""
    return decode_requests(requests.select("request_id", "payload").distinct())


def decode_requests(requests: DataFrame) -> DataFrame:
    """Return each request's ``status`` and, if it is 'ok', the symbol, dates and ``n_days``.

    A rejected request keeps its ``payload`` and gets the first status that applies: 'malformed' if it
    is not a single JSON object, 'wrong_keys' if keys are missing or unexpected, or 'bad_value' if the
    symbol is not a string or either date is invalid. For duplicate keys, the last value is used.
    """

    def extract_fields(document: Column) -> Column:
        symbol, start, end = (string_value(document[key]) for key in REQUEST_KEYS)
        typed_cols = (
            symbol.alias("symbol"),
            parse_day(start).alias("start_date"),
            parse_day(end).alias("end_date"),
        )
        return F.when(document.isNotNull(), F.struct(*typed_cols))

    document = parse_document(
        F.col("payload"),
        StructType([StructField(key, VariantType()) for key in REQUEST_KEYS]),
    )
    decoded = requests.withColumn("asked", evaluate_once(document, extract_fields))

    symbol, start, end = (F.col("asked")[key] for key in REQUEST_KEYS)
    keys = F.sort_array(F.array_distinct(F.json_object_keys("payload")))
    status = (
        F.when(F.col("asked").isNull(), "malformed")
        .when(keys != F.lit(sorted(REQUEST_KEYS)), "wrong_keys")
        .when(symbol.isNull() | start.isNull() | end.isNull(), "bad_value")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    return decoded.withColumn("status", status).select(
        "request_id",
        "status",
        *(F.when(is_valid, F.col("asked")[key]).alias(key) for key in REQUEST_KEYS),
        F.when(is_valid, count_days(start, end)).alias("n_days"),
        F.when(~is_valid, F.col("payload")).alias("payload"),
    )


def rejected_requests(parsed: DataFrame) -> DataFrame:
    """Return the requests to quarantine, with their payloads and rejection reasons."""
    return parsed.filter(F.col("status") != "ok").select(
        "request_id", F.col("status").alias("reason"), "payload"
    )
