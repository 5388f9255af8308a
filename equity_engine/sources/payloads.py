"""Decode the provider's JSON payloads into statements and daily bars.

A statement payload is readable if it is an array of objects. A price payload is readable if it is
an object with a string ``symbol`` and an array of objects ``historical``. Anything else, such as
truncated JSON, an HTML page or an error object, produces no rows and is quarantined.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from equity_engine.functions.columns import evaluate_once
from equity_engine.functions.documents import parse_document, string_value
from equity_engine.schemas import STOCK
from equity_engine.workspace import materialize

# Column metadata key for the source field name, used when it differs from the column name.
PAYLOAD_FIELD = "payload_field"


def payload_field(field: StructField) -> str:
    """Return the payload field name for a column."""
    return field.metadata.get(PAYLOAD_FIELD, field.name)


def decode_payload(
    payload: Column, is_price_payload: bool, record_type: DataType
) -> Column:
    """Parse a payload into ``struct(symbol, records)``, or null if unreadable. Only price envelopes have a symbol."""

    def build_validated_struct(symbol: Column, records: Column) -> Column:
        all_objects = F.forall(records, lambda record: record.isNotNull())
        return F.when(
            all_objects, F.struct(symbol.alias("symbol"), records.alias("records"))
        )

    def unwrap_envelope(envelope: Column) -> Column:
        symbol = string_value(envelope["symbol"])
        return F.when(
            symbol.isNotNull(), build_validated_struct(symbol, envelope["historical"])
        )

    if is_price_payload:
        envelope_type = (
            StructType()
            .add("symbol", VariantType())
            .add("historical", ArrayType(record_type))
        )
        return evaluate_once(parse_document(payload, envelope_type), unwrap_envelope)
    statements = parse_document(payload, ArrayType(record_type))
    return evaluate_once(
        statements,
        lambda records: build_validated_struct(F.lit(None).cast("string"), records),
    )


def decode_any_records(record_type: DataType) -> Column:
    """Parse the records of any response kind as ``record_type``, or return null if the payload is unreadable."""
    prices, statements = (
        decode_payload(F.col("payload"), is_price, record_type)
        for is_price in (True, False)
    )
    return F.when(F.col("kind") == STOCK, prices).otherwise(statements)["records"]


def is_readable() -> Column:
    """Check whether a response's payload has the expected structure for its kind."""
    return decode_any_records(StructType()).isNotNull()


def is_successful() -> Column:
    """Check whether the HTTP status indicates success. The result is null if the connection failed."""
    return F.col("http_status") < 300


def is_matching_response(kinds: Iterable[str], period: str | None = "annual") -> Column:
    """Check whether a response is successful and matches ``kinds`` and ``period`` (None matches any period)."""
    condition = is_successful() & F.col("kind").isin(*kinds)
    return (
        condition if period is None else condition & (F.col("asked_period") == period)
    )


def get_successful_responses(
    responses: DataFrame, kinds: Iterable[str], period: str | None = "annual"
) -> DataFrame:
    """Return successful responses for the given kinds and period, deduplicated by ``response_id``."""
    return responses.filter(is_matching_response(kinds, period)).dropDuplicates(
        ["response_id"]
    )


def decode_responses(
    responses: DataFrame, schemas: Mapping[str, StructType], *, any_kind: bool = False
) -> DataFrame:
    """Add a ``readable`` flag and one column of decoded records per kind. Keep raw payloads only if unreadable.

    With ``any_kind``, responses whose kind has no schema are also validated, but their records are not returned.
    """

    def decode_kind(kind: str) -> Column:
        fields = [
            field for field in schemas[kind] if kind != STOCK or field.name != "symbol"
        ]
        source_type = StructType(
            [StructField(payload_field(field), field.dataType) for field in fields]
        )
        target_type = (
            StructType()
            .add("symbol", "string")
            .add("records", ArrayType(StructType(fields)))
        )
        return F.when(
            F.col("kind") == kind,
            decode_payload(F.col("payload"), kind == STOCK, source_type).cast(
                target_type
            ),
        )

    other_kind_readable = (
        ~F.col("kind").isin(*schemas) & is_readable() if any_kind else F.lit(False)
    )
    readable = F.coalesce(
        *(F.when(F.col(kind).isNotNull(), True) for kind in schemas),
        other_kind_readable
    )
    decoded = responses.withColumns(
        {kind: decode_kind(kind) for kind in schemas}
    ).withColumn("readable", readable)
    return decoded.withColumn("payload", F.when(~F.col("readable"), F.col("payload")))


def land_responses(
    responses: DataFrame, schemas: Mapping[str, StructType], period: str = "annual"
) -> DataFrame:
    """Decode and materialize successful responses, so the table and quarantine loads do not parse them again."""
    return materialize(
        decode_responses(get_successful_responses(responses, schemas, period), schemas),
        "decoded",
    )


def explode_records(decoded: DataFrame, kind: str, *passthrough_cols: str) -> DataFrame:
    """Return one row per statement or bar of the given kind, with ``passthrough_cols`` as the leading columns.

    These can include any response column and ``position``, the record's index in its payload.
    """
    exploded = decoded.filter(F.col("kind") == kind).select(
        "*", F.posexplode(F.col(kind)["records"]).alias("position", "record")
    )
    envelope_cols = [F.col(kind)["symbol"].alias("symbol")] if kind == STOCK else []
    return exploded.select(*passthrough_cols, *envelope_cols, "record.*")


def format_unreadable_error() -> Column:
    """Build the error message for an unreadable payload, including the requested symbol."""
    return F.format_string("unreadable %s payload for symbol '%s'", "kind", "symbol")


def get_unreadable_responses(decoded: DataFrame) -> DataFrame:
    """Return the responses to quarantine, with their raw payloads."""
    return decoded.filter(~F.col("readable")).select(
        "response_id",
        "kind",
        "symbol",
        format_unreadable_error().alias("error"),
        "payload",
    )
