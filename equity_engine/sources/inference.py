"""Schema inference for provider JSON payloads."""

import zlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from equity_engine.functions.documents import value_class, with_scalars_marked
from equity_engine.schemas import STOCK
from equity_engine.sources.payloads import PAYLOAD_FIELD, is_readable, payload_field

# Schema widening fails above this many new fields, which indicates that the provider uses data values as keys.
MAX_FIELDS = 10_000

_STRING_RECORDS_TYPE = ArrayType(MapType(StringType(), StringType()))


def profile_fields(responses: DataFrame) -> DataFrame:
    """Return the inferred type, counts by value class and first-seen timestamp for each kind and field."""
    values = _explode_field_values(responses)
    counts = {
        category: F.count_if(F.col("sort") == category)
        for category in ("null", "whole", "fractional", "other")
    }
    inferred_type = (
        F.when(counts["other"] > 0, "string")
        .when(counts["fractional"] > 0, "double")
        .when(counts["whole"] > 0, "bigint")
        .otherwise("void")
    )
    return values.groupBy("kind", "field_name").agg(
        inferred_type.alias("inferred_type"),
        F.count("*").alias("n_present"),
        *(count.alias(f"n_{category}") for category, count in counts.items()),
        F.min("fetched_at").alias("first_seen"),
    )


def infer_new_fields(
    schemas: Mapping[str, StructType], responses: DataFrame
) -> DataFrame:
    """Return the fields missing from each kind's schema, with ``data_type`` double if numeric, otherwise string.

    Most payload fields are already known, so their values are not classified. Statement payloads
    that contain only known fields are skipped after a check of their keys.
    """
    field_names = (
        F.lit(list(map(payload_field, schema))).cast("array<string>")
        for schema in schemas.values()
    )
    known_fields = F.map_from_arrays(F.lit(list(schemas)), F.array(*field_names))[
        F.col("kind")
    ]
    keys = F.flatten(
        F.transform(F.from_json("payload", _STRING_RECORDS_TYPE), F.map_keys)
    )
    all_known = (F.col("kind") != STOCK) & F.size(
        F.array_except(keys, known_fields)
    ).eqNullSafe(0)
    values = _explode_field_values(responses.filter(~all_known)).filter(
        ~F.array_contains(known_fields, F.col("field_name"))
    )
    data_type = F.when(F.bool_or(F.col("sort") == "other"), "string").otherwise(
        "double"
    )
    return values.groupBy("kind", "field_name").agg(data_type.alias("data_type"))


def _explode_field_values(responses: DataFrame) -> DataFrame:
    """Explode readable payloads to one row per record and ``field_name``, with the value class in ``sort``."""
    marked_json = with_scalars_marked(F.col("payload"))
    bars = F.from_json(
        marked_json, StructType().add("|historical", _STRING_RECORDS_TYPE)
    )["|historical"]
    records = F.when(F.col("kind") == STOCK, bars).otherwise(
        F.from_json(marked_json, _STRING_RECORDS_TYPE)
    )
    return (
        responses.select(
            "kind",
            "fetched_at",
            F.explode(F.when(is_readable(), records)).alias("record"),
        )
        .select("kind", "fetched_at", F.explode(_deduplicate_map_keys(F.col("record"))))
        .withColumns(
            {
                "field_name": F.substr("key", F.lit(2)),
                "sort": value_class(F.col("value")),
            }
        )
    )


def _deduplicate_map_keys(record: Column) -> Column:
    """Keep the last value for each key, since maps parsed from JSON retain duplicate keys."""
    keys = F.map_keys(record)
    last_entries = F.filter(
        F.map_entries(record),
        lambda entry, i: ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), entry["key"]
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), record).otherwise(
        F.map_from_entries(last_entries)
    )


def widen_schemas(
    schemas: Mapping[str, StructType], responses: DataFrame
) -> dict[str, StructType]:
    """Return each kind's schema extended with new payload fields, typed as double if numeric, otherwise string."""
    new_fields = infer_new_fields(schemas, responses).take(MAX_FIELDS + 1)
    if len(new_fields) > MAX_FIELDS:
        raise ValueError(f"The payloads hold more than {MAX_FIELDS} new fields")
    widened = {kind: StructType(list(schema)) for kind, schema in schemas.items()}
    for kind, name, data_type in sorted(new_fields):
        widened[kind].add(
            _make_unique_column_name(name, widened[kind]),
            data_type,
            metadata={PAYLOAD_FIELD: name},
        )
    return widened


def _make_unique_column_name(name: str, schema: StructType) -> str:
    """Add a hash suffix if the name is empty or already in the schema. Spark column names are case-insensitive."""
    if name and name.lower() not in map(str.lower, schema.names):
        return name
    return f"{name}_{zlib.crc32(name.encode()):08x}"
