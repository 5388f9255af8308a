"""Strict JSON decoding on top of Spark's lenient ``from_json``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from equity_engine.functions.columns import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_MARKED_NUMBER = r"\A-?([0-9]++)\.?([0-9]*+)[eE]?([^|]*+)"


def parse_document(text: Column, schema: DataType) -> Column:
    """Parse ``text`` if it is a single well-formed JSON value with the structure of ``schema``, else return null.

    A scalar of the wrong type, such as "n/a" for a number, becomes null without affecting other fields.
    Spark reports type mismatches and syntax errors the same way, so any document flagged as corrupt is
    parsed again to validate only its structure.
    """
    # The envelope provides a corrupt record column, and its end sentinel confirms that the parser stayed in sync.
    wrapped_json = F.concat(F.lit('{"values":['), text, F.lit('],"end":true}'))

    def decode(value_type: DataType) -> Column:
        envelope_schema = (
            StructType()
            .add("values", ArrayType(value_type))
            .add("end", "boolean")
            .add("error", "string")
        )
        return F.from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)

    def unwrap_if_valid(envelope: Column) -> Column:
        well_formed = (
            envelope["error"].isNull()
            | decode(_strip_scalar_fields(schema))["error"].isNull()
        )
        return F.when(envelope["end"] & well_formed, F.get(envelope["values"], 0))

    return F.when(
        _is_single_json_value(text), evaluate_once(decode(schema), unwrap_if_valid)
    )


def _is_single_json_value(text: Column) -> Column:
    """Check for a single JSON value by verifying that the second element of ``[text, digest]`` is the text's digest.

    Input that closes the array early stops the parser there, and cannot spoof the check with its own digest.
    """
    return evaluate_once(
        F.sha2(text, 256),
        lambda digest: F.get_json_object(
            F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')), "$[1]"
        )
        == digest,
    )


def _strip_scalar_fields(schema: DataType) -> DataType:
    """Return ``schema`` with its scalar fields removed recursively."""
    if isinstance(schema, ArrayType):
        return ArrayType(_strip_scalar_fields(schema.elementType))
    if isinstance(schema, MapType):
        return StructType()
    nested = [
        field
        for field in schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]
    return StructType(
        [
            StructField(field.name, _strip_scalar_fields(field.dataType))
            for field in nested
        ]
    )


def string_value(value: Column) -> Column:
    """Extract a JSON string from a variant, returning null for numbers and all other types."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def with_scalars_marked(text: Column) -> Column:
    """Tag scalars in well-formed JSON: a number ``n`` becomes ``"n|"``, and a string or key ``"s"`` becomes ``"|s"``.

    Any value, including a nested one, can then be decoded as a string without losing its original type.
    """
    return F.regexp_replace(
        text, r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)', '"$2|$1"'
    )


def value_class(marked: Column) -> Column:
    """Classify a value tagged by ``with_scalars_marked`` as 'null', 'whole', 'fractional' or 'other'.

    Integer values are 'whole' regardless of notation, e.g. 2, 2.0 or 20e-1.
    """
    integer_part, fraction_part, exponent = (
        F.regexp_extract(marked, _MARKED_NUMBER, group) for group in (1, 2, 3)
    )
    n_significant = F.length(F.rtrim(F.concat(integer_part, fraction_part), F.lit("0")))
    n_integer_digits = F.length(integer_part) + F.coalesce(
        exponent.try_cast("double"), F.lit(0)
    )
    is_whole = n_significant <= F.greatest(n_integer_digits, F.lit(0))
    return (
        F.when(marked.isNull(), "null")
        .when(~marked.rlike(_MARKED_NUMBER), "other")
        .otherwise(F.when(is_whole, "whole").otherwise("fractional"))
    )
