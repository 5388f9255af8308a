"""Numeric parsing and missing-value helpers. NaN in market data is treated as missing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from equity_engine.functions.columns import all_of, column

# Supported floating-point precisions and their Spark types.
PRECISIONS = {"float32": "float", "float64": "double"}

_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def precision_type(precision: str) -> str:
    """Return the Spark type name for a floating-point precision."""
    if precision not in PRECISIONS:
        raise ValueError(
            f"precision must be one of {sorted(PRECISIONS)}, not {precision!r}"
        )
    return PRECISIONS[precision]


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, or return null. A plain cast would also accept 'NaN', 'inf' and '7d'."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def is_present(number: Column) -> Column:
    """Return true where a number is neither null nor NaN."""
    return number.isNotNull() & ~F.isnan(number)


def has_value(field: StructField) -> Column:
    """Return true where a column of any type is neither null nor NaN."""
    value = column(field.name)
    return (
        is_present(value)
        if isinstance(field.dataType, DoubleType | FloatType)
        else value.isNotNull()
    )


def is_complete(df: DataFrame) -> Column:
    """Return true for rows of ``df`` with no missing values."""
    return all_of(map(has_value, df.schema))


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every other number."""
    return F.nanvl(number, F.lit(None))
