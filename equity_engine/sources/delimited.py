"""Parse delimited text exports. Each input row holds one file with its own header and unquoted cells."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from equity_engine.functions.numbers import parse_number


def _split_data_lines(
    exports_df: DataFrame, separator: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Split non-empty data lines into ``cells``, adding the header's ``width`` and column positions (``places``)."""
    pattern = re.escape(separator)
    files_df = exports_df.withColumn(
        "lines", F.array_remove(F.split("csv_text", r"\r?\n"), "")
    )
    with_header_df = files_df.withColumn(
        "header", F.split(F.get("lines", 0), pattern)
    ).withColumns(
        {
            "width": F.size("header"),
            "places": F.array(*(F.array_position("header", name) for name in columns)),
        }
    )
    lines_df = with_header_df.select(
        "*", F.posexplode("lines").alias("line_no", "line")
    ).filter(F.col("line_no") > 0)
    return lines_df.withColumn("cells", F.split("line", pattern))


def read_rows(
    exports_df: DataFrame, kind: str, schema: StructType, separator: str
) -> DataFrame:
    """Parse one kind's well-formed lines into rows. Missing columns, empty cells and invalid numbers become null."""

    def parse_field(index: int, field: StructField) -> Column:
        if field.name == "symbol":
            return F.col("symbol")
        cell = F.get("cells", F.col("places")[index].cast("int") - 1)
        return (
            F.nullif(cell, F.lit(""))
            if field.dataType == StringType()
            else parse_number(cell)
        )

    lines_df = _split_data_lines(
        exports_df.filter(F.col("kind") == kind), separator, schema.names
    )
    return lines_df.filter(F.size("cells") == F.col("width")).select(
        *(
            parse_field(index, field).alias(field.name)
            for index, field in enumerate(schema)
        )
    )


def find_malformed_lines(exports_df: DataFrame, separator: str) -> DataFrame:
    """Return the lines whose cell count does not match their header."""
    error = F.format_string("%d cells under a header of %d", F.size("cells"), "width")
    malformed_df = _split_data_lines(exports_df, separator).filter(
        F.size("cells") != F.col("width")
    )
    return malformed_df.select(
        "export_id", "symbol", "kind", "line_no", "line", error.alias("error")
    )
