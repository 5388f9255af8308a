"""Detect market days that are missing from a symbol's price history.

A market day is a day on which any symbol traded. Traded days are shuffled as 64-day bitmaps, and only
the endpoints of each consecutive run reach the window that detects gaps. Both that window and the
market calendar are bounded by the number of possible dates, which is under four million.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equity_engine.operators.quality import is_usable_bar

_DAYS_PER_BITMAP = 64


def find_gaps(stock_df: DataFrame) -> DataFrame:
    """Return one row per run of market days with no usable bar, between a symbol's first and last usable bars."""
    day = F.unix_date(F.col("trade_date").try_cast("date"))
    offset = F.pmod(day, _DAYS_PER_BITMAP)
    bitmaps_df = (
        stock_df.filter(is_usable_bar())
        .groupBy("symbol", (day - offset).alias("base"))
        .agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), offset)).alias(
                "bits"
            )
        )
    )
    traded_days_df = _explode_bitmap_days(bitmaps_df).join(
        _build_market_calendar(bitmaps_df), "day"
    )
    endpoints_df = traded_days_df.filter(
        ~(_in_bitmap(F.col("day_before")) & _in_bitmap(F.col("day_after")))
    )
    symbol_window = Window.partitionBy("symbol").orderBy("day_no")
    gap_length = F.col("day_no") - F.lag("day_no").over(symbol_window) - 1
    return endpoints_df.select(
        "symbol",
        F.date_from_unix_date(F.lag("day_after").over(symbol_window)).alias(
            "gap_start"
        ),
        F.date_from_unix_date("day_before").alias("gap_end"),
        F.when(~_in_bitmap(F.col("day_before")), gap_length).alias("n_days"),
    ).filter(F.col("n_days") > 0)


def _build_market_calendar(bitmaps_df: DataFrame) -> DataFrame:
    """Return each market day with its sequence number and the previous and next market days."""
    calendar_window = Window.orderBy("day")
    return _explode_bitmap_days(
        bitmaps_df.groupBy("base").agg(F.bit_or("bits").alias("bits"))
    ).select(
        "day",
        F.row_number().over(calendar_window).alias("day_no"),
        F.lag("day").over(calendar_window).alias("day_before"),
        F.lead("day").over(calendar_window).alias("day_after"),
    )


def _explode_bitmap_days(bitmaps_df: DataFrame) -> DataFrame:
    day_range = F.sequence("base", F.col("base") + (_DAYS_PER_BITMAP - 1))
    return bitmaps_df.withColumn("day", F.explode(day_range)).filter(
        _in_bitmap(F.col("day"))
    )


def _in_bitmap(day: Column) -> Column:
    """Check whether ``day`` is within the range of the row's bitmap and its bit is set."""
    offset = day - F.col("base")
    return F.when(
        offset.between(0, _DAYS_PER_BITMAP - 1), F.getbit("bits", offset) == 1
    ).otherwise(False)
