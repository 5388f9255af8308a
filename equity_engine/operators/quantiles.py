"""Compute quantiles of many columns at once, without sorting or shuffling the rows.

The first pass builds a log-scale histogram of each column and selects the bucket that contains the
target rank (the bracket). Each subsequent pass subdivides that bracket into 65,536 buckets. Only
histograms are shuffled. Most tables converge in two passes, and all within a few. Unlike a sketch,
the result depends only on the values, so it is the same for any partitioning or cluster.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from equity_engine.functions.columns import column
from equity_engine.functions.numbers import is_present
from equity_engine.workspace import create_small_df

QUARTILES = (Fraction(1, 4), Fraction(3, 4))

# Limit on groups x columns x fractions, since one bracket per combination is collected and broadcast.
MAX_BRACKETS = 500_000
PARTS_PER_PASS = 65_536

_MAX_INLINE_BRACKETS = 64
_BUCKETS_PER_LOG_UNIT = 64
_LOG_OF_SMALLEST_DOUBLE = -746
_TARGET_KEY = ["grp", "col", "target"]
_BRACKET_SCHEMA = "grp int, col int, target int, n bigint, rank bigint, below bigint, size bigint, low double, high double"


class Quantile(NamedTuple):
    """A quantile of a column's ``n_values`` values. ``below`` counts smaller values; in exact mode, ``equal`` counts ties."""

    group: int
    column: str
    fraction: Fraction
    value: float
    n_values: int
    below: int
    equal: int


def _compute_log_bucket(value: Column) -> Column:
    return F.signum(value) * F.rint(
        (F.log(F.abs(value)) - _LOG_OF_SMALLEST_DOUBLE) * _BUCKETS_PER_LOG_UNIT
    )


def select_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[Fraction],
    *,
    by: Column | None = None,
    tolerance: float = 0.0,
    parts: int = PARTS_PER_PASS,
    bucket: Callable[[Column], Column] = _compute_log_bucket,
) -> list[Quantile]:
    """Return the value at 1-based rank ceil(fraction * n) among each column's n non-missing values.

    ``by`` is an optional low-cardinality integer grouping column, such as a year. With a ``tolerance``,
    the search stops at a value within tolerance * n ranks of the target, which can save a pass. Columns
    with no values are omitted. ``df`` is scanned once per pass, so it should be a stored table.

    ``bucket`` assigns values to buckets for the first pass and must be monotonically non-decreasing.
    Using finer buckets near the expected result reduces the number of passes.
    """
    numeric_cols = [column(name).cast("double") for name in columns]

    def unpivot_values(wide_df: DataFrame) -> DataFrame:
        group = F.lit(0) if by is None else by
        values = F.posexplode(F.array(*numeric_cols))
        return wide_df.select(group.alias("grp"), values.alias("col", "value")).filter(
            is_present(F.col("value"))
        )

    def filter_by_brackets(brackets: list[Row]) -> DataFrame:
        """Drop rows outside all brackets to avoid unpivoting them, unless there are too many brackets to inline."""
        if len(brackets) > _MAX_INLINE_BRACKETS:
            return df
        return df.filter(
            reduce(
                or_,
                (
                    numeric_cols[bracket.col].between(bracket.low, bracket.high)
                    for bracket in brackets
                ),
            )
        )

    def has_converged(bracket: Row) -> bool:
        return (
            bracket.low == bracket.high
            or bracket.rank - bracket.below <= tolerance * bracket.n
        )

    brackets = _build_initial_brackets(
        unpivot_values(df), fractions, bucket(F.col("value"))
    ).take(MAX_BRACKETS + 1)
    if len(brackets) > MAX_BRACKETS:
        raise ValueError(f"Cannot select more than {MAX_BRACKETS} quantiles at once")
    while unconverged := [
        bracket for bracket in brackets if not has_converged(bracket)
    ]:
        brackets = [
            *filter(has_converged, brackets),
            *_narrow_brackets(
                unpivot_values(filter_by_brackets(unconverged)), unconverged, parts
            ).collect(),
        ]
    return [
        Quantile(
            bracket.grp,
            columns[bracket.col],
            fractions[bracket.target],
            bracket.low,
            bracket.n,
            bracket.below,
            bracket.size,
        )
        for bracket in sorted(brackets)
    ]


def select_quantile(df: DataFrame, name: str, fraction: Fraction) -> Quantile | None:
    """Return an exact quantile of one column, or None if the column has no values."""
    return next(iter(select_quantiles(df, [name], [fraction])), None)


def select_uniform_quantile(
    df: DataFrame, name: str, fraction: Fraction
) -> Quantile | None:
    """Like ``select_quantile``, but single-pass for values uniform on [0, 1]. Other distributions take more passes.

    For n uniform values, the quantile lies within 3 / sqrt(n) of ``fraction``, a margin of at least six standard
    deviations. Each value in that range gets its own bucket, and the rest fall into two tail buckets.
    """
    margin = 3 / math.sqrt(max(1, df.count()))
    low = F.lit(fraction - margin)
    high = F.lit(fraction + margin)
    quantiles = select_quantiles(
        df,
        [name],
        [fraction],
        bucket=lambda value: F.least(F.greatest(value, low), high),
    )
    return next(iter(quantiles), None)


def _build_initial_brackets(
    values_df: DataFrame, fractions: Sequence[Fraction], bucket: Column
) -> DataFrame:
    histogram_df = _build_histogram(values_df, ["grp", "col"], bucket)
    with_totals_df = histogram_df.withColumn(
        "n", F.sum("size").over(Window.partitionBy("grp", "col"))
    )
    ranks = (
        F.expr(
            f"greatest(1, (n * {f.numerator} + {f.denominator - 1}) div {f.denominator})"
        )
        for f in fractions
    )
    return _select_rank_buckets(
        with_totals_df.select(
            "*", F.posexplode(F.array(*ranks)).alias("target", "rank")
        ),
        F.col("passed"),
    )


def _narrow_brackets(
    values_df: DataFrame, brackets: list[Row], parts: int
) -> DataFrame:
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    brackets_df = F.broadcast(
        create_small_df(values_df.sparkSession, brackets, _BRACKET_SCHEMA)
    )
    in_range_df = values_df.join(brackets_df, ["grp", "col"]).filter(
        value.between(low, high)
    )
    sub_bucket = F.when(F.col("size") <= parts, value).otherwise(
        F.rint((value - low) / (high - low) * parts)
    )
    histogram_df = _build_histogram(
        in_range_df, [*_TARGET_KEY, "n", "rank", "below"], sub_bucket
    )
    return _select_rank_buckets(histogram_df, F.col("below") + F.col("passed"))


def _build_histogram(
    values_df: DataFrame, group_cols: list[str], bucket: Column
) -> DataFrame:
    """Return each bucket's count, min and max, plus the cumulative count of its group's earlier buckets in ``passed``."""
    buckets_df = values_df.groupBy(*group_cols, bucket).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return buckets_df.withColumn(
        "passed",
        F.sum("size").over(Window.partitionBy(*group_cols).orderBy("low"))
        - F.col("size"),
    )


def _select_rank_buckets(histogram_df: DataFrame, count_below: Column) -> DataFrame:
    target_buckets_df = histogram_df.filter(
        F.col("rank").between(count_below + 1, count_below + F.col("size"))
    )
    return target_buckets_df.select(
        *_TARGET_KEY, "n", "rank", count_below.alias("below"), "size", "low", "high"
    )
