"""Build feature rows from the four raw tables by joining closing prices to financial statements.

Prices are joined to statements for the same calendar year, even though those are filed later. See
``point_in_time`` for a table without this look-ahead bias.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from equity_engine.functions.columns import column
from equity_engine.functions.dates import (
    SECONDS_PER_DAY,
    epoch_seconds,
    parse_day,
    year_text,
)
from equity_engine.functions.numbers import is_complete, parse_number, precision_type
from equity_engine.operators.joins import join_skewed, union_by_name
from equity_engine.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    CASH_FLOW,
    CASH_FLOW_OVERLAP,
    TIME_FEATURE,
    FILING_COLUMNS,
    LABEL,
    STATEMENT_KEY,
    STATEMENT_KINDS,
    STOCK,
)

RawTables = Mapping[str, DataFrame]

# Join key between price bars and financial statements.
BAR_STATEMENT_JOIN_KEY = ["symbol", "calendar_year"]

# Shuffle each company's rows in buckets of this many days so that repeated statement values compress well.
# A hot symbol's history is still distributed across many tasks.
_DAYS_PER_BUCKET = 16


@dataclass(frozen=True)
class FeatureSpec:
    """Feature selection settings. Columns are excluded by drop lists, so new provider fields are features by default.

    Drop-list columns missing from a table are ignored, and a dropped join key is still used in the join.
    ``keep_keys`` retains any of symbol, trade_date and calendar_year as strings.
    """

    statement_drop: tuple[str, ...] = FILING_COLUMNS
    cash_flow_drop: tuple[str, ...] = CASH_FLOW_OVERLAP
    price_drop: tuple[str, ...] = tuple(
        name for name in BAR_COLUMNS if name not in (*BAR_KEY, LABEL)
    )
    join_keys: tuple[str, ...] = STATEMENT_KEY
    labels: tuple[str, ...] = (LABEL,)
    keep_keys: tuple[str, ...] = ()
    precision: str = "float64"

    def __post_init__(self):
        precision_type(self.precision)
        if not set(BAR_STATEMENT_JOIN_KEY) <= set(self.join_keys):
            raise ValueError(
                f"join_keys must include {BAR_STATEMENT_JOIN_KEY}, by which statements meet prices"
            )

    def keeping(self, *price_columns: str) -> "FeatureSpec":
        """Return a copy of this spec that also keeps the given price columns."""
        return replace(
            self,
            price_drop=tuple(
                name for name in self.price_drop if name not in price_columns
            ),
        )

    def dropping(self, *statement_columns: str) -> "FeatureSpec":
        """Return a copy of this spec that also drops the given statement columns."""
        return replace(self, statement_drop=(*self.statement_drop, *statement_columns))

    def feature_names(self, df: DataFrame) -> list[str]:
        """Return the model input columns of ``df``, excluding labels and retained keys."""
        return [
            name for name in df.columns if name not in (*self.labels, *self.keep_keys)
        ]


DEFAULT_SPEC = FeatureSpec()
KEYED_SPEC = FeatureSpec(keep_keys=BAR_KEY)


def cast_to_numeric(field: StructField, precision: str = "float64") -> Column:
    """Cast a column to the given precision. Strings are trimmed and parsed as decimal numbers."""
    source_col = column(field.name)
    numeric_col = (
        parse_number(F.trim(source_col))
        if field.dataType == StringType()
        else source_col
    )
    return numeric_col.cast(precision_type(precision)).alias(field.name)


def prune_statement_columns(
    tables: RawTables, spec: FeatureSpec = DEFAULT_SPEC
) -> dict[str, DataFrame]:
    """Drop excluded columns from the three statement tables. Raise if a measure remains in more than one."""
    pruned_tables = {}
    for kind in STATEMENT_KINDS:
        drop_cols = {
            *spec.statement_drop,
            *(spec.cash_flow_drop if kind == CASH_FLOW else ()),
        }
        pruned_tables[kind] = tables[kind].drop(*drop_cols.difference(spec.join_keys))
    name_counts = Counter(
        name
        for df in pruned_tables.values()
        for name in df.columns
        if name not in spec.join_keys
    )
    if duplicates := sorted(name for name, count in name_counts.items() if count > 1):
        raise ValueError(
            f"The measures {duplicates} occur in more than one statement table; add them to a drop list"
        )
    return pruned_tables


def combine_statements(
    pruned_tables: RawTables, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Join the three statement tables. Duplicate keys produce every combination, and null keys never match."""
    return reduce(
        lambda left, right: join_skewed(left, right, spec.join_keys),
        pruned_tables.values(),
    )


def build_complete_statements(
    tables: RawTables, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Join statements that have no missing values, returning symbol, calendar year and the numeric measures.

    Each table is deduplicated first, since the join would multiply duplicates.
    """
    clean_tables = {
        kind: df.filter(is_complete(df)).distinct()
        for kind, df in prune_statement_columns(tables, spec).items()
    }
    joined_df = combine_statements(clean_tables, spec)
    measures = (
        field
        for field in joined_df.schema
        if field.name not in (*BAR_STATEMENT_JOIN_KEY, *spec.statement_drop)
    )
    return joined_df.select(
        *BAR_STATEMENT_JOIN_KEY,
        *(cast_to_numeric(field, spec.precision) for field in measures),
    )


def prune_bar_columns(
    stock_df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Drop excluded columns from the price bars, always keeping labels and key columns."""
    return stock_df.drop(*set(spec.price_drop).difference(spec.labels, BAR_KEY))


def filter_valid_bars(
    stock_df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Prune the bar columns and keep rows with a valid trade date and no missing values."""
    bars_df = prune_bar_columns(stock_df, spec)
    return bars_df.filter(
        is_complete(bars_df) & parse_day(F.col("trade_date")).isNotNull()
    )


def join_bars_to_statements(
    bars_df: DataFrame, statements: DataFrame, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Join valid bars to complete statements on symbol and calendar year, without deduplicating."""
    trade_date = F.col("trade_date")
    keyed_bars_df = bars_df.select(
        *BAR_KEY,
        year_text(trade_date).alias("calendar_year"),
        epoch_seconds(trade_date.try_cast("date"))
        .cast(precision_type(spec.precision))
        .alias(TIME_FEATURE),
        *(
            cast_to_numeric(field, spec.precision)
            for field in bars_df.schema
            if field.name not in BAR_KEY
        ),
    )
    # Both sides grow with the number of symbols, so neither is broadcast. A sort-merge join can spill
    # and keeps each company's rows together, which halves their size on disk.
    joined_df = join_skewed(
        keyed_bars_df, statements.hint("merge"), BAR_STATEMENT_JOIN_KEY
    )
    numeric_cols = (
        name
        for name in joined_df.columns
        if name not in (*BAR_KEY, *BAR_STATEMENT_JOIN_KEY)
    )
    return joined_df.select(*spec.keep_keys, *map(column, numeric_cols))


def feature_rows(tables: RawTables, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Build distinct, unscaled feature rows. Without ``keep_keys``, rows are also deduplicated across symbols."""
    statements_df = build_complete_statements(tables, spec)
    joined_df = join_bars_to_statements(
        filter_valid_bars(tables[STOCK], spec), statements_df, spec
    )
    measure_cols = (
        column(name)
        for name in statements_df.columns
        if name not in BAR_STATEMENT_JOIN_KEY
    )
    bucket_key = F.hash(
        *measure_cols,
        F.floor(F.col(TIME_FEATURE) / (_DAYS_PER_BUCKET * SECONDS_PER_DAY)),
    )
    return (
        joined_df.withColumn("_lot", bucket_key)
        .repartition("_lot")
        .distinct()
        .drop("_lot")
    )


def get_affected_feature_rows(
    tables: RawTables, new_rows: RawTables, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return all feature rows that could result from ``new_rows``, which ``tables`` must already include.

    New bars are joined to all statements, while existing bars are reprocessed only if their symbol and year
    received a new statement. The result may contain duplicates and rows that already existed.
    """
    changed_keys_df = union_by_name(
        new_rows[kind].select(*BAR_STATEMENT_JOIN_KEY) for kind in STATEMENT_KINDS
    ).distinct()
    all_bars_df = filter_valid_bars(tables[STOCK], spec).withColumn(
        "calendar_year", year_text(F.col("trade_date"))
    )
    affected_df = join_skewed(
        all_bars_df, changed_keys_df, BAR_STATEMENT_JOIN_KEY, "left_semi"
    ).drop("calendar_year")
    bars_df = filter_valid_bars(new_rows[STOCK], spec).unionByName(affected_df)
    return join_bars_to_statements(
        bars_df, build_complete_statements(tables, spec), spec
    )
