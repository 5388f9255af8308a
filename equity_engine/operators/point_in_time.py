"""Point-in-time joins between price bars and the statements that were public on each trading day.

A year's three statement types are never expanded into a Cartesian product. Each type is aggregated separately,
and every window runs over distinct dates, so its size is bounded by the calendar regardless of symbol skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equity_engine.functions.columns import column, none_null
from equity_engine.functions.dates import parse_date_prefix, year_text
from equity_engine.functions.numbers import is_complete
from equity_engine.operators.features import (
    BAR_STATEMENT_JOIN_KEY,
    RawTables,
    prune_statement_columns,
    filter_valid_bars,
)
from equity_engine.operators.joins import join_skewed, union_with_kind, union_by_name
from equity_engine.schemas import (
    STATEMENT_KEY,
    STATEMENT_KINDS,
    STOCK,
    get_measure_columns,
)


def _get_complete_filings(tables: RawTables) -> dict[str, DataFrame]:
    """Return the complete statements of each kind, with their key, feature measures and ``accepted_date``."""
    return {
        kind: tables[kind]
        .filter(is_complete(pruned_df))
        .select(*map(column, pruned_df.columns), "accepted_date")
        for kind, pruned_df in prune_statement_columns(tables).items()
    }


def build_publication_timeline(tables: RawTables) -> DataFrame:
    """Build per-symbol validity intervals (``after``, ``up_to``], with the latest published statement set in ``known``."""
    filings = _get_complete_filings(tables)
    measure_cols = {
        kind: get_measure_columns(df.columns) for kind, df in filings.items()
    }
    publication_date = parse_date_prefix(F.col("accepted_date")).alias("public_day")
    events_df = union_by_name(
        df.select(
            *STATEMENT_KEY,
            publication_date,
            F.struct("accepted_date", *map(column, measure_cols[kind])).alias(kind),
        )
        for kind, df in filings.items()
    ).filter(F.col("public_day").isNotNull())

    daily_df = events_df.groupBy(*STATEMENT_KEY, "public_day").agg(
        *(F.max(kind).alias(kind) for kind in filings)
    )
    cumulative_window = Window.partitionBy(*STATEMENT_KEY).orderBy("public_day")
    combined_df = daily_df.withColumns(
        {kind: F.max(kind).over(cumulative_window) for kind in filings}
    ).filter(none_null(filings))

    # Structs are compared field by field, so the field order defines how statement sets are ranked.
    candidate = F.struct(
        "calendar_year",
        F.array(*(F.col(kind)["accepted_date"] for kind in filings)).alias("accepted"),
        "cik",
        "public_day",
        *(
            F.col(kind)[name].alias(name)
            for kind in filings
            for name in measure_cols[kind]
        ),
    )
    daily_latest_df = combined_df.groupBy("symbol", "public_day").agg(
        F.max(candidate).alias("candidate")
    )
    symbol_window = Window.partitionBy("symbol").orderBy("public_day")
    return daily_latest_df.select(
        "symbol",
        F.col("public_day").alias("after"),
        F.coalesce(
            F.lead("public_day").over(symbol_window), F.lit("9999-12-31").cast("date")
        ).alias("up_to"),
        F.max("candidate").over(symbol_window).alias("known"),
    )


def as_of_features(tables: RawTables) -> DataFrame:
    """As-of join each distinct valid bar to the latest statements published before its trade date.

    The timeline is binned by trading year, so each bar is compared only with the few intervals overlapping its year.
    """
    bars_df = filter_valid_bars(tables[STOCK])
    trade_date = F.col("trade_date").try_cast("date")
    symbol_years_df = bars_df.select(
        "symbol", F.year(trade_date).alias("year")
    ).distinct()
    intervals_df = join_skewed(
        build_publication_timeline(tables), symbol_years_df, ["symbol"]
    ).filter(F.col("year").between(F.year("after"), F.year("up_to")))
    joined_df = join_skewed(
        bars_df.distinct().withColumn("year", F.year(trade_date)),
        intervals_df,
        ["symbol", "year"],
    )
    as_of_df = joined_df.filter(
        (trade_date > F.col("after")) & (trade_date <= F.col("up_to"))
    )
    return as_of_df.select(*map(column, bars_df.columns), "known.*").drop("accepted")


def measure_lookahead(tables: RawTables) -> DataFrame:
    """Count, per symbol and year, the trading days matched to statements and those on or before their publication."""
    accepted_date = parse_date_prefix(F.col("accepted_date"))
    kind_predicates = {kind: F.col("kind") == kind for kind in STATEMENT_KINDS}
    first_accepted_df = (
        union_with_kind(_get_complete_filings(tables))
        .groupBy(*STATEMENT_KEY)
        .agg(
            F.least(*map(F.bool_or, kind_predicates.values())).alias("has_all"),
            *(
                F.min(F.when(is_kind, accepted_date)).alias(kind)
                for kind, is_kind in kind_predicates.items()
            ),
        )
    )
    publication_date = F.min(
        F.when(none_null(STATEMENT_KINDS), F.greatest(*STATEMENT_KINDS))
    )
    publications_df = (
        first_accepted_df.filter("has_all")
        .groupBy(*BAR_STATEMENT_JOIN_KEY)
        .agg(publication_date.alias("public_day"))
    )

    trade_date = F.col("trade_date")
    trading_days_df = (
        filter_valid_bars(tables[STOCK])
        .select("symbol", trade_date)
        .distinct()
        .withColumn("calendar_year", year_text(trade_date))
    )
    return (
        trading_days_df.join(publications_df, BAR_STATEMENT_JOIN_KEY)
        .groupBy(*BAR_STATEMENT_JOIN_KEY)
        .agg(
            F.count("*").alias("trading_days"),
            F.min("public_day").alias("public_day"),
            F.sum(
                (trade_date.try_cast("date") <= F.col("public_day")).cast("long")
            ).alias("early_days"),
        )
    )
