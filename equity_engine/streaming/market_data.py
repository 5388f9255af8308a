"""Incrementally update prices, fundamentals and features from a stream of provider responses.

These jobs keep their state in flat, deduplicated tables instead of the state store. Each payload is decoded
once, in its micro-batch, which is then batch-joined against the stored rows for only that batch's symbols.
"""

from collections.abc import Callable, Mapping
from functools import partial
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from equity_engine.operators.features import RawTables
from equity_engine.operators.fundamentals import current_fundamentals
from equity_engine.operators.joins import build_key_filter, union_by_name
from equity_engine.operators.merging import merge_rows
from equity_engine.plans.backfill import QUARANTINE
from equity_engine.plans.ingestion import ADOPTED, adopt, open_tables
from equity_engine.plans.preparation import extend_features
from equity_engine.schemas import RAW_SCHEMAS, STATEMENT_KINDS, STOCK
from equity_engine.sources.payloads import (
    decode_responses,
    is_matching_response,
    explode_records,
    get_unreadable_responses,
)
from equity_engine.sources.providers import Schemas
from equity_engine.sources.tables import Table, read_raw_tables, read_table
from equity_engine.streaming.replay import replay
from equity_engine.streaming.sinks import UpsertTable, foreach_batch_idempotent
from equity_engine.workspace import (
    run_concurrently,
    map_concurrently,
    materialize,
    new_scratch_path,
)


def _decode_successful_responses(responses: DataFrame, schemas: Schemas) -> DataFrame:
    """Decode successful annual responses without a shuffle. Duplicates are handled downstream."""
    return decode_responses(responses.filter(is_matching_response(schemas)), schemas)


def _merge_batch(
    batch_df: DataFrame, tables: Mapping[str, Table]
) -> tuple[RawTables, Callable[[DataFrame], DataFrame]]:
    """Merge a decoded batch into the state tables and return its records and a filter for its symbols."""
    decoded = materialize(batch_df, "batch")
    incoming = {
        kind: explode_records(decoded, kind).dropna(subset="symbol") for kind in tables
    }
    symbol_filter = build_key_filter(
        union_by_name(df.select("symbol") for df in incoming.values()), "symbol"
    )
    map_concurrently(
        batch_df.sparkSession,
        lambda kind: merge_rows(tables[kind], incoming[kind], within=symbol_filter),
        tables,
    )
    return incoming, symbol_filter


def merge_arriving_prices(responses: DataFrame, table_folder: str) -> DataStreamWriter:
    """Append new bars to the ``stock`` table in ``table_folder`` and quarantine unreadable payloads."""
    spark = responses.sparkSession
    prices, quarantine = (
        Table(spark, table_folder, name) for name in (STOCK, QUARANTINE)
    )
    schemas = {STOCK: prices.read().schema if prices.exists() else RAW_SCHEMAS[STOCK]}

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        decoded = materialize(batch_df, "batch")
        incoming = {
            prices: explode_records(decoded, STOCK),
            quarantine: get_unreadable_responses(decoded),
        }
        run_concurrently(
            spark,
            *(
                partial(merge_rows, table, incoming[table], tag)
                for table in incoming
                if not table.has(tag)
            )
        )

    return foreach_batch_idempotent(
        _decode_successful_responses(responses, schemas), write_batch
    )


def stream_merge_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all responses against a copy of the stored price table and return the appended bars."""
    folder = new_scratch_path(spark, "raw")
    prices = Table(spark, folder, STOCK)
    adopt(prices, read_table(spark, data_dir, STOCK))
    replay(
        read_table(spark, data_dir, "api_responses"),
        partial(merge_arriving_prices, table_folder=folder),
    )
    return union_by_name(prices.written(tag) for tag in prices.tags() if tag != ADOPTED)


def open_fundamentals_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Open the table that ``track_fundamentals`` maintains in ``folder``."""
    return UpsertTable(spark, join(folder, "fundamentals"), ["symbol"])


def track_fundamentals(
    responses: DataFrame, stored: RawTables, folder: str
) -> DataStreamWriter:
    """Upsert one row of forecast inputs per symbol, recomputing only the symbols in each micro-batch."""
    spark = responses.sparkSession
    state_tables = open_tables(spark, join(folder, "received"), stored)
    fundamentals = open_fundamentals_table(spark, folder)
    schemas = {kind: df.schema for kind, df in stored.items()}
    if not fundamentals.exists():
        fundamentals.update(current_fundamentals(stored), ADOPTED)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        _, symbol_filter = _merge_batch(batch_df, state_tables)
        history = {
            kind: symbol_filter(stored[kind].unionByName(table.read()))
            for kind, table in state_tables.items()
        }
        fundamentals.update(current_fundamentals(history), tag)

    return foreach_batch_idempotent(
        _decode_successful_responses(responses, schemas), write_batch
    )


def stream_latest_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all responses on top of the stored statements and return each symbol's forecast inputs."""
    folder = new_scratch_path(spark, "fundamentals")
    stored = read_raw_tables(spark, data_dir, STATEMENT_KINDS)
    replay(
        read_table(spark, data_dir, "api_responses"),
        partial(track_fundamentals, stored=stored, folder=folder),
    )
    return open_fundamentals_table(spark, folder).read()


def produce_feature_rows(responses: DataFrame, folder: str) -> DataStreamWriter:
    """Append each feature row to ``features`` as soon as its bar and all three statements are available."""
    spark = responses.sparkSession
    state_tables = open_tables(spark, join(folder, "received"))
    features = Table(spark, folder, "features")

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        if not features.has(tag):
            incoming, symbol_filter = _merge_batch(batch_df, state_tables)
            history = {
                kind: symbol_filter(table.read())
                for kind, table in state_tables.items()
            }
            extend_features(features, history, incoming, tag)

    return foreach_batch_idempotent(
        _decode_successful_responses(responses, RAW_SCHEMAS), write_batch
    )


def stream_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all responses from empty state and return the resulting feature rows."""
    folder = new_scratch_path(spark, "features")
    replay(
        read_table(spark, data_dir, "api_responses"),
        partial(produce_feature_rows, folder=folder),
    )
    return Table(spark, folder, "features").read()
