"""Tests for atomic table writes, row merges, and the shared working directory."""

import os
from contextlib import suppress
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from equity_engine.operators import merging
from equity_engine.operators.merging import distinct_rows, merge_rows
from equity_engine.plans.backfill import upsert_responses
from equity_engine.schemas import service_name
from equity_engine.sources import files, tables
from equity_engine.sources.tables import Table, read_raw_tables, read_table
from equity_engine.workspace import materialize, get_shared_dir, create_small_df
from tests.builders import NAN, make_bar, make_response, table
from tests.comparison import assert_same_rows, to_sorted_tuples


def test_table_can_be_replaced_by_query_on_itself(spark, folder):
    numbers = Table(spark, folder, "numbers")
    numbers.replace(spark.range(3))
    numbers.append(spark.range(3, 4))
    numbers.replace(numbers.read().where("id > 1"))
    numbers.compact()
    assert to_sorted_tuples(read_table(spark, folder, "numbers")) == [(2,), (3,)]


def read_parquet_rows(spark, *path_parts: str) -> list[tuple]:
    return to_sorted_tuples(spark.read.parquet(str(Path(*path_parts))))


def test_failed_write_preserves_table_and_leaves_no_temp_files(spark, folder):
    numbers = Table(spark, folder, "numbers")
    numbers.replace(spark.range(2))
    with pytest.raises(SparkRuntimeException, match="disk full"):
        numbers.replace(
            spark.range(100).where(
                F.assert_true(F.col("id") < 90, "disk full").isNull()
            )
        )
    assert read_parquet_rows(spark, folder, "numbers") == [(0,), (1,)] and os.listdir(
        folder
    ) == ["numbers"]


@pytest.mark.parametrize(
    ("write", "after"),
    [(Table.replace, [(1,), (2,)]), (Table.append, [(0,), (1,), (2,)])],
)
def test_write_is_atomic_when_any_file_move_fails(
    spark, folder, monkeypatch, write, after
):
    original_move = files.move
    df = spark.range(1, 3, numPartitions=2)
    for fail_at in range(6):
        Table(spark, folder, str(fail_at)).replace(
            spark.range(1, numPartitions=1), "first"
        )
        call_counter = count()

        def failing_move(*args):
            if next(call_counter) == fail_at:
                raise OSError("power cut")
            original_move(*args)

        with monkeypatch.context() as patched, suppress(OSError):
            patched.setattr(files, "move", failing_move)
            write(Table(spark, folder, str(fail_at)), df, "second")
        reopened = Table(spark, folder, str(fail_at))
        assert to_sorted_tuples(reopened.read()) == (after if fail_at else [(0,)])
        assert to_sorted_tuples(write(reopened, df, "second")) == [(1,), (2,)]
        assert read_parquet_rows(spark, reopened.path) == after and reopened.tags() == [
            "first",
            "second",
        ]


def test_replace_only_deletes_data_written_by_current_run(spark, folder, monkeypatch):
    def read_backup_ids() -> list[list[int]]:
        return sorted(
            sorted(pd.read_parquet(path).id) for path in Path(folder).glob(".numbers.*")
        )

    numbers = Table(spark, folder, "numbers")
    spark.range(1).write.parquet(numbers.path)
    for size in (2, 3):
        numbers.replace(spark.range(size))
    assert read_backup_ids() == [[0]]

    spark.range(3, 4).write.mode("append").parquet(numbers.path)
    numbers.replace(spark.range(5))
    monkeypatch.setattr(tables, "RUN_ID", "a-later-run")
    numbers.replace(spark.range(6))
    assert (
        list(map(len, read_backup_ids())) == [1, 4, 5]
        and len(read_parquet_rows(spark, numbers.path)) == 6
    )


def test_append_does_not_list_existing_table_files(spark, folder, monkeypatch):
    numbers = Table(spark, folder, "numbers")
    listed_paths = []
    list_names = files.list_names
    numbers.append(spark.range(1), "batch-0")
    monkeypatch.setattr(
        files,
        "list_names",
        lambda spark, path: listed_paths.append(path) or list_names(spark, path),
    )
    Table(spark, folder, "numbers").append(spark.range(1), "batch-1")
    assert listed_paths and not any(
        path.startswith(numbers.path) for path in listed_paths
    )


def test_tagged_write_is_idempotent(spark, folder):
    for size in (2, 5):
        assert Table(spark, folder).append(spark.range(size), "load-1").count() == 2
    assert Table(spark, folder).read().count() == 2
    with pytest.raises(ValueError, match="tag"):
        Table(spark, folder).append(spark.range(1), "../elsewhere")


def test_append_rejects_incompatible_layout_or_schema(spark, folder):
    pd.DataFrame({"id": [0]}).to_parquet(f"{folder}/single.parquet")
    with pytest.raises(FileExistsError, match="another layout"):
        Table(spark, folder, "single").append(spark.range(1))
    Table(spark, folder, "wide").append(spark.range(1).withColumn("more", F.lit(1)))
    for incompatible_df in (
        spark.range(1),
        spark.range(1).withColumn("more", F.lit("text")),
    ):
        with pytest.raises(ValueError, match="more"):
            Table(spark, folder, "wide").append(incompatible_df)


def test_merge_evolves_schema_of_externally_written_table_in_place(spark, folder):
    spark.range(2).withColumn("year", F.lit(2020)).write.partitionBy("year").parquet(
        f"{folder}/numbers.parquet"
    )
    source_df = create_small_df(
        spark, [(1, 2020, None), (2, 2021, "x")], "id long, year int, note string"
    )
    merge_rows(Table(spark, folder, "numbers"), source_df)
    assert read_parquet_rows(spark, folder, "numbers.parquet") == [
        (0, 2020, None),
        (1, 2020, None),
        (2, 2021, "x"),
    ]


def test_missing_table_error_includes_table_name(spark, folder):
    with pytest.raises(FileNotFoundError, match="stock"):
        read_raw_tables(spark, folder, ["stock"])


def test_reads_tables_stored_with_api_column_names(spark, folder):
    stock_df = table(spark, "stock", [make_bar(adj_close=9.0, date_label="June 1")])
    api_df = stock_df.toDF(*map(service_name, stock_df.columns))
    assert {"date", "close", "adjClose", "changeOverTime"} <= set(api_df.columns)
    api_df.write.parquet(f"{folder}/stock")
    assert_same_rows(read_raw_tables(spark, folder, ["stock"])["stock"], stock_df)


@pytest.mark.parametrize(
    ("large_table_bytes", "max_hashes"), [(1 << 30, 100), (0, 100), (0, 1)]
)
def test_every_merge_strategy_inserts_each_new_row_once(
    spark, folder, monkeypatch, large_table_bytes, max_hashes
):
    monkeypatch.setattr(merging, "MAX_BROADCAST_HASHES", max_hashes)
    prices = Table(spark, folder)
    schema = "symbol string, close double"
    old_rows = [("A", 10.0), ("A", NAN), (None, None), ("A", 0.0)]
    new_rows = [("A", 11.0), ("A", None), ("a", 10.0)]

    def merge(rows):
        reordered_df = create_small_df(spark, rows, schema)["close", "symbol"]
        return merge_rows(prices, reordered_df, large_table_bytes=large_table_bytes)

    assert merge_rows(prices, create_small_df(spark, old_rows * 2, schema)).count() == 4
    assert_same_rows(
        merge([*old_rows, *new_rows, *new_rows, ("A", -0.0)]),
        create_small_df(spark, new_rows, schema),
    )
    assert merge(old_rows + new_rows).isEmpty()
    assert_same_rows(prices.read(), create_small_df(spark, old_rows + new_rows, schema))


def test_repeated_upsert_leaves_bars_unchanged(spark, folder):
    raw_tables = {
        "stock": table(
            spark,
            "stock",
            [
                make_bar(volume=1.0),
                make_bar(close=11.0, volume=2.0),
                make_bar(day="never"),
            ],
        )
    }
    payload = {
        "symbol": "A",
        "historical": [make_bar(close=12.0, vwap=3.0), make_bar(day="2020-06-02")],
    }
    responses_df = table(spark, "api_responses", [make_response(1, "stock", payload)])

    first_df = materialize(
        upsert_responses(responses_df, raw_tables, folder)["stock"], "first"
    )
    second_df = upsert_responses(
        responses_df, read_raw_tables(spark, folder, ["stock"]), folder
    )["stock"]
    assert to_sorted_tuples(first_df["close_price", "vwap", "action"]) == [
        (10.0, None, "inserted"),
        (12.0, 3.0, "updated"),
    ]
    assert_same_rows(second_df, first_df.withColumn("action", F.lit("kept")))
    assert to_sorted_tuples(
        Table(spark, folder, "stock_set_aside").read().select("trade_date")
    ) == [("never",)]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    paths = materialize(spark.range(3), "numbers").inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("words", [1, 1 << 21])
def test_large_table_deduplication_is_exact_despite_hash_collisions(
    spark, monkeypatch, words
):
    monkeypatch.setattr(merging, "BITMAP_WORDS", words)
    duplicates = [("A", NAN), (None, None), ("A", None), ("A", 0.0)] * 2
    records = [
        *duplicates,
        ("A", -0.0),
        ("B", -0.0),
        *(("C", float(close)) for close in range(200)),
    ]
    input_df = create_small_df(spark, records, "symbol string, close double")
    with distinct_rows(input_df, large_table_bytes=0) as distinct_df:
        assert distinct_df.schema == input_df.schema
        assert sorted(map(repr, distinct_df.collect())) == sorted(
            map(repr, input_df.distinct().collect())
        )
