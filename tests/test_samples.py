"""Tests for train/test splitting, shuffling and batching."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from equity_engine.functions.vectors import unit_length
from equity_engine.operators.samples import (
    assign_batches,
    map_samples,
    random_split,
    split_groups,
)
from equity_engine.operators.scaling import Quartiles
from equity_engine.plans.datasets import epoch_batches, export_samples, train_test_split
from equity_engine.plans.preparation_sql import FEATURE_COLUMNS, FEATURE_ROWS
from equity_engine.plans.stages import epoch_shuffle
from equity_engine.sources.tables import Table
from equity_engine.workspace import create_small_df
from tests.comparison import assert_same_rows, run_sql, to_sorted_tuples


@pytest.mark.parametrize(
    ("n", "share", "test_rows"),
    [(0, 0.2, 0), (4, 0.2, 0), (11, 0.2, 2), (10, 0.3, 3), (3, 0, 0)],
)
def test_split_sizes_are_exact(spark, n, share, test_rows):
    split = random_split(spark.range(n), test_share=share)
    assert (split.train_rows, split.test_rows) == (n - test_rows, test_rows)
    assert (split.side("train").count(), split.side("test").count()) == (
        n - test_rows,
        test_rows,
    )


def test_split_sizes_are_exact_with_duplicate_rows(spark):
    split = random_split(spark.range(1_001).select((F.col("id") % 2).alias("x")))
    assert dict(split.rows.groupBy("split").count().collect()) == {
        "train": 801,
        "test": 200,
    }


def test_split_depends_on_seed_not_partitioning_or_order(spark):
    df = spark.range(500).withColumn("x", F.col("id") % 7)
    repartitioned_df = df.repartition(3).sortWithinPartitions(F.desc("id"))["x", "id"]

    def get_test_ids(input_df, seed):
        return to_sorted_tuples(random_split(input_df, seed).side("test").select("id"))

    assert (
        get_test_ids(df, 1) == get_test_ids(repartitioned_df, 1) != get_test_ids(df, 2)
    )


def test_split_is_balanced_across_companies_and_years(spark, sample_dir):
    rows = train_test_split(spark, sample_dir).toArrow()
    assert_same_rows(rows.drop_columns("split"), run_sql(sample_dir, FEATURE_ROWS))
    rows = rows.to_pandas()
    is_test = rows.split == "test"
    assert is_test.sum() == len(rows) // 5
    for group_keys in (rows.cik, rows.epoch_seconds // (365.25 * 86_400)):
        group_stats = (
            is_test.groupby(group_keys).agg(["mean", "size"]).query("size >= 1000")
        )
        assert (
            len(group_stats) > 1
            and (
                (group_stats["mean"] - 0.2).abs() < 2.5 / np.sqrt(group_stats["size"])
            ).all()
        )


def test_stratified_split_is_exact_and_shards_large_groups(spark):
    sizes = {"hot": 1_003, "small": 9, "tiny": 4}
    df = create_small_df(
        spark,
        [(name, n) for name, size in sizes.items() for n in range(size)],
        "name string, n int",
    )
    split = split_groups(df, "name", rows_per_shard=100).toPandas()
    assert (split.split == "test").groupby(split.name).sum().to_dict() == {
        "hot": 200,
        "small": 1,
        "tiny": 0,
    }
    assert split.groupby("name").size().to_dict() == sizes
    assert split.groupby(["name", "shard"]).size().max() < 130


def test_epochs_contain_every_row_once_in_uncorrelated_orders(spark, sample_dir):
    batches = epoch_batches(spark, sample_dir).toArrow().to_pandas()
    features = run_sql(sample_dir, FEATURE_ROWS)
    assert batches.slot_no.max() == 63
    permutations = []
    for _, epoch in batches.sort_values(list(FEATURE_COLUMNS)).groupby("epoch_no"):
        assert_same_rows(epoch[list(FEATURE_COLUMNS)], features)
        permutations.append((epoch.batch_no * 64 + epoch.slot_no).to_numpy())
        assert sorted(permutations[-1]) == list(range(len(features)))
    correlations = np.corrcoef([*permutations, epoch.epoch_seconds]) - np.eye(4)
    assert np.abs(correlations).max() < 5 / np.sqrt(len(features))


def test_epoch_shuffle_positions_match_batch_order(spark, odd_dir):
    batches = epoch_batches(spark, odd_dir).withColumn(
        "position", F.col("batch_no") * 64 + F.col("slot_no")
    )
    assert_same_rows(
        epoch_shuffle(spark, odd_dir, epochs=3), batches.drop("batch_no", "slot_no")
    )


def test_unshuffled_epochs_have_same_order(spark):
    batches = assign_batches(spark.range(10), epochs=2, batch_size=4, shuffle=False)
    assert batches.drop("epoch_no").distinct().count() == 10
    assert to_sorted_tuples(batches.groupBy("batch_no").count()) == [
        (0, 8),
        (1, 8),
        (2, 4),
    ]


def test_export_resolves_features_by_name_and_stores_names_in_metadata(spark, folder):
    df = create_small_df(
        spark,
        [(8.0, 3.0, 5.0), (0.0, None, 6.0)],
        "epoch_seconds double, cik double, high double",
    )
    export_samples(
        df,
        Quartiles(("cik", "epoch_seconds"), (0.0, 0.0), (1.0, 2.0)),
        Table(spark, folder),
        ["high"],
    )
    samples = Table(spark, folder).read()["features", "labels"]

    assert samples.schema["features"].metadata == {"names": ["cik", "epoch_seconds"]}
    assert to_sorted_tuples(map_samples(samples)) == [([0, 0], [6]), ([3, 4], [5])]
    assert to_sorted_tuples(map_samples(samples, unit_length)) == [
        ([0, 0], [6]),
        ([0.6, 0.8], [5]),
    ]


def test_split_computes_threshold_in_single_pass(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    @F.arrow_udf("long")
    def count_scanned_rows(values: pa.Array) -> pa.Array:
        rows_scanned.add(len(values))
        return values

    split = random_split(
        spark.range(20_000).select(count_scanned_rows("id").alias("id"))
    )
    assert rows_scanned.value == 20_000
    assert split.side("test").count() == 4_000
