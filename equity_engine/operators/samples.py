"""Convert feature rows into model samples: array packing, train/test splitting, shuffling and batching.

All randomness comes from a seeded hash of each row's values, so results do not depend on input
partitioning and a retried task produces exactly the same rows.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equity_engine.functions.columns import column
from equity_engine.operators.joins import join_skewed
from equity_engine.operators.quantiles import select_uniform_quantile
from equity_engine.operators.ranking import POSITION, number_rows_by_range, number_rows
from equity_engine.operators.scaling import Quartiles
from equity_engine.schemas import LABEL
from equity_engine.workspace import materialize

TRAIN = "train"
TEST = "test"
TEST_FRACTION = 0.2
BATCH_SIZE = 64

_ROWS_PER_BUCKET = 2_048
_MAX_BUCKETS = 1 << 20

ArrayFunction = Callable[[Column], Column]


class Split(NamedTuple):
    """A DataFrame with a ``split`` column, along with its train and test row counts."""

    rows: DataFrame
    train_rows: int
    test_rows: int

    def side(self, name: str) -> DataFrame:
        """Return the rows of the named split, 'train' or 'test'."""
        return self.rows.filter(F.col("split") == name)


def with_samples(
    df: DataFrame, quartiles: Quartiles, label_cols: Sequence[str] = (LABEL,)
) -> DataFrame:
    """Add the array columns ``features`` (scaled, in the order of ``quartiles``) and ``labels`` (unscaled)."""
    quartiles.require_features(df)
    return df.withColumns(
        {"features": quartiles.vector(), "labels": pack_columns(label_cols)}
    )


def pack_columns(columns: Sequence[str]) -> Column:
    """Combine the given columns into an array of doubles."""
    return F.array(*(column(name).cast("double") for name in columns))


def map_samples(
    samples_df: DataFrame,
    feature_transform: ArrayFunction | None = None,
    label_transform: ArrayFunction | None = None,
) -> DataFrame:
    """Apply optional transforms (column expressions or vectorized UDFs) to the ``features`` and ``labels`` arrays."""
    transforms = {"features": feature_transform, "labels": label_transform}
    return samples_df.withColumns(
        {
            name: transform(F.col(name))
            for name, transform in transforms.items()
            if transform
        }
    )


def random_key(columns: Sequence[str], *seeds: int | str | Column) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seeds and the given columns."""
    digest = F.xxhash64(*map(F.lit, seeds), *map(column, sorted(columns)))
    return F.shiftrightunsigned(digest, 11) / float(1 << 53)


def to_exact_fraction(share: float) -> Fraction:
    """Convert ``share`` to a ``Fraction`` to avoid float error, so a fifth of 15 rows is 3, not 3.0000000000000004."""
    if not 0 <= share < 1:
        raise ValueError(f"The test share must be at least 0 and below 1, not {share}")
    return Fraction(share).limit_denominator(10_000)


def get_split_label(is_train: Column) -> Column:
    """Return 'train' where ``is_train`` is true, and 'test' otherwise."""
    return F.when(is_train, TRAIN).otherwise(TEST)


def random_split(
    df: DataFrame,
    seed: int = 0,
    test_share: float = TEST_FRACTION,
    ignore: Sequence[str] = (),
) -> Split:
    """Assign exactly floor(n * test_share) of a stored table's rows to 'test' and the rest to 'train'.

    The threshold is the exact quantile of the random key, so the split itself is a comparison and needs no
    shuffle. Duplicate rows stay in the same split unless they straddle the threshold. Columns in
    ``ignore`` are excluded from the key.
    """
    train_fraction = 1 - to_exact_fraction(test_share)
    split_key = random_key(
        [name for name in df.columns if name not in ignore], "split", seed
    )
    threshold = select_uniform_quantile(
        df.select(split_key.alias("key")), "key", train_fraction
    )
    if threshold is None:
        return Split(df.withColumn("split", F.lit(TRAIN)), 0, 0)
    train_count = math.ceil(threshold.n_values * train_fraction)
    split_df = df.withColumn("split", get_split_label(split_key <= threshold.value))
    if threshold.below + threshold.equal > train_count:
        ties_df = number_rows_by_range(
            df.filter(split_key == threshold.value), [], list(map(column, df.columns))
        )
        split_ties_df = ties_df.withColumn(
            "split", get_split_label(F.col(POSITION) < train_count - threshold.below)
        ).drop(POSITION)
        split_df = split_df.filter(split_key != threshold.value).unionByName(
            split_ties_df
        )
    return Split(split_df, train_count, threshold.n_values - train_count)


def split_groups(
    df: DataFrame,
    group_col: str,
    rows_per_shard: int,
    seed: int = 0,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Assign a train/test split stratified by ``group_col``, with exact sizes per group.

    Large groups are divided into random shards of about ``rows_per_shard`` rows. Also adds ``shards`` (the group's
    shard count) and ``shard`` (the row's shard index). Test rows are distributed evenly across shards.
    """
    test_fraction = to_exact_fraction(test_share)
    split_key = random_key(df.columns, "split", seed)
    shard_counts_df = df.groupBy(group_col).agg(
        F.ceil(F.count("*") / rows_per_shard).alias("shards")
    )
    large_groups_df = materialize(
        shard_counts_df.filter(F.col("shards") > 1), "large_groups"
    )
    joined_df = join_skewed(df, large_groups_df, [group_col], "left").fillna(
        {"shards": 1}
    )
    sharded_df = joined_df.withColumn("shard", F.floor(split_key * F.col("shards")))
    numbered_df = number_rows(
        sharded_df, [group_col], "shard", [split_key, *map(column, df.columns)]
    )
    is_train = (
        (F.col(POSITION) + 1) * test_fraction.numerator % test_fraction.denominator
        >= test_fraction.numerator
    )
    return numbered_df.withColumn("split", get_split_label(is_train)).drop(POSITION)


def assign_epoch_positions(
    df: DataFrame, epochs: int, seed: int = 0, shuffle: bool = True
) -> DataFrame:
    """Repeat each row of a stored table once per ``epoch_no``, adding its ``POSITION`` in that epoch's random order.

    If ``shuffle`` is False, all epochs use the same order.
    """
    num_buckets = min(df.count() // _ROWS_PER_BUCKET + 1, _MAX_BUCKETS)
    sort_key = random_key(
        df.columns, "order", seed, F.col("epoch_no") if shuffle else 0
    )
    exploded_df = df.withColumn(
        "epoch_no", F.explode(F.lit(list(range(epochs))).cast("array<int>"))
    )
    bucketed_df = exploded_df.withColumn("_key", sort_key).withColumn(
        "_piece", F.floor(F.col("_key") * num_buckets)
    )
    return number_rows(
        bucketed_df, ["epoch_no"], "_piece", ["_key", *map(column, df.columns)]
    ).drop("_key", "_piece")


def assign_batches(
    df: DataFrame,
    epochs: int,
    batch_size: int = BATCH_SIZE,
    seed: int = 0,
    shuffle: bool = True,
) -> DataFrame:
    """Assign each epoch's rows to batches in order. Only an epoch's last batch can be smaller than ``batch_size``."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    return assign_epoch_positions(df, epochs, seed, shuffle).select(
        "epoch_no",
        F.floor(F.col(POSITION) / batch_size).alias("batch_no"),
        (F.col(POSITION) % batch_size).cast("int").alias("slot_no"),
        *map(column, df.columns),
    )
