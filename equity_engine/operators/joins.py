"""Join and union helpers that tolerate data skew."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_engine.functions.columns import column

MAX_LISTED_KEYS = 200
MAX_BROADCAST_KEYS = 1_000_000

_KEY_HASH = "_key_hash"


def join_skewed(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. Next to an aggregate, a window or another join on
    the same key, it would silently keep the hot key in one task. Adding a hash of the key to the join
    keys gives the join its own partitioning, and makes its sort compare a numeric column first.
    Keys with mismatched types are cast to Spark's common wider type before hashing.
    """
    left_types, right_types = (
        [df.schema[name].dataType for name in on] for df in (left_df, right_df)
    )
    join_keys = list(map(column, on))
    if left_types != right_types:
        common_schema = (
            left_df.select(*join_keys).union(right_df.select(*join_keys)).schema
        )
        join_keys = [
            key.cast(field.dataType) for key, field in zip(join_keys, common_schema)
        ]
    hashed_left_df, hashed_right_df = (
        df.withColumn(_KEY_HASH, F.xxhash64(*join_keys)) for df in (left_df, right_df)
    )
    return hashed_left_df.join(hashed_right_df, [_KEY_HASH, *on], how).drop(_KEY_HASH)


def build_key_filter(
    source_df: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the non-null ``key`` values in ``source_df``, a stored table.

    Small key sets are pushed down to the scan as a predicate. Larger ones, up to ``MAX_BROADCAST_KEYS``,
    use a broadcast semi join. The filtered DataFrame is shuffled only above that limit.
    """
    keys_df = source_df.select(key).dropna().distinct()
    key_values = [value for (value,) in keys_df.take(MAX_LISTED_KEYS + 1)]
    if len(key_values) <= MAX_LISTED_KEYS:
        predicate = F.col(key).isin(key_values)
        return lambda df: df.filter(predicate)
    keys_df = F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df
    return lambda df: join_skewed(df, keys_df, [key], "left_semi").select(
        *map(column, df.columns)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_kind(dfs_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, adding a leading ``kind`` column with each row's source table name."""
    return union_by_name(
        df.select(F.lit(kind).alias("kind"), "*") for kind, df in dfs_by_kind.items()
    )
