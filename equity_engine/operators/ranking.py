"""Rank rows within groups without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equity_engine.workspace import materialize

POSITION = "_position"

Order = Sequence[Column | str]


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    limit: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows per group (all if 0). If given, ``rank`` names a 1-based row number column.

    Spark applies the limit in each input partition before the shuffle, so skewed groups stay small.
    """
    rank_col = rank or "_rank"
    ranked_df = df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    top_n_df = ranked_df.filter(F.col(rank_col) <= limit) if limit else ranked_df
    return top_n_df if rank else top_n_df.drop(rank_col)


def number_rows(
    df: DataFrame, group_cols: Sequence[str], bucket_col: str, order_by: Order
) -> DataFrame:
    """Add ``POSITION``, the 0-based row number within each group, ordered by ``bucket_col`` and then ``order_by``.

    ``bucket_col`` splits each group into buckets small enough for one task. Each bucket is numbered independently
    and then offset by the row count of the preceding buckets. The group and bucket columns must not be null.
    """
    partition_cols = [*group_cols, bucket_col]
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        df.groupBy(*partition_cols)
        .count()
        .select(*partition_cols, F.sum("count").over(preceding_window).alias("_start"))
    )
    numbered_df = df.withColumn(
        POSITION,
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)) - 1,
    )
    group_position = F.col(POSITION) + F.coalesce("_start", F.lit(0))
    return (
        numbered_df.join(offsets_df, partition_cols)
        .withColumn(POSITION, group_position)
        .drop("_start")
    )


def number_rows_by_range(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Apply ``number_rows`` with range partitions as the buckets, for sort keys with an unknown distribution.

    Range boundaries are sampled, so the partitioned data is materialized before it is counted and numbered.
    Rows that tie on ``order_by``, even large numbers of duplicates, are spread by their input partition ID.
    """
    partitioned_df = df.withColumn("_piece", F.spark_partition_id()).repartitionByRange(
        *group_cols, *order_by, "_piece"
    )
    bucketed_df = materialize(
        partitioned_df.withColumn("_piece", F.spark_partition_id()), "ranges"
    )
    return number_rows(bucketed_df, group_cols, "_piece", order_by).drop("_piece")
