"""Single-pass approximate quantiles for data that is too expensive to recompute.

Each task builds one sketch per group. Sketches are merged first within salt buckets and then across them,
so no single task has to merge the sketches from all other tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from equity_engine.functions.columns import column

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
_SKETCH_SIZE = 8_192
_SALT_BUCKETS = 256


def group_with_salt(df: DataFrame, *group_cols: str) -> GroupedData:
    """Group for the first stage of a two-stage aggregation, salting by partition ID to keep each task's rows together."""
    return df.withColumn("_lane", F.spark_partition_id() % _SALT_BUCKETS).groupBy(
        *group_cols, "_lane"
    )


def sketch_columns(df: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Build one KLL ``sketch`` per group and input column, with the column's name in ``name``."""
    sketch_aggs = (
        F.struct(
            F.lit(name).alias("name"),
            F.kll_sketch_agg_double(column(name), _SKETCH_SIZE).alias("sketch"),
        )
        for name in columns
    )
    partial_sketches_df = (
        group_with_salt(df, group_col)
        .agg(F.array(*sketch_aggs).alias("sketches"))
        .select(group_col, F.inline("sketches"))
    )
    return partial_sketches_df.groupBy(group_col, "name").agg(
        merge_sketches().alias("sketch")
    )


def merge_sketches() -> Column:
    """Return an aggregate expression that merges all sketches in the ``sketch`` column."""
    return F.kll_merge_agg_double("sketch", _SKETCH_SIZE)


def get_sketch_count() -> Column:
    """Return the exact number of values summarized by the ``sketch`` column."""
    return F.kll_sketch_get_n_double("sketch")


def get_sketch_quantiles(**fractions: float) -> list[Column]:
    """Return one quantile column per named fraction. Each is an observed value, or null if the sketch is empty."""
    return [
        F.when(
            get_sketch_count() > 0,
            F.kll_sketch_get_quantile_double("sketch", F.lit(fraction)),
        ).alias(name)
        for name, fraction in fractions.items()
    ]
