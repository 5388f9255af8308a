"""DataFrame helpers shared by the corpus operators. All data processing stays in the JVM."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_engine.operators.joins import join_skewed

NUM_SALT_BUCKETS = 1024
MAX_BROADCAST_IDS = 2_000_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    *,
    salt_by: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without sending a whole group to one task.

    Aggregates are computed with partial aggregation and replicated only to the salt buckets that contain
    rows of the group. Groups that fail ``having`` and rows with a null key are dropped.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_by), F.lit(NUM_SALT_BUCKETS)).cast("short")
    )
    groups = salted.groupBy(*keys).agg(
        *aggregates, F.collect_set("_salt").alias("_salt")
    )
    if having is not None:
        groups = groups.filter(having)
    return join_skewed(
        salted, groups.withColumn("_salt", F.explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def bounded_sample(df: DataFrame, max_rows: int, row_hash: Column) -> DataFrame:
    """Sample at most ``max_rows`` rows by ``row_hash``, prefiltering to about twice that many before sorting."""
    return (
        df.filter(F.pmod(row_hash, F.lit(max(df.count(), 1))) < 2 * max_rows)
        .orderBy(row_hash)
        .limit(max_rows)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def left_join_as_struct(
    df: DataFrame, lookup_df: DataFrame, **join_keys: Column
) -> tuple[DataFrame, str]:
    """Left-join ``lookup_df`` as one uniquely named struct column, and return the result and that column's name.

    Each keyword argument maps a column of ``lookup_df`` to the expression it must equal. The join is null-safe.
    """
    name = unique_column_name(df, "_found")
    struct_df = lookup_df.select(F.struct(*lookup_df.columns).alias(name))
    return (
        df.join(
            struct_df,
            [value.eqNullSafe(F.col(name)[key]) for key, value in join_keys.items()],
            "left",
        ),
        name,
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame, *, keep: bool) -> DataFrame:
    """Keep or drop the rows of ``docs`` whose ``doc_id`` is in ``ids``, which should be cheap to count.

    Up to ``MAX_BROADCAST_IDS`` ids are broadcast; above that limit, both sides are shuffled.
    """
    ids = ids.select(F.col("doc_id").alias(name := unique_column_name(docs, "_listed")))
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(
        ids, F.col("doc_id") == F.col(name), "left_semi" if keep else "left_anti"
    )


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete shuffle files as soon as a step finishes. Use when every step ends by writing a table.

    Otherwise, shuffle files accumulate until the next garbage collection.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, "false")
