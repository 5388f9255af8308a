"""Exactly-once writes from micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from equity_engine.operators.ranking import get_top_n_per_group
from equity_engine.sources.tables import METADATA_PREFIX, Table, drop_metadata_columns
from equity_engine.workspace import scratch_space

_REVISION = f"{METADATA_PREFIX}revision"


def foreach_batch_idempotent(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Call ``write_batch`` with each micro-batch and a tag that serves as its idempotency key.

    The tag includes the query id stored in the checkpoint, so a new query, whose batch ids restart
    at 0, is not mistaken for a replay. Intermediate tables are removed after each batch.
    """

    def write_tagged_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_space(batch_df.sparkSession):
            write_batch(batch_df, f"batch-{batch_id}-{query_id}")

    return stream_df.writeStream.outputMode(mode).foreachBatch(write_tagged_batch)


def is_replayed_batch(
    target: "Table | CurrentTable", batch_df: DataFrame, tag: str
) -> bool:
    """Return whether this micro-batch is already committed to ``target``.

    A replayed batch is still evaluated with a no-op write, so that stateful operators commit their state.
    """
    if is_committed := target.has(tag):
        batch_df.write.format("noop").mode("append").save()
    return is_committed


class UpsertTable:
    """A merge-on-read table with one current row per key.

    An update appends only the changed rows, and reads select the latest revision of each key. The
    table is compacted every ``compact_every`` updates to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_every: int = 50,
    ):
        self.key = key
        self.compact_every = compact_every
        self._changes = Table(spark, path)

    def exists(self) -> bool:
        """Return whether any update has been committed."""
        return self._changes.exists()

    def has(self, tag: str) -> bool:
        """Return whether the update with this tag has been committed."""
        return self._changes.has(tag)

    def update(self, updates_df: DataFrame, tag: str) -> None:
        """Upsert ``updates_df`` by key, unless ``tag`` is already committed."""
        if is_replayed_batch(self, updates_df, tag):
            return
        revision = self._changes.next_number()
        self._changes.append(updates_df.withColumn(_REVISION, F.lit(revision)), tag)
        if revision % (self.compact_every + 1) == self.compact_every:
            self._changes.replace(self._latest())

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the latest row for each key, applying the optional ``key_filter`` before any shuffle."""
        return drop_metadata_columns(self._latest(key_filter))

    def _latest(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        changes_df = self._changes.read(bookkeeping=True)
        return get_top_n_per_group(
            key_filter(changes_df) if key_filter else changes_df,
            self.key,
            [F.desc(_REVISION)],
        )
