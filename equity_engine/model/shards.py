"""Samples cached as matrices on the executors for iterative algorithms.

Rows are ordered by a hash of their values and assigned to shards round-robin in whole batches, so
each shard is a random sample of the dataset regardless of symbol skew. Each pass is a single stage:
parameters are broadcast, and each task returns one vector to be summed by tree aggregation. Parameters
never enter the query plan, so the lineage does not grow and a lost shard is recomputed deterministically.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_engine.model.transport import broadcast_parameters, to_arrays, to_matrix
from equity_engine.operators.ranking import POSITION
from equity_engine.operators.samples import BATCH_SIZE, random_key
from equity_engine.workspace import materialize

MAX_SHARD_BYTES = 64 << 20

# SGD with a constant learning rate stays noisy; averaging this many shards removes most of the noise.
DEFAULT_SHARDS = 8

# An epoch moves the weights only as far as one shard's steps do, so a shard should have a few dozen batches.
ROWS_PER_SHARD = 2_048

_MAX_FAN_IN = 256
_MAX_FAN_IN_BYTES = 256 << 20
_ROWS_PER_COPY = 10_000
_ARRAYS = ("features", "labels")
_RUN_DDL = f"{POSITION} bigint, n_rows int, features binary, labels binary"
_SHARD_DDL = "shard bigint, n_rows int, features binary, labels binary"
_SUM_DDL = "shard bigint, total binary"


class Shard(NamedTuple):
    """A subset of the samples. ``number`` is the global position of its first row and also seeds row shuffling."""

    number: int
    features: np.ndarray
    labels: np.ndarray


Kernel = Callable[[np.ndarray, Shard], np.ndarray]
ReportingKernel = Callable[[np.ndarray, Shard], tuple[np.ndarray, pa.RecordBatch]]


def shard_count(
    n_rows: int,
    row_width: int,
    requested: int | None = None,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> int:
    """Return the ``requested`` shard count, increased if shards would exceed half of ``MAX_SHARD_BYTES``.

    Defaults to one shard per ``rows_per_shard`` rows, up to ``DEFAULT_SHARDS``, regardless of cluster size.
    """
    requested = requested or min(DEFAULT_SHARDS, math.ceil(n_rows / rows_per_shard))
    return max(
        1, requested, math.ceil(n_rows * (row_width + 2) * 8 / (MAX_SHARD_BYTES / 2))
    )


class Shards:
    """The ``features`` and ``labels`` arrays of materialized samples in ``count`` partitions, cached until exit.

    Batch ``b`` is assigned to shard ``b % count``, so only the last batch of the dataset can be partial.
    With ``mix=False``, rows are numbered in storage order, which is sufficient for full-dataset sums.
    """

    def __init__(
        self,
        samples_df: DataFrame,
        count: int,
        batch_size: int = BATCH_SIZE,
        fan_in: int = _MAX_FAN_IN,
        *,
        mix: bool = True,
    ):
        self.spark = samples_df.sparkSession
        self.count = count
        self._fan_in = fan_in
        ordered_df, starts = (
            _partition_by_hash(samples_df, count)
            if mix
            else _partition_in_stored_order(samples_df)
        )
        runs_df = ordered_df.mapInArrow(
            partial(_cut, starts=starts, batch_size=batch_size), _RUN_DDL
        )
        shard_id = (F.floor(F.col(POSITION) / batch_size) % count).cast("int")
        sharded_df = runs_df.repartitionById(count, shard_id).sortWithinPartitions(
            POSITION
        )
        self._packed = sharded_df.mapInArrow(
            lambda batches: _pack_shards(_expand_runs(batches)), _SHARD_DDL
        ).persist()

    def __enter__(self) -> "Shards":
        return self

    def __exit__(self, *_) -> None:
        self._packed.unpersist()

    def total(self, kernel: Kernel, parameters: np.ndarray) -> np.ndarray | None:
        """Sum ``kernel(parameters, shard)`` over all shards in a deterministic order. Return None for empty input."""
        broadcast = broadcast_parameters(self.spark, parameters)

        def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _sum_vectors(
                (shard.number, kernel(broadcast.value, shard))
                for shard in _unpack_shards(batches)
            )

        try:
            return self._add_up(
                self._packed.mapInArrow(apply_kernel, _SUM_DDL), parameters.nbytes
            )
        finally:
            broadcast.destroy()

    def any(
        self, predicate: Callable[[np.ndarray, Shard], bool], parameters: np.ndarray
    ) -> bool:
        """Return whether any shard satisfies ``predicate(parameters, shard)``, scanning only until one matches."""
        broadcast = broadcast_parameters(self.spark, parameters)

        def apply_predicate(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {
                    "found": [
                        any(
                            [
                                predicate(broadcast.value, shard)
                                for shard in _unpack_shards(batches)
                            ]
                        )
                    ]
                }
            )

        try:
            return bool(
                self._packed.mapInArrow(apply_predicate, "found boolean")
                .filter("found")
                .take(1)
            )
        finally:
            broadcast.destroy()

    def total_and_rows(
        self, kernel: ReportingKernel, parameters: np.ndarray, schema: str
    ) -> tuple[np.ndarray | None, DataFrame]:
        """Like ``total``, but also return the kernel's output rows with ``schema``, materialized in the same pass."""
        broadcast = broadcast_parameters(self.spark, parameters)

        def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vectors = []
            for shard in _unpack_shards(batches):
                vector, output_batch = kernel(broadcast.value, shard)
                vectors.append((shard.number, vector))
                combined_schema = pa.schema(
                    [
                        *output_batch.schema,
                        ("shard", pa.int64()),
                        ("total", pa.binary()),
                    ]
                )
                yield _pad_missing_columns(output_batch, combined_schema)
            yield from (
                _pad_missing_columns(sum_batch, combined_schema)
                for sum_batch in _sum_vectors(iter(vectors))
            )

        try:
            result_df = materialize(
                self._packed.mapInArrow(apply_kernel, f"{schema}, {_SUM_DDL}"), "pass"
            )
        finally:
            broadcast.destroy()
        sums_df = result_df.filter(F.col("shard").isNotNull()).select("shard", "total")
        return self._add_up(sums_df, parameters.nbytes), result_df.filter(
            F.col("shard").isNull()
        ).drop(*sums_df.columns)

    def _add_up(self, sums_df: DataFrame, vector_bytes: int) -> np.ndarray | None:
        def sum_group(group: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _sum_vectors(_iter_sorted_sums(zip(*group.to_pydict().values())))
            )

        count = self.count
        fan_in = max(2, min(self._fan_in, _MAX_FAN_IN_BYTES // vector_bytes))
        while count > fan_in:
            count = math.ceil(count / fan_in)
            sums_df = sums_df.groupBy(
                F.pmod(F.xxhash64("shard", F.lit(count)), count)
            ).applyInArrow(sum_group, _SUM_DDL)
        vectors = [vector for _, vector in _iter_sorted_sums(sums_df.collect())]
        return sum(vectors) if vectors else None


def _pad_missing_columns(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Align a batch to ``schema``, filling missing columns with nulls."""
    names = batch.schema.names
    columns = [
        batch[field.name] if field.name in names else pa.nulls(len(batch), field.type)
        for field in schema
    ]
    return pa.record_batch(columns, schema=schema)


def _partition_by_hash(
    samples_df: DataFrame, count: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return the samples in hash order with their partition ID as ``piece``, and each partition's row offset."""
    keyed_df = samples_df.select(random_key(_ARRAYS).alias("key"), *_ARRAYS)
    partition_id = F.floor(F.col("key") * count).cast("int")
    ordered_df = keyed_df.repartitionById(count, partition_id).sortWithinPartitions(
        *keyed_df.columns
    )
    return ordered_df.select(partition_id.alias("piece"), *_ARRAYS), _partition_offsets(
        keyed_df.select(partition_id.alias("piece"))
    )


def _partition_in_stored_order(
    samples_df: DataFrame,
) -> tuple[DataFrame, dict[int, int]]:
    """Like ``_partition_by_hash``, but preserve the existing partitioning and row order."""
    partitioned_df = samples_df.select(F.spark_partition_id().alias("piece"), *_ARRAYS)
    return partitioned_df, _partition_offsets(partitioned_df)


def _partition_offsets(partitioned_df: DataFrame) -> dict[int, int]:
    row_counts = dict(sorted(partitioned_df.groupBy("piece").count().collect()))
    return dict(zip(row_counts, accumulate(row_counts.values(), initial=0)))


def _cut(
    batches: Iterator[pa.RecordBatch], starts: Mapping[int, int], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition into runs of rows that never span training batches, so each run is shuffled as one record."""
    rows_seen = 0
    for batch in batches:
        start = starts[batch["piece"][0].as_py()] + rows_seen
        boundaries = np.unique(
            [0, *range(-start % batch_size, len(batch), batch_size), len(batch)]
        )
        run_columns = {
            POSITION: start + boundaries[:-1],
            "n_rows": np.diff(boundaries).astype(np.int32),
        }
        for name in _ARRAYS:
            matrix = to_matrix(batch[name])
            run_columns[name] = _as_binary(matrix, boundaries * matrix[0].nbytes)
        rows_seen += len(batch)
        yield pa.record_batch(run_columns)


def _expand_runs(run_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand packed runs back into numbered rows without copying their data."""
    for batch in run_batches:
        run_lengths = batch["n_rows"].to_numpy()
        offsets = np.repeat(
            batch[POSITION].to_numpy() - (np.cumsum(run_lengths) - run_lengths),
            run_lengths,
        )
        columns = {POSITION: offsets + np.arange(len(offsets))}
        for name in _ARRAYS:
            columns[name] = to_arrays(
                np.frombuffer(_concat_binary(batch[name])).reshape(len(offsets), -1)
            )
        yield from pa.table(columns).to_batches(_ROWS_PER_COPY)


def _pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's rows into a shard, starting a new one whenever ``MAX_SHARD_BYTES`` is reached."""
    for first_batch in batches:
        blobs, n_rows, n_bytes = {"features": bytearray(), "labels": bytearray()}, 0, 0
        for batch in chain([first_batch], batches):
            for name, blob in blobs.items():
                blob += to_matrix(batch[name]).tobytes()
            n_rows = n_rows + len(batch)
            n_bytes = n_bytes + batch.nbytes
            if n_bytes >= MAX_SHARD_BYTES:
                break
        header = {
            "shard": [first_batch[POSITION][0].as_py()],
            "n_rows": pa.array([n_rows], pa.int32()),
        }
        yield pa.record_batch(
            header
            | {name: _as_binary(blob, [0, len(blob)]) for name, blob in blobs.items()}
        )


def _as_binary(
    data: bytearray | np.ndarray, offsets: list[int] | np.ndarray
) -> pa.Array:
    """Build a zero-copy binary column from the bytes between consecutive ``offsets``."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def _concat_binary(blobs: pa.Array) -> pa.Buffer:
    """Return the values of a binary column as one contiguous buffer."""
    large_blobs = blobs.cast(pa.large_binary())
    _, offsets_buffer, data = large_blobs.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, large_blobs.offset + len(large_blobs) + 1
    )
    return data[int(offsets[large_blobs.offset]) : int(offsets[-1])]


def _unpack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    for batch in batches:
        for shard_no, n_rows, *blobs in zip(*batch.columns):
            matrices = (
                np.frombuffer(blob.as_buffer()).reshape(n_rows.as_py(), -1)
                for blob in blobs
            )
            yield Shard(shard_no.as_py(), *matrices)


def _iter_sorted_sums(
    partial_sums: Iterable[tuple[int, bytes]],
) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (shard_no, np.frombuffer(total)) for shard_no, total in sorted(partial_sums)
    )


def _sum_vectors(vectors: Iterator[tuple[int, np.ndarray]]) -> list[pa.RecordBatch]:
    """Sum the vectors into one row keyed by the first shard number. Return an empty list for empty input."""
    shard_no, first_vector = next(vectors, (None, None))
    if first_vector is None:
        return []
    total = sum((vector for _, vector in vectors), first_vector.astype(np.float64))
    return [pa.record_batch({"shard": [shard_no], "total": [total.tobytes()]})]
