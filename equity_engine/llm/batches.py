"""Helpers for splitting Arrow text batches into size-bounded slices and tokenizing them on executors."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 3 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch, in order: word ``i`` is ``distinct[codes[i]]``, from text ``owners[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    def total(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum the per-word ``values`` for each text, or count its words if ``values`` is omitted."""
        return np.bincount(self.owners, values, self.n_texts)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    text_indices = pc.list_parent_indices(word_lists)
    is_word = pc.not_equal(words, "")
    encoded = words.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_indices.filter(is_word).to_numpy(),
        len(texts),
    )


def bounded_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous slices of whole texts, each exceeding ``slice_bytes`` by at most one text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.unique((lengths.cumsum() - lengths) // slice_bytes, return_index=True)[
        1
    ]
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``SLICE_BYTES`` unless it is already configured.

    Spark's default suits numeric data. Text batches reach tens of megabytes, with several copies held
    off-heap on the executor. The setting is not restored because results are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(SLICE_BYTES))


def map_texts(
    func: Callable[[pa.Array], pa.Array | list],
    text: Column,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF that returns one value per text.

    ``func`` receives size-bounded slices to limit its memory usage. Invalid UTF-8 is first replaced with U+FFFD.
    """
    limit_arrow_batch_size(SparkSession.active())
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    @F.arrow_udf(data_type)
    def map_slices(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(texts[chunk]), arrow_type)
            for chunk in bounded_slices(texts, slice_bytes)
        ]
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return map_slices(F.make_valid_utf8(text.cast("string")))


def broadcast_with_classes(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-bounded object with its class definitions, since this package is not installed on executors."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
