"""Tests that tasks receive texts in batches of bounded size."""

import pyarrow as pa
from pyspark.sql import functions as F

from equity_engine.llm.batches import SLICE_BYTES, bounded_slices, map_texts


def test_bounded_slices_preserve_whole_texts_in_order():
    texts = pa.array(["aaa", None, "b" * 20, "", "cc", "dd", "ee", "ff"])
    assert [len(texts[text_slice]) for text_slice in bounded_slices(texts, 5)] == [
        3,
        2,
        3,
    ]


def test_arrow_batch_size_stays_near_slice_limit(spark):
    def get_batch_bytes(texts: pa.Array) -> list[int]:
        return [texts.nbytes] * len(texts)

    batch_sizes = map_texts(
        get_batch_bytes,
        F.repeat(F.col("id").cast("string"), 2_000),
        "long",
        slice_bytes=1 << 30,
    )
    assert (
        spark.range(3_000, numPartitions=1).select(F.max(batch_sizes)).first()[0]
        < 1.1 * SLICE_BYTES
    )
