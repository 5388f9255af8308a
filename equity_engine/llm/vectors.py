"""Shared utilities for embedding operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one ``vec_id, embedding`` row per id. The embedding is null unless all its components are finite.

    Rows with a null id are dropped. If an id has several valid vectors, the lexicographically smallest is kept.
    """
    is_valid = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        embeddings.filter(F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.when(is_valid, F.col("embedding"))).alias("embedding"))
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the length of the longest."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
