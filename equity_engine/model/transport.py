"""Helpers for transferring numeric data between Spark, Arrow and NumPy."""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

# Model size depends on the feature count, not the row count. Every model is checked against this
# limit before it is collected or broadcast. The default is 2 GB of doubles, about 300 features.
MAX_PARAMETERS_SETTING = "spark.equityEngine.maxModelParameters"
DEFAULT_MAX_PARAMETERS = 256 << 20


def check_model_size(spark: SparkSession, n_parameters: int) -> None:
    """Raise ValueError if the parameter count exceeds the configured limit for a single process."""
    limit = int(spark.conf.get(MAX_PARAMETERS_SETTING, str(DEFAULT_MAX_PARAMETERS)))
    if n_parameters > limit:
        raise ValueError(
            f"{n_parameters} parameters exceed the limit of {limit} in {MAX_PARAMETERS_SETTING}"
        )


def broadcast_parameters(spark: SparkSession, parameters: np.ndarray) -> Broadcast:
    """Validate the size of a parameter vector and broadcast it."""
    check_model_size(spark, parameters.size)
    return spark.sparkContext.broadcast(parameters)


def to_matrix(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a NumPy matrix."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), -1 if len(list_array) else 0)
    )


def to_arrays(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.ListArray:
    """Build an Arrow list column from the rows of a matrix, or from flat values split by ``lengths``."""
    lengths = np.full(len(values), values.shape[1]) if lengths is None else lengths
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values.ravel()
    )
