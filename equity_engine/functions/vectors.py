"""Built-in transformations for feature and label arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_length(vector: Column) -> Column:
    """L2-normalize a vector, leaving the zero vector unchanged."""

    def normalize(sum_squares: Column) -> Column:
        return F.when(
            sum_squares > 0, F.transform(vector, lambda x: x / F.sqrt(sum_squares))
        ).otherwise(vector)

    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x, normalize)


def signed_log(vector: Column) -> Column:
    """Apply sign(x) * ln(1 + |x|) element-wise to compress outliers while preserving zeros and signs."""
    return F.transform(vector, lambda x: F.signum(x) * F.log1p(F.abs(x)))
