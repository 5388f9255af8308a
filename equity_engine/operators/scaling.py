"""Scale features by their interquartile range (IQR), with a fit step and a reusable transform."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_engine.functions.columns import column
from equity_engine.functions.numbers import nan_to_null
from equity_engine.operators.quantiles import QUARTILES, select_quantiles
from equity_engine.workspace import create_small_df

# Default rank error allowed for a quartile, as a fraction of the row count.
DEFAULT_TOLERANCE = 1e-4

_QUARTILES_METADATA_KEY = "quartiles"


@dataclass(frozen=True)
class Quartiles:
    """The first and third quartiles of each feature, in model input order."""

    features: tuple[str, ...]
    q1: tuple[float, ...]
    q3: tuple[float, ...]

    def spread(self, feature: str) -> float:
        """Return the feature's interquartile range, Q3 - Q1."""
        index = self.features.index(feature)
        return self.q3[index] - self.q1[index]

    def scaled(self, feature: str) -> Column:
        """Return (x - Q1) / (Q3 - Q1) without clipping, or 0 if the value is missing or the IQR is 0."""
        iqr = self.spread(feature)
        if iqr == 0:
            return F.lit(0.0)
        shifted = (
            nan_to_null(column(feature).cast("double"))
            - self.q1[self.features.index(feature)]
        )
        return F.coalesce(shifted / iqr, F.lit(0.0))

    def vector(self) -> Column:
        """Return all scaled features as one array, resolving columns by name."""
        return F.array(*map(self.scaled, self.features))

    def apply(self, df: DataFrame) -> DataFrame:
        """Scale each feature and store its quartiles in the column metadata. Float columns stay single precision."""
        self.require_features(df)
        float_cols = {name for name, data_type in df.dtypes if data_type == "float"}
        feature_metadata = {
            name: {_QUARTILES_METADATA_KEY: [q1, q3]}
            for name, q1, q3 in zip(self.features, self.q1, self.q3)
        }

        def scale_column(name: str) -> Column:
            return (
                self.scaled(name)
                .cast("float" if name in float_cols else "double")
                .alias(name, metadata=feature_metadata[name])
            )

        return df.select(
            *(
                scale_column(name) if name in feature_metadata else column(name)
                for name in df.columns
            )
        )

    def require_features(self, df: DataFrame) -> None:
        """Raise a ``ValueError`` listing any feature columns missing from ``df``."""
        if missing_features := [
            name for name in self.features if name not in df.columns
        ]:
            raise ValueError(f"The data lacks the features {missing_features}")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the quartiles as a DataFrame for saving, with one row per feature."""
        records = zip(range(len(self.features)), self.features, self.q1, self.q3)
        return create_small_df(
            spark, records, "feature_no int, feature string, q1 double, q3 double"
        )

    @classmethod
    def of_scaled(cls, df: DataFrame) -> "Quartiles":
        """Read the quartiles that ``apply`` stored in the column metadata of ``df``."""
        records = [
            (field.name, *field.metadata[_QUARTILES_METADATA_KEY])
            for field in df.schema
            if _QUARTILES_METADATA_KEY in field.metadata
        ]
        if not records:
            raise ValueError("No column carries the quartiles that it was scaled with")
        return cls(*zip(*records))


def fit_quartiles(
    df: DataFrame, features: Sequence[str], tolerance: float = DEFAULT_TOLERANCE
) -> Quartiles:
    """Compute each feature's quartiles without interpolation. Both default to 0 for a feature with no values."""
    quantiles = select_quantiles(df, features, QUARTILES, tolerance=tolerance)
    values = {
        (quantile.column, quantile.fraction): quantile.value for quantile in quantiles
    }
    q1, q3 = (
        tuple(values.get((name, fraction), 0.0) for name in features)
        for fraction in QUARTILES
    )
    return Quartiles(tuple(features), q1, q3)
