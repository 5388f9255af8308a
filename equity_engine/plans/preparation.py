"""Data preparation: build features from the raw tables and scale them into the training table."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import partial
from posixpath import join
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_engine.operators.features import (
    DEFAULT_SPEC,
    FeatureSpec,
    RawTables,
    get_affected_feature_rows,
    combine_statements,
    feature_rows,
    prune_statement_columns,
)
from equity_engine.operators.fundamentals import current_fundamentals
from equity_engine.operators.merging import merge_rows
from equity_engine.operators.point_in_time import as_of_features
from equity_engine.operators.samples import Split, random_split
from equity_engine.operators.scaling import DEFAULT_TOLERANCE, Quartiles, fit_quartiles
from equity_engine.plans.ingestion import ingest_logged_runs
from equity_engine.schemas import STATEMENT_KINDS
from equity_engine.sources.tables import Table, read_raw_tables, read_table
from equity_engine.workspace import (
    run_concurrently,
    materialize,
    new_scratch_path,
    repartition_if_small,
    working_copy,
)

CLEAN = "clean"

# Optional struct column in the clean table that holds the unscaled values of selected columns.
UNSCALED = "unscaled"


class CleanTable(NamedTuple):
    """Scaled feature rows and the quartiles used to scale them."""

    rows: DataFrame
    quartiles: Quartiles

    def split(self, seed: int) -> Split:
        """Return the random split shared by all training jobs that use ``seed``."""
        return random_split(self.rows, seed, ignore=[UNSCALED])


def spread_feature_rows(
    spark: SparkSession, raw_folder: str, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build the feature rows for expensive single-pass jobs, repartitioning small inputs."""
    return repartition_if_small(feature_rows(read_raw_tables(spark, raw_folder), spec))


def stored_feature_rows(
    spark: SparkSession, raw_folder: str, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """Materialize the feature rows so that multi-pass jobs do not recompute them."""
    return materialize(spread_feature_rows(spark, raw_folder, spec), "features")


def temporary_feature_rows(
    spark: SparkSession, raw_folder: str, spec: FeatureSpec = DEFAULT_SPEC
) -> AbstractContextManager[DataFrame]:
    """Like ``stored_feature_rows``, but scoped to a ``with`` block."""
    return working_copy(spread_feature_rows(spark, raw_folder, spec), "features")


def scale_features(
    features_df: DataFrame,
    spec: FeatureSpec = DEFAULT_SPEC,
    tolerance: float = DEFAULT_TOLERANCE,
    keep_unscaled: Sequence[str] = (),
) -> CleanTable:
    """Fit quartiles on materialized rows (exact if ``tolerance`` is 0) and scale the features but not the labels."""
    quartiles = fit_quartiles(features_df, spec.feature_names(features_df), tolerance)
    unscaled_df = (
        features_df.withColumn(UNSCALED, F.struct(*keep_unscaled))
        if keep_unscaled
        else features_df
    )
    return CleanTable(quartiles.apply(unscaled_df), quartiles)


def prepare(
    spark: SparkSession,
    raw: str | RawTables,
    clean_folder: str,
    spec: FeatureSpec = DEFAULT_SPEC,
    *,
    tolerance: float = DEFAULT_TOLERANCE,
    keep_unscaled: Sequence[str] = (),
) -> CleanTable:
    """Rebuild ``<clean_folder>/clean`` and ``<clean_folder>/quartiles`` from the raw tables or their folder path.

    Each scaled column also stores its quartiles as metadata, so the data and quartiles always stay in sync.
    """
    raw_tables = read_raw_tables(spark, raw) if isinstance(raw, str) else raw
    clean_table, quartiles_table = (
        Table(spark, clean_folder, name) for name in (CLEAN, "quartiles")
    )
    with working_copy(
        repartition_if_small(feature_rows(raw_tables, spec)), "features"
    ) as unscaled_df:
        scaled_df, quartiles = scale_features(
            unscaled_df, spec, tolerance, keep_unscaled
        )
        written_df, _ = run_concurrently(
            spark,
            partial(clean_table.replace, scaled_df),
            lambda: quartiles_table.replace(quartiles.to_frame(spark)),
        )
    return CleanTable(written_df, quartiles)


def read_clean_table(spark: SparkSession, clean_folder: str) -> CleanTable:
    """Read the clean table last written by ``prepare``, along with its quartiles."""
    scaled_df = read_table(spark, clean_folder, CLEAN)
    return CleanTable(scaled_df, Quartiles.of_scaled(scaled_df))


def extend_features(
    table: Table, raw_tables: RawTables, inserted_dfs: RawTables, tag: str | None = None
) -> DataFrame:
    """Incrementally append features for newly inserted raw rows, so that the table matches a full rebuild."""
    return merge_rows(table, get_affected_feature_rows(raw_tables, inserted_dfs), tag)


def join_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the balance sheet, cash flow and income statements by company and year, leaving values unchanged."""
    return combine_statements(
        prune_statement_columns(read_raw_tables(spark, data_dir, STATEMENT_KINDS))
    )


def latest_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest statements as one numeric row with no missing values."""
    return current_fundamentals(read_raw_tables(spark, data_dir, STATEMENT_KINDS))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unscaled features by joining each closing price to its company's statements for the same year."""
    return feature_rows(read_raw_tables(spark, data_dir))


def feature_table_float32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature rows in single precision, where rounding makes more of them duplicates."""
    return feature_rows(
        read_raw_tables(spark, data_dir), FeatureSpec(precision="float32")
    )


def feature_table_custom_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature rows that keep the key columns, volume and vwap, and drop cik and preferred stock."""
    keyed_spec = FeatureSpec(keep_keys=("symbol", "trade_date", "calendar_year"))
    spec = keyed_spec.keeping("volume", "vwap").dropping("cik", "preferred_stock")
    return feature_rows(read_raw_tables(spark, data_dir), spec)


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table, scaling each feature by its interquartile range and leaving the close unchanged."""
    return prepare(spark, data_dir, new_scratch_path(spark, "clean")).rows


def training_table_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table using exact quartiles."""
    return prepare(spark, data_dir, new_scratch_path(spark, "clean"), tolerance=0).rows


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each closing price to the latest statements that were public as of its trade date."""
    return Table(spark, new_scratch_path(spark, "point_in_time")).replace(
        as_of_features(read_raw_tables(spark, data_dir))
    )


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table, ingest all runs, and return the rows added by an incremental refresh."""
    folder = new_scratch_path(spark, "refresh")
    raw_folder = join(folder, "raw")
    table = Table(spark, folder, "features")
    inserted_dfs, _ = run_concurrently(
        spark,
        partial(ingest_logged_runs, spark, data_dir, raw_folder),
        lambda: table.replace(build_feature_table(spark, data_dir)),
    )
    return extend_features(table, read_raw_tables(spark, raw_folder), inserted_dfs)
