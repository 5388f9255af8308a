"""Export feature rows for model development as samples, train/test splits and batches."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_engine.functions.dates import epoch_to_date, format_date
from equity_engine.functions.vectors import signed_log, unit_length
from equity_engine.model.registry import load_latest_quartiles
from equity_engine.operators.features import DEFAULT_SPEC
from equity_engine.operators.joins import union_by_name
from equity_engine.operators.quantiles import select_quantile
from equity_engine.operators.samples import (
    TEST,
    TEST_FRACTION,
    TRAIN,
    assign_batches,
    to_exact_fraction,
    map_samples,
    random_split,
    get_split_label,
    with_samples,
)
from equity_engine.operators.scaling import Quartiles, fit_quartiles
from equity_engine.plans.preparation import (
    build_feature_table,
    stored_feature_rows,
    temporary_feature_rows,
)
from equity_engine.schemas import TIME_FEATURE, LABEL
from equity_engine.sources.tables import Table
from equity_engine.workspace import (
    run_concurrently,
    map_concurrently,
    new_scratch_path,
    create_small_df,
)


def export_samples(
    rows: DataFrame,
    quartiles: Quartiles,
    table: Table,
    label_columns: Sequence[str] = (LABEL,),
) -> DataFrame:
    """Write feature and label arrays for a saved model, with the element ``names`` in each column's metadata."""
    return table.replace(
        with_samples(rows, quartiles, label_columns).select(
            TIME_FEATURE,
            "cik",
            F.col("features").alias(
                "features", metadata={"names": list(quartiles.features)}
            ),
            F.col("labels").alias("labels", metadata={"names": list(label_columns)}),
        )
    )


def assemble_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble samples in the latest model's feature order, scaled with its saved quartiles."""
    table = Table(spark, new_scratch_path(spark, "samples"))
    return export_samples(
        build_feature_table(spark, data_dir),
        load_latest_quartiles(spark, data_dir),
        table,
    )


def transform_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale samples with exact quartiles, L2-normalize the features and apply a signed log to the labels."""
    features_df = stored_feature_rows(spark, data_dir)
    samples_df = with_samples(
        features_df,
        fit_quartiles(
            features_df, DEFAULT_SPEC.feature_names(features_df), tolerance=0
        ),
    )
    return map_samples(samples_df, unit_length, signed_log).select(
        LABEL, "features", "labels"
    )


def write_sides(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows to the ``train`` and ``test`` tables by their ``split`` column and return the union of both tables."""

    def write_split(split_name: str) -> DataFrame:
        return Table(rows.sparkSession, folder, split_name).replace(
            rows.filter(F.col("split") == split_name)
        )

    return union_by_name(
        map_concurrently(rows.sparkSession, write_split, (TRAIN, TEST)).values()
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Return a reproducible random train/test split of the feature rows, with exact split sizes."""
    with temporary_feature_rows(spark, data_dir) as features_df:
        return write_sides(
            random_split(features_df, seed, test_fraction).rows,
            new_scratch_path(spark, "split"),
        )


def split_by_time(
    rows: DataFrame, folder: str, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Hold out the latest days for testing and scale both splits with quartiles fitted on the training split.

    All rows for a day stay in the same split. Writes the tables ``train``, ``test``, ``cut`` and ``quartiles``.
    """
    spark = rows.sparkSession
    quantile = select_quantile(rows, TIME_FEATURE, 1 - to_exact_fraction(test_fraction))
    cutoff = quantile.value if quantile else None
    is_train = F.col(TIME_FEATURE) <= F.lit(cutoff)
    quartiles = fit_quartiles(
        rows.filter(is_train), DEFAULT_SPEC.feature_names(rows), tolerance=0
    )
    trade_date = format_date(epoch_to_date(F.col(TIME_FEATURE))).alias("trade_date")
    split_df = rows.select(trade_date, get_split_label(is_train).alias("split"), "*")
    return run_concurrently(
        spark,
        partial(write_sides, quartiles.apply(split_df), folder),
        partial(Table(spark, folder, "quartiles").replace, quartiles.to_frame(spark)),
        partial(
            Table(spark, folder, "cut").replace,
            create_small_df(spark, [(cutoff,)], f"{TIME_FEATURE} double"),
        ),
    )[0]


def time_split_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feature rows chronologically and scale them without leakage from the test set."""
    with temporary_feature_rows(spark, data_dir) as features_df:
        return split_by_time(features_df, new_scratch_path(spark, "time_split"))


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the feature rows to batches of 64, reshuffling for each of three epochs."""
    return assign_batches(stored_feature_rows(spark, data_dir), epochs=3)
