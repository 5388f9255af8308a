"""In-place updates of caller-owned Parquet tables and the clean table derived from them."""

from functools import partial
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_engine.functions.numbers import nan_to_null
from equity_engine.operators.features import DEFAULT_SPEC, FeatureSpec
from equity_engine.plans.ingestion import ingest, read_runs_and_responses
from equity_engine.plans.preparation import CLEAN, prepare
from equity_engine.schemas import KINDS
from equity_engine.sources.providers import LoggedProvider, Provider
from equity_engine.sources.tables import read_raw_tables
from equity_engine.workspace import (
    map_concurrently,
    new_scratch_path,
    scratch_space,
    create_small_df,
)

_REPORT_MEASURES = ("close_price", "total_assets", "operating_cash_flow", "revenue")
_REPORT_SCHEMA = "cycle_no int, table_name string, total_rows bigint, missing_figures bigint, figure_sum double"


def run_cycle(
    runs: DataFrame, provider: Provider, folder: str, spec: FeatureSpec = DEFAULT_SPEC
) -> None:
    """Merge the runs into the four raw tables at ``<folder>/<kind>``, then overwrite ``<folder>/clean``."""
    ingest(runs.sparkSession, runs, provider, folder)
    prepare(runs.sparkSession, folder, folder, spec)


def as_others_see_it(
    spark: SparkSession, folder: str, name: str
) -> tuple[int, int, float]:
    """Read a table as plain Parquet and return its row count and its main measure's missing count and absolute sum."""
    df = spark.read.parquet(join(folder, name))
    measure = nan_to_null(
        F.col(next(column for column in _REPORT_MEASURES if column in df.columns))
    )
    abs_sum = F.coalesce(F.sum(F.abs(measure)), F.lit(0.0))
    return tuple(df.agg(F.count("*"), F.count_if(measure.isNull()), abs_sum).first())


def ingest_in_place(
    spark: SparkSession, data_dir: str, second_cycle_from: str = "2024-04-01"
) -> DataFrame:
    """Ingest earlier, later, then all runs into table copies, profiling them as plain Parquet after each cycle."""
    (runs_df, responses_df), raw_tables = read_runs_and_responses(
        spark, data_dir
    ), read_raw_tables(spark, data_dir)
    is_before_cutoff = F.col("started_at") < F.lit(second_cycle_from).cast(
        "timestamp_ntz"
    )
    report_rows = []
    with scratch_space(spark):
        folder = new_scratch_path(spark, "lake")
        map_concurrently(
            spark,
            lambda kind: raw_tables[kind].write.parquet(join(folder, kind)),
            KINDS,
        )
        for cycle_no, cycle_runs_df in enumerate(
            (
                runs_df.filter(is_before_cutoff),
                runs_df.filter(~is_before_cutoff),
                runs_df,
            ),
            start=1,
        ):
            run_cycle(cycle_runs_df, LoggedProvider(responses_df), folder)
            stats_by_table = map_concurrently(
                spark, partial(as_others_see_it, spark, folder), (*KINDS, CLEAN)
            )
            report_rows += [
                (cycle_no, name, *stats) for name, stats in stats_by_table.items()
            ]
    return create_small_df(spark, report_rows, _REPORT_SCHEMA)
