"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import functions as F

from equity_engine.model.shards import Shards
from equity_engine.operators import joins, merging
from equity_engine.operators.features import FeatureSpec, feature_rows
from equity_engine.operators.joins import join_skewed, build_key_filter
from equity_engine.operators.merging import find_candidate_matches
from equity_engine.operators.point_in_time import as_of_features
from equity_engine.plans import (
    audits,
    datasets,
    evaluation,
    forecasting,
    ingestion,
    preparation,
)
from equity_engine.sources.calls import plan_calls, resolve_call_outcomes
from equity_engine.sources.tables import read_table
from equity_engine.workspace import materialize
from tests.builders import make_bar, make_raw_tables, make_statement

# These settings make Spark plan a few thousand rows as it would terabytes of data.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture(autouse=True)
def as_if_huge(spark):
    for name, value in LARGE_SCALE_CONFIG.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_SCALE_CONFIG:
        spark.conf.unset(name)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_feature_table_prunes_bar_columns_and_avoids_python_udfs(
    spark, odd_dir, plan_of
):
    plan = plan_of(preparation.build_feature_table(spark, odd_dir))
    assert (
        "ReadSchema: struct<symbol:string,trade_date:string,close_price:double>" in plan
    )
    assert not re.search("filing_link|Python|Arrow|Broadcast", plan)


@pytest.mark.parametrize(
    "query",
    [
        preparation.latest_fundamentals,
        preparation.join_statements,
        audits.bar_loss_report,
        audits.restatement_history,
        audits.lookahead_audit,
        audits.approx_quartiles_by_year,
        datasets.epoch_batches,
        evaluation.compare_model_versions,
        evaluation.run_test_metrics,
        forecasting.backtest_forecasts,
    ],
)
def test_plan_avoids_single_partition_cross_join_and_forced_broadcast(
    spark, odd_dir, plan_of, query
):
    assert not re.search(
        "SinglePartition|Cartesian|Broadcast|BatchEvalPython",
        plan_of(query(spark, odd_dir)),
    )


def test_call_outcomes_prune_payloads_and_limit_rows_before_shuffle(
    spark, odd_dir, plan_of
):
    runs, responses = ingestion.read_runs_and_responses(spark, odd_dir)
    plan = plan_of(resolve_call_outcomes(plan_calls(runs), responses))
    assert (
        "payload" not in plan
        and "EqualTo(asked_period,annual)" in plan
        and "row_number(), 4, Partial" in plan
    )


def test_small_load_does_not_shuffle_target_table(spark, odd_dir, plan_of):
    stock_df = read_table(spark, odd_dir, "stock")
    plan = plan_of(find_candidate_matches(stock_df, stock_df.where("symbol = 'ODD'")))
    assert "hashpartitioning" not in plan and "GreaterThanOrEqual(symbol,ODD)" in plan


@pytest.mark.parametrize(
    ("listed", "broadcast", "sign"),
    [(9, 9, " IN "), (1, 9, "Broadcast"), (1, 1, "SortMergeJoin")],
)
def test_key_filter_returns_same_rows_for_every_strategy(
    spark, monkeypatch, plan_of, listed, broadcast, sign
):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", listed)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast)
    filtered_df = build_key_filter(
        spark.range(3).selectExpr("nullif(id, 0) AS id"), "id"
    )(spark.range(9).selectExpr("-id AS other", "id"))
    assert sign in plan_of(filtered_df) and sorted(
        map(tuple, filtered_df.collect())
    ) == [(-2, 2), (-1, 1)]


def test_join_key_types_are_coerced_as_in_standard_join(spark):
    assert (
        join_skewed(
            spark.range(5).select(F.col("id").cast("int")), spark.range(9), ["id"]
        ).count()
        == 5
    )
    tables = make_raw_tables(
        spark, [make_bar(), make_bar(day="2021-06-01")], [make_statement()]
    )
    for kind in ("balance_sheet", "income"):
        tables[kind] = tables[kind].withColumn(
            "calendar_year", F.col("calendar_year").cast("int")
        )
    assert feature_rows(tables).count() == 1


def test_rows_are_scored_once_for_multiple_losses(spark, odd_dir, plan_of):
    assert (
        plan_of(evaluation.evaluate_custom_loss(spark, odd_dir)).count("predict(") == 1
    )


@pytest.mark.parametrize(
    "build",
    [
        feature_rows,
        lambda tables: feature_rows(
            tables, FeatureSpec(keep_keys=("symbol", "calendar_year"))
        ),
        as_of_features,
    ],
)
def test_skewed_symbol_is_split_across_tasks(spark, plan_of, build):
    tables = make_raw_tables(
        spark,
        [],
        [make_statement(str(i), accepted_date="2020-01-01") for i in range(100)],
    )
    tables["stock"] = spark.range(20_000, numPartitions=8).select(
        F.least("id", F.lit(99)).cast("string").alias("symbol"),
        F.format_string("2020-06-1%d", F.col("id") % 10).alias("trade_date"),
        F.sqrt("id").alias("close_price"),
    )
    features_df = build(tables)
    assert len(features_df.collect()) == 20_000
    assert "skew=true" in plan_of(features_df)


def test_skew_join_applies_between_aggregations_on_join_key(spark, plan_of):
    df = spark.range(20_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(99))
    )
    means_df = df.groupBy("key").agg(F.avg("id").alias("mean"))

    def uses_skew_join(joined_df) -> bool:
        deviations_df = joined_df.groupBy("key").agg(F.max(F.col("id") - F.col("mean")))
        deviations_df.collect()
        return "skew=true" in plan_of(deviations_df)

    assert uses_skew_join(join_skewed(df, means_df, ["key"]))
    assert not uses_skew_join(df.join(means_df, "key"))


def test_load_above_broadcast_limit_still_filters_target_table(spark, monkeypatch):
    monkeypatch.setattr(merging, "MAX_BROADCAST_HASHES", 1)
    assert sorted(
        find_candidate_matches(spark.range(1_000), spark.range(3)).collect()
    ) == [(0,), (1,), (2,)]


def test_shuffle_colocates_adjacent_days_and_spreads_symbol_year_across_partitions(
    spark,
):
    bars = [
        make_bar(day=f"2020-{n % 12 + 1:02}-{n % 25 + 1:02}", close=1 / n)
        for n in range(1, 2_000)
    ]
    df = feature_rows(make_raw_tables(spark, bars * 2, [make_statement()])).withColumn(
        "task", F.spark_partition_id()
    )
    partition_ids = df.toPandas().sort_values("epoch_seconds").task
    assert (
        len(partition_ids) == len(bars)
        and partition_ids.nunique() > 3
        and (partition_ids.diff() != 0).sum() <= 24
    )


def test_sample_hash_is_not_recomputed_in_filter(spark, plan_of):
    samples = spark.range(9).selectExpr(
        "array(double(id)) AS features", "array(sqrt(id)) AS labels"
    )
    with Shards(materialize(samples, "samples"), 2) as shards:
        plan = plan_of(shards._packed)
    assert "xxhash64" in plan and not re.search("Condition : .*xxhash64", plan)
