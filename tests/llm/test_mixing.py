"""Test source mixing targets against a brute-force reference and check the rounding guarantees."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from equity_engine.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from equity_engine.workspace import create_small_df
from tests.comparison import to_sorted_tuples
from tests.llm.corpora import add_extra_columns

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_mixing_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        remaining_budget, uncapped = (
            1.5 * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source in uncapped
            if allocations[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "é", "\U0001f600", "～", None],
        [40, 9, 3, 12, 6, 20, 10],
        k=1_500,
    )
    rows = [
        (doc_id, source, "word\t" * rng.randint(1, 60))
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (2_000, "hot", None),
        (2_001, "blank", " \n"),
        (None, "hot", "no id"),
        *[(2_002, "hot", "the same row")] * 2,
    ]
    return add_extra_columns(
        create_small_df(spark, rows + edge_cases, DOCUMENTS_SCHEMA),
        "size",
        "target",
        "copies",
        "copy",
        "rate",
    )


@pytest.fixture(scope="module")
def weights(docs):
    return assign_cyclic_weights(docs.repartition(3), (3, 1, 2))


@pytest.fixture(scope="module")
def plan(docs, weights):
    return plan_mix(docs, weights, fan_in=9)


def test_weights_cycle_in_code_point_order_with_nulls_last(weights):
    sorted_sources = ["B", "a", "blank", "hot", "é", "～", "\U0001f600", None]
    assert dict(weights.collect()) == dict(zip(sorted_sources, [3, 1, 2] * 3))


def test_source_totals_are_within_half_a_document_of_target(plan, docs, weights):
    rows = plan.collect()
    rows_by_source = {
        source: [row for row in rows if row.source == source]
        for source, _ in weights.collect()
    }
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = reference_mixing_targets(sizes, dict(weights.collect()))
    assert len(rows) == docs.count() and {row.copies for row in rows} == {0, 1, 2}
    for source, source_rows in rows_by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            abs(row.copies - row.target / row.source_size) < 1
            for row in source_rows
            if row.size
        )


def test_sampling_is_independent_of_partitioning(plan, docs, weights):
    assert to_sorted_tuples(
        plan_mix(docs.repartition(5), weights, fan_in=9)
    ) == to_sorted_tuples(plan)


def test_sampling_probability_is_independent_of_document_length(spark, plans_of):
    docs = spark.range(8_000).select(
        F.col("id").alias("doc_id"),
        F.lit("s").alias("source"),
        F.repeat(F.lit("w "), 1 + F.col("id") % 2 * 49).alias("text"),
    )
    weights = create_small_df(spark, [("s", 1.0)], WEIGHTS_SCHEMA)
    mix_plans = []

    def sample_documents(seed: int):
        mix_plans.append(plan_mix(docs, weights, budget=0.3, seed=seed))
        return apply_mix(docs, mix_plans[-1])

    assert not re.search(
        "Python|Arrow|Cartesian", plans_of(lambda: sample_documents(0))
    )
    sample_documents(1)
    assert [
        rate for _, rate in to_sorted_tuples(mix_plans[0].groupBy("size").avg("copies"))
    ] == pytest.approx([0.3, 0.3], abs=0.025)
    assert to_sorted_tuples(mix_plans[0]) != to_sorted_tuples(mix_plans[1])


def test_apply_mix_replicates_rows_according_to_plan(plan, docs):
    mixed_df = apply_mix(docs, plan)
    assert mixed_df.columns == docs.columns
    assert to_sorted_tuples(mixed_df.groupBy("doc_id").count()) == to_sorted_tuples(
        plan.filter("copies > 0").groupBy("doc_id").sum("copies")
    )


def test_excludes_unweighted_sources_and_handles_empty_input(spark):
    docs = create_small_df(
        spark, [(1, "a", "x y"), (2, "b", "z"), (3, "c", "z")], DOCUMENTS_SCHEMA
    )
    weights = create_small_df(
        spark, [("a", 1.0), ("c", float("nan")), ("absent", 9.0)], WEIGHTS_SCHEMA
    )
    assert to_sorted_tuples(plan_mix(docs, weights)["target", "taken"]) == [
        (0, 0),
        (0, 0),
        (4, 4),
    ]
    empty_df = docs.limit(0)
    assert (
        apply_mix(
            empty_df, plan_mix(empty_df, assign_cyclic_weights(empty_df, [1]))
        ).collect()
        == []
    )
