"""Tests for connected components, within a task and across tasks."""

import numpy as np

from equity_engine.llm.components import (
    PARTIAL_COMPONENTS_SCHEMA,
    PartialComponents,
    merge_partial_components,
)
from equity_engine.workspace import create_small_df
from tests.comparison import to_sorted_tuples
from tests.llm.corpora import brute_force_connected_components


def test_partial_components_count_edges_and_merge_endpoints():
    rng = np.random.default_rng(0)
    edges = {
        (min(pair), max(pair))
        for pair in rng.integers(0, 120, (100, 2)).tolist()
        if pair[0] != pair[1]
    }
    components = PartialComponents(np.arange(120), np.ones(120, np.int64))
    for edge_batch in np.array_split(rng.permutation(sorted(edges)), 4):
        components.add(*edge_batch.T)
    expected = brute_force_connected_components(
        {node: node for node in range(120)}, lambda *pair: pair in edges
    )
    assert list(zip(components.roots, components.n_links)) == list(expected.values())


def test_shuffled_chain_and_star_graph_each_merge_into_one_component(spark):
    chain = np.random.default_rng(0).permutation(200).tolist()
    edges = [*zip(chain, chain[1:]), *((leaf, 9_999) for leaf in range(1_000, 1_500))]
    partial_components_df = create_small_df(
        spark,
        (row for src, dst in edges for row in [(src, 1, dst), (dst, 1, dst)]),
        PARTIAL_COMPONENTS_SCHEMA,
    )
    assert to_sorted_tuples(merge_partial_components(partial_components_df)) == [
        *((node, 1 if node in (chain[0], chain[-1]) else 2, 0) for node in range(200)),
        *((leaf, 1, 1_000) for leaf in range(1_000, 1_500)),
        (9_999, 500, 1_000),
    ]
