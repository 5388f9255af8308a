"""Test exact top-k search against brute-force pairwise scoring."""

import numpy as np
import pytest

from equity_engine.llm.top_k import ImpactIndex, quantize_embeddings, search
from tests.comparison import to_sorted_tuples
from tests.llm.corpora import vectors, add_extra_columns

RNG = np.random.default_rng(0)
MATRICES = {
    "dense": RNG.normal(0, 32, (2_000, 64)),
    "ties": RNG.integers(-1, 2, (500, 3)),
    "sparse": RNG.exponential(80, (1_000, 100)) * (RNG.random((1_000, 100)) < 0.05),
    "heavy tails": RNG.standard_cauchy((500, 8)).clip(-1e4, 1e4) * 1e5,
    "zeros": np.zeros((20, 4)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_index_returns_exact_top_k(name):
    matrix = MATRICES[name].astype(np.int64)
    index = ImpactIndex(matrix)
    for query in (*matrix[:25], *-matrix[:25]):
        scores = matrix @ query
        expected = np.argsort(-scores, kind="stable")[:5]
        assert [part.tolist() for part in index.best(query, 5)] == [
            expected.tolist(),
            scores[expected].tolist(),
        ]


def test_pruning_skips_postings_and_most_rescoring(monkeypatch):
    matrix = MATRICES["dense"].astype(np.int64)
    postings_read = []
    index = ImpactIndex(matrix)
    original_read = index._read
    monkeypatch.setattr(
        index,
        "_read",
        lambda *args: postings_read.append((args[2] - args[1]).sum())
        or original_read(*args),
    )
    candidate_counts = [len(index.possible_members(query, 5)) for query in matrix[:20]]
    assert np.mean(candidate_counts) < 0.25 * len(matrix) and sum(
        postings_read
    ) / 20 < 0.9 * len(index.rows)


def test_search_across_shards_and_blocks_matches_brute_force(spark):
    matrix = np.concatenate(
        [
            RNG.normal(0, 0.1, (200, 6)).astype(np.float32),
            np.full((100, 6), 0.25, np.float32),
        ]
    )
    quantized_df = quantize_embeddings(vectors(spark, enumerate(matrix.tolist())))
    quantized_matrix = np.floor(matrix.astype(float) * 256)
    expected = []
    for query_id in range(0, 300, 10):
        top_k = sorted(
            (-int(quantized_matrix[query_id] @ vector), vec_id)
            for vec_id, vector in enumerate(quantized_matrix)
            if vec_id != query_id
        )[:5]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    assert (
        to_sorted_tuples(
            search(
                quantized_df.filter("vec_id % 10 = 0"),
                quantized_df,
                shard_rows=40,
                block_rows=7,
            )
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1e30, 1.0],
    ]
    rows = [
        (0, [1.0, -0.001]),
        *[(1, [-1.0, 0.0])] * 2,
        (2, []),
        (3, [0.5]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 4),
    ]
    quantized_df = quantize_embeddings(
        add_extra_columns(vectors(spark, rows), "vector", "score", "shard")
    )
    assert to_sorted_tuples(
        search(quantized_df.filter("vec_id IN (0, 4, 5)"), quantized_df)
    ) == [(0, 1, 3, 32768), (0, 2, 2, 0), (0, 3, 1, -65536)]
    assert (
        search(quantized_df, quantized_df.limit(0)).collect()
        == search(quantized_df.limit(0), quantized_df).collect()
        == []
    )
