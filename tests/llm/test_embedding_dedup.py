"""Tests for the pigeonhole similarity join against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from equity_engine.llm.embedding_dedup import _BlockingLayout, find_near_duplicates
from tests.comparison import to_sorted_tuples
from tests.llm.corpora import (
    brute_force_connected_components,
    vectors,
    add_extra_columns,
)


def make_clustered_embeddings(width: int) -> np.ndarray:
    """Build clusters with cosine similarities on both sides of 0.9, near and exact duplicates, and a long chain."""
    rng = np.random.default_rng(width)
    clusters = np.repeat(rng.normal(size=(40, width)), 6, axis=0) + rng.normal(
        0, 0.33, (240, width)
    )
    duplicates = (
        rng.normal(size=width)
        + rng.normal(0, 1e-5, (120, width)) * (np.arange(120) % 4 > 0)[:, None]
    )
    chain = np.zeros((12, width))
    chain[:, 0], chain[:, 1] = np.cos(0.4 * np.arange(12)), np.sin(0.4 * np.arange(12))
    return rng.permutation(
        np.concatenate([clusters * rng.uniform(0.1, 9, (240, 1)), duplicates, chain])
    ).astype(np.float32)


@pytest.mark.parametrize(
    ("width", "sizes"),
    [(64, {"cell_rows": 50}), (21, {"cell_rows": 60, "sample_rows": 128})],
)
def test_blocking_finds_each_similar_pair_exactly_once(spark, width, sizes):
    embeddings = make_clustered_embeddings(width)
    unit_vectors = (
        embeddings.astype(float)
        / np.linalg.norm(embeddings.astype(float), axis=1)[:, None]
    )
    expected = brute_force_connected_components(
        dict(enumerate(unit_vectors)), lambda left, right: left @ right >= 0.9
    )
    assert to_sorted_tuples(
        find_near_duplicates(
            vectors(spark, enumerate(embeddings.tolist())).repartition(3), **sizes
        )
    ) == [
        (vec_id, degree, component, vec_id == component)
        for vec_id, (component, degree) in expected.items()
    ]


def test_block_distance_budgets_keep_all_similar_pairs_with_few_false_positives():
    rng = np.random.default_rng(0)
    layout = _BlockingLayout(64, 0.9, 8, seed=0)

    def is_candidate_pair(left, right):
        squared_diffs = np.square(
            layout.points(left).astype(int) - layout.points(right)
        )
        return np.any(
            [
                squared_diffs[:, block].sum(axis=1) <= budget
                for block, budget in zip(layout.blocks, layout.budgets)
            ],
            0,
        )

    # Worst-case pairs lie exactly at the threshold, with their distance spread evenly over the blocks.
    signs = rng.choice([-1.0, 1.0], (5_000, 64))
    rotated = 0.9 * signs + np.sqrt(1 - 0.81) * signs * np.tile([1, -1], 32)
    assert is_candidate_pair(
        signs @ layout.rotation.T, rotated @ layout.rotation.T
    ).all()
    assert (
        is_candidate_pair(
            rng.normal(size=(5_000, 64)), rng.normal(size=(5_000, 64))
        ).mean()
        < 0.02
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        *[[float("nan"), 1.0]] * 2,
        [float("inf"), 0.0],
    ]
    rows = [
        *[(0, [1.0, 0.0])] * 2,
        (1, [1e300, 1e299]),
        (2, [1e-300, 0.0]),
        (3, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = add_extra_columns(
        vectors(spark, [*rows, *enumerate(invalid_vectors, 4)], "double"),
        "node",
        "kept",
        "copies",
    )
    assert to_sorted_tuples(find_near_duplicates(vectors_df)) == [
        *[(0, 2, 0, True), (1, 2, 0, False), (2, 2, 0, False)],
        *((vec_id, 0, vec_id, True) for vec_id in range(3, 13)),
    ]
    assert find_near_duplicates(vectors(spark, [])).collect() == []
