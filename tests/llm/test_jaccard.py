"""Test the partition-based Jaccard join against a brute-force pairwise comparison of shingle sets."""

from fractions import Fraction
from random import Random

import pyarrow as pa
import pytest

from equity_engine.llm.jaccard import drop_near_duplicates, cluster_similar_documents
from equity_engine.llm.segments import SegmentPartitioner
from equity_engine.llm.shingles import hashed_shingles, numbered_shingles
from equity_engine.workspace import create_small_df
from tests.comparison import to_sorted_tuples
from tests.llm.corpora import (
    make_documents,
    brute_force_connected_components,
    generate_words,
    add_extra_columns,
)


def shingle_set(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def make_corpus() -> list[str | None]:
    """Build near-duplicates of varied length and similarity, one large cluster, and texts sharing a long prefix."""
    rng = Random(0)
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "É b",
        "é b",
        "a a a a a a",
        "a a a a a a a a",
    ]
    for length in (3, 7, 12, 20, 33, 50, 80, 130, 200, 3_000):
        base = generate_words(rng, length)
        texts += [
            " ".join(base[: round(length * ratio)])
            for ratio in (1, 1, 0.93, 0.86, 0.84, 0.8, 0.72, 0.62)
        ]
    cluster_base = generate_words(rng, 120)
    passage = generate_words(rng, 60)
    for _ in range(90):
        texts.append(
            " ".join(
                rng.choice(passage) if rng.random() < 0.015 else word
                for word in cluster_base
            )
        )
    texts += [
        " ".join(passage + generate_words(rng, rng.randint(1, 14))) for _ in range(40)
    ]
    texts += [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(8, 14))) for _ in range(120)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"), [(4, 85, 4_000), (1, 70, 1)]
)
def test_clusters_match_brute_force(spark, width, percent, block_shingles):
    texts = make_corpus()
    shingle_sets = {
        doc_id: shingle_set(text, width) for doc_id, text in enumerate(texts)
    }
    expected = brute_force_connected_components(
        shingle_sets,
        lambda left, right: left
        and 100 * len(left & right) >= percent * len(left | right),
    )
    clusters_df = cluster_similar_documents(
        make_documents(spark, texts).repartition(3),
        width,
        percent / 100,
        block_shingles=block_shingles,
    )
    assert to_sorted_tuples(clusters_df) == [
        (doc_id, len(shingle_sets[doc_id]), *group)
        for doc_id, group in expected.items()
    ]


@pytest.mark.parametrize("shingles", [hashed_shingles, numbered_shingles])
def test_shingles_do_not_cross_document_boundaries(shingles):
    texts = make_corpus()[:120]
    actual = [set(row.tolist()) for row in shingles(pa.array(texts), 5)]
    expected = [shingle_set(text, 5) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "0.85", "1"])
def test_candidate_pairs_share_a_band_with_enough_segments(threshold):
    partitioner = SegmentPartitioner(1, Fraction(threshold))
    texts = pa.array([" ".join(map(str, range(size))) for size in range(150)])
    bands = partitioner.segments(texts).to_pylist()
    for size in range(1, 150):
        for smaller_size in (
            n for n in range(1, size + 1) if n >= size * partitioner.threshold
        ):
            [index_band] = [band for band in bands[smaller_size] if band["resident"]]
            signatures = {segment["signature"] for segment in index_band["segments"]}
            [probe_band] = [
                band
                for band in bands[size]
                if signatures & {segment["signature"] for segment in band["segments"]}
            ]
            assert (
                partitioner.most_differences(size, smaller_size)
                < probe_band["quota"]
                <= len(probe_band["segments"])
            )


def test_dedup_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = " ".join(generate_words(Random(1), 50))
    rows = [
        (-3, f"{text} more"),
        (1, text),
        (1, text),
        *[(2, "twice")] * 2,
        (4, None),
        (5, None),
        (6, ""),
        (None, text),
    ]
    docs = add_extra_columns(
        create_small_df(spark, rows, "doc_id long, text string"),
        "digest",
        "node",
        "component_id",
        "_listed",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [
        doc_id for (doc_id,) in to_sorted_tuples(deduplicated_df.select("doc_id"))
    ] == [None, -3, 2, 2, 4, 5, 6]
