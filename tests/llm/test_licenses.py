"""Test the containment join against a brute-force comparison of every text block with every license template."""

import re
from random import Random

import pytest

from equity_engine.llm.licenses import scan_licenses
from equity_engine.llm.queries import document_licenses
from equity_engine.workspace import create_small_df
from tests.comparison import to_sorted_tuples
from tests.llm.corpora import make_documents, add_extra_columns

LINE_WRAPPED_LICENSE = """Some prose first.
 * Permission is hereby granted, free of charge, to anyone
 * obtaining a copy of this software and associated documentation
 * files (the "Software"), to deal in the Software without restriction"""


@pytest.mark.parametrize("percent", [60, 90])
def test_license_scan_matches_brute_force(spark, percent):
    rng = Random(percent)
    vocabulary = [f"w{i}" for i in range(25)]
    templates = {
        f"label{size}": set(rng.sample(vocabulary, size))
        for size in (2, 3, 5, 10, 11, 20)
    }
    corpus = [
        [rng.choices(vocabulary, range(1, 26), k=rng.randint(1, 70)) for _ in range(3)]
        for _ in range(150)
    ]

    def find_matches(block_index: int, block: list[str]) -> list[tuple]:
        overlaps = {
            label: template.intersection(block) for label, template in templates.items()
        }
        candidates = {
            label: overlap
            for label, overlap in overlaps.items()
            if 100 * len(overlap) >= percent * len(templates[label])
        }
        maximal_labels = (
            label
            for label, overlap in candidates.items()
            if not any(overlap < other for other in candidates.values())
        )
        return sorted(
            (block_index, label, len(candidates[label]) / len(templates[label]))
            for label in maximal_labels
        )

    docs = make_documents(
        spark, (".\n".join(" ".join(block) for block in blocks) for blocks in corpus)
    ).repartition(3)
    result_df = scan_licenses(
        docs,
        {label: [" ".join(words)] for label, words in templates.items()},
        {},
        percent / 100,
    )
    expected = [
        [match for entry in enumerate(blocks) for match in find_matches(*entry)]
        for blocks in corpus
    ]
    assert sum(map(len, expected)) > 50
    assert [
        list(map(tuple, row.matches)) for row in result_df.orderBy("doc_id").collect()
    ] == expected


def test_document_licenses_handles_mentions_notices_and_edge_cases(spark, folder):
    cases = [
        (None, (0, 0, None, None, "", "", 0)),
        ("", (0, 0, None, None, "", "", 0)),
        (
            "MIT.\n\nlicense_Apache-LICENSE; mit license",
            (6, 3, 0, 4, "apache,mit", "apache,mit", 0),
        ),
        ("émit license, MİT license, mit licenses, mit", (7, 0, None, None, "", "", 0)),
        (
            "Licensed under the GNU Lesser General Public License",
            (8, 1, 5, 5, "gpl", "gpl,lgpl", 1),
        ),
        ("Licensed under CC BY-NC 4.0.", (7, 0, None, None, "", "cc-by-nc", 1)),
        ("All is well.\nRights are reserved.", (6, 0, None, None, "", "", 0)),
        (LINE_WRAPPED_LICENSE, (31, 0, None, None, "", "mit", 22 / 24)),
        (
            "word " * 200_000 + "Released under the MIT License",
            (200_005, 1, 200_003, 200_003, "mit", "mit", 1),
        ),
    ]
    rows = [
        (None, *cases[5]),
        *((doc_id, *case) for doc_id, case in enumerate(cases)),
        *[(99, *cases[4])] * 2,
    ]
    docs = create_small_df(spark, [row[:2] for row in rows], "doc_id long, text string")
    add_extra_columns(docs, "words", "blocks", "matches").write.parquet(
        f"{folder}/documents.parquet"
    )
    assert to_sorted_tuples(document_licenses(spark, folder)) == [
        (doc_id, *expected) for doc_id, _, expected in rows
    ]
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_plan_uses_broadcast_join_on_tokens_without_python_udfs(spark, plans_of):
    plans = plans_of(
        lambda: scan_licenses(
            spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
        )
    )
    assert "BroadcastHashJoin [token" in plans and not re.search(
        "Python|Arrow|Cartesian|NestedLoop", plans
    )
