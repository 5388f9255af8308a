"""Test line deduplication against a sequential reference implementation."""

import re
from random import Random

from equity_engine.llm.line_dedup import remove_repeated_lines
from equity_engine.workspace import create_small_df
from tests.comparison import to_sorted_tuples
from tests.llm.corpora import make_documents, add_extra_columns


def reference_line_dedup(texts: list[str], window_size: int):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices) - window_size + 1):
            window = tuple(
                lines[i].strip() for i in nonblank_indices[start : start + window_size]
            )
            if window in seen:
                removed.update(
                    range(
                        nonblank_indices[start],
                        nonblank_indices[start + window_size - 1] + 1,
                    )
                )
            seen.add(window)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), sorted(removed)


def test_matches_reference_with_skewed_passage_and_long_document(spark):
    rng = Random(0)
    lines = ["a", "b", " b\r", "c", "A", "ab", "é", "", "  "]
    texts = [
        "\n".join(
            rng.choices(lines, k=rng.randint(0, 12)) + ["x", "y", "z"] * (n % 3 == 0)
        )
        for n in range(200)
    ]
    texts.append("\n".join(str(i % 30_000) for i in range(50_000)))
    for window_size in (3, 1):
        deduplicated_df = remove_repeated_lines(
            make_documents(spark, texts).repartition(4), window_size
        )
        assert to_sorted_tuples(
            deduplicated_df["doc_id", "text", "removed_lines"]
        ) == list(reference_line_dedup(texts, window_size))


def test_handles_edge_case_rows(spark):
    passage = "one\ntwo\nthree"
    rows = [
        (5, None),
        (6, ""),
        (7, "one\ntwo"),
        (9, passage),
        *[(8, passage)] * 2,
        (None, "a\nb\nc"),
        (1, "a\nb\nc\nd"),
    ]
    docs = add_extra_columns(
        create_small_df(spark, rows, "doc_id long, text string"),
        "n_lines",
        "text_hash",
        "lines",
    )
    deduplicated_df = remove_repeated_lines(docs)
    assert deduplicated_df.columns == [*docs.columns, "removed_lines"]
    assert to_sorted_tuples(deduplicated_df["doc_id", "text", "n_lines"]) == [
        *[
            (None, "a\nb\nc", 3),
            (1, "d", 4),
            (5, None, 0),
            (6, "", 0),
            (7, "one\ntwo", 2),
        ],
        *[(8, passage, 3), (8, passage, 3), (9, "", 3)],
    ]
    assert remove_repeated_lines(make_documents(spark, [])).collect() == []


def test_plan_has_no_python_udfs_or_window_functions(spark, plans_of):
    plans = plans_of(
        lambda: remove_repeated_lines(
            spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
        )
    )
    assert "partial_min" in plans and not re.search(
        "Python|Arrow|Window|Cartesian", plans
    )
