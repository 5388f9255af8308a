"""Tests for HTML parsing, message passing (against brute force) and extraction on held-out pages, all synthetic."""

import time
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from equity_engine.llm.dom import parse_page
from equity_engine.llm.extraction import (
    extract_main_text,
    fit_content_model,
    label_by_markup,
)
from equity_engine.llm.page_features import build_page_graph
from equity_engine.llm.tree_model import Forest, Graph, TreeModel
from equity_engine.workspace import create_small_df
from tests.comparison import to_sorted_tuples
from tests.llm.corpora import generate_words, add_extra_columns

PAGES_SCHEMA = "html string, main_text string"
HTML_FRAGMENTS = '<p> </p> <li> <td> <tr> </tr> <a> </a> <b> </b> <div> </div> <a\tid=ad> <br> x < > & " ='.split(
    " "
)


def page(seed: int, *, marked: bool) -> tuple[str, str]:
    rng = Random(seed)

    def make_text(min_words: int, max_words: int) -> str:
        return " ".join(generate_words(rng, rng.randint(min_words, max_words))) + "."

    def make_element(tag: str, inner_html: str, css_class: str = "") -> str:
        return (
            f'<{tag} class="{css_class}">{inner_html}</{tag}>'
            if marked
            else f"<div>{inner_html}</div>"
        )

    blocks = [
        make_text(3, 8),
        make_text(40, 90),
        *(make_text(1, 80) for _ in range(rng.randint(1, 8))),
    ]
    links = (
        "<ul>"
        + "".join(f"<li><a href=/>{make_text(1, 2)}</a>" for _ in range(5))
        + "</ul>"
    )
    article = (
        f"<h1>{blocks[0]}</h1>"
        + "".join(f"<p>{block}" for block in blocks[1:])
        + make_element("div", links, "share")
    )
    comments = "".join(
        f"<div><a href=/>{make_text(1, 1)}</a><p>{make_text(5, 40)}</p></div>"
        for _ in range(rng.randint(0, 4))
    )
    sections = [
        make_element("nav", links),
        make_element("div", make_text(4, 20), "ad"),
        make_element("article", article),
        make_element("div", comments, "comments"),
    ]
    return "".join(sections) + make_element("footer", make_text(5, 30)), "\n\n".join(
        blocks
    )


@pytest.fixture(scope="module")
def model(spark):
    pages_df = create_small_df(
        spark, (page(seed, marked=True) for seed in range(60)), PAGES_SCHEMA
    )
    labelled_df = label_by_markup(pages_df)
    assert to_sorted_tuples(labelled_df) == to_sorted_tuples(pages_df)
    return fit_content_model(labelled_df)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a\n <b>b</b>c&nbsp;&amp;lt; &#x41;&#66;&copy<P>d", ["a bc &lt; AB©", "d"]),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</style ><!-- <p>no -->a',
            ["a"],
        ),
        ("<div>a<p><b>b<br><p>c</div>d", ["a", "b", "c", "d"]),
        ("a<br>b<br> <br/>c<hr>d", ["a b", "c", "d"]),
        ("<p title=\"1 > 0\">1 < 2 <img alt='a>b'>ok", ["1 < 2 ok"]),
        ('a<span hidden>b</span><div style="display: none"><p>c</div>d', ["a", "d"]),
        ("<table><tr><td>a<td>b<tr><td>c</table></td></b>", ["a", "b", "c"]),
        ("<a id=ad><p>a<a><p>b", ["a", "b"]),
        ("a<svg>b", ["ab"]),
        (
            "a<svg><svg/><svg></svg>label</svg>b<template><template></template>x</template>",
            ["ab"],
        ),
        ("a<script>write('<script ')</script>b", ["ab"]),
        (
            '<pre>x = 1 <span class="comment"># why</span>\ny = 2</pre>',
            ["x = 1 # why y = 2"],
        ),
        ("a<script>never closed", ["a"]),
        ("&#" + "9" * 5_000 + "; a <a href", ["� a"]),
    ],
)
def test_parse_page_extracts_text_blocks(html, blocks):
    assert [text for text in parse_page(html).texts if text] == blocks


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_produces_tree_with_finite_features(fragments):
    graph = build_page_graph([parse_page("".join(fragments)), parse_page(None)])
    assert (
        np.isfinite(graph.features).all()
        and (graph.forest.parents <= np.arange(len(graph.kinds))).all()
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<b>",
        "</b>",
        "<svg>",
        "<svg><svg></svg>",
        '<a x="',
        "<!--",
        "<",
        "<p><a>x",
    ],
)
def test_pathological_markup_parses_in_linear_time(unit):
    start_time = time.process_time()
    parse_page(unit * 50_000)
    assert time.process_time() - start_time < 5


def test_marginals_and_gradient_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    forest = Forest(
        np.array([0, 0, 1, 1, 0, 4, 6, 6]), np.array([0, 1, 2, 2, 1, 2, 0, 1])
    )
    graph = Graph(forest, rng.normal(size=(8, 3)), rng.integers(0, 2, 8))
    model, states = TreeModel(rng.normal(size=3), rng.normal(size=(2, 2, 2))), np.array(
        list(product((0, 1), repeat=8))
    )
    states = states[states[:, forest.roots].all(axis=1)]

    def compute_state_probs(model: TreeModel) -> np.ndarray:
        edge_scores = model.couplings[graph.kinds, states[:, forest.parents], states][
            :, ~forest.is_root
        ]
        weights = np.exp(
            states @ graph.features @ model.weights + edge_scores.sum(axis=1)
        )
        return weights / weights.sum()

    assert model.marginals(graph)[0] == pytest.approx(
        compute_state_probs(model) @ states
    )
    perturbation = [rng.normal(size=param.shape) * 1e-7 for param in model]
    log_prob_delta = np.log(
        compute_state_probs(TreeModel(*map(np.add, model, perturbation)))[45]
        / compute_state_probs(model)[45]
    )
    assert sum(
        map(np.vdot, model.gradient(graph, states[45]), perturbation)
    ) == pytest.approx(log_prob_delta, rel=1e-4)


@pytest.mark.parametrize(("marked", "least_share"), [(True, 1.0), (False, 0.95)])
def test_extracts_held_out_pages_with_and_without_semantic_markup(
    spark, model, marked, least_share
):
    pages_df = create_small_df(
        spark, (page(seed, marked=marked) for seed in range(100, 200)), PAGES_SCHEMA
    )
    assert (
        extract_main_text(pages_df, model).filter("text = main_text").count()
        >= 100 * least_share
    )


def test_handles_edge_case_rows(spark, model):
    long_text = "\n\n".join(
        [
            "Title",
            *(
                f"Paragraph number {number} of a very long story."
                for number in range(20_000)
            ),
        ]
    )
    long_page = "<article><h1>" + long_text.replace("\n\n", "</h1><p>", 1).replace(
        "\n\n", "<p>"
    )
    rows = [
        (None, ""),
        ("", ""),
        ("<nav><a href=/>home</a></nav>", ""),
        (long_page, long_text),
        *[page(0, marked=True)] * 2,
    ]
    pages_df = add_extra_columns(create_small_df(spark, rows, PAGES_SCHEMA), "text")
    assert extract_main_text(pages_df, model).filter("text = main_text").count() == len(
        rows
    )
    assert (
        extract_main_text(
            pages_df.limit(0), fit_content_model(label_by_markup(pages_df.limit(0)))
        ).collect()
        == []
    )
