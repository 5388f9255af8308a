"""Extract the main content of a web page with a graphical model over its DOM tree.

Each node is classified by whether it contains article text, based on its own features and the edges to
its parent and children. A one-word paragraph is therefore kept with the surrounding article, while a
long user comment is dropped with its enclosing section.
"""

from collections.abc import Iterator
from dataclasses import replace
from difflib import SequenceMatcher
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_engine.llm.batches import map_texts, lengths_to_offsets
from equity_engine.llm.dom import CHROME_HINT, NO_HINT, Page, parse_page
from equity_engine.llm.frames import bounded_sample
from equity_engine.llm.page_features import EDGE_KINDS, ROLES, build_page_graph
from equity_engine.llm.tree_model import TreeModel
from equity_engine.workspace import materialize

BLOCK_SEPARATOR = "\n\n"

_SLICE_BYTES = 1 << 20
_BOILERPLATE_TAGS = set(ROLES["chrome"].split())
_SEMANTIC_TAGS = {"article", "main", "header", "nav", "aside", "footer"}


def fit_content_model(
    labelled_pages: DataFrame, *, max_pages: int = 600, max_page_bytes: int = 200_000
) -> TreeModel:
    """Fit a model on pages with ``html`` and ground-truth ``main_text``, whose blocks are separated by blank lines.

    Up to ``max_pages`` pages no larger than ``max_page_bytes`` are sampled by hash. Each is augmented with a
    copy stripped of semantic tags and attribute hints, so that the model also works on pages without them.
    Rows with a null in either column are ignored. With no training pages, the model extracts nothing.
    """
    valid_pages = (
        labelled_pages.select("html", "main_text")
        .dropna()
        .filter(F.octet_length("html") <= max_page_bytes)
    )
    sample = bounded_sample(
        valid_pages, max_pages, F.xxhash64("html", "main_text")
    ).collect() or [("", "")]
    pages = [parse_page(html) for html, _ in sample]
    is_main = [
        flag
        for page, (_, main_text) in zip(pages, sample)
        for flag in _align(page, main_text)
    ]
    graph = build_page_graph([*pages, *map(_without_hints, pages)])
    contains_main_text = graph.forest.is_root | (
        graph.forest.below(np.array(2 * is_main)) > 0
    )
    return TreeModel.fit(graph, contains_main_text.astype(int), len(EDGE_KINDS))


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Add a ``text`` column with the blocks of the full ``html`` whose probability of being article text exceeds 0.5.

    Blocks are joined in document order by a blank line, with character references decoded and whitespace
    collapsed. Null, empty and malformed markup never raise; a page without an article yields an empty string.
    Rows are processed independently, with no shuffle.
    """
    return pages.withColumn(
        "text",
        map_texts(partial(_extract, model), F.col("html"), "string", _SLICE_BYTES),
    )


def label_by_markup(pages: DataFrame, *, max_pages: int = 200) -> DataFrame:
    """Derive ``html, main_text`` training rows from the markup of up to ``max_pages`` pages, sampled by hash.

    Only sampled pages with exactly one ``article`` element are returned. That element's text is used as
    the ground truth, excluding parts marked as navigation, ads, comments or other boilerplate.
    """
    sample = materialize(
        bounded_sample(pages.select("html"), max_pages, F.xxhash64("html")),
        "sample-pages",
    )
    single_article_pages = sample.filter(
        F.regexp_count("html", F.lit(r"<(?i:article)[\s>]")) == 1
    )

    def extract_article_texts(htmls: pa.Array) -> list[str]:
        return [
            BLOCK_SEPARATOR.join(_iter_article_blocks(parse_page(html)))
            for html in htmls.to_pylist()
        ]

    return single_article_pages.withColumn(
        "main_text", map_texts(extract_article_texts, F.col("html"), "string")
    )


def _extract(model: TreeModel, htmls: pa.Array) -> list[str]:
    pages = [parse_page(html) for html in htmls.to_pylist()]
    is_content = (model.marginals(build_page_graph(pages))[0] > 0.5).tolist()
    offsets = lengths_to_offsets([len(page.texts) for page in pages])
    return [
        BLOCK_SEPARATOR.join(
            filter(
                None, compress(page.texts, is_content[start : start + len(page.texts)])
            )
        )
        for page, start in zip(pages, offsets)
    ]


def _align(page: Page, main_text: str) -> list[bool]:
    """Flag the nodes that match blocks of ``main_text``, using neighbouring blocks to disambiguate duplicates."""
    text_nodes = [node for node, text in enumerate(page.texts) if text]
    is_main = [False] * len(page.texts)
    main_blocks = [
        " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
    ]
    for start, _, length in SequenceMatcher(
        None, [page.texts[node] for node in text_nodes], main_blocks
    ).get_matching_blocks():
        for node in text_nodes[start : start + length]:
            is_main[node] = True
    return is_main


def _without_hints(page: Page) -> Page:
    tags = ["div" if tag in _SEMANTIC_TAGS else tag for tag in page.tags]
    return replace(page, tags=tags, hints=[NO_HINT] * len(tags))


def _iter_article_blocks(page: Page) -> Iterator[str]:
    in_article, in_boilerplate = [False], [False]
    for tag, parent, hint, text in list(
        zip(page.tags, page.parents, page.hints, page.texts)
    )[1:]:
        in_article.append(in_article[parent] or tag == "article")
        in_boilerplate.append(
            in_article[parent]
            and (
                in_boilerplate[parent]
                or tag in _BOILERPLATE_TAGS
                or hint == CHROME_HINT
            )
        )
        if text and in_article[-1] and not in_boilerplate[-1]:
            yield text
