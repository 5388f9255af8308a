"""Extract language-independent DOM node features from a batch of pages for the content model."""

from itertools import chain

import numpy as np

from equity_engine.llm.dom import ARTICLE_HINT, CHROME_HINT, TEXT, Page
from equity_engine.llm.tree_model import Forest, Graph

# HTML tags grouped by role. Unlisted tags default to "box", a generic container.
ROLES = {
    "box": "",
    "text": TEXT,
    "paragraph": "p pre blockquote",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dd dt",
    "table": "table thead tbody tfoot tr td th caption figure figcaption",
    "article": "article",
    "main": "main",
    "header": "header",
    "chrome": "nav aside footer form menu dialog button label address",
}
ROLE_NUMBERS = {
    tag: role_id for role_id, tags in enumerate(ROLES.values()) for tag in tags.split()
}
EDGE_KINDS = ("to_box", "to_text", "to_prose_element", "to_chrome", "to_only_child")

_SENTENCE_ENDS = tuple('.!?:"”»。')
_LONG_PARAGRAPH = 400
_HEADLINE_MASS = 150


def build_page_graph(pages: list[Page]) -> Graph:
    """Build one graph of node features and edge kinds, with nodes concatenated in page order."""

    def flatten(attr: str) -> list:
        return list(chain.from_iterable(getattr(page, attr) for page in pages))

    sizes = np.array([len(page.tags) for page in pages])
    texts = flatten("texts")
    forest = Forest(
        np.array(flatten("parents")) + np.repeat(sizes.cumsum() - sizes, sizes),
        np.array(flatten("depths")),
    )
    role_ids = np.array([ROLE_NUMBERS.get(tag, 0) for tag in flatten("tags")])
    hints = np.array(flatten("hints"))
    has_role = {role: role_ids == role_id for role_id, role in enumerate(ROLES)}
    own_length = np.array(list(map(len, texts)))
    own_link_length = np.array(flatten("link_lengths"))
    parents = forest.parents
    page_root = forest.roots[forest.trees]
    length = forest.below(own_length)
    link_length = forest.below(own_link_length)

    # Page wrappers are not chrome: some sites wrap the whole page in a form or a container named after the sidebar.
    is_page_wrapper = (forest.below(has_role["title"] | has_role["main"]) > 0) & (
        3 * length > 2 * length[page_root]
    )
    is_chrome = (has_role["chrome"] | (hints == CHROME_HINT)) & ~is_page_wrapper
    in_chrome = forest.above(is_chrome)
    own_prose_length = (own_length - own_link_length) * ~in_chrome
    prose_length = forest.below(own_prose_length)

    is_headline = forest.best(
        forest.below(own_length)
        * has_role["title"]
        * ~in_chrome
        * (1 + (link_length == 0))
    )
    is_body = forest.best(_paragraph_mass(forest, own_prose_length, length, has_role))
    has_body = forest.below(is_body) > 0
    has_headline = forest.below(is_headline) > 0
    is_common_ancestor = has_body & (has_headline | ~has_headline[page_root])
    is_story_root = is_common_ancestor & (forest.below(is_common_ancestor) == 1)
    node_index = np.arange(len(texts))
    headline_index = np.maximum.reduceat(node_index * is_headline, forest.roots)[
        forest.trees
    ]
    body_index = np.maximum.reduceat(node_index * is_body, forest.roots)[forest.trees]
    in_body = forest.above(is_body)
    in_main_article = forest.above(has_role["article"] & (has_body | has_headline))
    in_marked_content = forest.above(
        has_role["article"] | has_role["main"] | (hints == ARTICLE_HINT)
    )
    is_mostly_boxes = (
        2
        * np.bincount(parents, length * (has_role["box"] & ~forest.is_root), len(texts))
        > length
    )
    is_content_candidate = ~in_chrome & ~forest.above(
        (2 * link_length > length) & ~has_body
    )

    flags = {
        **has_role,
        "chrome_element": is_chrome,
        "in_chrome": in_chrome,
        "in_header": forest.above(has_role["header"]),
        "in_site_header": forest.above(has_role["header"] & ~in_marked_content),
        "in_named_content": forest.above(hints == ARTICLE_HINT),
        "in_main": forest.above(has_role["main"]),
        "in_the_article": in_main_article,
        "plainly_in_the_article": in_main_article & is_content_candidate,
        "in_another_article": forest.above(
            has_role["article"] & ~has_body & ~has_headline
        ),
        "has_body": has_body,
        "in_body": in_body,
        "plainly_in_body": in_body & is_content_candidate,
        "paragraph_of_body": is_body[parents] & ~has_role["box"] & ~forest.is_root,
        "box_in_place_of_paragraph": (is_body & is_mostly_boxes)[parents]
        & has_role["box"]
        & ~is_chrome,
        "has_headline": has_headline,
        "in_headline": forest.above(is_headline),
        "in_story": forest.above(is_story_root & ~forest.is_root),
        "before_headline": (node_index < headline_index) & ~has_headline,
        "between_headline_and_body": has_headline[page_root]
        & (node_index > headline_index)
        & (node_index < body_index),
        "after_body": (node_index > body_index) & ~in_body,
        "ends_a_sentence": np.array([text.endswith(_SENTENCE_ENDS) for text in texts]),
        "mostly_links": 2 * link_length > length,
        "has_no_text": length == 0,
    }
    link_density = link_length / np.maximum(length, 1)
    is_box = has_role["box"] & ~forest.is_root
    paragraph_density = forest.below(
        own_length * has_role["paragraph"][parents]
    ) / np.maximum(length, 1)
    numeric_features = [
        link_density,
        link_density * is_box,
        paragraph_density * is_box,
        np.log1p(own_length) / 5,
        np.log1p(length) / 5 * is_box,
        prose_length / np.maximum(prose_length[page_root], 1),
    ]
    is_prose_element = (
        has_role["paragraph"]
        | has_role["title"]
        | has_role["heading"]
        | has_role["list"]
    )
    is_only_child = (
        (length == length[parents]) & (length > 0) & ~forest.is_root[parents]
    )
    edge_kinds = np.select(
        [is_chrome, is_only_child, is_prose_element, has_role["text"]], [3, 4, 2, 1], 0
    )
    # Zero the features of redundant nested containers so that extra wrapping does not inflate scores.
    is_informative = ~(
        is_only_child & has_role["box"] & has_role["box"][parents] & ~is_chrome
    )
    return Graph(
        forest,
        (np.array([*flags.values(), *numeric_features]) * is_informative).T,
        edge_kinds,
    )


def _paragraph_mass(
    forest: Forest,
    own_prose_length: np.ndarray,
    length: np.ndarray,
    has_role: dict[str, np.ndarray],
) -> np.ndarray:
    """Sum each block's weighted prose length into its nearest container, skipping lists and single-child wrappers.

    Length is dampened above ``_LONG_PARAGRAPH`` so that several paragraphs outweigh one long run of text.
    """
    parents = forest.parents
    has_text = (length > 0) & ~forest.is_root
    is_container = (
        (np.bincount(parents[has_text], minlength=len(parents)) > 1)
        & ~has_role["list"]
        & ~has_role["paragraph"]
    )
    containers = forest.nearest(is_container | has_role["article"] | has_role["main"])
    in_prose_tag = (has_role["paragraph"] | has_role["title"] | has_role["heading"])[
        parents
    ]
    mass = np.minimum(
        own_prose_length, np.sqrt(own_prose_length * _LONG_PARAGRAPH)
    ) * np.where(in_prose_tag, 1.0, 0.5)
    return np.bincount(
        containers,
        mass + _HEADLINE_MASS * (own_prose_length > 0) * has_role["title"][parents],
        len(parents),
    )
