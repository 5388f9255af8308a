"""Parse the block structure of an HTML page in linear time, with browser-like tolerance for malformed markup."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

TEXT = "#text"
NO_HINT, ARTICLE_HINT, CHROME_HINT = range(3)

# Elements that start a new block.
_BLOCKS = set(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
# Void elements, elements whose content is not rendered as page text, and document-level wrappers.
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
# Skipped elements that can be nested inside an element with the same tag.
_NESTABLE_TAGS = {"object", "svg", "template"}
# Open blocks that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    tag: peers for peers in ({"li"}, {"dd", "dt"}, {"td", "th"}) for tag in peers
} | {"tr": {"td", "th", "tr"}}

# Words in class, id and role attributes that indicate boilerplate or article content, respectively.
_BOILERPLATE_WORDS = set(
    "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright crumbs dialog disclaimer "
    "discussion disqus foot footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice "
    "overlay pager pagination popup promo rail recommended related replies reply respond responses search share "
    "sharing side sidebar signup skip social sponsor sponsored subscribe tags teaser toolbar topbar "
    "trending widget".split()
)
_ARTICLE_WORDS = set("article body content entry main post prose story text".split())
_QUALIFIERS = {"has", "with", "without", "no", "category", "tag"}

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_SKIPPED_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?![^\s/>])[^<>]*+>?", re.IGNORECASE)
    for tag in _SKIPPED_TAGS
}
_OVERLONG_NUMBER = re.compile(r"&#0*+([0-9]{1,8})[0-9]*+|&#0++")


@dataclass
class Page:
    """DOM nodes in document order, root first: block elements, with their text blocks as leaves."""

    tags: list[str] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    hints: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_lengths: list[int] = field(default_factory=list)

    def add(
        self,
        tag: str,
        parent: int,
        hint: int = NO_HINT,
        text: str = "",
        link_length: int = 0,
    ) -> int:
        """Append a node and return its index."""
        self.depths.append(self.depths[parent] + 1 if self.tags else 0)
        self.tags.append(tag)
        self.parents.append(parent)
        self.hints.append(hint)
        self.texts.append(text)
        self.link_lengths.append(link_length)
        return len(self.tags) - 1


def parse_page(html: str | None) -> Page:
    """Parse any string into a page, decoding character references, collapsing whitespace and dropping hidden text."""
    html = html or ""
    builder = _PageBuilder()
    position = 0
    unclosed_tags = set()
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.characters(html[position : markup.start()])
        position, (is_end_tag, tag, attributes) = markup.end(), markup.groups()
        if not tag or (tag := tag.lower()) in _DOCUMENT_TAGS:
            continue
        if is_end_tag:
            builder.end(tag)
        elif tag not in _SKIPPED_TAGS:
            builder.start(tag, attributes)
        elif tag not in unclosed_tags and not attributes.endswith("/"):
            if end := _find_skipped_element_end(html, tag, position):
                position = end
            elif tag in ("script", "style", "title", "textarea"):
                position = len(html)
            else:
                unclosed_tags.add(tag)
    builder.characters(html[position:])
    builder.end_block()
    return builder.page


def _find_skipped_element_end(html: str, tag: str, position: int) -> int | None:
    """Return the end offset of the element whose content starts at ``position``, or None if it is unclosed."""
    depth = 1
    for match in _SKIPPED_TAG_PATTERNS[tag].finditer(html, position):
        depth += (
            -1 if match[1] else tag in _NESTABLE_TAGS and not match[0].endswith("/>")
        )
        if not depth:
            return match.end()
    return None


def _read_attributes(attributes: str) -> tuple[int, bool]:
    """Return the content hint implied by an element's attributes and whether the element is hidden."""
    hint, is_hidden = NO_HINT, False
    for name, value in _ATTRIBUTE.findall(attributes):
        if (name := name.lower()) in ("class", "id", "role", "itemprop"):
            for token in value.split():
                words = {word.lower() for word in _NAME_WORD.findall(token)}
                for keywords, keyword_hint in (
                    (_BOILERPLATE_WORDS, CHROME_HINT),
                    (_ARTICLE_WORDS, ARTICLE_HINT),
                ):
                    if words & keywords and not words & _QUALIFIERS:
                        hint = max(hint, keyword_hint)
        elif name == "hidden" or name == "style" and _INVISIBLE_STYLE.search(value):
            is_hidden = True
    return hint, is_hidden


class _PageBuilder:
    """Build a page using a stack of open elements, each stored as (tag, parent node for its text, is_hidden)."""

    def __init__(self):
        self.page = Page()
        self.open = [("", self.page.add("body", 0), False)]
        self.places: dict[str, list[int]] = defaultdict(list)
        self.pieces: list[str] = []
        self.link_length = 0
        self.follows_break = False

    def characters(self, raw: str) -> None:
        if self.open[-1][2]:
            return
        text = unescape(_OVERLONG_NUMBER.sub(r"&#0\1", raw)) if "&" in raw else raw
        self.pieces.append(text)
        self.follows_break &= text.isspace()
        if self.places["a"]:
            self.link_length += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self.follows_break:
                self.end_block()
            self.pieces.append(" ")
            self.follows_break = True
            return
        hint, is_hidden = (
            _read_attributes(attributes) if attributes else (NO_HINT, False)
        )
        if self.places["pre"] or self.places["code"]:
            # Inside code blocks, class names such as "comment" come from syntax highlighting.
            hint = NO_HINT
        if tag in _BLOCKS:
            self.end_block()
            while (
                current_tag := self.page.tags[self.open[-1][1]]
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(self.places[current_tag][-1])
        if tag in _VOID:
            return
        if tag == "a":
            self.end(tag)
        _, node, is_parent_hidden = self.open[-1]
        if tag in _BLOCKS or hint == CHROME_HINT:
            self.end_block()
            node = self.page.add(tag, node, hint)
        self.places[tag].append(len(self.open))
        self.open.append((tag, node, is_hidden or is_parent_hidden))

    def end(self, tag: str) -> None:
        """Close the innermost element with this tag, unless it is an inline element containing an open block."""
        if not (stack_indices := self.places.get(tag)):
            return
        stack_index = stack_indices[-1]
        if self.open[stack_index][1] != self.open[stack_index - 1][1]:
            self.end_block()
        elif self.open[stack_index][1] != self.open[-1][1]:
            return
        self._close_from(stack_index)

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.page.add(
                TEXT, self.open[-1][1], NO_HINT, text, min(self.link_length, len(text))
            )
        self.pieces, self.link_length, self.follows_break = [], 0, False

    def _close_from(self, stack_index: int) -> None:
        while len(self.open) > stack_index:
            self.places[self.open.pop()[0]].pop()
