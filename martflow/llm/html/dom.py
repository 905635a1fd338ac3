"""Parse the block structure of a batch of web pages into flat arrays in document order."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape

import numpy as np

Kind = IntEnum(
    "Kind",
    "TEXT BOX PARAGRAPH HEADLINE HEADING LIST TABLE ARTICLE MAIN FURNITURE CONTROL",
    start=0,
)

_TAGS = {
    Kind.BOX: "div section center figure details hgroup fieldset",
    Kind.PARAGRAPH: "p blockquote pre figcaption",
    Kind.HEADLINE: "h1",
    Kind.HEADING: "h2 h3 h4 h5 h6 summary",
    Kind.LIST: "ul ol dl li dt dd",
    Kind.TABLE: "table caption tr td th",
    Kind.ARTICLE: "article",
    Kind.MAIN: "main",
    Kind.FURNITURE: "nav aside header footer form dialog menu address search",
}
_BLOCK_KINDS = {tag: int(kind) for kind, tags in _TAGS.items() for tag in tags.split()}
_CONTROLS = frozenset("button label legend".split())
_NON_TEXT_TAGS = frozenset(
    "noscript template svg iframe select object canvas video audio".split()
)
_NODELESS_TAGS = frozenset(
    "html head body area base col embed img link meta param source track wbr".split()
)

# Maps each start tag to the open elements it implicitly closes.
_TERMS, _CELLS = {"dt", "dd"}, {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}

# Matches text followed by a comment, raw text element, tag or declaration. Unterminated markup runs to end of input.
_TEXT_AND_MARKUP = re.compile(
    r"""((?:[^<]++|<(?![a-z/!?]))*+)
        (?: <!--.*?(?:-->|\Z)
          | <(script|style|title|textarea)(?=[\s>])(.*?)(?:</\2[^>]*+>?|\Z)
          | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
          | <[^>]*+>?
          | \Z )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,}")

# Tokens in class names, ids and roles that suggest whether an element is content or boilerplate.
_CONTENT_TOKENS = frozenset(
    "article articlebody blog content entry main post prose story".split()
)
_BOILERPLATE_TOKENS = frozenset(
    """ad ads adv advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs byline comment
    comments complementary consent contentinfo cookie cookies copyright crumbs dialog discussion disqus feedback foot
    footer ftr gdpr hdr header legal login masthead menu menubar meta modal nav navbar navigation newsletter notice
    notification overlay pager pagination paywall popular popup promo promotion rail recommended related replies reply
    respond responses search share sharing side sidebar signup skip social sponsor sponsored subscribe tags teaser
    toolbar topbar trending widget""".split()
)
_HINT_ATTRIBUTES = ("class", "id", "role", "itemprop")

_FIELDS = (
    "parent",
    "depth",
    "kind",
    "is_content",
    "is_furniture",
    "furniture",
    "line",
    "link_chars",
)


@dataclass(frozen=True)
class Forest:
    """DOM trees, one per page. Nodes are block elements, inline elements with boilerplate hints, and text runs.

    A node's subtree spans from its own index to its ``end``. ``furniture`` is the index of the nearest ancestor-or-self
    whose tag or attributes suggest boilerplate, or -1 if there is none. Text runs with the same ``line`` belong to the
    same block.
    """

    roots: np.ndarray
    titles: list[str]
    end: np.ndarray
    texts: list[str]
    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    is_content: np.ndarray
    is_furniture: np.ndarray
    furniture: np.ndarray
    line: np.ndarray
    link_chars: np.ndarray

    @property
    def page(self) -> np.ndarray:
        """The page index of each node."""
        return np.repeat(np.arange(len(self.roots)), self.end[self.roots] - self.roots)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors, including the node itself, that are set in ``mask``."""
        nodes = np.flatnonzero(mask)
        return np.cumsum(
            (mask != 0) - np.bincount(self.end[nodes], minlength=len(mask) + 1)[:-1]
        )


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse HTML pages, tolerating unclosed elements, unmatched end tags and truncated input."""
    builder = _TreeBuilder()
    roots = [builder.add_page(page) for page in pages]
    fields = dict(zip(_FIELDS, np.array(builder.nodes, np.int64).T.copy()))
    return Forest(
        np.array(roots), builder.titles, np.array(builder.ends), builder.texts, **fields
    )


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("&#0", text)) if "&" in text else text


@lru_cache(maxsize=2**12)
def _parse_attribute_hints(attributes: str) -> tuple[bool, bool]:
    """Return ``(is_content, is_boilerplate)`` hints from a tag's attributes. Hidden elements count as boilerplate."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    hint_text = " ".join(values.get(name, "") for name in _HINT_ATTRIBUTES)
    tokens = {token.lower() for token in re.findall("[A-Z]?[a-z]+|[A-Z]+", hint_text)}
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = is_hidden or not tokens.isdisjoint(_BOILERPLATE_TOKENS)
    return not is_boilerplate and not tokens.isdisjoint(_CONTENT_TOKENS), is_boilerplate


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes: list[tuple[int, ...]] = []
        self.ends: list[int] = []
        self.texts: list[str] = []
        self.titles: list[str] = []
        self._open: list[tuple[str, int, int]] = []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._skipped: list[str] = []
        self._line = self._link_chars = self._link_depth = 0

    def add_page(self, page: str) -> int:
        """Parse a page, append its tree and return the index of its root."""
        root, title = len(self.nodes), ""
        self._append((root, 0, Kind.BOX, False, False, -1, 0, 0))
        self._open, self._skipped, self._link_depth = [("", root, -1)], [], 0
        for text, raw_tag, raw_text, slash, tag, attributes in _TEXT_AND_MARKUP.findall(
            page
        ):
            if text and not self._skipped:
                self._add_text(_decode_entities(text))
            if slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            elif raw_tag.lower() == "title":
                title = title or _decode_entities(raw_text)
        self.titles.append(title)
        while self._open:
            self._close_innermost()
        return root

    def _start_tag(self, tag: str, attributes: str) -> None:
        if self._skipped or tag in _NON_TEXT_TAGS:
            if self._skipped[:1] in ([], [tag]) and not attributes.endswith("/"):
                self._skipped.append(tag)
        elif tag in _BLOCK_KINDS:
            self._end_line()
            while (
                innermost := self._open[-1][0]
            ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
            self._open_element(
                tag, _BLOCK_KINDS[tag], *_parse_attribute_hints(attributes)
            )
        elif tag in ("br", "hr"):
            self._end_line()
        elif tag == "input":
            self._open_element(tag, Kind.CONTROL, False, True)
            self._close_innermost()
        elif tag not in _NODELESS_TAGS:
            is_boilerplate = tag in _CONTROLS or _parse_attribute_hints(attributes)[1]
            if is_boilerplate or self._open_tags.get(tag):
                self._open_element(
                    tag,
                    Kind.CONTROL if tag in _CONTROLS else Kind.BOX,
                    False,
                    is_boilerplate,
                )
            if tag == "a" and "href" in attributes.lower():
                self._link_depth = len(self._open)

    def _end_tag(self, tag: str) -> None:
        if self._skipped:
            if tag == self._skipped[0]:
                self._skipped.pop()
            return
        if tag == "a":
            self._link_depth = 0
        if self._open_tags.get(tag):
            while self._close_innermost() != tag:
                pass

    def _add_text(self, text: str) -> None:
        self._pieces.append(text)
        if self._link_depth:
            self._link_chars += len(text.strip())

    def _open_element(
        self, tag: str, kind: int, is_content: bool, is_boilerplate: bool
    ) -> None:
        self._end_run()
        _, parent, boilerplate_node = self._open[-1]
        is_boilerplate = is_boilerplate or kind == Kind.FURNITURE
        boilerplate_node = len(self.nodes) if is_boilerplate else boilerplate_node
        self._open.append((tag, len(self.nodes), boilerplate_node))
        self._open_tags[tag] += 1
        self._append(
            (
                parent,
                len(self._open) - 1,
                kind,
                is_content,
                is_boilerplate,
                boilerplate_node,
                0,
                0,
            )
        )

    def _close_innermost(self) -> str:
        self._end_run()
        tag, node, _ = self._open.pop()
        self._open_tags[tag] -= 1
        self._line += tag in _BLOCK_KINDS or not tag
        self.ends[node] = len(self.nodes)
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return tag

    def _end_line(self) -> None:
        self._end_run()
        self._line += 1

    def _end_run(self) -> None:
        if self._pieces:
            text = "".join(self._pieces)
            if text.strip():
                _, parent, boilerplate_node = self._open[-1]
                self._append(
                    (
                        parent,
                        len(self._open),
                        0,
                        False,
                        False,
                        boilerplate_node,
                        self._line,
                        self._link_chars,
                    ),
                    text,
                )
            self._pieces, self._link_chars = [] if text.strip() else [" "], 0

    def _append(self, node: tuple[int, ...], text: str = "") -> None:
        self.nodes.append(node)
        self.ends.append(len(self.nodes))
        self.texts.append(text)
