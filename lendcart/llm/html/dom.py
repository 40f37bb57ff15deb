"""Parse possibly malformed HTML into flattened trees of block elements with text blocks as leaves."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from itertools import filterfalse

import numpy as np

# Block-level tags grouped by node kind. A custom element, such as ``<site-footer>``, is treated as a
# division unless it appears inside text. All other elements are inline and continue the text block.
TAGS_BY_KIND = {
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "quotation": "blockquote pre figure figcaption",
    "article": "article",
    "main": "main",
    "header": "header",
    "furniture": "nav menu aside footer dialog address",
    "form": "form fieldset",
    "division": "div section center details summary hgroup hr",
}
# Tokens in an element's class, id or role, grouped by the page section they indicate.
TOKENS_BY_HINT = {
    "content": "article body content entry main post prose story text",
    "navigation": """breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination
        skip tags toc toolbar topbar topnav""",
    "frame": "banner bottom colophon contentinfo copyright foot footer head header masthead top",
    "side": """aside complementary more popular rail recommended related share sharing side sidebar
        social teaser trending widget""",
    "advert": "ad ads adsense advert advertisement advertising promo promotion sponsor sponsored",
    "notice": """alert consent cookie cookies disclaimer gdpr legal login modal newsletter notice
        overlay popup search signup subscribe""",
    "comments": "comment comments discussion disqus feedback replies reply respond responses",
}
FLAGS = {
    name: 1 << bit
    for bit, name in enumerate([*TAGS_BY_KIND, *TOKENS_BY_HINT, "text", "control"])
}
BOILERPLATE_MASK = (
    sum(FLAGS[name] for name in [*TOKENS_BY_HINT, "furniture"]) - FLAGS["content"]
)

CONTROL_TAGS = frozenset("button input label select textarea".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_TAG_FLAGS = {
    tag: FLAGS[kind] for kind, tags in TAGS_BY_KIND.items() for tag in tags.split()
}
_HINT_FLAGS = {
    token: FLAGS[hint]
    for hint, tokens in TOKENS_BY_HINT.items()
    for token in tokens.split()
}
# Every alternative can also terminate at end of input, which prevents backtracking.
_MARKUP_RE = re.compile(
    r"""<(?:!--.*?(?:-->|\Z) | [!?][^>]*>?
    | (script|style|title|textarea|select|button|noscript|template|iframe|svg)
      (?=[\s/>]) (?:[^>]*/> | .*?(?:</\1\s*>|\Z))
    | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Class names that describe an element's topic or state, not its role: ``tag-legal``, ``has-sidebar``.
_QUALIFIER_RE = re.compile(
    r"(?:category|tag|has|with|without|no)[-_]|.*[-_](?:enabled|disabled)$"
)
_TEXT_BLOCK_MASK = FLAGS["paragraph"] | FLAGS["title"] | FLAGS["heading"]
_NAME_TOKEN_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Truncates numeric character references to stay within Python's integer parsing limit.
# Eight significant digits are already outside the Unicode range.
_NUMERIC_CHARREF_RE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class DomForest:
    """DOM nodes for a batch of pages, stored as parallel arrays in document order.

    The descendants of node ``i`` are ``i + 1 .. ends[i] - 1``. Each page has a root that is its own
    parent. For text nodes, ``texts`` holds the decoded text and ``link_chars`` counts the characters
    inside links or inline elements with boilerplate hints. Text in hidden elements is skipped.
    """

    def __init__(self, pages: Iterable[str]):
        parser = _DomParser()
        self.roots = np.array([parser.read(page) for page in pages])
        self.texts = parser.texts
        columns = np.array(
            [parser.parents, parser.ends, parser.flags, parser.link_chars]
        )
        self.parents, self.ends, self.flags, self.link_chars = columns
        self.pages = np.repeat(
            np.arange(len(self.roots)), self.ends[self.roots] - self.roots
        )

    def has(self, flag: str) -> np.ndarray:
        """Return a boolean mask of the nodes with ``flag`` set."""
        return self.flags & FLAGS[flag] != 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])


class _DomParser:
    def __init__(self) -> None:
        self.parents = []
        self.ends = []
        self.flags = []
        self.link_chars = []
        self.texts = []

    def read(self, page: str) -> int:
        root = self._add(len(self.parents), 0)
        self._open, self._open_tags = [("", root)], Counter()
        self._pieces, self._linked, self._after_break, self._in_text = (
            [],
            0,
            False,
            False,
        )
        # (tag, depth) of the element that opened the current link or hidden region, if any.
        self._link = self._hidden = None
        parts = _MARKUP_RE.split(
            _NUMERIC_CHARREF_RE.sub(r"&#\1", page.removeprefix("\ufeff"))
        )
        self._text(parts[0])
        for skipped_tag, closing, tag, attributes, text in zip(
            *(parts[i::5] for i in range(1, 6))
        ):
            if closing:
                self._end(tag.lower())
            elif tag or skipped_tag:
                self._start((tag or skipped_tag).lower(), attributes)
            if text:
                self._text(text)
        self._close_down_to(0)
        return root

    def _start(self, tag: str, attributes: str | None) -> None:
        hints, is_hidden = _parse_attributes(attributes) if attributes else (0, False)
        if tag in _TAG_FLAGS:
            self._flush()
            while (
                open_tag := self._open[-1][0]
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close_down_to(len(self._open) - 1)
            if tag not in VOID_TAGS:
                self._begin(tag, _TAG_FLAGS[tag] | hints)
        elif "-" in tag and not (
            self._in_text or self.flags[self._open[-1][1]] & _TEXT_BLOCK_MASK
        ):
            self._begin(tag, FLAGS["division"] | hints | _get_hint_flags(tag))
        elif tag == "br":
            self._pieces.append(" ")
            if self._after_break:
                self._flush()
            self._after_break = True
        elif tag in CONTROL_TAGS:
            self.flags[self._open[-1][1]] |= FLAGS["control"]
        elif (tag == "a" or hints & BOILERPLATE_MASK) and tag not in VOID_TAGS:
            self._link = self._link or (tag, len(self._open))
        if is_hidden and tag not in VOID_TAGS and tag not in ("html", "body"):
            self._hidden = self._hidden or (tag, len(self._open))

    def _begin(self, tag: str, flags: int) -> None:
        self._open.append((tag, self._add(self._open[-1][1], flags)))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if self._open_tags.get(tag):
            depth = len(self._open) - 1
            while self._open[depth][0] != tag:
                depth -= 1
            self._close_down_to(depth)
            return
        if tag in _TAG_FLAGS:
            self._flush()
        if self._link and self._link[0] == tag:
            self._link = None
        if self._hidden and self._hidden[0] == tag:
            self._hidden = None

    def _close_down_to(self, depth: int) -> None:
        self._flush()
        for tag, node in self._open[depth:]:
            self._open_tags[tag] -= 1
            self.ends[node] = len(self.ends)
        del self._open[depth:]
        if self._link and self._link[1] > depth:
            self._link = None
        if self._hidden and self._hidden[1] > depth:
            self._hidden = None

    def _text(self, text: str) -> None:
        if not self._hidden:
            self._pieces.append(text := html.unescape(text))
            self._linked += len(text) if self._link else 0
            if text.strip():
                self._after_break, self._in_text = False, True

    def _flush(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._add(
                    self._open[-1][1], FLAGS["text"], min(self._linked, len(text)), text
                )
            self._pieces, self._linked, self._after_break, self._in_text = (
                [],
                0,
                False,
                False,
            )

    def _add(self, parent: int, flags: int, link_chars: int = 0, text: str = "") -> int:
        self.parents.append(parent)
        self.ends.append(len(self.parents))
        self.flags.append(flags)
        self.link_chars.append(link_chars)
        self.texts.append(text)
        return len(self.parents) - 1


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return an element's hint flags and whether it is hidden."""
    hints, is_hidden = 0, False
    for name, value in _ATTRIBUTE_RE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            hints |= _get_hint_flags(value.strip("\"'"))
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE_RE.search(value)):
            is_hidden = True
    return hints, is_hidden


def _get_hint_flags(names: str) -> int:
    flags = 0
    for name in filterfalse(_QUALIFIER_RE.match, names.split()):
        for token in _NAME_TOKEN_RE.findall(name):
            flags |= _HINT_FLAGS.get(token.lower(), 0)
    return flags
