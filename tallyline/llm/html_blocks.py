"""Parse an HTML page into leaf DOM blocks: runs of text between block-level tags, with their ancestors.

The parser tolerates malformed markup. Missing end tags are inferred as in browsers, unmatched end tags
are ignored, and parsing time is linear in the page length regardless of nesting depth.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML elements grouped by their role in text extraction. All other elements are treated as inline.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg template video".split()
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(f"</{name}(?![^\\s/>])", re.IGNORECASE)
    for name in "iframe noembed noframes script style textarea title".split()
}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICIT_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    [*HEADING_TAGS, "p"], HEADING_TAGS
)

# Keywords in class names, ids and roles, grouped by the page section they suggest. Used as features, not rules.
HINT_WORDS = {
    "content": "article content entry main post story text body prose".split(),
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar".split(),
    "top": "header masthead topbar head hdr".split(),
    "bottom": "footer foot copyright contentinfo colophon legal ftr".split(),
    "side": "sidebar side aside widget complementary rail".split(),
    "notice": "cookie cookies consent gdpr notice banner popup modal alert dialog newsletter subscribe signup".split(),
    "advert": "ad ads advert advertisement advertising adsbygoogle sponsor sponsored promo".split(),
    "comment": "comment comments reply replies discussion responses disqus".split(),
    "extra": "related share sharing social recommended tags byline meta teaser".split(),
}
_HINT_BY_WORD = {word: hint for hint, words in HINT_WORDS.items() for word in words}

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    | (/?)([a-zA-Z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*) >?
    | [!?/][^>]*>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. `marks` holds the tags and hints of the element and all its ancestors."""

    tag: str
    parent: Element | None
    depth: int
    own_marks: frozenset[str]
    marks: frozenset[str]


@dataclass(slots=True)
class Block:
    """Text with character references decoded and whitespace collapsed. `linked` counts the characters inside links."""

    text: str
    linked: int
    element: Element


class Page:
    """A parsed page: its `title`, visible `blocks` in document order, and `elements` with parents before children."""

    def __init__(self, markup: str):
        self.title = ""
        self.blocks: list[Block] = []
        self.elements = [Element("html", None, 0, frozenset(), frozenset())]
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = False
        self._after_break = False

        pos = 0
        while tag := _MARKUP_PATTERN.search(markup, pos):
            if tag.start() > pos:
                self._add_text(markup[pos : tag.start()])
            pos, name = tag.end(), (tag[2] or "").lower()
            if tag[1]:
                self._end(name)
            elif name in _RAW_TEXT_END_PATTERNS and not tag[3].endswith("/"):
                pos = self._skip_raw_text(name, markup, pos)
            elif name:
                self._start(name, tag[3])
        self._add_text(markup[pos:])
        self._close_block()

    def _add_text(self, text: str) -> None:
        if "unseen" not in self._current.marks:
            text = _unescape_html(text)
            self._pieces.append(text)
            self._linked += len(text.strip()) if self._in_link else 0
            self._after_break = self._after_break and text.isspace()

    def _skip_raw_text(self, name: str, markup: str, pos: int) -> int:
        end_tag = _RAW_TEXT_END_PATTERNS[name].search(markup, pos)
        end = end_tag.start() if end_tag else len(markup)
        if name == "title" and not self.title:
            self.title = " ".join(_unescape_html(markup[pos:end]).split())
        return end

    def _start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._close_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLICIT_END_TAGS.get(name, ())
            ):
                self._leave()
            self._enter(name, _extract_tag_and_hints(name, attributes))
        elif name in _IGNORED_TAGS and not attributes.endswith("/"):
            self._enter(name, frozenset(["unseen"]))
        elif name == "a":
            self._in_link = "href" in attributes.lower()
        elif name == "hr" or name == "br" and self._after_break:
            self._close_block()
        elif name == "br":
            self._pieces.append(" ")
            self._after_break = True

    def _end(self, name: str) -> None:
        if name == "a":
            self._in_link = False
        elif self._open[name]:
            if name in _BLOCK_TAGS:
                self._close_block()
                self._in_link = False
            while self._leave() != name:
                pass

    def _enter(self, name: str, own_marks: frozenset[str]) -> None:
        parent = self._current
        marks = parent.marks if own_marks <= parent.marks else parent.marks | own_marks
        self._current = Element(name, parent, parent.depth + 1, own_marks, marks)
        self.elements.append(self._current)
        self._open[name] += 1

    def _leave(self) -> str:
        closed_tag, self._current = self._current.tag, self._current.parent
        self._open[closed_tag] -= 1
        return closed_tag

    def _close_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, min(self._linked, len(text)), self._current)
                )
            self._pieces, self._linked, self._after_break = [], 0, False


def _unescape_html(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate long numeric references: Python rejects integers with thousands of digits,
    # and eight digits already exceed the maximum code point.
    return html.unescape(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


@lru_cache(maxsize=1024)
def _extract_tag_and_hints(name: str, attributes: str) -> frozenset[str]:
    attr_values = {
        key.lower(): value for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    identifiers = " ".join(
        attr_values.get(key, "") for key in ("class", "id", "role", "itemprop")
    )
    hints = {
        f".{_HINT_BY_WORD[word]}"
        for word in map(str.lower, _IDENTIFIER_WORD_PATTERN.findall(identifiers))
        if word in _HINT_BY_WORD
    }
    if name != "body" and (
        "hidden" in attr_values
        or _HIDDEN_STYLE_PATTERN.search(attr_values.get("style", ""))
    ):
        hints.add("unseen")
    return frozenset([name, *hints])
