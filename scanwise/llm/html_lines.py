"""Convert events from the standard library's HTML parser into lines of text, one per block.

No DOM tree is built. Each line references its block, and each block stores its parent and line range.
Unclosed and unmatched tags are tolerated. Parsing is iterative, so nesting depth is unlimited.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Block-level tags that structure prose, followed by those that divide a page into regions.
PROSE = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr td th figure figcaption "
    "section details summary hgroup address".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form fieldset dialog menu".split()
)
_BLOCK_TAGS = (
    PROSE | _BOILERPLATE_TAGS | frozenset("html body main article div center".split())
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video button select textarea".split()
)
# Tags that implicitly close an open sibling whose end tag was omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Attributes that identify an element, and keywords in their values that indicate boilerplate.
_NAME_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar search header masthead banner "
    "footer contentinfo copyright sidebar complementary widget related recommended share sharing social "
    "ad ads advert adverts advertisement advertising sponsor sponsored promo cookie cookies consent notice "
    "alert dialog modal popup newsletter subscribe signup login comment comments replies reply "
    "respond disqus adsbygoogle".split()
)
# Topic-neutral words that accompany boilerplate keywords, as in related-posts.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block bottom box container content form left links list main page panel post posts "
    "reader right section site slot stories thread top user wrap wrapper".split()
)
# Class names that describe a state or topic, such as has-sidebar, rather than the element's role.
_STATE_NAME = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Very long numeric references can exceed Python's int conversion limit, and are not valid characters anyway.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Block:
    """A block element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    names: str
    parent: Block | None
    first: int
    end: int = 0
    furniture: frozenset[str] = frozenset()


class Line(NamedTuple):
    """A run of text between block boundaries, with the number of tags seen since the previous line.

    ``link_row`` is true if the line has multiple links and no words outside them.
    """

    text: str
    tags: int
    link_chars: int
    link_row: bool
    block: Block


class _OpenElement(NamedTuple):
    tag: str
    block: Block
    muted: bool


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's visible lines and its blocks in document order, starting with the root block."""
    parser = _LineParser()
    parser.feed(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", html))
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("html", "", None, 0)]
        self._stack = [_OpenElement("", self.blocks[0], False)]
        self._open = Counter()
        self._parts: list[str] = []
        self._unlinked: list[str] = []
        self._tags = self._links = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not (
            self._stack[-1].muted and any(self._open[name] for name in _NON_TEXT_TAGS)
        ):
            self._close("p")
            if (sibling := self._stack[-1].block.tag) in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(sibling)
        elif tag == "a":
            self._close("a")
            self._links += not self._stack[-1].muted
        if (tag in _BLOCK_TAGS or tag in ("br", "hr")) and not self._stack[-1].muted:
            self._end_line()
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag not in ("body", "html"):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].muted:
            self._parts.append(data)
            if self._open["a"]:
                self._link_chars += len(" ".join(data.split()))
            else:
                self._unlinked.append(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base method raises on unknown marked sections."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for element in self._stack:
            element.block.end = len(self.lines)

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        _, block, skip_text = self._stack[-1]
        markers = _boilerplate_markers(tag, attributes)
        is_hidden = "hidden" in attributes or (
            "style" in attributes and _HIDDEN_STYLE.search(attributes["style"])
        )
        if tag in _BLOCK_TAGS and not skip_text:
            block = Block(
                tag,
                attributes.get("class", ""),
                block,
                len(self.lines),
                furniture=markers,
            )
            self.blocks.append(block)
        is_inline_boilerplate = (
            markers and tag not in _BLOCK_TAGS and not self._continues_text(tag)
        )
        is_site_name = (
            tag == "a"
            and block.tag == "h1"
            and attributes.get("href") == "/"
            and not self._in_sentence()
        )
        skip_text = bool(
            skip_text
            or is_hidden
            or tag in _NON_TEXT_TAGS
            or is_inline_boilerplate
            or is_site_name
        )
        self._stack.append(_OpenElement(tag, block, skip_text))
        self._open[tag] += 1

    def _continues_text(self, tag: str) -> bool:
        """Check whether an inline element is content despite its markers: highlighted code or a mid-sentence link."""
        return bool(self._open["pre"] or self._open["code"]) or (
            tag == "a" and self._in_sentence()
        )

    def _in_sentence(self) -> bool:
        return bool(self._parts) and self._parts[-1].rstrip().rstrip(",")[-1:].isalnum()

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            element = self._stack[-1]
            if element.block is not self._stack[-2].block:
                self._end_line()
                element.block.end = len(self.lines)
            self._open[self._stack.pop().tag] -= 1

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            is_link_row = self._links > 1 and not any(
                map(str.isalnum, "".join(self._unlinked))
            )
            self.lines.append(
                Line(
                    text,
                    self._tags,
                    self._link_chars,
                    is_link_row,
                    self._stack[-1].block,
                )
            )
            self._tags = 0
        self._parts.clear()
        self._unlinked.clear()
        self._links = self._link_chars = 0


def _boilerplate_markers(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Return the keywords in an element's tag and attributes that mark it as boilerplate."""
    markers = _BOILERPLATE_TAGS.intersection([tag])
    if not attributes or tag in ("html", "body", "main"):
        return markers
    for name in filter(attributes.__contains__, _NAME_ATTRIBUTES):
        words = set(
            map(str.lower, _NAME_WORD.findall(_STATE_NAME.sub("", attributes[name])))
        )
        # ARIA labels and the IDs of headings and sections often repeat a title, as in binary-search.
        may_be_title = name == "aria-label" or (
            name == "id" and (tag in HEADINGS or tag == "section")
        )
        if not (may_be_title and words - _BOILERPLATE_WORDS - _LAYOUT_WORDS):
            markers |= words & _BOILERPLATE_WORDS
    return markers - {"header"} if tag in HEADINGS else markers
