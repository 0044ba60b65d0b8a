"""Main text extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, "CETR", 2010).

A text-to-tag ratio is computed for each line. Links and blocks marked up as menus, adverts or comments
count as markup. The ratios are smoothed with a Gaussian kernel and split into two clusters at the optimal
threshold. The upper cluster selects the page's content regions, and each region is extracted whole to
preserve its headings and short paragraphs. No shuffle is required.
"""

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame

from scanwise.llm.html_lines import HEADINGS, PROSE, Block, parse_lines
from scanwise.llm.rows import text_or_empty
from scanwise.llm.workers import with_computed_columns

# Weight multiplier for a region that contains or directly follows the page title.
_TITLE_BONUS = 4

_LANDMARKS = frozenset({"article", "main"})
# Boilerplate markers that can also appear on a page-level wrapper, e.g. content-sidebar-wrap.
_WRAPPER_MARKERS = frozenset({"form", "sidebar"})
_ARTICLE_NAME = re.compile(r"\b(?:article|entry|post|story)", re.IGNORECASE)
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |readers?'? |user )?(?:comments|kommentare|commentaires|comentarios)(?: ?\(\d+\))?:?"
    r"|(?:\d+|leave a) (?:comment|reply|replies|responses?)",
    re.IGNORECASE,
)


def extract_main_text(pages: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Add a ``text`` column with the article extracted from each row's full ``html``, one block per line.

    Character references are decoded and whitespace within a block is collapsed. ``smoothing`` is the
    Gaussian kernel's standard deviation in lines. Ties between regions go to the first one.

    Null, empty or content-free pages yield an empty string; malformed markup is parsed on a best-effort basis.
    Duplicate rows get identical results, and empty input yields empty output. An existing ``text`` column is
    overwritten; all other columns pass through unchanged, including nulls.
    """
    return with_computed_columns(
        pages,
        text_or_empty("html"),
        lambda html: (main_text(html, smoothing),),
        "text string",
    )


def main_text(html: str, smoothing: float = 1.0) -> str:
    """Extract the article text from a single HTML page."""
    page = _Page(html)
    if not page.eligible.any():
        return ""
    ratios = gaussian_smooth(
        np.log1p(page.eligible * page.plain / np.maximum(page.tags, 1)), smoothing
    )
    dense_mask = page.eligible & (ratios >= two_cluster_threshold(ratios))
    if not dense_mask.any():
        dense_mask = page.eligible
    regions = page.regions(dense_mask)
    content_mask = page.eligible & page.covered_by(regions)
    if regions[0].tag != "article":
        content_mask &= page.prose | page.made_like(dense_mask)
    content_mask[page.missing_title(content_mask)] = True
    return "\n".join(
        page.lines[line_idx].text for line_idx in np.flatnonzero(content_mask)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve the values with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(2 * sigma))
    if not radius:
        return values
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def two_cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum for the split that minimizes within-cluster variance."""
    sorted_values = np.sort(values)
    if sorted_values[0] == sorted_values[-1]:
        return sorted_values[0]
    lower_counts = np.arange(1, len(sorted_values))
    between_variance = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        lower_counts * lower_counts[::-1]
    )
    return sorted_values[between_variance.argmax() + 1]


def _block_signature(block: Block) -> tuple[Block | None, str, str]:
    """Return a key shared by sibling blocks with the same structural role."""
    return block.parent, block.tag, block.names


class _Page:
    """A parsed page with per-line feature arrays."""

    def __init__(self, html: str):
        self.lines, self._blocks = parse_lines(html)
        self._container: dict[Block, Block] = {}
        self._article: dict[Block, Block | None] = {}
        self._in_landmark: set[Block] = set()
        title_parents = (
            block.parent
            for block in self._blocks
            if block.tag == "h1" and block.first < block.end
        )
        self._title_holders = {
            block for block in title_parents if block.tag not in ("html", "body")
        }
        self._beside_title = Counter(
            _block_signature(block)
            for block in self._blocks
            if block.parent in self._title_holders
        )
        for block in self._blocks:
            self._container[block] = (
                block if self._divides(block) else self._container[block.parent]
            )
            self._article[block] = (
                block if block.tag == "article" else self._article.get(block.parent)
            )
            if block.tag in _LANDMARKS or block.parent in self._in_landmark:
                self._in_landmark.add(block)

        char_counts = np.array([len(line.text) for line in self.lines], int)
        self.tags = np.array([line.tags for line in self.lines], int)
        self.plain = np.maximum(
            char_counts - np.array([line.link_chars for line in self.lines], int), 0
        )
        self.titles, self.headings, self.prose = map(
            self._in_tags, ({"h1"}, HEADINGS, PROSE)
        )
        link_list_mask = (self.plain * 3 < char_counts) & ~self._in_tags(
            HEADINGS | {"p"}
        )
        link_row_mask = (
            np.array([line.link_row for line in self.lines], bool) & ~self.headings
        )
        self.eligible = (
            ~link_list_mask
            & ~link_row_mask
            & ~self.covered_by(self._comment_sections())
        )
        self.eligible &= ~self._furniture()
        self.eligible &= self._titled_landmark()

    def covered_by(self, blocks: list[Block]) -> np.ndarray:
        """Return a mask of the lines inside any of the given blocks."""
        deltas = [0] * (len(self.lines) + 1)
        for block in blocks:
            deltas[block.first] += 1
            deltas[block.end] -= 1
        return np.cumsum(deltas)[:-1] > 0

    def regions(self, dense_mask: np.ndarray) -> list[Block]:
        """Return the article or container with the most dense text, plus siblings with the same signature.

        Blocks without a class are indistinguishable, so they are grouped only if they are dense and share a title.
        """
        weights = Counter()
        for line_idx in np.flatnonzero(dense_mask).tolist():
            block = self.lines[line_idx].block
            weights[self._article[block] or self._container[block]] += self.plain[
                line_idx
            ]
        for title_idx in np.flatnonzero(self.titles & self.eligible)[:1]:
            for region in weights:
                weights[region] *= (
                    _TITLE_BONUS if region.first - 1 <= title_idx < region.end else 1
                )
        best = max(weights, key=weights.get)
        siblings = [
            block
            for block in self._blocks
            if _block_signature(block) == _block_signature(best)
        ]
        if best.names or best.tag == "article":
            return siblings
        return (
            [block for block in siblings if block in weights]
            if best.parent in self._title_holders
            else [best]
        )

    def made_like(self, line_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the lines that share a block signature with any line in ``line_mask``."""
        signatures = {
            _block_signature(self.lines[line_idx].block)
            for line_idx in np.flatnonzero(line_mask)
        }
        return np.array(
            [_block_signature(line.block) in signatures for line in self.lines], bool
        )

    def missing_title(self, content_mask: np.ndarray) -> list[int]:
        """Find at most one title line for untitled content: the last preceding title, or a heading just above."""
        start = content_mask.argmax()
        preceding = np.flatnonzero(self.eligible[:start]).tolist()
        if (content_mask & self.titles).any():
            return []
        title_indices = [idx for idx in preceding if self.titles[idx]]
        return title_indices[-1:] or [
            idx
            for idx in preceding[-1:]
            if self.headings[idx] and not self.headings[start]
        ]

    def _divides(self, block: Block) -> bool:
        """Return whether a block is a page region. A table cell can be one, while a ``div`` may be just a paragraph."""
        if block.tag == "div" and block.end - block.first == 1:
            return bool(block.names) and self._beside_title[_block_signature(block)] < 2
        return (
            block in self._title_holders
            if block.tag == "td"
            else block.tag not in PROSE
        )

    def _in_tags(self, tags: set[str] | frozenset[str]) -> np.ndarray:
        return np.array([line.block.tag in tags for line in self.lines], bool)

    def _furniture(self) -> np.ndarray:
        """Return a mask of the lines in boilerplate blocks, exempting article headings and article wrappers."""
        cum_titles, cum_chars = (
            [0, *np.cumsum(values).tolist()]
            for values in (self.titles, self.plain * ~self.titles)
        )
        boilerplate_blocks, article_headers = [], []
        for block in (block for block in self._blocks if block.furniture):
            has_title = cum_titles[block.end] > cum_titles[block.first]
            has_most_text = (
                2 * (cum_chars[block.end] - cum_chars[block.first]) > cum_chars[-1]
            )
            if block.furniture == {"header"} and self._heads_article(
                block, has_title and cum_titles[-1] == 1
            ):
                article_headers.append(block)
            elif block.tag == "header" or not (
                has_title and (has_most_text or block.tag == "article")
            ):
                boilerplate_blocks.append(block)
        boilerplate_mask = self.covered_by(boilerplate_blocks)
        if not (self.eligible & ~boilerplate_mask).any():
            wrappers = self._frames()
            boilerplate_mask = self.covered_by(
                [block for block in boilerplate_blocks if block not in wrappers]
            )
        return boilerplate_mask | (
            self.covered_by(article_headers) & ~self._in_tags(HEADINGS)
        )

    def _heads_article(self, header: Block, has_only_title: bool) -> bool:
        """Return whether a header belongs to the article rather than the site."""
        name_match = _ARTICLE_NAME.search(header.names)
        return bool(
            self._article[header]
            or name_match
            or (has_only_title and header in self._in_landmark)
        )

    def _frames(self) -> set[Block]:
        """Return layout wrappers, identified by a nested landmark or a descendant with the same boilerplate marker."""
        nested_markers: dict[Block | None, frozenset[str]] = defaultdict(frozenset)
        for block in reversed(self._blocks):
            nested_markers[block.parent] |= (
                nested_markers[block]
                | block.furniture
                | _LANDMARKS.intersection([block.tag])
            )
        return {
            b
            for b in self._blocks
            if b.furniture <= _WRAPPER_MARKERS
            and nested_markers[b] & (_LANDMARKS | b.furniture)
        }

    def _comment_sections(self) -> list[Block]:
        """Find comment sections by headings such as "3 comments", regardless of how they are marked up.

        A section is the block that starts with the heading, or else extends to the next heading of equal or higher
        rank. The latter excludes a bare "Comments" heading, which may be part of the article, and a count directly
        below the title, which only refers to the comments.
        """
        sections, open_sections = [], {}
        for heading in (
            block
            for block in self._blocks
            if block.tag in HEADINGS and block.first < block.end
        ):
            parent = heading.parent
            text = self.lines[heading.first].text
            if parent in open_sections and heading.tag <= open_sections[parent].tag:
                open_sections.pop(parent).end = heading.first
            if (
                heading.tag == "h1"
                or parent in open_sections
                or not _COMMENTS_HEADING.fullmatch(text)
            ):
                continue
            if 0 < parent.first == heading.first:
                sections.append(parent)
            elif (
                not text.rstrip(":").isalpha()
                and not self.headings[parent.first : heading.first].all()
            ):
                open_sections[parent] = Block(
                    heading.tag, "", parent, heading.first, parent.end
                )
                sections.append(open_sections[parent])
        return sections

    def _titled_landmark(self) -> np.ndarray:
        """Return a mask of the lines in titled ``article`` or ``main`` elements, or all lines if there are none."""
        cum_titles = [0, *np.cumsum(self.titles & self.eligible).tolist()]
        landmarks = (block for block in self._blocks if block.tag in _LANDMARKS)
        return self.covered_by(
            [b for b in landmarks if cum_titles[b.end] > cum_titles[b.first]]
            or self._blocks[:1]
        )
