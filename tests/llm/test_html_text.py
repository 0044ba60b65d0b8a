"""Tests for main text extraction on synthetic HTML pages with various layouts."""

import random

import numpy as np
import pytest

from scanwise.llm.html_text import (
    extract_main_text,
    main_text,
    gaussian_smooth,
    two_cluster_threshold,
)
from tests.llm.support import prose, with_conflicting_columns
from tests.support import make_df, collect_rows

FIRST, SECOND, OTHER = (prose(seed, 35) for seed in range(3))
BODY = f"<p>{FIRST}</p><p>Short.</p><h2>Part two</h2><p>{SECOND}</p><p>End.</p>"
EXPECTED_ARTICLE_TEXT = f"Title\n{FIRST}\nShort.\nPart two\n{SECOND}\nEnd."
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
HEAD = '<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>x="</p><p>no"</script></head>'

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article><h1>Title</h1>{BODY}</article>"
    f"<aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>",
    "named": f'<div id="topMenu">{LINKS}</div><div class="cookie-notice">{OTHER}</div>'
    f'<div class="post"><h1>Title</h1>{BODY}</div><div id="comments">{f"<p>{OTHER}</p>" * 9}</div>',
    "unnamed": f'<div class="a">{LINKS}</div><div class="b"><h1>Title</h1>{BODY}</div>'
    f'<div class="c">{LINKS}<p>About us</p></div><div class="d">© Site</div>',
    "title apart": f"<div>{LINKS}</div><h1>Title</h1><div>{BODY}</div><div><p>Contact</p>{LINKS}</div>",
    "inner furniture": f"<main><article><header><h1>Title</h1><p>By us</p></header><p>{FIRST}</p>"
    f'<div class="ad">{OTHER}</div><p>Short.<button>Like</button></p><section><h2>Part two</h2><p>{SECOND}'
    f'<p hidden>{OTHER}<p>End.</section><form><p>{OTHER}</p></form><section class="comments">'
    f"<article><p>{OTHER * 9}</p></article></section></article></main>",
    "wrapped in a form": f'<form><div class="has-sidebar">{LINKS}<div><h1>Title</h1>{BODY}</div></div></form>',
    "table": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{BODY}</table>",
    "named title": f'<div class="post"><h1 class="page-header">Title</h1>{BODY}</div>',
    "post header": f'<div class="post-header"><h1>Title</h1><p>By us</p></div><div class="post-body">{BODY}</div>',
    "header in main": f"<header>Site</header><main><header><h1>Title</h1></header>{BODY}</main>",
    "site header in main": f"<main><header><h1>Site</h1></header><article><h1>Title</h1>{BODY}</article></main>",
    "site name as h1": f'<div class="a"><h1><a href="/">Site</a></h1></div><div class="b"><h2>Title</h2>{BODY}</div>',
    "frame without h1": f'<div class="content-sidebar-wrap"><div class="b"><h2>Title</h2>{BODY}</div>'
    f'<div class="sidebar"><p>{OTHER}</p></div></div>',
    "form without h1": f"{LINKS}<form><article><h2>Title</h2>{BODY}</article></form>",
    "unnamed comments": f'<div class="a"><h2>Title</h2>{BODY}</div>'
    f'<div class="b"><h3>Comments (9)</h3>{f"<p>{OTHER}</p>" * 9}</div>',
    "comments without a block": f"<article><h1>Title</h1>{BODY}<h3>1 comment</h3><h4>Al</h4><p>{OTHER}</p></article>",
    "table with other cells": f"<table><tr><td><h1>Title</h1>{BODY}<td>Sunny today<tr><td>© Site</table>",
    "line breaks": f"<div><h1>Title</h1>{FIRST}<br>Short.<h2>Part two</h2>{SECOND}<br><br>End.</div><div>© Site</div>",
    "divs as paragraphs": f'<div class="a"><h1>Title</h1>{BODY.replace("p>", "div>")}</div><div>© Site</div>',
    "named divs as paragraphs": f'<div><h1>Title</h1><div class="a">{FIRST}</div><div class="a">Short.</div>'
    f'<h2>Part two</h2><div class="a">{SECOND}</div><div class="a">End.</div></div><div class="b">© Site</div>',
    "split by an advert": f'<div><h1>Title</h1><div><p>{FIRST}<p>Short.</div><div class="ad">Buy</div>'
    f"<div><h2>Part two</h2><p>{SECOND}<p>End.</div><div>{LINKS}<p>Contact</div></div>",
    "lesser title apart": f'<header><h1>Site</h1></header><div><h2>Title</h2><div class="entry">{BODY}</div></div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(f"{HEAD}<body>{LAYOUTS[layout]}") == EXPECTED_ARTICLE_TEXT


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        ('<h2 id="related-work">Related work</h2>', ["Related work"]),
        (
            '<section id="binary-search"><h2>Binary search</h2><p>Halve.</section>',
            ["Binary search", "Halve."],
        ),
        ('<h2 class="section-header">Next</h2>', ["Next"]),
        (
            "<h2>Comments</h2><p>They start with #.</p>",
            ["Comments", "They start with #."],
        ),
        ('<pre>x = 1 <span class="token comment"># why</span></pre>', ["x = 1 # why"]),
        (
            '<p>See <a class="related-link" href="/s">this study</a> too.</p>',
            ["See this study too."],
        ),
        (
            '<p>So.<a class="share" href="/s">Share</a> It <span class="ad">Buy</span> ends.</p>',
            ["So. It ends."],
        ),
        ('<p><a href="/a">Cats</a> and <a href="/b">dogs</a></p>', ["Cats and dogs"]),
        ('<p><a href="/a">Previous</a> | <a href="/b">Next</a></p>', []),
        ('<section id="related-posts"><p>Other story.</section>', []),
        (
            '<div aria-label="Advertisement"><p>Buy.</div><ins class="adsbygoogle">Buy.</ins>',
            [],
        ),
        (
            '<div itemprop="comment"><p>Nice.</div><div id="disqus_thread"><p>Nice.</div>',
            [],
        ),
        ("<section><h2>2 Comments</h2><article><p>Nice.</article></section>", []),
        ("<h2>2 Comments</h2><h3>Al</h3><p>Nice.<h2>Update</h2>", ["Update"]),
    ],
)
def test_keeps_content_and_removes_boilerplate_within_article(markup, lines):
    page = f"<article><h1>Title</h1><p>{FIRST}</p>{markup}<p>{SECOND}</p></article>"
    assert main_text(page).split("\n") == ["Title", FIRST, *lines, SECOND]


def test_comment_count_below_title_does_not_drop_body():
    assert main_text(
        f"<article><h1>Title</h1><h4>2 comments</h4>{BODY}</article>"
    ).endswith(EXPECTED_ARTICLE_TEXT[len("Title") :])


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;\n\t<b>b</b>c &#x1F600; &lt;p&gt;<!-- no --></p>",
            "a & bc 😀 <p>",
        ),
        ("<article><p><b>open<br><p>next</p></i></div></article>", "open\nnext"),
        ("no markup &amp", "no markup &"),
        ("<![odd[ x ]]><p>kept &#" + "9" * 5000 + ";</p>", "kept \ufffd"),
        (f"<nav>{LINKS}</nav><footer>© Site</footer>", ""),
        (f'<div class="sidebar"><p>{OTHER}</p></div><form><p>{OTHER}</p></form>', ""),
        ("<div>" * 30_000 + "deep", "deep"),
    ],
    ids=[
        "references",
        "unclosed",
        "plain",
        "broken",
        "only furniture",
        "no frame",
        "deep",
    ],
)
def test_handles_edge_case_markup(html, text):
    assert main_text(html) == text


def test_tag_soup_never_raises():
    rng = random.Random(1)
    tags = [
        "p",
        "div",
        "a",
        "li",
        "h1",
        "article",
        "form",
        "svg",
        "html",
        "body",
        'b class="ad"',
        "br",
        "td",
    ]
    fragments = [
        *(f"<{tag}>" for tag in tags),
        *(f"</{tag}>" for tag in tags),
        "<p/>",
        "text ",
        "<",
        "&#",
        "<!",
    ]
    for _ in range(3000):
        assert isinstance(main_text("".join(rng.choices(fragments, k=20))), str)


def test_threshold_minimizes_within_cluster_variance_and_smoothing_preserves_sum():
    values = np.random.default_rng(3).exponential(size=40)

    def within_cluster_sum_of_squares(threshold):
        return sum(
            cluster.var() * len(cluster)
            for cluster in (values[values < threshold], values[values >= threshold])
        )

    assert two_cluster_threshold(values) == min(
        np.sort(values)[1:], key=within_cluster_sum_of_squares
    )
    assert gaussian_smooth(np.array([0, 0, 6.0, 0, 0]), 1.0).sum() == pytest.approx(6)


def test_extract_main_text_handles_edge_case_rows(spark):
    long_html = "<article>" + f"<p>{FIRST}</p>" * 5000
    pages = [
        (None, "<p>x"),
        (1, None),
        (2, ""),
        (3, "<p>y"),
        (3, "<p>y"),
        (4, long_html),
    ]
    pages_df = with_conflicting_columns(
        make_df(
            spark,
            [(*page, "old") for page in pages],
            "page_id long, html string, text string",
        )
    )
    expected = [
        (None, "x"),
        (1, ""),
        (2, ""),
        (3, "y"),
        (3, "y"),
        (4, "\n".join([FIRST] * 5000)),
    ]
    assert collect_rows(extract_main_text(pages_df), "page_id", "text") == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []
