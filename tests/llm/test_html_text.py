from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from catalog_atlas.llm.html_text import extracted, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t = "</p>";</script></head><body class="nav-open">
<header><h1>Site</h1></header><nav><ul><li><a href="/a">a</a></li></ul></nav>
<div class="cookie-notice">We use cookies and would like you to accept all of them now.</div>
<div id="page"><div class="post"><h1>Fish &amp; chips</h1><p><b>One   two<br>three&hellip;<p>Short.</p><!-- ad -->
<div class="ad">Buy now, only today, the best offer of the whole long year.</div><ul><li>x</li><li>y</li></ul>
<form><p>Subscribe to it</p><input></form><p>Last &lt;words&gt; of it, which are somewhat longer.</p></div>
<div class="comments"><p>I read this and I think that it is a long reader comment about fish.</p></div></div>
<aside>Side</aside><footer>&copy; Site</footer></body></html>"""


def test_article_without_the_rest():
    assert main_text(PAGE) == "Fish & chips\n\nOne two three…\n\nShort.\n\nx\n\ny\n\nLast <words> of it, which are somewhat longer."


def test_wrappers_named_after_their_layout_stay():
    """Only the marked parts inside a marked wrapper go."""
    body = "<h1>Tides</h1><p>The tide comes in twice a day, and the boats rise with it.</p><p>At night it is quiet.</p>"
    text = "Tides\n\nThe tide comes in twice a day, and the boats rise with it.\n\nAt night it is quiet."
    side = '<div class="sidebar"><p>Read the ten most popular stories of this week.</p></div>'
    comments = '<div id="comments">' + "<article><p>I have a long opinion on tides and boats, too.</p></article>" * 9 + "</div>"
    for name in ("site has-sidebar", "content-sidebar-wrap", "page header-fixed", "nav"):
        for tag in ("article", "main", "div"):
            page = f'<body><div class="{name}"><{tag}>{body}</{tag}>{side}{comments if tag != "div" else ""}</div></body>'
            assert main_text(page) == text, (name, tag)
    assert main_text(f'<body><div class="post">{body}</div>{side}{comments}</body>') == text


def test_dense_text_beside_the_region_stays():
    lead = "The tide comes in twice a day, and all the boats in the harbour rise with it."
    body = [f"At hour {i} the water stands still, and the fishers of the village mend their nets." for i in range(5)]
    links = '<div class="links"><ul>' + "<li><a href='/x'><b>x</b></a></li>" * 8 + "</ul></div>"
    page = f'{links}<div class="lead"><h2>Tides</h2><p>{lead}</p></div><div class="body">{"".join(f"<p>{p}</p>" for p in body)}</div>{links}'
    assert main_text(f"<body>{page}</body>") == "\n\n".join(["Tides", lead, *body])


def test_names_of_headings_and_sections_are_no_marks():
    prose = "The tide comes in twice a day, and all the boats in the harbour rise with it to the wall."
    for name in ("search", "related-work", "header-files", "share"):
        page = f'<article><p>{prose}</p><h2 id="{name}">More</h2><p>{prose}</p><section id="{name}"><h3>Part</h3><p>{prose}</p></section></article>'
        assert main_text(page) == "\n\n".join([prose, "More", prose, "Part", prose]), name
    gone = '<section id="related"><ul>' + "<li><a href='/x'><b>x</b></a></li>" * 9 + "</ul></section>"
    gone += f'<section id="comments"><p>{prose}</p></section><section class="related"><p>{prose}</p></section>'
    assert main_text(f"<article><p>{prose}</p><p>{prose}</p>{gone}</article>") == f"{prose}\n\n{prose}"


@pytest.mark.parametrize("page", ["<div>a" * 50_000, "<b>a" * 50_000, "<div>a</p></b>" * 50_000, "<div>" * 50_000 + "</i>a" * 50_000])
def test_work_grows_with_the_page(page):
    start = time.process_time()
    assert main_text(page)
    assert time.process_time() - start < 5


def test_odd_pages(spark):
    pages = [None, "", "  ", "plain text", "<p>", "<article><p>cut off", "</div></p>a<br/>b", "<article>" + "<p>word</p>" * 5_000]
    table = spark.createDataFrame([(i, p, "t") for i, p in enumerate(pages)], "page_id long, html string, text string")
    found = [r.x for r in table.orderBy("page_id").select(extracted(F.col("html")).alias("x")).collect()]
    assert found == ["", "", "", "plain text", "", "cut off", "a b", "\n\n".join(["word"] * 5_000)]
    assert table.limit(0).select(extracted(F.col("html"))).count() == 0
