"""Main text of made-up web pages, and what a site's style tree finds in them."""

import pytest

from marketlens.llm import main_text
from marketlens.llm.common import prepare_workers

SCHEMA = "page_id long, url string, html string, host string, removed string"

ARTICLE = """<html><head><title>No &amp; title</title><style>p{}</style><script>var a = "</p><p>code";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Home<li>News</ul></nav><div id="cookieNotice">We use cookies.</div>
<aside>Popular</aside><main><article><header><h1>Tea &amp;
 coffee</h1></header><p>One<br>two &#233;&nbsp;<b>three<p>Four <i>fi</i>ve.</p><div class="ad-box"><p>Buy!</p></div>
<ul><li>first<li>second</ul><form>Name <input></form><section class="comments"><article>Nice text!</article></section></article></main>
<footer>&copy; 2020</footer>"""


def texts(spark, pages):
    prepare_workers(spark)
    rows = [(number, url, html, "clash", "clash") for number, (url, html) in enumerate(pages)]
    found = main_text.main_texts(spark.createDataFrame(rows, SCHEMA)).orderBy("page_id").collect()
    assert [row.page_id for row in found] == list(range(len(pages)))
    return [row.text for row in found]


def test_the_article_stays_and_the_frame_goes(spark):
    odd = [None, "", "plain words", "<p>a < b", "<!-- never closed <p>x", "</div></p>text</b>", "<p>" * 3000 + "deep", "<div>" * 3000 + "deep", "<p>" + "long " * 100_000]
    expected = ["", "", "plain words", "a < b", None, "text", "deep", "deep", ("long " * 100_000).strip()]
    found = texts(spark, [("http://a.example/x", ARTICLE), (None, ARTICLE), *[(f"http://{i}.example", html) for i, html in enumerate(odd)]])
    article = "Tea & coffee\nOne two é three\nFour five.\nfirst\nsecond"
    assert found[:2] == [article] * 2
    assert [text for text, known in zip(found[2:], expected) if known is not None] == [known for known in expected if known is not None]


@pytest.mark.parametrize("small", [main_text.SMALL_LIST_BYTES, 0])
def test_unnamed_branches_that_repeat_over_a_site_are_removed(spark, monkeypatch, small):
    """Nothing in this template names its purpose; only repetition tells it from the text."""
    monkeypatch.setattr(main_text, "SMALL_LIST_BYTES", small)
    page = "<body><div><div>Welcome to our site</div><div>Call us any day</div></div><table><tr><td>Story {0}<td>It was day {0} of the trip.</table><div><span>All rights kept</span></div>"
    pages = [(f"https://user@Site.example:80/{i}", page.format(i)) for i in range(40)]
    alone = ("https://other.example/", page.format(7))
    found = texts(spark, [*pages, alone])
    assert found[:-1] == [f"Story {i}\nIt was day {i} of the trip." for i in range(40)]
    assert found[-1] == "Welcome to our site\nCall us any day\nStory 7\nIt was day 7 of the trip.\nAll rights kept"


def test_articles_that_a_site_repeats_stay(spark):
    page = "<body><nav>Menu</nav><article><h1>Same</h1><p>The same words.</p></article>"
    assert texts(spark, [(f"http://mirror.example/{i}", page) for i in range(50)]) == ["Same\nThe same words."] * 50


def test_importance_follows_entropy(spark):
    prepare_workers(spark)
    pages = [("h", f"<div>same</div><ul><li>{i}</li></ul>" + "<dl><dd>half</dd></dl>" * (i % 2)) for i in range(16)]
    found = {row.node: row.importance for row in main_text.style_tree(spark.createDataFrame(pages, "host string, html string")).collect()}
    assert found["/div"] == pytest.approx(0)
    assert found["/ul/li"] == pytest.approx(1) and found["/ul"] == pytest.approx(0.9)
    assert found["/dl/dd"] == pytest.approx(0)  # all eight pages that have it
    assert found[""] == pytest.approx(0.19 * 0.25 + 0.81 * 16 / 18)


def test_no_pages(spark):
    prepare_workers(spark)
    assert main_text.main_texts(spark.createDataFrame([], SCHEMA)).count() == 0
