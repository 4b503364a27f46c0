"""Main texts of made-up pages with many things around the article."""

from __future__ import annotations

import pytest

from starmart.llm import main_text

# Made up for the test: a page whose surroundings have more text than the article.
PAGE = """<!DOCTYPE html><html><head><title>Tab title</title><style>p {margin: 0}</style><script>var t = "</p><p>no";</script></head>
<body class="home with-sidebar"><header><h1>Site name</h1><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a></ul></nav>
<div class="cookie-notice"><p>We and our partners use cookies to make this long sentence look like a paragraph.</p><button>OK</button></div>
{open}<h1>Caf&eacute; &amp; more</h1><p>First   line,<br>with <b>bold <i>text</b> and
a <a href="/x">link</a>.<p>Short.<div class="adBox"><p>Buy this wonderful thing now, it is the best one we have ever sold.</p></div>
<ul><li>One<li>Two</ul><form><input value="x"><label>Your mail</label></form><aside>By the way, this is not main text at all.</aside>
<table><tr><td>a<td>b</table><p>1 &lt; 2 &nbsp;&#x263A;</p>{close}
<section id="comments"><article class="comment"><p>I have read all of this and I do have a very long opinion on it.</p></article></section>
<div id="sidebar"><p>Other readers also liked these three long articles about things.</p></div><footer>&copy; nobody</footer></body></html>"""
TEXT = "Café & more\nFirst line, with bold text and a link.\nShort.\nOne\nTwo\na\nb\n1 < 2 ☺"


@pytest.mark.parametrize("tags", [
    ("<article>", "</article>"), ("<main><div class='widget'>", "</div></main>"), ("<div id=text>", "</div>"),
    ("<article class='post comments-open'><header>", "</header></article>"), ("<main><article>", "</article></main>")])
def test_only_the_article_is_left(tags):
    assert main_text.main_text(PAGE.replace("{open}", tags[0]).replace("{close}", tags[1])) == TEXT


def test_menus_around_a_plain_page_go():
    page = "<body><a href=/>Home</a> <a href=/n>News</a><p>What this page says, in one longer sentence.<p><a href=/b>Back to the top</a>"
    assert main_text.main_text(page) == "What this page says, in one longer sentence."


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("just text", "just text"), ("<p>cut off in a <a hre", "cut off in a"), ("</div></p>x", "x"), ("<nav>only a menu</nav>", ""),
    ("<p>a<!-- no --> b<!-- open <p>c", "a b"), ("<article></article>", ""), ("a < b & c", "a < b & c"), ("<p>" + "word " * 200_000, ("word " * 200_000)[:-1]),
    ("<div>" * 20_000 + "deep", "deep"), ("<b>" * 50_000 + "bold", "bold"), ("<!--" * 50_000, ""), ("<p " * 50_000, ""), ("x " + "</div>" * 50_000, "x")])
def test_odd_pages(page, text):
    assert main_text.main_text(page) == text


def test_every_row_gives_a_row(spark):
    rows = [(1, "u", "<p>a</p>", "own"), (1, "u", "<p>a</p>", "own"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = main_text.extracted(pages)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "u", "a", 1), (1, "u", "a", 1), (None, None, "", 0)]
    assert main_text.extracted(pages.limit(0)).count() == 0
