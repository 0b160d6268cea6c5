"""Main texts of pages whose layouts and texts are made up for the tests."""

from __future__ import annotations

import pytest

from starmart.llm.page_text import add_main_text, main_text

LONG = ("This is a long paragraph of the story, with commas, and it goes on for a while. "
        "It has sentences; several of them, in fact.")

PAGES = {
    "marked parts": (
        f"""<head><title>Tab</title><style>p{{}}</style></head><body><header><h1>Site</h1><p>Slogan, here.</p></header>
        <nav><ul><li><a href=x>Home</a></ul></nav><div class="cookie-notice"><p>{LONG}</p></div>
        <main><article><header><h1>Title</h1></header><p>{LONG}</p><ul><li>one<li>two</ul><h2><a href=#a>Part</a></h2>
        <p>Short.</p><aside>{LONG}</aside><form>Name <input><label>Mail</label></form><footer>Tags</footer></article>
        <section id="comments"><h2>Comments</h2><article><p>{LONG}</p></article></section></main>
        <footer>&copy; x</footer>""",
        ["Title", LONG, "one", "two", "Part", "Short."]),
    "plain containers": (
        f"""<body><div id=top>Site name | log in</div><div><h1>Title</h1><p>{LONG}</p><p>Short.</p><ul><li>item</li></ul>
        </div><div><ul><li><a href=1>One</a></li><li><a href=2>Two</a></li></ul></div><div>Copyright 2020</div>""",
        ["Title", LONG, "Short.", "item"]),
    "one container around all": (
        f"""<body><div id=wrap><div><a href=1>One</a> <a href=2>Two</a></div><div><h1>Title</h1><div class=body>
        <p>{LONG}</p><p>{LONG}</p></div></div><div><p>Call us now</p></div></div>""",
        ["Title", LONG, LONG]),
    "no containers": (f"<h1>Title</h1><p>{LONG}<p>{LONG}<p>Short.<div>Copyright</div>", ["Title", LONG, LONG, "Short."]),
    "short article": ("<article><h1>T</h1><p>x</p></article><div>Other words. More, more, more.</div>", ["T", "x"]),
    "open tags": (f"""<article><p><b>one<script>if (a</b>) "</p>"</script> two<br>\n three<p>{LONG}""",
                  ["one two three", LONG]),
    "sidebar in names": (f"""<body class="has-sidebar"><div class="content with-sidebar"><p>{LONG}</p></div>
                         <div class="sidebar"><p>{LONG}</p></div><div class="adBox">{LONG}</div>""", [LONG]),
    "references": ("<article><p>a &lt;b&gt; &amp;amp; caf&eacute; &#x41; &amp", ["a <b> &amp; café A &"]),
    "text alone": ("just text", ["just text"]),
    "comment only": ("<!-- nothing --><script>x()</script>", []),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, lines = PAGES[name]
    assert main_text(html) == "\n".join(lines)


def test_long_and_deep_pages():
    assert main_text("<div>" * 20_000 + "x") == "x"
    assert len(main_text("<article><p>" + "word, " * 500_000)) == 2_999_999


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, "<article><p>a", "old"), (2, None, None), (3, "", ""), (1, "<article><p>a", "old")],
                                  "page_id long, html string, text string")
    got = sorted((r.page_id, r.text) for r in add_main_text(pages).collect())
    assert got == [(1, "a"), (1, "a"), (2, ""), (3, "")]
    assert add_main_text(pages.limit(0)).count() == 0
