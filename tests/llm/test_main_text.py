"""Articles of made-up pages."""

import pytest

from starcast.llm.main_text import extract_main_text, main_text

LONG = "A sentence of the article, long enough to count, with commas, and words. " * 4
TEXT = LONG.strip()

PAGES = {
    "surroundings": (f"""<html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
        <header class="site"><a href="/">Home</a><p>{LONG}</p></header><nav><ul><li><a>One</a></li></ul></nav>
        <div class="cookie-notice">We use cookies, many of them, {LONG}</div>
        <article><h1>Title &amp; more</h1><p>First<br>block,  with\n <b>bo</b>ld</p><p>{LONG}</p><p>Ok.</p>
        <form><p>Your mail, please</p><input name=q></form></article>
        <aside><p>{LONG}</p></aside><section id="comments"><article><p>{LONG} {LONG}</p></article></section>
        <footer>&copy; {LONG}</footer></body></html>""", f"Title & more First block, with bold {TEXT} Ok."),
    "open tags": (f"<body><article><h1>A</h1><p><b>{LONG}<br><p>Two</p><p>Three<div class=ad>Buy</div>Four</article><p>no",
                  f"A {TEXT} Two Three Four"),
    "no article element": (f"""<div id=top><a href=/>Home</a> <a href=/x>Other</a></div><div class="page with-sidebar">
        <div class=text><h2>Head</h2><p>{LONG}</p><p>Short.</p></div><ul class=links><li><a>x</a></li></ul></div>
        <div>All rights reserved</div>""", f"Head {TEXT} Short."),
    "sections": (f"<article><section><h2>A</h2><p>{LONG}{LONG}</p></section><section><p>Few.</p></section></article>",
                 f"A {TEXT} {TEXT} Few."),
    "own header": (f"<article><header><h1>Name</h1><p>By a writer</p></header><p>{LONG}</p></article>", f"Name {TEXT}"),
    "comments inside": (f"<article><p>{LONG}</p><article><p>{LONG} I disagree</p></article></article>", TEXT),
    "hidden parts": (f"<article><p>{LONG}</p><p hidden>x</p><p style='display: none'>y</p></article>", TEXT),
    "plain text": ("Only a line", "Only a line"),
    "no tags closed": ("<p>a<p>b<li>c<li>d", "a b c d"),
    "less than": ("<p>1 < 2 and 3 > 2 &lt;b&gt;</p>", "1 < 2 and 3 > 2 <b>"),
    "only a menu": ("<nav><a>x</a></nav>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_pages(name):
    html, expected = PAGES[name]
    assert main_text(html) == expected


def test_deep_and_long_pages_take_no_longer_than_their_length():
    assert main_text("<div>" * 50000 + "deep" + "</i></b>" * 50000) == "deep"
    words = "word, " * 300000
    assert main_text(f"<article><p>{words}</p></article>") == words.strip()


def test_column_of_pages(spark):
    rows = [(1, "<p>a</p>", "x"), (1, "<p>a</p>", "x"), (None, None, "y"), (2, "", None)]
    frame = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = extract_main_text(frame).collect()
    assert sorted((str(r.page_id), r.text) for r in found) == [("1", "a"), ("1", "a"), ("2", ""), ("None", "")]
    assert extract_main_text(frame.limit(0)).count() == 0
