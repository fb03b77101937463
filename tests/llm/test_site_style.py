"""Main text of web pages of made-up sites, whose menus and notices are told only by their repetition."""

from __future__ import annotations

import random

from curbside.llm import jobs
from curbside.llm.page_tree import PageTree
from curbside.llm.site_style import main_text

PAGES = "page_id long, url string, html string, site string, elements string, text string"


def sentences(rng, n):
    return [" ".join(rng.choice("tree river stone light wind paper glass door hill bread".split()) for _ in range(9)) + "." for _ in range(n)]


def plain_site(host, n, rng):
    """Pages built of <div>s alone: a menu, a changing line from a small pool, the text, and a repeated box within it."""
    for i in range(n):
        text = [f"Story {host} {i}", *sentences(rng, 5)]
        body = "".join(f"<div class='t'>{s}</div>" for s in text)
        box = "<div class='b'><div>Write to us at any time</div></div>"
        yield text, (
            f"<html><body><div class='x'><div>Home</div><div>Places</div><div>Our team</div></div><div class='y'>{body}{box}</div>"
            f"<div class='z'>All rights with {host}</div></body></html>"
        )


def test_repeated_branches_go_without_any_known_mark(spark):
    rng, rows, want = random.Random(1), [], {}
    for host in ("one.example", "two.example"):
        for text, html in plain_site(host, 12, rng):
            want[len(rows)] = " ".join(text)
            rows.append((len(rows), f"https://{host}/p/{len(rows)}?q=1", html, "s", "e", "old"))
    # Copies of one page do not make its text look like a menu.
    for _ in range(40):
        want[len(rows)] = want[0]
        rows.append((len(rows), rows[0][1], *rows[0][2:]))
    found = main_text(spark.createDataFrame(rows, PAGES).repartition(5))
    assert sorted(found.columns) == sorted(["page_id", "url", "html", "site", "elements", "text"])
    assert {r.page_id: r.text for r in found.collect()} == want


MARKED = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li>Home<li>Away</ul></nav>
<div class="cookie-notice">We count visits</div><!-- note --><form><input>Find it</form>
<main><article><header><h2>Caf&eacute; &amp; b<i>a</i>r</h2></header><p>One<br>two&nbsp; three<p>A &lt; B<div class="ad">Buy this</div>
<table><tr><td>x<td>y</table><form>Rate it</form><footer>Filed under bars</footer></article>
<section id="comments"><article>I liked it</article></section></main>
<aside>More bars</aside>Loose words<footer>&copy; nobody</footer></body></html>"""


def test_marks_references_and_broken_markup(spark):
    rows = [
        (1, "http://a.example/", MARKED), (1, "http://a.example/", MARKED), (2, None, MARKED), (3, "", "just text &amp; more"), (4, "http://b.example", None),
        (5, "http://b.example", ""), (6, "nonsense", "<p>open <b>bold</p> end</div></b>"), (7, "http://c.example", "<script>only()</script>"),
        (8, "http://d.example", "<form><div id=main><p>All of the page is a form</p></div></form>"),
    ]
    pages = spark.createDataFrame([(*r, "s", "e", None) for r in rows], PAGES)
    got = [(r.page_id, r.text) for r in main_text(pages).collect()]
    article = "Café & bar One two three A < B x y"
    assert sorted(got) == [
        (1, article), (1, article), (2, article), (3, "just text & more"), (4, ""), (5, ""), (6, "open bold end"), (7, ""), (8, "All of the page is a form"),
    ]
    assert main_text(pages.limit(0)).count() == 0


def test_very_deep_and_long_pages():
    tree = PageTree("<div>" * 3000 + "deep" + "<p>" * 20000 + "x" * 100_000)
    assert [t for _, t in tree.texts] == ["deep", "x" * 100_000]


def test_job(spark, tmp_path):
    spark.createDataFrame([(1, "http://a.example/", MARKED)], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    row = jobs.page_texts(spark, str(tmp_path)).first()
    assert row.asDict() == {"page_id": 1, "url": "http://a.example/", "text": "Café & bar One two three A < B x y", "n_chars": 34}
