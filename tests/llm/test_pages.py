"""Main text of made-up pages from two templates."""

from __future__ import annotations

from wordbond.llm.pages import extract_main_text

PLAIN = (
    "<html><head><title>T {n}</title><script>var a = '</p>';</script></head><body><nav><a href=/>Home</a></nav>"
    "<div class='box'>Welcome to our site</div><div class='cookie-notice'>We use &lt;cookies&gt;</div>"
    "<div class=main-text><h2>Title {n} &amp; more</h2><p>First\n\t line <b>bo</b>ld<br>next<p>Second {n}"
    "<div class='comments'><p>First!</p></div></div><form><p>Mail</p></form><footer>&copy; us</footer></body></html>"
)


def test_templates(spark):
    rows = [(n, f"http://a.example/{n}", PLAIN.format(n=n)) for n in range(12)]
    rows += [(20, None, "<p>No <i>host</i></p>"), (21, "x", None), (22, "http://b.example/", ""), (22, "http://b.example/", "")]
    rows += [(23, "http://c.example", "<article>" + "<p>word &eacute;" * 20_000), (24, "http://a.example/x", "<p>unlike the others</p>")]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, host string")
    got = sorted((r.page_id, r.url, r.text) for r in extract_main_text(pages).select("page_id", "url", "text").fillna("-").collect())
    expected = [(n, f"http://a.example/{n}", f"Title {n} & more\nFirst line bold next\nSecond {n}") for n in range(12)]
    expected += [(20, "-", "No host"), (21, "x", ""), (22, "http://b.example/", ""), (22, "http://b.example/", "")]
    expected += [(23, "http://c.example", "\n".join(["word é"] * 20_000)), (24, "http://a.example/x", "unlike the others")]
    assert got == expected
    assert extract_main_text(pages.limit(0)).count() == 0


def test_article_elements_are_taken_whole(spark):
    page = (
        "<body><div>Welcome</div><article><h1>T{n}</h1><div class=content><p>{text}</p><ul><li>Same list</ul></div></article></body>"
    )
    rows = [(n, "http://a.example/", page.format(n=n, text=f"word{n} " * 200)) for n in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert got == {n: f"T{n}\n{' '.join([f'word{n}'] * 200)}\nSame list" for n in range(8)}


def test_names_do_not_discard_the_article(spark):
    pages = [
        "<body class='has-sidebar'><div class='layout no-comments'><p>One</p></div><div class=sidebar>x</div></body>",
        "<div class=widget><article class=comment><div class='article-header'><h1>Two</h1></div></article></div>",
        "<article>Three</article><div class=related><article>Teaser</article></div><div class='cookie-notice'>x</div>",
    ]
    rows = [(n, f"http://{n}.example/", page) for n, page in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {0: "One", 1: "Two", 2: "Three"}


def test_apostrophes_outside_quotes_and_deep_nesting(spark):
    deep = "<section>" * 3000 + "<p>Deep</p>" + "</section>" * 3000
    pages = ["<p title=it's>One</p><p>Two, it's</p>", "<p title='a>b' id = \"c>d\">Three</p><p a='>Four", deep]
    rows = [(n, f"http://{n}.example/", page) for n, page in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {0: "One\nTwo, it's", 1: "Three\nFour", 2: "Deep"}
