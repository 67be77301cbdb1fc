"""Main text of pages whose article is known.  All pages are made up for the tests."""

from __future__ import annotations

import html
import random

from formlake.llm.html_text import extract_main_text


def made_up_pages():
    rng = random.Random(7)

    def words(n):
        return " ".join(rng.choice(["alpha", "bêta", "γ", "x<y", "Q&A", "end."]) for _ in range(n))

    rows = []
    for k in range(60):
        parts = [words(rng.randrange(1, 30)) for _ in range(rng.randrange(1, 6))]
        notice = "<div class='box'><p>Read our terms.</p></div>" if k % 2 else ""
        body = "".join(f"<p>{html.escape(p).replace(' ', chr(10) + ' ', 1)}" + rng.choice(["</p>", ""]) for p in parts)
        page = (f"<!DOCTYPE html><html><head><title>{html.escape(words(3))}</title><style>p{{}}</style></head><body><nav><a href='/'>{html.escape(words(2))}</a></nav>"
                f"<div id=\"cookie-notice\">{html.escape(words(4))}</div><article><h1>Title {k}</h1>{notice}<script>var t='</p>';</script>{body}"
                f"<p>Share this story</p><section class='comments'><p>{html.escape(words(5))}</p></section></article><!-- <p>no</p> --><footer>&copy; {html.escape(words(3))}</footer>")
        rows.append((k, f"https://www.Site{k % 3}.example.com:80/{k}?q=1", page + ("</body></html>" if k % 4 else ""), " ".join([f"Title {k}", *parts])))
    return rows


def test_article_text(spark):
    rows = made_up_pages()
    pages = spark.createDataFrame([(*r, "old") for r in rows], "page_id int, url string, html string, expected string, main_text string")
    got = extract_main_text(pages).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.main_text == r.expected


def test_layout_names_do_not_hide_the_article(spark):
    article = "<article class='post comments-open'><header class='entry-header'><h1>Title</h1></header><p>Text.</p><div class='comments'>No.</div></article>"
    sources = [
        f"<html class='no-cookie'><body class='has-sidebar'>{article}</body></html>", f"<body class='sidebar no-sidebar'>{article}",
        f"<body><main class='search'><div class='content-form'>{article}</div></main>", f"<body id='widget'>{article.replace('entry-header', 'header')}",
        "<body class='no-sidebar'><div class='ad-free'><h1>Title</h1><p>Text.</p></div><div id='cookie-notice'>No.</div><div class='site-footer'>No.</div>",
    ]
    pages = spark.createDataFrame([(k, f"http://{k}.example/", x) for k, x in enumerate(sources)], "page_id int, url string, html string")
    assert {r.page_id: r.main_text for r in extract_main_text(pages).collect()} == dict.fromkeys(range(len(sources)), "Title Text.")


def test_copies_of_an_article_keep_it(spark):
    # Made-up pages: one story at six addresses, one stored four times twice over, and others.
    story = "<h1 class='header'>A long story</h1><p>It was told again and again.</p><p>Nobody knew its end.</p>"
    told = "A long story It was told again and again. Nobody knew its end."
    share = "<p>Tell your friends</p>"
    rows = [(k, f"http://alone.example/{k}", f"<article id='the-story'>{story}<p>Updated {k}</p></article>", f"{told} Updated {k}") for k in range(6)]
    rows += [(10 + k, f"http://news.example/{k}", f"<article><div id='the-story'>{story}<p>Updated {k}</p></div>{share}</article>", f"{told} Updated {k}") for k in range(6)]
    for k in range(20, 60):
        text = " ".join(f"word{k * j}" for j in range(1, 20))
        rows.append((k, f"http://news.example/{k}", f"<article><div id='post-{k}'><p>{text}</p></div>{share}</article>", text))
    rows += [(k, f"http://news.example/{k}", f"<article><div id='twice-{k // 8}'><p>Crawled again, page {k // 8} of the series</p></div>{share}</article>",
              f"Crawled again, page {k // 8} of the series") for k in range(80, 104)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, expected string")
    for r in extract_main_text(pages).collect():
        assert r.main_text == r.expected


def test_names_of_words_and_headings_hide_nothing(spark):
    source = ("<article><h2 class='menu'>Use</h2><pre><code><span class='token comment'># add</span> <span class=number>1</span></code></pre>"
              "<p>Open <em class='menu'>File</em>.</p><div><a class='share'>Share</a></div></article>")
    pages = spark.createDataFrame([("http://code.example/", source)], "url string, html string")
    assert extract_main_text(pages).first().main_text == "Use # add 1 Open File."


def test_odd_pages(spark):
    same = "<html><body><p>One &lt;text&gt;&nbsp;for all<br>pages</p></body></html>"
    rows = [(1, None, None), (2, "no url", ""), (3, "http://a.example/", "plain < text & 1 <2"), (4, "http://a.example/", "<p title='a>b'>A<b>B</b>C</p><script>x"),
            *((k, "http://copies.example/", same) for k in range(10, 20)), (10, "http://copies.example/", same)]
    got = sorted((r.page_id, r.main_text) for r in extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect())
    assert got[:4] == [(1, ""), (2, ""), (3, "plain < text & 1 <2"), (4, "ABC")]
    assert [t for _, t in got[4:]] == ["One <text> for all pages"] * 11
    long = spark.createDataFrame([("http://long.example/", "<p>" + "a " * 1_000_000 + "<div>" * 2000 + "b")], "url string, html string")
    assert len(extract_main_text(long).first().main_text) == 2_000_001
    assert extract_main_text(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0
