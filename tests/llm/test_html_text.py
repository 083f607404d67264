"""Main text of small pages written for the test."""

import time

import pytest

from framewatch.llm.html_text import main_text, page_text

LONG = "This is the story of a town and of the people who live in it, as it was told to us by one of them on a long walk to the sea."
AD = "Buy the best of all shoes now, the offer ends for you on Monday and it is not to be missed."

RUSSIAN = "Это рассказ о маленьком городе и о людях, которые живут в нём, как его услышали от одного из них во время долгой прогулки к морю прошлым летом."
CHINESE = "这是一个关于小镇和住在那里的人们的故事，是其中一个人在去海边的长途散步中告诉我们的。"


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("   \n ", ""),
        (f"<body><nav><ul><li><a href=/>Home</a></ul></nav><div class='ad'>{AD}</div><article><h1>A town</h1><p><b>{LONG}<br><p>Short.</article><footer>&copy; us</footer>", f"A town\n{LONG}\nShort."),
        (f"<article><h1>Tiny</h1><p>Words.</article><footer>{LONG}</footer>", "Tiny\nWords."),
        (f"<main><p>{LONG}</p><section id=comments><p>{LONG}</p></section><p>5 &lt; 6 &amp;&nbsp;more</p></main>", f"{LONG}\n5 < 6 & more"),
        (f"<div id=page><h2>Head</h2><p>{LONG}</p><p>{LONG}</p><h2>Next</h2><p>{LONG}</p></div><div class='site-footer'><p>{LONG}</p></div>", f"Head\n{LONG}\n{LONG}\nNext\n{LONG}"),
        (f"<script>var t='</p><article>';</script><style>p{{}}</style><div role=complementary>{LONG}</div><p>{LONG}<!-- <p>no</p> --></p>", LONG),
        (f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>{LONG}</p><form><p>{LONG}</p></form></article>", f"Title\n{LONG}"),
        (f"<p>{LONG}</p><ul><li><a href=a>{AD}</a></li><li><a href=b>{AD}</a></li></ul>", LONG),
        (f"<div class='content has-sidebar'><article><h1>Head</h1><p>{LONG}</p></article></div><div class=sidebar><p>{AD}</p></div>", f"Head\n{LONG}"),
        (f"<article class='post category-legal'><p>{LONG}</p></article><div id=comments><p>{LONG}</p><p>{LONG}</p></div>", LONG),
        (f"<div class='page with-menu'><p>{LONG}</p><p>{LONG}</p><div class=related><p>{AD}</p></div></div><p>{AD}</p>", f"{LONG}\n{LONG}\n{AD}"),
        (f"<p>{LONG}</p><svg width='1'/><p>{LONG}</p><svg><svg/><path/></svg><p>{LONG}</p>", f"{LONG}\n{LONG}\n{LONG}"),
        (f"<p>{LONG}</p><datalist id=x><option value=a>A<option value=b>B</datalist><p>{LONG}</p>", f"{LONG}\n{LONG}"),
        (f"<ul><li><a href=/>Главная</a></ul><h1>Город</h1><p>{RUSSIAN}</p><p>{RUSSIAN}</p><div class=footer>{RUSSIAN}</div>", f"Город\n{RUSSIAN}\n{RUSSIAN}"),
        (f"<div><p>{CHINESE}</p><p>{CHINESE}</p></div>", f"{CHINESE}\n{CHINESE}"),
        (f"<article><p>{LONG}</p><p>See <a href=x>the town</a></p><ul><li><a href=a>One</a></li><li><a href=b>Two</a></li></ul></article>", f"{LONG}\nSee the town"),
        ("<article><p>Here <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds</p></article>", "Here x=2 holds"),
        (f"<article><p title=it's>{LONG}</p><p class=\"a>b\" id='c'>Next</p></article>", f"{LONG}\nNext"),
        ("<article><p>An <svg><path d=1 /></svg> icon, <script>x()</script>a <ruby>漢<rt>kan</rt></ruby> and <picture><source><img></picture>more</p></article>", "An icon, a 漢kan and more"),
        (f"<p>{LONG}</p><!-- open <p>{LONG}", LONG),
        ("<p>unclosed <b>tag", ""),
        ("<article><p>a\n\t b</p>" + "<div>" * 3000 + "deep", "a b\ndeep"),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("page", ["<table>" + "<tr><td>1</td></tr>" * 100_000, "<p title='x>" * 50_001, "<p title=\"x>'" * 50_001, "<a " * 100_000, "<div><b>x</b>" * 50_000])
def test_time_follows_the_length_of_a_page(page):
    began = time.process_time()
    main_text(page)
    assert time.process_time() - began < 10


def test_column(spark):
    rows = spark.createDataFrame([(1, f"<article><p>{LONG}</article>"), (2, None)], "page_id long, html string")
    assert [r.t for r in rows.orderBy("page_id").select(page_text(rows["html"]).alias("t")).collect()] == [LONG, ""]
    assert rows.limit(0).select(page_text(rows["html"])).count() == 0
