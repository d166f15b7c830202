"""Page and vector operators on small rows, against brute force and exact round trips."""

import hashlib
import time

import numpy as np
import pytest

from loanlens.llm.archives import find_captures, read_archives, write_archives
from loanlens.llm.main_text import extract_main_text, main_text
from loanlens.llm.vectors import similar_vectors

LONG = "This is the story of a river that runs from the hills to the sea and of those who live by it."


def test_main_text_leaves_boilerplate_out():
    # An invented page with every kind of boilerplate around a short article.
    html = f"""<html><head><title>t</title><style>p{{}}</style></head><body><header>Our site</header>
    <nav><ul><li><a href=x>Home</a></ul></nav><div class="cookie-notice">{LONG}</div><article><h1>The river</h1>
    <p>{LONG}<br>And &amp; so
    on.<p>Short end.</p><script>var a = "</p>";</script><form>{LONG}</form></article><aside>{LONG}</aside>
    <section id=comments><p>{LONG}</p></section><footer>&copy; us</footer></body></html>"""
    assert main_text(html) == f"The river\n\n{LONG} And & so on.\n\nShort end."
    assert main_text(f"<div><a href=x>{LONG}</a></div><p>{LONG}</p>") == LONG
    assert [main_text(x) for x in ("", "<", "<p", "<!-- open", "<script>x")] == [""] * 5


def test_hidden_elements_without_end_tags():
    # Invented pages that leave out end tags.
    assert main_text(f"<head><title>t</title><body><article><p>{LONG}</article>") == LONG
    assert main_text(f"<article><svg class='icon'/><p>{LONG}</p><svg><text>x</text></svg></article>") == LONG
    assert main_text(f"<article><object data='x'><p>{LONG}</p></article>") == LONG


OTHER = "In the winter it is quiet there, but in spring the boats are back on the water and so are the birds."
ARTICLE = f"<h1>The river</h1><p>{LONG}</p><p>{OTHER}</p>"
ARTICLE_TEXT = f"The river\n\n{LONG}\n\n{OTHER}"
MENU = "<nav><ul><li><a href=a>Home</a><li><a href=b>News</a></ul></nav>"
FOOTER = f"<section id=comments><p>{OTHER}</p></section><footer>{LONG}</footer>"


@pytest.mark.parametrize("page", [
    "<div class='site-main has-sidebar'>{}</div>", "<article class='post has-comments'>{}</article>",
    "<div class='elementor-widget widget-text'>{}</div>", "<main class='share market'>{}</main>",
    "<article><div title='the hidden gem'>{}</div></article>",
    "<article>{}<div hidden>" + LONG + "</div><p style='display: none'>" + LONG + "</p></article>",
    "<div class='post'>{}</div><div class='related'><article><p>" + LONG + "</article></div>",
    "<div class=ad-slot>" + LONG + "</div><article>{}<aside>" + LONG + "</aside></article><div class=sidebar-left>" + OTHER + "</div>",
])
def test_misleading_names_neither_lose_nor_add_text(page):
    # Invented pages, each plain and inside one form for the whole page.
    body = MENU + page.format(ARTICLE) + FOOTER
    assert main_text(f"<body>{body}</body>") == ARTICLE_TEXT
    assert main_text(f"<body><form id=page>{body}</form></body>") == ARTICLE_TEXT


@pytest.mark.parametrize("text", ["It rained.", "Это история о реке, которая течёт с холмов к морю, и о тех людях, что живут на её берегах.",
                                  "这是一个关于河流的故事，它从山上流向大海，也是关于生活在河边的人们的故事，他们已经在这里生活了很多年。"])
def test_short_and_foreign_paragraphs(text):
    assert main_text(f"<body>{MENU}<div><p>{text}</p><p>{text}</p></div><footer>{text}</footer>") == f"{text}\n\n{text}"


def test_short_article_beside_a_longer_advert():
    assert main_text(f"<body><div class=promo>{LONG}</div><article><p>It rained.</p></article></body>") == "It rained."


def test_long_broken_pages_take_linear_time():
    begin = time.process_time()
    for piece in ("<div></p>", "<button>x", "<div class=ad>", "<li>a b ", "<div class=widget>a"):
        main_text(piece * 100_000)
    assert time.process_time() - begin < 20


def test_pages_keep_their_rows(spark):
    rows = [(1, "u", None, "x"), (1, "u", None, "x"), (None, None, f"<p>{LONG}", "y")]
    out = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((r["n_chars"], r["text"]) for r in out) == [(0, ""), (0, ""), (len(LONG), LONG)]


def test_archives_round_trip_and_lookup(spark, tmp_path):
    big, other = "é" * 700, "x" * 1000
    rows = [(1, "http://b.example.com/1", big), (2, "http://a.example.com/2?q=1", big), (3, None, other),
            (4, "not a url", "small"), (5, "http://b.example.com/1", "small"), (6, "http://c.example.org", None),
            (None, "http://d.example.org/", other)]
    rows += [(100 + i, f"https://many.example.net/{i % 300}", f"page {i}") for i in range(900)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/warc")
    found = {r["page_id"]: r for r in read_archives(spark, f"{tmp_path}/warc").collect()}
    assert len(found) == len(rows)
    for page, url, html in rows:
        raw, r = (html or "").encode(), found[page]
        assert (r["url"], r["payload_bytes"], r["payload_digest"]) == (url, len(raw), hashlib.sha1(raw).hexdigest())
        refers = {1: 2, None: 3}.get(page)
        assert (r["record_type"], r["refers_to"]) == ("revisit" if refers else "response", refers)
        assert r["payload"] is None if refers else bytes(r["payload"]) == raw
    urls = spark.createDataFrame(
        [("http://b.example.com/1",), ("https://many.example.net/7",), ("http://no.example.com",), (None,)], "url string")
    assert sorted(r["page_id"] for r in find_captures(urls, f"{tmp_path}/warc").collect()) == [1, 5, 107, 407, 707]


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 16))
    x = np.concatenate([centres[draw.integers(0, 12, 600)] + draw.normal(size=(600, 16)) * 0.33,
                        np.repeat(centres[:1], 1500, axis=0) + draw.normal(size=(1500, 16)) * 0.01])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    group = np.arange(len(x))
    while (new := np.minimum(group, np.where(linked, group, len(x)).min(axis=1))).tolist() != group.tolist():
        group = new
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(9001, None, "x"), (9002, [0.0] * 16, "x"), (9003, [float("nan")] * 16, "x"), (9004, [None] * 16, "x"),
           (9005, [1.0, 0.0], "x"), (None, x[0].tolist(), "x"), (9006, [], "x")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, v string")
    out = {r["vec_id"]: r for r in similar_vectors(vectors).collect()}
    assert len(out) == len(rows) + len(odd)
    for i in range(len(x)):
        assert (out[i]["n_links"], out[i]["component_id"], out[i]["kept"]) == (linked[i].sum(), group[i], group[i] == i)
    assert all(out[k[0]]["n_links"] == 0 and out[k[0]]["component_id"] == k[0] for k in odd)
    assert similar_vectors(vectors.limit(0)).count() == 0
