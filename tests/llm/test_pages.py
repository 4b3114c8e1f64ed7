"""Main text and archives of web pages, on made-up pages."""

import base64
import hashlib

import pytest

from sendwise.llm.archives import read_archives, write_archives
from sendwise.llm.page_text import extract_text, main_text

LONG = "A sentence that is long enough to be the text of an article, and not a label"


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("just text", "just text"),
        (f"<body><nav><a href=a>Home</a></nav><article><h1>T &amp; t</h1><p><b>{LONG}<br>on\n<p>{LONG}</article><footer>&copy;</footer>", f"T & t\n{LONG} on\n{LONG}"),
        (f"<div class=menu><a href=a>Home</a></div><div><h2>Title</h2><p>{LONG}</p><p>{LONG}</p></div><div id=comments><p>{LONG} {LONG}</p></div>", f"Title\n{LONG}\n{LONG}"),
        (f"<article><header><h1>Title</h1></header><p>{LONG}</p><form>Name <input></form><aside>{LONG}</aside><script>var a = '<p>';</script></article>", f"Title\n{LONG}"),
        (f"<div class='wrap no-sidebar'><p>{LONG}</p><p>{LONG}</p></div>", f"{LONG}\n{LONG}"),
        (f"<main><h1>Title</h1><article>{LONG}<br>{LONG}</article></main>", f"Title\n{LONG} {LONG}"),
        (f"<main><h1>Title</h1>{f'<article><p>{LONG}</p></article>' * 3}</main>", f"Title\n{LONG}\n{LONG}\n{LONG}"),
        (f"<main><div><p>{LONG}</p><p>{LONG}</p></div><article><h3><a href=a>Other</a></h3></article></main>", f"{LONG}\n{LONG}"),
        (f"<article><p>{LONG}</p><ul><li><a href=a>Source A</a><li><a href=b>Source B</a></ul><ul class=post-tags><li><a href=c>Tag</a></ul></article>", f"{LONG}\nSource A\nSource B"),
        (f"<article><p>{LONG}</p><table><tr><td><a href=a>Name</a></table><div class=related><a href=c>Other</a></div></article>", f"{LONG}\nName"),
        (f"<form id=aspnetForm><div class=menu><a href=a>Home</a></div><div><h2>Title</h2><p>{LONG}</p><p>{LONG}</p></div></form>", f"Title\n{LONG}\n{LONG}"),
        (f"<div class=elementor-widget-container><div class=ad-layout><p>{LONG}</p><p>{LONG}</p></div></div><div class=ad>{LONG}</div>", f"{LONG}\n{LONG}"),
        (f"<article><p>{LONG}</p><div class=content-widget><p>{LONG}</p></div><div class=widget><a href=a>Other</a></div></article>", f"{LONG}\n{LONG}"),
        ("<div>" * 20_000 + LONG, LONG),
        ("</p></b><a>x", "x"),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


def test_every_page_has_a_row(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a b", 0), (1, "u", "<p>a b", 0), (None, None, None, 0)], "page_id long, url string, html string, text int")
    assert sorted(map(tuple, extract_text(pages).collect()), key=str) == [(1, "u", "a b", 3), (1, "u", "a b", 3), (None, None, "", 0)]
    assert extract_text(pages.limit(0)).collect() == []


def test_archives_round_trip(spark, scratch):
    rows = [(i, f"http://a.example/{i}?q=ä b%20", f"<p>page {i} </p>\r\n\r\n" * (i + 1), 1) for i in range(40)]
    rows += [(100, "u\r\nX: y", "same", 1), (101, None, "same", 1), (102, "u", "same", 1), (102, "u", "same", 1), (103, "u", None, 1), (104, "u", "", 1), (105, "u", "é" * 100_000, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to int").repartition(3)
    found = read_archives(write_archives(pages, f"{scratch}/archives", archive_size=4000)).collect()
    assert sorted((r.page_id, r.url or "") for r in found) == sorted((i, u or "") for i, u, _, _ in rows)
    html = {i: (h or "") for i, _, h, _ in rows}
    for r in found:
        payload = html[r.page_id].encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r.html == (html[r.page_id] if r.record_type == "response" else None)
    assert sorted((r.page_id, r.refers_to) for r in found if r.record_type == "revisit") == [(100, 102), (101, 102), (102, 102), (103, 104)]


def test_no_pages_make_no_archives(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, f"{scratch}/none")).collect() == []
