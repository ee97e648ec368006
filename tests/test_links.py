"""Link harvest against Python's HTML tokenizer and RFC 3986 resolver."""

from __future__ import annotations

import os
from html.parser import HTMLParser
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from quarry.functions.html import decode_entities
from quarry.functions.urls import resolve_url
from quarry.plans import links


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            values = [v if v is not None else "" for k, v in attrs if k == "href"]
            self.hrefs.append(values[-1] if values else None)


def python_harvest(pages):
    """(page_url, pos, href, name, url) from the standard library."""
    latest = {}
    for r in pages:
        key = (r["fetched_at"], r["page_id"])
        if r["page_url"] not in latest or key > latest[r["page_url"]][0]:
            latest[r["page_url"]] = (key, r)
    out = []
    for url, (_, r) in latest.items():
        if r["status"] != 200 or r["html"] is None:
            continue
        p = _Anchors()
        p.feed(r["html"])
        p.close()
        for pos, href in enumerate(p.hrefs):
            if href is None or href in ("", "../", "./") or href.endswith("/"):
                continue
            name = href.strip("/").split("/")[-1]
            if name:
                out.append((url, pos, href, name, urljoin(url, href)))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_harvest_matches_standard_library(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    pages = spark.read.parquet(f"{base}/index_pages.parquet")
    expected = python_harvest(pages.collect())
    got = sorted(tuple(r) for r in links.harvest_links(spark, base).collect())
    assert got == expected


def test_anchor_forms(spark):
    html = (
        '<a href="pr.one"><A HREF="/p/d/pr.two"><a class=x href=\'../up.txt\'><a href=bare.txt>'
        '<a href="f?a=1&amp;b=2"><a href="a%20b.txt"><a href="//o.example/pr.one">'
        '<a href="../"><a href="./"><a href="sub/"><a href=""><a name="x"><a data-href="y">'
        "<!-- <a href=\"no\"> --><script>\"<a href='no'>\"</script>"
    )
    pages = spark.createDataFrame(
        [(1, "http://h.example/p/d/", None, 200, html)],
        "page_id long, page_url string, fetched_at timestamp, status int, html string",
    ).withColumn("fetched_at", F.current_timestamp())
    got = [(r.pos, r.name, r.url) for r in links.harvest_links_from(pages).orderBy("pos").collect()]
    assert got == [
        (0, "pr.one", "http://h.example/p/d/pr.one"),
        (1, "pr.two", "http://h.example/p/d/pr.two"),
        (2, "up.txt", "http://h.example/p/up.txt"),
        (3, "bare.txt", "http://h.example/p/d/bare.txt"),
        (4, "f?a=1&b=2", "http://h.example/p/d/f?a=1&b=2"),
        (5, "a%20b.txt", "http://h.example/p/d/a%20b.txt"),
        (6, "pr.one", "http://o.example/pr.one"),
    ]
    listing = {(r.name, r.url) for r in links.remote_listing_from(pages).collect()}
    assert ("pr.one", "http://o.example/pr.one") in listing
    assert len(listing) == 6
    prefixed = {r.name for r in links.filter_names_by_prefix_from(pages, r"pr\.").collect()}
    assert prefixed == {"pr.one", "pr.two"}
    counts = links.link_counts_per_page_from(pages).first()
    assert (counts.n_anchors, counts.n_links, counts.n_names) == (11, 7, 6)


RFC_EXAMPLES = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/",
    "/g": "http://a/g", "//g": "http://g", "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y",
    "#s": "http://a/b/c/d;p?q#s", "g#s": "http://a/b/c/g#s", ";x": "http://a/b/c/;x",
    "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "..": "http://a/b/", "../g": "http://a/b/g",
    "../..": "http://a/", "../../../g": "http://a/g", "/./g": "http://a/g", "/../g": "http://a/g",
    "g.": "http://a/b/c/g.", "..g": "http://a/b/c/..g", "./../g": "http://a/b/g", "./g/.": "http://a/b/c/g/",
    "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h", "g;x=1/../y": "http://a/b/c/y",
    "g?y/./x": "http://a/b/c/g?y/./x", "g#s/../x": "http://a/b/c/g#s/../x",
}


def test_resolve_url_rfc3986_examples(spark):
    df = spark.createDataFrame(list(RFC_EXAMPLES.items()), "ref string, expected string")
    got = df.select("expected", resolve_url(F.lit("http://a/b/c/d;p?q"), F.col("ref")).alias("got")).collect()
    assert [r.got for r in got] == [r.expected for r in got]


def test_crawl_reaches_tree(spark, sf_small):
    tree = {r.page_url: r.depth for r in links.crawl_directory_tree(spark, sf_small).collect()}
    assert tree[links.PUBLISHER_ROOT] == 0
    assert all(d >= 1 for u, d in tree.items() if u != links.PUBLISHER_ROOT)
    assert any(u.endswith("/archive/") and d == 3 for u, d in tree.items())


def test_writing_links_counts_them(spark, sf_small, scratch_dir):
    found = links.harvest_links(spark, sf_small)
    assert links.write_links(found, f"{scratch_dir}/links") == found.count() > 0
    assert spark.read.parquet(f"{scratch_dir}/links").count() == found.count()
    assert links.write_links(found.limit(0), f"{scratch_dir}/none") == 0


def test_named_references_are_decoded(spark):
    cases = {"a&apos;b": "a'b", "&plus;&period;": "+.", "&AMP;amp;": "&amp;", "&nothing;&amp": "&nothing;&amp", "&NotEqualTilde;": "\u2242\u0338"}
    table = spark.createDataFrame([(text,) for text in cases], "text string")
    found = table.select("text", decode_entities(F.col("text")).alias("decoded")).collect()
    assert {row.text: row.decoded for row in found} == cases
