"""Inputs that once lost data: odd markup, very large and very small values, time zones."""

from __future__ import annotations

from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from quarry.functions.html import anchor_hrefs
from quarry.plans.events import event_delivery_lag
from quarry.plans.links import PUBLISHER_ROOT, crawl_directory_tree_from
from quarry.plans.series import best_year_from, series_year_totals_from

# Made up for the test.
PAGES = [
    "<a href=o'brien.txt>x</a><a href='b.txt'>",
    "<script>var a = '<!--';</script><a href=after.txt>",
    """<img alt="<a href='no.txt'>"><A HREF="yes.txt">""",
    '<a href="&eacute;&#233;&#x26;&amp;lt;.txt">',
    "<!-- <a href=no.txt> --><style><a href=no.txt></style><a name=x><a href>",
    "<a class='x' href = \"a b.txt\" ><abbr href=no.txt><a\nhref=n.txt\n>",
]


class Anchors(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.hrefs: list[str | None] = []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            found = dict(attrs)
            self.hrefs.append((found["href"] or "") if "href" in found else None)


def test_anchors_match_the_html_parser(spark):
    rows = spark.createDataFrame(list(enumerate(PAGES)), "n int, html string")
    found = dict(rows.select("n", anchor_hrefs(F.col("html"))).collect())
    assert found == {n: Anchors(html).hrefs for n, html in enumerate(PAGES)}


def test_a_very_long_tag_is_read(spark):
    html = f"<a href={'x' * 200_000}><a {'b ' * 50_000} href=y>"
    rows = spark.createDataFrame([(html,)], "html string").select(anchor_hrefs(F.col("html")).alias("h"))
    assert rows.select(F.transform("h", F.length)).first()[0] == [200_000, 1]


def test_sums_keep_large_and_small_values(spark):
    values = [("a", "2001", "1e30"), ("a", "2002", "1"), ("b", "2001", "2.5e-10"), ("b", "2001", "2.5e-10"), ("c", "2001", "9e28"), ("c", "2001", "9e28"), ("d", "2001", "-")]
    rows = [(s, y, "M01", v, None, "f", n) for n, (s, y, v) in enumerate(values)]
    obs = spark.createDataFrame(
        rows, "series_id string, year string, period string, value string, footnote_codes string, file_name string, line_no long"
    )
    totals = {(r.series_id, r.year): r.total_value for r in series_year_totals_from(obs).collect()}
    assert totals == {("a", 2001): 1e30, ("a", 2002): 1.0, ("b", 2001): pytest.approx(5e-10), ("c", 2001): 1.8e29, ("d", 2001): None}
    assert {r.series_id: r.year for r in best_year_from(obs).collect()}["a"] == 2001


def test_a_deep_directory_tree_is_walked_to_its_end(spark):
    rows = [(n, PUBLISHER_ROOT + "d/" * n, 200, "<a href=d/>d</a>") for n in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, page_url string, status int, html string")
    pages = pages.withColumn("fetched_at", F.timestamp_seconds(F.col("page_id")))
    found = crawl_directory_tree_from(pages)
    assert sorted(r.depth for r in found.collect()) == list(range(12))


def test_days_are_utc_in_any_session_time_zone(spark, sf_small):
    expected = sorted(event_delivery_lag(spark, sf_small).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert sorted(event_delivery_lag(spark, sf_small).collect()) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
