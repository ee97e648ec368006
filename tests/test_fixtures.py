"""Small hand-made inputs with known answers (all rows made up for the tests)."""

from __future__ import annotations

import json
import math
import os

from pyspark.sql import functions as F

from quarry.plans import mirror, series

OBS_SCHEMA = "series_id string, year string, period string, value string, footnote_codes string, file_name string, line_no long"


def _obs(spark, rows):
    return spark.createDataFrame(
        [(s, y, p, v, f, "f.data", i + 2) for i, (s, y, p, v, f) in enumerate(rows)], OBS_SCHEMA
    )


SERIES_ROWS = [
    ("SER1   ", "2017", "Q01", "   1.5", ""),
    ("SER1", "2017", "Q02", "2.5", ""),
    ("SER1", "2018", "Q01", "3.0", ""),
    ("SER1", "2018", "Q02", "0.5", "R"),
    ("SER2", "2013", "Q01", "2.0", ""),
    ("SER2", "2014", "Q01", "2.0", ""),
    ("SER3", "2020", "Q01", "-1.0", ""),
    ("SER3", "2021", "Q01", "-", ""),
    ("SER4", "2018", "Q01", "", ""),
    ("SER5", None, None, None, None),
    ("SER5", " 2019", "Q01", "0.1", ""),
    ("SER5", "2019.0", "Q02", "0.2", ""),
]


def test_best_year_fixture(spark):
    got = {r.series_id: (r.year, r.value) for r in series.best_year_from(_obs(spark, SERIES_ROWS)).collect()}
    assert got["SER1"] == (2017, 4.0)
    assert got["SER2"] == (2013, 2.0)
    assert got["SER3"] == (2020, -1.0)
    assert got["SER4"] == (2018, None)
    # "2019.0" is no year: the null-year group (0.2) beats 2019 (0.1).
    assert got["SER5"] == (None, 0.2)


def test_exact_sums_make_real_ties(spark):
    # 0.1 + 0.2 equals 0.3 exactly as decimals, so the earlier year wins the tie.
    rows = [("S", "2001", "Q01", "0.1", ""), ("S", "2001", "Q02", "0.2", ""), ("S", "2002", "Q01", "0.3", "")]
    assert series.best_year_from(_obs(spark, rows)).first().year == 2001


def test_quarantine_reasons(spark):
    got = sorted((r.series_id, r.reason) for r in series.quarantine_bad_series_rows_from(_obs(spark, SERIES_ROWS)).collect())
    assert got == [("SER3", "bad_value"), ("SER5", "bad_year"), ("SER5", "short_line")]


def _feed(spark, bodies):
    rows = [(i + 1, url, f"2024-01-0{i + 1} 00:00:00", status, body) for i, (url, status, body) in enumerate(bodies)]
    df = spark.createDataFrame(rows, "fetch_id long, url string, ts string, status int, body string")
    return df.select("fetch_id", "url", F.to_timestamp("ts").alias("fetched_at"), "status", F.lit("application/json").alias("content_type"), "body")


POP = {
    "data": [
        {"ID Year": 2012, "Year": "2012", "Nation": " Atlantis ", "Population": 90},
        {"ID Year": 2013, "Year": "2013", "Nation": "Atlantis", "Population": 100},
        {"ID Year": 2014, "Year": "2014", "Nation": "Atlantis", "Population": 110},
        {"ID Year": 2015, "Year": "2015", "Nation": None, "Population": 120},
        {"ID Year": 2016, "Year": "2016", "Nation": "Atlantis", "Population": 130},
        {"ID Year": 2017, "Year": "2017", "Nation": "Atlantis", "Population": 140.0},
        {"ID Year": 2018, "Year": "2018", "Nation": "Atlantis", "Population": 150},
        {"ID Year": 2019, "Year": "2019", "Nation": "Atlantis", "Population": 999},
    ]
}


ROOT = "https://data.stat-portal.example/pub/"
PAGE = ROOT + "d/"


def _pages(spark, names):
    html = "".join(f'<a href="{n}">{n}</a>' for n in names)
    return spark.createDataFrame([(1, PAGE, 200, html)], "page_id long, page_url string, status int, html string").withColumn(
        "fetched_at", F.current_timestamp()
    )


def _probes(spark, rows):
    return spark.createDataFrame(
        [(i, PAGE + n, st, ln, lm, et, None) for i, (n, st, ln, lm, et) in enumerate(rows)],
        "probe_id long, url string, status int, content_length string, last_modified string, etag string, error string",
    ).withColumn("probed_at", F.current_timestamp())


def test_plan_by_size_decisions(spark):
    names = ["failed", "absent", "resized", "unknown", "same", "empty"]
    probes = _probes(
        spark,
        [("failed", None, None, None, None), ("absent", 200, "10", "t", "e"), ("resized", 200, " 10 ", "t", "e"),
         ("unknown", 200, None, "t", "e"), ("same", 200, "10", "t", "e"), ("empty", 200, "0", "t", "e")],
    )
    local = spark.createDataFrame(
        [("/srv/mirror/d/failed", 10), ("/srv/mirror/d/resized", 9), ("/srv/mirror/d/unknown", 10),
         ("/srv/mirror/d/same", 10), ("/srv/mirror/d/empty", 0), ("/srv/mirror/d/gone", 5),
         ("/srv/mirror/d/sub/gone2", 5)],
        "path string, size long",
    ).withColumn("modified_at", F.current_timestamp())
    pages = _pages(spark, names)
    got = {r.name: (r.action, r.reason) for r in mirror.plan_by_size_from(pages, probes, local).collect()}
    assert got == {
        "failed": ("download", "probe_failed"),
        "absent": ("download", "no_local_copy"),
        "resized": ("download", "size_differs"),
        "unknown": ("download", "size_unknown"),
        "same": ("skip", "same_size"),
        "empty": ("skip", "same_size"),
    }
    stale = sorted(r.path for r in mirror.stale_local_files_from(pages, local).collect())
    assert stale == ["/srv/mirror/d/gone", "/srv/mirror/d/sub/gone2"]
    kept = {r.path: r.action for r in mirror.mirror_by_size_from(pages, probes, local, delete=False).collect()}
    assert kept["/srv/mirror/d/gone"] == "keep"


def _objects(spark, rows):
    return spark.createDataFrame(
        rows,
        "object_key string, size long, etag string, metadata map<string,string>, tag_set array<struct<key:string,value:string>>",
    ).withColumn("last_modified", F.current_timestamp())


def test_plan_by_fingerprint_decisions(spark):
    names = ["absent", "lentime", "lenonly", "etag", "objetag", "emptymeta", "changed"]
    probes = _probes(spark, [(n, 200, "10", "Mon, 01 Jan 2024 00:00:00 GMT", '"abc"') for n in names])

    def md(**kw):
        return {k: v for k, v in kw.items()}

    objects = _objects(
        spark,
        [
            ("mirror/d/lentime", 10, '"x"', md(source_length="10", SOURCE_LAST_MODIFIED="Mon, 01 Jan 2024 00:00:00 GMT"), None),
            ("mirror/d/lenonly", 10, '"x"', md(source_length="10", source_last_modified="other"), None),
            ("mirror/d/etag", 10, '"x"', md(source_etag="abc"), None),
            ("mirror/d/objetag", 10, '"abc"', md(source_etag=""), None),
            ("mirror/d/emptymeta", 10, '"x"', None, None),
            ("mirror/d/changed", 10, '"x"', md(source_length="9", source_etag="zzz"), None),
        ],
    )
    got = {r.name: (r.action, r.reason) for r in mirror.plan_by_fingerprint_from(_pages(spark, names), probes, objects).collect()}
    assert got == {
        "absent": ("upload", "absent"),
        "lentime": ("skip", "length_and_time"),
        "lenonly": ("upload", "changed"),
        "etag": ("skip", "etag"),
        "objetag": ("skip", "etag"),
        "emptymeta": ("upload", "changed"),
        "changed": ("upload", "changed"),
    }


def test_stale_owned_objects_decisions(spark):
    own = [{"key": "source", "value": "statmirror"}, {"key": "source_url_base", "value": PAGE}]
    objects = _objects(
        spark,
        [
            ("mirror/d/listed", 1, '"a"', {}, own),
            ("mirror/d/stale", 1, '"a"', {}, own),
            ("mirror/d/otherbase", 1, '"a"', {}, [own[0], {"key": "source_url_base", "value": ROOT}]),
            ("mirror/d/otherowner", 1, '"a"', {}, [{"key": "source", "value": "manual"}, own[1]]),
            ("mirror/d/untagged", 1, '"a"', {}, None),
            ("mirror/d/lastwins", 1, '"a"', {}, [{"key": "source", "value": "manual"}, *own]),
        ],
    )
    got = sorted(r.name for r in mirror.stale_owned_objects_from(_pages(spark, ["listed"]), objects).collect())
    assert got == ["lastwins", "stale"]
    norm = {r.object_key: r for r in mirror.normalized_objects(objects).collect()}
    assert norm["mirror/d/untagged"].tags == {} and norm["mirror/d/untagged"].owned is False
    assert norm["mirror/d/lastwins"].tags["source"] == "statmirror"


def test_metadata_keys_lowered_last_wins(spark):
    objects = _objects(spark, [("k", 1, 'W/"abc"', {"Source_MD5": "a", "source_md5": "b"}, None)])
    r = mirror.normalized_objects(objects).first()
    assert r.metadata == {"source_md5": "b"}
    assert r.etag == 'W/"abc'
