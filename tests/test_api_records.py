"""Strict reading of API bodies, and revisions and quarantines of series lines."""

from __future__ import annotations

from pyspark.sql import functions as F
from quarry.plans.series import merge_revisions, write_staged_series

# Bodies made up for the test, with the outcome and the records they give.
NOTHING = (None, None, None, None)
BODIES = [
    ('{"data":[1,{"Nation":" a "}]}', "landed", [NOTHING, ("a", None, None, None)]),
    ('{"data":[{"Nation":5,"Year":2013,"ID Year":"2013","Population":"7"}]}', "landed", [NOTHING]),
    ('{"data":[{"Population ":1.5," ID  Year ":2013,"Year":"x"}]}', "landed", [(None, 2013, "x", 1.5)]),
    ('{"data":[{"IDYear":1,"ID Year":2,"Population":3}]}', "landed", [(None, 2, None, 3.0)]),
    ('{"data":[{"Nation":"a","Year":"x","Nation":"b"},null]}', "landed", [("b", None, "x", None), NOTHING]),
    ('{"data":[{"Nation":"a"}]}, "x": {}', "invalid_json", []),
    ('{"data":[{"Nation":"a"}]}]', "invalid_json", []),
    ('{"data":[{"Nation":"a"}]},{}', "invalid_json", []),
    ('{"data":[{"Nation":"a"}]} <html>', "invalid_json", []),
    ("{'data':[{'Nation':'a'}]}", "invalid_json", []),
    ('{"data":[{"Nation":"a"}', "invalid_json", []),
    ('[{"data":[]}]', "invalid_json", []),
    ("", "invalid_json", []),
    ("null", "invalid_json", []),
    (None, "invalid_json", []),
    ("{}", "no_records", []),
    ('{"data":{"Nation":"a"}}', "no_records", []),
]


def _feed(spark):
    rows = [(n, f"u{n}", 200, body) for n, (body, _, _) in enumerate(BODIES)]
    feed = spark.createDataFrame(rows, "fetch_id long, url string, status int, body string")
    return feed.withColumn("fetched_at", F.timestamp_seconds("fetch_id"))


def test_an_update_replaces_the_current_row(spark):
    columns = "file_name string, series_id string, year int, period string, value double, footnote_codes string, line_no long"
    current = spark.createDataFrame([("f", "s", 2001, "M01", 1.0, "", 90), ("f", "s", 2002, "M01", 5.0, "", 91)], columns)
    updates = spark.createDataFrame([("f", "s", 2001, "M01", 2.0, "R", 7)], columns)
    merged = merge_revisions(current, updates)
    assert {(row.year, row.value, row.line_no) for row in merged.collect()} == {(2001, 2.0, 7), (2002, 5.0, 91)}


def test_the_quarantine_holds_unreadable_fields_only(spark, scratch_dir):
    rows = [("s", "2001", "M01", "1", 2), ("s", None, None, None, 3), ("s", "2001.0", "M01", "1", 4), ("s", "2001", "M01", "-", 5)]
    obs = spark.createDataFrame(rows, "series_id string, year string, period string, value string, line_no long")
    obs = obs.withColumn("file_name", F.lit("f")).withColumn("footnote_codes", F.lit(""))
    write_staged_series(obs, f"{scratch_dir}/clean", f"{scratch_dir}/quarantine")
    assert spark.read.parquet(f"{scratch_dir}/clean").count() == 4
    found = spark.read.parquet(f"{scratch_dir}/quarantine").collect()
    assert {(row.line_no, row.reason) for row in found} == {(4, "bad_year"), (5, "bad_value")}
