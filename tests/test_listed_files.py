"""Listed files, landed and loaded in one run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from quarry.plans.links import PUBLISHER_ROOT, remote_listing_from
from quarry.plans.listed_files import load_listed_files_from
from quarry.plans.mirror import winning_payloads
from quarry.plans.series import clean_series


def test_a_listed_file_is_loaded_once_per_listing(spark, scratch_dir):
    # Listings and payloads made up for the test.
    links = "<a href=/pub/a/x.data.1>x</a><a href=none.data.2>n</a><a href=lost.data.gz>l</a><a href=x.txt>t</a>"
    pages = spark.createDataFrame(
        [(1, PUBLISHER_ROOT + "a/", 200, links), (2, PUBLISHER_ROOT + "b/", 200, "<a href=../a/x.data.1>x</a>")],
        "page_id long, page_url string, status int, html string",
    ).withColumn("fetched_at", F.timestamp_seconds("page_id"))
    payload = b"\r\n \r\nseries\tyear\r\nS1 \t2001\tM01\t 5\t\r\n\r\nS1\t2O02\tM02\t6\r\nS2\n"
    attempts = spark.createDataFrame(
        [(1, PUBLISHER_ROOT + "a/x.data.1", 1, 200, payload, None), (2, PUBLISHER_ROOT + "a/lost.data.gz", 1, 200, b"", None)],
        "attempt_id long, url string, attempt int, status int, content binary, error string",
    )
    out = f"{scratch_dir}/out"
    rows = {(row.page_url[-2:], row["name"]): tuple(row)[2:] for row in load_listed_files_from(pages, attempts, out).collect()}
    loaded = ("loaded", len(payload), 3, 1, 2, 2001, 2001, None)
    assert rows == {
        ("a/", "x.data.1"): loaded,
        ("b/", "x.data.1"): loaded,
        ("a/", "none.data.2"): ("failed", *[None] * 6, "not attempted"),
        ("a/", "lost.data.gz"): ("empty", 0, 0, 0, 0, None, None, None),
    }
    lines = spark.read.parquet(f"{out}/observations").where("page_url like '%b/'").orderBy("line_no").collect()
    assert [(row.line_no, row.series_id, row.year, row.value) for row in lines] == [(4, "S1", 2001, 5.0), (6, "S1", None, 6.0), (7, "S2", None, None)]
    quarantined = spark.read.parquet(f"{out}/quarantine").collect()
    assert {(row.page_url[-2:], row.line_no, row.reason) for row in quarantined} == {("a/", 6, "bad_year"), ("b/", 6, "bad_year")}


def test_nothing_downloaded(spark, scratch_dir):
    pages = spark.createDataFrame(
        [(1, PUBLISHER_ROOT, 200, "<a href=x.data.1>x</a>")], "page_id long, page_url string, status int, html string"
    ).withColumn("fetched_at", F.timestamp_seconds("page_id"))
    attempts = spark.createDataFrame([], "attempt_id long, url string, attempt int, status int, content binary, error string")
    (row,) = load_listed_files_from(pages, attempts, f"{scratch_dir}/out").collect()
    assert (row.status, row.n_rows, row.first_year, row.error) == ("failed", None, None, "not attempted")
