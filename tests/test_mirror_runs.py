"""Whole mirror runs over a small listing, made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import mirror
from quarry.plans.links import PUBLISHER_ROOT

PAGE = PUBLISHER_ROOT + "a/"
TIME = "Mon, 01 Jan 2024 00:00:00 GMT"


@pytest.fixture()
def tables(spark):
    """Four listed files: one stored before, one new, one that fails to download, one that cannot be stored."""
    html = "".join(f"<a href={name}.txt>" for name in ("same", "new", "gone", "blocked"))
    pages = spark.createDataFrame([(1, PAGE, 200, html)], "page_id long, page_url string, status int, html string")
    pages = pages.withColumn("fetched_at", F.timestamp_seconds("page_id"))
    probes = spark.createDataFrame(
        [(n, PAGE + name, 200, None, TIME, None) for n, name in enumerate(["same.txt", "new.txt", "gone.txt", "blocked.txt"])],
        "probe_id long, url string, status int, content_length string, last_modified string, etag string",
    ).withColumn("probed_at", F.timestamp_seconds("probe_id"))
    attempts = spark.createDataFrame(
        [
            (1, PAGE + "same.txt", 1, 200, b"abc", None),
            (2, PAGE + "new.txt", 1, 200, b"de", None),
            (3, PAGE + "gone.txt", 1, 404, None, "not found"),
            (4, PAGE + "blocked.txt", 1, 200, b"f", None),
        ],
        "attempt_id long, url string, attempt int, status int, content binary, error string",
    ).withColumn("started_at", F.timestamp_seconds("attempt_id"))
    known = {"source_length": "3", "source_last_modified": TIME, "source_md5": ""}
    objects = spark.createDataFrame(
        [("mirror/a/same.txt", 3, '"x"', known, [("source", mirror.OWNER)])],
        "object_key string, size long, etag string, metadata map<string,string>, tag_set array<struct<key: string, value: string>>",
    ).withColumn("last_modified", F.timestamp_seconds("size"))
    return pages, probes, attempts, objects


def test_payloads_are_checked_again_and_only_stored_files_are_current(spark, tables, scratch_dir):
    pages, probes, attempts, objects = tables
    decisions = mirror.mirror_by_fingerprint_from(pages, probes, attempts, objects)
    assert {row["name"]: (row.status, row.reason) for row in decisions.collect()} == {
        "same.txt": ("skipped", "payload_length_and_time"),
        "new.txt": ("uploaded", "absent"),
        "gone.txt": ("failed", "download_failed"),
        "blocked.txt": ("uploaded", "absent"),
    }
    store, provenance = f"{scratch_dir}/store", f"{scratch_dir}/provenance"
    os.makedirs(f"{store}/mirror/a/blocked.txt/folder")  # a folder is where the file should go
    status = mirror.apply_fingerprint_plan(decisions, pages, probes, attempts, store, provenance)
    assert {os.path.basename(row.path): row.status for row in status.collect()} == {"new.txt": "written", "blocked.txt": "failed"}
    assert {row["name"] for row in spark.read.parquet(provenance).collect()} == {"same.txt", "new.txt"}


def test_a_size_plan_is_carried_out_once(spark, tables, scratch_dir):
    pages, probes, attempts, _ = tables
    local = spark.createDataFrame([], "path string, size long, modified_at timestamp")
    status = mirror.apply_size_plan(mirror.plan_by_size_from(pages, probes, local), attempts, scratch_dir)
    expected = {"same.txt": "written", "new.txt": "written", "gone.txt": "failed", "blocked.txt": "written"}
    for _ in range(2):
        assert {row["name"]: row.status for row in status.collect()} == expected


def test_a_payload_as_long_as_the_local_copy_replaces_it(spark, tables, scratch_dir):
    pages, probes, attempts, _ = tables
    local = spark.createDataFrame([("/srv/mirror/a/same.txt", 3), ("/srv/mirror/a/new.txt", 9)], "path string, size long")
    root = f"{scratch_dir}/files"
    os.makedirs(f"{root}/a/blocked.txt/folder")  # a folder is where the file should go
    for name in ("same.txt", "gone.txt"):
        with open(f"{root}/a/{name}", "wb") as file:
            file.write(b"old")
    plan = mirror.plan_by_size_from(pages, probes, local)
    status = mirror.apply_size_plan_status_from(plan, attempts, scratch_dir).collect()
    rows = {row["name"]: (row.status, row.n_bytes) for row in status}
    assert rows == {"same.txt": ("unchanged", 3), "new.txt": ("written", 2), "gone.txt": ("failed", None), "blocked.txt": ("failed", None)}
    assert {row["name"]: row.error for row in status}["gone.txt"] == "not found"
    assert open(f"{root}/a/same.txt", "rb").read() == b"abc"
    assert open(f"{root}/a/gone.txt", "rb").read() == b"old"


def test_files_of_the_mirror_are_compared_with_their_payloads(spark, tables, scratch_dir):
    attempts = tables[2]
    os.makedirs(f"{scratch_dir}/a/deep")
    for name, data in (("same.txt", b"abc"), ("new.txt", b"dX"), (".other", b""), ("deep/_more", b"1")):
        with open(f"{scratch_dir}/a/{name}", "wb") as file:
            file.write(data)
    rows = mirror.verify_mirror_from(spark, scratch_dir, attempts).collect()
    assert {row.path.removeprefix("/srv/mirror/a/"): (row.state, row.size) for row in rows} == {
        "same.txt": ("intact", 3),
        "new.txt": ("damaged", 2),
        "blocked.txt": ("missing", None),
        ".other": ("unexpected", 0),
        "deep/_more": ("unexpected", 1),
    }


def test_runs_go_on_until_no_file_moves(spark, tables):
    pages, probes, attempts, _ = tables
    local = spark.createDataFrame([], "path string, size long, modified_at timestamp")
    rounds = mirror.mirror_until_stable_from(pages, probes, attempts, local).orderBy("round").collect()
    assert [(row.moved, row.stable) for row in rounds] == [(3, False), (0, True)]
