"""Stream restarts, file sinks, ordered positions and approximate reports."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import functions as F

from quarry.operators.ordering import with_position
from quarry.plans import events, mirror, series
from quarry.sources import files
from quarry.sources.tables import read_table
from quarry.streaming import jobs


def _split_table(spark, src_dir, name, dest, n_parts):
    """Copy a table into a folder of ``n_parts`` Parquet files, returned as parts."""
    df = read_table(spark, src_dir, name).toPandas()
    parts = [df.iloc[i::n_parts] for i in range(n_parts)]
    os.makedirs(dest, exist_ok=True)
    return parts


def test_consumer_restart_emits_only_new_messages(spark, sf_small, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    folder = os.path.join(tables, "queue_messages.parquet")
    parts = _split_table(spark, sf_small, "queue_messages", folder, 2)
    pdf = read_table(spark, sf_small, "queue_messages")
    schema = pdf.schema
    spark.createDataFrame(parts[0], schema).write.parquet(os.path.join(folder, "part0"))
    out, chk = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "chk")
    def stream():
        return spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(folder)

    jobs.run_consume_queue_messages(spark, stream(), out, chk)
    first = spark.read.parquet(out).count()
    spark.createDataFrame(parts[1], schema).write.parquet(os.path.join(folder, "part1"))
    jobs.run_consume_queue_messages(spark, stream(), out, chk)
    total = spark.read.parquet(out).count()
    expected = events.message_records_from(pdf).count()
    assert 0 < first < total == expected
    jobs.run_consume_queue_messages(spark, stream(), out, chk)
    assert spark.read.parquet(out).count() == expected


def test_apply_size_plan_is_idempotent(spark, sf_small, scratch_dir):
    plan = mirror.plan_by_size(spark, sf_small)
    attempts = read_table(spark, sf_small, "download_attempts")
    first = {r.status: r["count"] for r in mirror.apply_size_plan(plan, attempts, scratch_dir).groupBy("status").count().collect()}
    second = {r.status: r["count"] for r in mirror.apply_size_plan(plan, attempts, scratch_dir).groupBy("status").count().collect()}
    assert first.get("written", 0) > 0
    assert "written" not in second
    assert second.get("unchanged") == first["written"]
    digests = {r.url: r.md5_hex for r in mirror.payload_digests_from(attempts).collect()}
    row = plan.where(F.col("action") == "download").join(mirror.winning_payloads(attempts).select("url"), "url").first()
    with open(os.path.join(scratch_dir, row.path[len(mirror.LOCAL_ROOT):]), "rb") as f:
        assert hashlib.md5(f.read()).hexdigest() == digests[row.url]


def test_fetch_retries_then_reports(tmp_path):
    good = tmp_path / "a.txt"
    good.write_bytes(b"payload")
    waits = []
    status, body, attempts, error = files.fetch_one(good.as_uri(), sleep=waits.append)
    assert (body, attempts, error) == (b"payload", 1, None)
    status, body, attempts, error = files.fetch_one((tmp_path / "missing").as_uri(), sleep=waits.append)
    assert body is None and attempts == 5 and error
    assert waits == [1, 2, 4, 8]


def test_file_manifest_keeps_empty_and_hidden(spark, scratch_dir):
    for name, data in (("a", b"12"), (".hidden", b"x"), ("_under", b""), ("sub/b", b"123")):
        p = os.path.join(scratch_dir, name)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "wb") as f:
            f.write(data)
    found = files.list_tree(spark, scratch_dir)
    assert {row.path: row.size for row in found.collect()} == {"a": 2, ".hidden": 1, "_under": 0, "sub/b": 3}
    digests = {row.path: (row.size, row.md5_hex) for row in files.digest_files(found, scratch_dir).collect()}
    assert digests["sub/b"] == (3, hashlib.md5(b"123").hexdigest()) and digests["_under"] == (0, hashlib.md5(b"").hexdigest())
    assert files.list_tree(spark, f"{scratch_dir}/nope").count() == 0


def test_approximate_reports_within_bounds(spark, sf_small):
    clean = series.clean_series(read_table(spark, sf_small, "series_obs")).toPandas()
    exact = clean.dropna(subset=["year"]).groupby("year")["series_id"].nunique()
    approx = {r.year: r.approx_series for r in series.approx_series_count_by_year(spark, sf_small).collect()}
    for year, n in exact.items():
        assert abs(approx[int(year)] - n) <= 0.05 * n
    q = {r.series_id: r for r in series.approx_value_quantiles(spark, sf_small).collect()}
    for sid, vals in clean.dropna(subset=["value"]).groupby("series_id")["value"]:
        v = sorted(vals)
        n = len(v)
        for quantile, got in ((0.5, q[sid].p50), (0.9, q[sid].p90)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert any(abs(r / n - quantile) <= 0.01 + 1 / n for r in ranks), (sid, quantile)


def test_hot_keys_threshold(spark, sf_small):
    ev = events.object_events_from(read_table(spark, sf_small, "queue_messages")).toPandas()
    counts = ev["object_key"].value_counts()
    n = counts.sum()
    got = {r.object_key: r.approx_events for r in events.approx_hot_object_keys(spark, sf_small).collect()}
    assert set(got) == set(counts[counts >= 0.01 * n].index)
    assert all(abs(got[k] - counts[k]) <= 0.001 * n for k in got)


def test_with_position_small_frame(spark):
    df = spark.createDataFrame(pd.DataFrame({"k": [3, 1, 2]}))
    assert [r.pos for r in with_position(df, [F.col("k")]).orderBy("k").collect()] == [1, 2, 3]

