"""Streams that keep their results in a merged log: order, restarts, repeats and size."""

from __future__ import annotations

import os

import pytest
from conftest import duck_rows, rows_of
from pyspark.sql import functions as F

from quarry.plans import sql as reference
from quarry.sources.tables import read_table
from quarry.streaming import jobs


def _sums(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def _land_in_parts(spark, base_dir: str, name: str, folder: str, parts: int):
    """Writes a table in parts, newest first, and yields a stream over the folder after each."""
    table = read_table(spark, base_dir, name)
    key = F.pmod(F.xxhash64(*[c for c in table.columns if c != "records"]), F.lit(parts))
    for part in reversed(range(parts)):
        table.where(key == part).coalesce(2).write.mode("append").parquet(folder)
        yield spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_object_state_over_many_batches_and_repeats(spark, sf_small, scratch_dir):
    out, chk = f"{scratch_dir}/events", f"{scratch_dir}/chk"
    for messages in _land_in_parts(spark, sf_small, "queue_messages", f"{scratch_dir}/in", 3):
        jobs.run_distinct_events(spark, messages, out, chk)
    events = jobs.read_distinct_events(spark, out)
    for name, found in (
        ("object_state_from_events", jobs.object_state_from(events)),
        ("arrivals_per_hour", jobs.arrivals_per_hour_from(events)),
    ):
        assert rows_of(found) == duck_rows(reference.load(name), sf_small)
    # All messages once more: the log holds no more events than before.
    before = events.count()
    jobs.run_distinct_events(spark, next(_land_in_parts(spark, sf_small, "queue_messages", f"{scratch_dir}/in", 1)), out, chk)
    assert jobs.read_distinct_events(spark, out).count() == before


def test_reports_are_refreshed_for_new_events_only(spark, sf_small, scratch_dir):
    args = (f"{scratch_dir}/out", f"{scratch_dir}/chk")
    messages = next(_land_in_parts(spark, sf_small, "queue_messages", f"{scratch_dir}/in", 1))
    jobs.run_refresh_reports_on_arrival(spark, messages, sf_small, *args)
    first = spark.read.parquet(f"{args[0]}/log").count()
    again = next(_land_in_parts(spark, sf_small, "queue_messages", f"{scratch_dir}/in", 1))
    jobs.run_refresh_reports_on_arrival(spark, again, sf_small, *args)
    assert spark.read.parquet(f"{args[0]}/log").count() == first > 0


def test_reconciliation_knows_all_four_states(spark):
    objects = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("e", 5)], "object_key string, size long")
    state = spark.createDataFrame(
        [("b", 2), ("c", 9), ("d", 4), (None, 1), ("e", None)], "object_key string, size long"
    ).withColumn("event_time", F.timestamp_seconds(F.lit(1)))
    found = {row.object_key: row.state for row in jobs.reconcile_objects_from(objects, state).collect()}
    assert found == {"a": "no_event", "b": "same_size", "c": "size_differs", "d": "no_object", "e": "size_differs"}
