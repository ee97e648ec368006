"""Batch reports over queue messages: delivery lag, hot keys, message stats.

The same decoding is used by the streaming jobs in ``quarry.streaming``;
the batch forms here read the whole message table at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.events import events_of, record_bodies, sequencer_order, utc_date, utc_hour
from quarry.sources.tables import read_table


def message_records_from(messages: DataFrame) -> DataFrame:
    """Each record's body, verbatim, one row per record of every delivery."""
    return record_bodies(messages, ["message_id", "received_at"]).select("message_id", "received_at", "pos", "body")


def object_events_from(messages: DataFrame) -> DataFrame:
    """Object-created events with their delivery (repeats stay)."""
    return events_of(messages, ["message_id", "receive_count", "received_at"])


def dedupe_messages_from(messages: DataFrame) -> DataFrame:
    """One row per message id over all its deliveries."""
    return messages.groupBy("message_id").agg(
        F.min("received_at").alias("first_received_at"),
        F.count("*").alias("n_deliveries"),
        F.max("receive_count").alias("max_receive_count"),
        F.min(F.struct("received_at", F.size("records").alias("n"))).getField("n").cast("int").alias("n_records"),
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """Events counted once per (object_key, sequencer)."""
    return events.dropDuplicates(["object_key", "sequencer"])


def object_state_from(events: DataFrame) -> DataFrame:
    """Current state per key: latest distinct event, ties to larger sequencer."""
    d = distinct_events(events)
    latest = F.max(
        F.struct("event_time", sequencer_order(F.col("sequencer")).alias("seq_key"), "size", "etag", "sequencer")
    )
    agg = d.groupBy("object_key").agg(latest.alias("s"), F.count("*").alias("n_events"))
    return agg.select("object_key", "s.size", "s.etag", "s.event_time", "s.sequencer", "n_events")


def arrivals_per_hour_from(events: DataFrame) -> DataFrame:
    """Distinct events and keys per UTC hour of event time."""
    d = distinct_events(events).where(F.col("event_time").isNotNull())
    hour = utc_hour(F.col("event_time"))
    return d.groupBy(hour.alias("window_start")).agg(
        F.count("*").alias("n_events"), F.count_distinct("object_key").alias("n_keys")
    )


def event_delivery_lag_from(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per receipt day: events, approximate median and p99 of delivery lag."""
    ev = object_events_from(messages)
    lag = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    per_event = ev.select(utc_date(F.col("received_at")).alias("day"), lag.alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.99], accuracy)
    agg = per_event.groupBy("day").agg(F.count("*").alias("n_events"), q.alias("q"))
    return agg.select("day", "n_events", F.col("q")[0].alias("p50_lag"), F.col("q")[1].alias("p99_lag"))


def hot_object_keys_from(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys receiving at least ``share`` of all creation events.

    Counts are exact (a partial aggregate per key); the total is one scalar
    job, and the threshold is applied as a literal filter -- no cross join.
    """
    counts = object_events_from(messages).groupBy("object_key").agg(F.count("*").alias("approx_events"))
    total = counts.agg(F.sum("approx_events")).first()[0] or 0
    return counts.where(F.col("approx_events") >= F.lit(share * total))


def _msgs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "queue_messages")


def event_delivery_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return event_delivery_lag_from(_msgs(spark, base_dir))


def approx_hot_object_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_object_keys_from(_msgs(spark, base_dir))

