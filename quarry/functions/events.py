"""Decoding of object-created notifications delivered through a queue.

A queue message carries a list of records; each record's ``body`` is JSON
text holding a ``Records`` list of store events (or a test event, which has
no ``Records``).  Object keys arrive form-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.urls import form_decode

_OBJECT = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("eTag", T.StringType()),
        T.StructField("sequencer", T.StringType()),
    ]
)
_EVENT = T.StructType(
    [
        T.StructField("eventTime", T.StringType()),
        T.StructField("eventName", T.StringType()),
        T.StructField("s3", T.StructType([T.StructField("object", _OBJECT)])),
    ]
)
BODY_SCHEMA = T.StructType([T.StructField("Records", T.ArrayType(_EVENT))])
EVENT_COLUMNS = ["object_key", "size", "etag", "sequencer", "event_time", "event_name"]


def record_bodies(messages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of ``records``: kept columns, pos and body."""
    exploded = messages.select(*keep, F.posexplode("records").alias("pos", "rec"))
    return exploded.select(*keep, F.col("pos").cast("int").alias("pos"), F.col("rec.body").alias("body"))


def body_events(body: Column) -> Column:
    """Array of the object-created events in a body (null if unparseable)."""
    parsed = F.from_json(body, BODY_SCHEMA)
    return F.filter(parsed["Records"], lambda e: e["eventName"].startswith("ObjectCreated:"))


def events_of(messages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per object-created event of every delivered record."""
    bodies = record_bodies(messages, keep)
    ev = bodies.select(*keep, F.explode(body_events(F.col("body"))).alias("e"))
    return ev.select(
        *keep,
        form_decode(F.col("e.s3.object.key")).alias("object_key"),
        F.col("e.s3.object.size").alias("size"),
        F.col("e.s3.object.eTag").alias("etag"),
        F.col("e.s3.object.sequencer").alias("sequencer"),
        F.col("e.eventTime").try_cast("timestamp").alias("event_time"),
        F.col("e.eventName").alias("event_name"),
    )


def sequencer_order(seq: Column) -> Column:
    """Sequencers compared as hexadecimal numbers: by length, then by digits."""
    digits = F.ltrim(F.upper(seq), F.lit("0"))
    return F.when(seq.isNotNull(), F.struct(F.length(digits).alias("length"), digits.alias("digits")))


def utc_hour(time: Column) -> Column:
    """Start of the UTC hour, whatever the session's time zone is."""
    return F.timestamp_micros(F.floor(F.unix_micros(time) / F.lit(3_600_000_000)) * 3_600_000_000)


def utc_date(time: Column) -> Column:
    """UTC date, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))
