"""Streaming jobs: queue consumers, object state, hourly arrivals,
population snapshots, a live best-year report and report refreshes.

Each job has three parts:

* ``run_<job>(spark, stream, out_dir, checkpoint_dir)`` drives a stream into
  its sink (``availableNow`` by default: process what has arrived, then stop;
  a later run with the same checkpoint reads only new input);
* ``read_<job>(spark, out_dir)`` returns the job's current result;
* ``<job>(spark, base_dir)`` streams the raw table from ``base_dir`` in a
  fresh folder under ``spark.checkpoint.dir`` and returns the result.

Stateful results are kept as partial aggregates in a ``KeyedLog``.  Its size and the
time to read it follow the number of keys, however often an event is delivered again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.api_records import data_records
from quarry.functions.events import events_of, record_bodies, sequencer_order, utc_hour
from quarry.plans.population import unnest_records
from quarry.plans.series import best_year_of, clean_series, exact_and_rest, total_of
from quarry.session import work_dir
from quarry.sources.tables import read_table
from quarry.streaming.keyed_log import KeyedLog
from quarry.streaming.runner import read_or_empty, run_append, run_keyed_log, table_stream

DELIVERY_COLUMNS = ["message_id", "receive_count", "received_at"]


def _paths(spark: SparkSession, label: str) -> tuple[str, str]:
    root = work_dir(spark, label)
    return f"{root}/out", f"{root}/checkpoint"


# -- queue consumer: one row per delivered record ------------------------------


def run_consume_queue_messages(spark, messages: DataFrame, out_dir: str, checkpoint_dir: str, **kw) -> None:
    bodies = record_bodies(messages, ["message_id", "received_at"])
    run_append(bodies.select("message_id", "received_at", "pos", "body"), out_dir, checkpoint_dir, **kw)


def consume_queue_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    out, chk = _paths(spark, "consume-queue-messages")
    run_consume_queue_messages(spark, table_stream(spark, base_dir, "queue_messages"), out, chk)
    return spark.read.parquet(out)


# -- object arrivals: one row per object-created event -------------------------


def run_object_arrivals(spark, messages: DataFrame, out_dir: str, checkpoint_dir: str, **kw) -> None:
    events = events_of(messages, DELIVERY_COLUMNS)
    cols = ["message_id", "receive_count", "object_key", "size", "etag", "sequencer", "event_time", "event_name"]
    run_append(events.select(*cols), out_dir, checkpoint_dir, **kw)


def object_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    out, chk = _paths(spark, "object-arrivals")
    run_object_arrivals(spark, table_stream(spark, base_dir, "queue_messages"), out, chk)
    return spark.read.parquet(out)


# -- message de-duplication ------------------------------------------------------

def _dedupe_partials(batch: DataFrame) -> DataFrame:
    return batch.groupBy("message_id").agg(
        F.min(F.struct("received_at", F.size("records").alias("n"))).alias("first"),
        F.count("*").alias("n_deliveries"),
        F.max("receive_count").alias("max_receive_count"),
    )


def _dedupe_log(spark: SparkSession, out_dir: str) -> KeyedLog:
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("message_id").agg(
            F.min("first").alias("first"),
            F.sum("n_deliveries").alias("n_deliveries"),
            F.max("max_receive_count").alias("max_receive_count"),
        )

    return KeyedLog(spark, out_dir, merge)


def run_dedupe_queue_messages(spark, messages: DataFrame, out_dir: str, checkpoint_dir: str, **kw) -> None:
    run_keyed_log(messages, _dedupe_log(spark, out_dir), checkpoint_dir, _dedupe_partials, **kw)


def read_dedupe_queue_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    return _dedupe_log(spark, out_dir).read().select(
        "message_id",
        F.col("first.received_at").alias("first_received_at"),
        F.col("n_deliveries").cast("bigint").alias("n_deliveries"),
        "max_receive_count",
        F.col("first.n").cast("int").alias("n_records"),
    )


def dedupe_queue_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    out, chk = _paths(spark, "dedupe-queue-messages")
    run_dedupe_queue_messages(spark, table_stream(spark, base_dir, "queue_messages"), out, chk)
    return read_dedupe_queue_messages(spark, out)


# -- distinct events: object state and hourly arrivals ---------------------------


def _distinct_events(rows: DataFrame) -> DataFrame:
    """One row per (object_key, sequencer), with the latest time that any delivery gives."""
    return rows.groupBy("object_key", "sequencer").agg(F.max("event").alias("event"))


def _event_partials(batch: DataFrame) -> DataFrame:
    event = F.struct("event_time", "size", "etag").alias("event")
    return _distinct_events(events_of(batch, DELIVERY_COLUMNS).select("object_key", "sequencer", event))


def run_distinct_events(spark, messages: DataFrame, out_dir: str, checkpoint_dir: str, **kw) -> None:
    """Keep every distinct event of the queue once.

    Both reports below read this log.  A delivery that repeats an event leaves nothing behind after the next
    merge, and a late one counts however late it is, as no watermark drops it.
    """
    run_keyed_log(messages, KeyedLog(spark, out_dir, _distinct_events), checkpoint_dir, _event_partials, **kw)


def read_distinct_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """``object_key``, ``sequencer``, ``event_time``, ``size`` and ``etag`` of every distinct event."""
    return KeyedLog(spark, out_dir, _distinct_events).read().select("object_key", "sequencer", "event.*")


def object_state_from(events: DataFrame) -> DataFrame:
    """The latest of the distinct ``events`` of each object, and how many there are."""
    order = sequencer_order(F.col("sequencer")).alias("order")
    latest = F.max(F.struct("event_time", order, "size", "etag", "sequencer"))
    state = events.groupBy("object_key").agg(latest.alias("s"), F.count("*").alias("n_events"))
    return state.select("object_key", "s.size", "s.etag", "s.event_time", "s.sequencer", "n_events")


def object_state_from_events(spark: SparkSession, base_dir: str) -> DataFrame:
    out, chk = _paths(spark, "object-state")
    run_distinct_events(spark, table_stream(spark, base_dir, "queue_messages"), out, chk)
    return object_state_from(read_distinct_events(spark, out))


def reconcile_objects_from(objects: DataFrame, state: DataFrame) -> DataFrame:
    """Objects of a store's listing beside the state that their creation events give.

    ``no_event`` was stored but never announced, ``no_object`` was announced but is not there.
    """
    events = state.where(F.col("object_key").isNotNull()).select(
        "object_key", F.lit(True).alias("announced"), F.col("size").alias("event_size"), "event_time"
    )
    listing = objects.select("object_key", F.lit(True).alias("stored"), F.col("size").alias("object_size"))
    verdict = (
        F.when(F.col("announced").isNull(), "no_event")
        .when(F.col("stored").isNull(), "no_object")
        .when(F.col("object_size") == F.col("event_size"), "same_size")
        .otherwise("size_differs")
    )
    both = listing.join(events, "object_key", "full")
    return both.select("object_key", "object_size", "event_size", "event_time", verdict.alias("state"))


def reconcile_objects_with_events(spark: SparkSession, base_dir: str) -> DataFrame:
    state = object_state_from_events(spark, base_dir)
    return reconcile_objects_from(read_table(spark, base_dir, "mirror_objects"), state)


def arrivals_per_hour_from(events: DataFrame) -> DataFrame:
    """Distinct events and objects of each UTC hour of event time."""
    hours = events.where(F.col("event_time").isNotNull()).groupBy(
        utc_hour(F.col("event_time")).alias("window_start"), "object_key"
    )
    return (
        hours.agg(F.count("*").alias("n"))
        .groupBy("window_start")
        .agg(F.sum("n").alias("n_events"), F.count("object_key").alias("n_keys"))
    )


def arrivals_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    out, chk = _paths(spark, "arrivals-per-hour")
    run_distinct_events(spark, table_stream(spark, base_dir, "queue_messages"), out, chk)
    return arrivals_per_hour_from(read_distinct_events(spark, out))


# -- population snapshots ----------------------------------------------------------


def _snapshot_partials(batch: DataFrame) -> DataFrame:
    usable = (
        batch.where(F.col("status") == 200)
        .select("url", "fetched_at", "fetch_id", data_records("body").alias("data"))
        .where(F.size("data") > 0)
    )
    return usable.groupBy("url").agg(F.max(F.struct("fetched_at", "fetch_id", "data")).alias("snap"))


def _snapshot_log(spark: SparkSession, out_dir: str) -> KeyedLog:
    return KeyedLog(spark, out_dir, lambda rows: rows.groupBy("url").agg(F.max("snap").alias("snap")))


def run_stream_population_snapshots(spark, feed: DataFrame, out_dir: str, checkpoint_dir: str, **kw) -> None:
    run_keyed_log(feed, _snapshot_log(spark, out_dir), checkpoint_dir, _snapshot_partials, **kw)


def read_stream_population_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per URL the records of the latest usable fetch seen so far."""
    fetches = _snapshot_log(spark, out_dir).read().select("url", F.col("snap.fetch_id").alias("fetch_id"), F.col("snap.data").alias("data"))
    return unnest_records(fetches, ["url", "fetch_id"])


def stream_population_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    out, chk = _paths(spark, "population-snapshots")
    run_stream_population_snapshots(spark, table_stream(spark, base_dir, "population_feed"), out, chk)
    return read_stream_population_snapshots(spark, out)


# -- live best-year report ---------------------------------------------------------


def _year_partials(batch: DataFrame) -> DataFrame:
    clean = clean_series(batch)
    exact, rest = exact_and_rest()
    return clean.groupBy("series_id", "year").agg(exact.alias("partial"), rest.alias("partial_rest"))


def _year_log(spark: SparkSession, out_dir: str) -> KeyedLog:
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("series_id", "year").agg(
            F.sum("partial").alias("partial"), F.sum("partial_rest").alias("partial_rest")
        )

    return KeyedLog(spark, out_dir, merge)


def run_streaming_best_year(
    spark, lines: DataFrame, out_dir: str, checkpoint_dir: str, result_dir: str | None = None, **kw
) -> None:
    """Stream series lines; after each batch rewrite the best-year result table."""

    def publish() -> None:
        if result_dir:
            read_streaming_best_year(spark, out_dir).write.mode("overwrite").parquet(result_dir)

    run_keyed_log(lines, _year_log(spark, out_dir), checkpoint_dir, _year_partials, after_batch=publish, **kw)


def read_streaming_best_year(spark: SparkSession, out_dir: str) -> DataFrame:
    totals = _year_log(spark, out_dir).read().withColumn("total_value", total_of(F.col("partial"), F.col("partial_rest")))
    return best_year_of(totals)


def streaming_best_year(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_dir(spark, "streaming-best-year")
    run_streaming_best_year(
        spark, table_stream(spark, base_dir, "series_obs"), f"{root}/partials", f"{root}/checkpoint", f"{root}/result"
    )
    return spark.read.parquet(f"{root}/result")


# -- report refresh on snapshot arrival -------------------------------------------

# Object key under which the population snapshot is landed.
POPULATION_KEY = "population/population_data.jsonl"
REFRESH_LOG = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("n_events", T.LongType()),
        T.StructField("latest_event_time", T.TimestampType()),
        T.StructField("report", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)


def run_refresh_reports_on_arrival(
    spark: SparkSession, messages: DataFrame, base_dir: str, out_dir: str, checkpoint_dir: str, **kw
) -> None:
    """When a batch holds a new snapshot event, rerun and publish the reports.

    The three reports (population statistics, best year per series, series
    with population) are written under ``out_dir/reports/batch=<n>/<report>``
    and a log row per report is appended under ``out_dir/log``.  Events that were
    delivered before refresh nothing.
    """
    from quarry.plans.population import population_stats
    from quarry.plans.series import best_year, series_with_population

    reports = {
        "population_stats": population_stats,
        "best_year": best_year,
        "series_with_population": series_with_population,
    }
    events = events_of(messages, DELIVERY_COLUMNS).where(F.col("object_key") == POPULATION_KEY)
    events = events.select("sequencer", "event_time")

    def distinct(rows: DataFrame) -> DataFrame:
        return rows.groupBy("sequencer").agg(F.max("event_time").alias("event_time"))

    known = KeyedLog(spark, f"{out_dir}/events", distinct)
    known.create(spark.createDataFrame([], events.schema))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        before = known.read().withColumnRenamed("sequencer", "known")
        new = known.merge(batch).join(before, F.col("sequencer").eqNullSafe(F.col("known")), "left_anti")
        seen = new.agg(F.count("*").alias("n"), F.max("event_time").alias("t")).first()
        if not seen["n"]:
            return
        rows = []
        for name, job in reports.items():
            path = f"{out_dir}/reports/batch={batch_id}/{name}"
            job(spark, base_dir).write.mode("overwrite").parquet(path)
            rows.append((batch_id, seen["n"], seen["t"], name, spark.read.parquet(path).count(), path))
        log = spark.createDataFrame(rows, REFRESH_LOG)
        log.write.mode("overwrite").parquet(f"{out_dir}/log/batch={batch_id}")
        # Last, so that a batch cut off before this point is repeated whole.
        known.append(new, batch_id)

    writer = events.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(refresh)
    writer.trigger(availableNow=True).start().awaitTermination()


def refresh_reports_on_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    out, chk = _paths(spark, "refresh-reports")
    run_refresh_reports_on_arrival(spark, table_stream(spark, base_dir, "queue_messages"), base_dir, out, chk)
    log = read_or_empty(spark, f"{out}/log", REFRESH_LOG)
    return log.select("batch_id", "n_events", "latest_event_time", "report", "n_rows")


__all__ = [
    "consume_queue_messages",
    "object_arrivals",
    "dedupe_queue_messages",
    "object_state_from_events",
    "reconcile_objects_with_events",
    "arrivals_per_hour",
    "stream_population_snapshots",
    "streaming_best_year",
    "refresh_reports_on_arrival",
]
