"""Mixing document sources to target weights by weighted fair queueing.

The documents of each source are shuffled and queued.  A document's virtual
time is the number of words its source has served by then, divided by the
source's target.  Taking documents in the order of virtual time, up to the
total budget, serves every source in proportion to its target.

Running totals over a source or over all documents are split into slots: each
slot is summed first, and only the few sums are put in order.  So neither a
source with a third of all rows nor the global order lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.joins import hinted
from quarry.llm.storage import saved
from quarry.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"

# Rows that share a slot of a running total, on average.
SLOT_ROWS = 2_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """Target of each source, from one row per source (``source``, ``source_size``).

    Sources are ordered by code point, null last, and take the weights in turn.
    Together they get ``share`` times all words.  A target stops at
    ``max_repeats`` times its source's size; what is left over goes to the other
    sources by weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    listed = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(max_repeats)).alias("cap"),
    )
    # Sources reach their caps in the order of cap / weight.  Before each one,
    # ``level`` is what a unit of weight gets if all earlier ones are at their caps.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * share
    capped = F.coalesce(F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    leveled = listed.select("*", ((budget - capped) / open_weight).alias("level"))
    # The first source that stays below its cap fixes the level of all that do.
    ratio = F.col("cap") / F.col("weight")
    reached = F.min(F.when(ratio > F.col("level"), F.struct(ratio.alias("ratio"), "level"))).over(everything)["level"]
    target = F.least("cap", F.coalesce(reached * F.col("weight"), F.col("cap")))
    return leveled.select("source", "source_size", target.alias("target"))


def _with_running_total(rows: DataFrame, keys: list[str], slot: str, order: list[str], value: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` up to and with each row, per ``keys``.

    ``slot`` must rise with ``order``.
    """
    sums = rows.groupBy(*keys, slot).agg(F.sum(value).alias("slot_sum"))
    earlier = Window.partitionBy(*keys).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, slot, F.coalesce(F.sum("slot_sum").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(*keys, slot).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.join(offsets, [*keys, slot]).withColumn("total", F.col("offset") + F.sum(value).over(inside)).drop("offset")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2
) -> DataFrame:
    """Documents in the mix, one row for each time one is taken.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  Returns ``row`` (a number of its own for each row), ``doc_id``,
    ``source``, ``size`` (words of the text), ``source_size``, ``target``,
    ``repeat`` (0 for the first time, and null for a document that is not in
    the mix) and ``virtual_time``, the order of the mix.

    Whole documents are taken.  A document's virtual time counts half of its own
    words, so a source ends within half a document of its target.  The shuffle
    is a hash of ``doc_id``, so reruns agree.  Empty texts have size 0 and are
    taken like others, at no cost.  A null source is a source of its own.
    Rows that repeat a ``doc_id`` are queued one after the other.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    row = F.monotonically_increasing_id().alias("row")
    sized = saved(docs.select("doc_id", "source", size.alias("size"), row), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, share, max_repeats)
    # The number replaces the name, so a null source joins like any other.
    targets = targets.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    targets = saved(targets, "targets")
    slots = max(1, sized.count() // SLOT_ROWS)
    named = hinted(targets.withColumnRenamed("source", "name"))
    queued = sized.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    shuffled = queued.withColumn("place", F.xxhash64(F.lit("mix"), "doc_id")).withColumn("slot", _slot("place", slots))
    served = _with_running_total(shuffled, ["source_no"], "slot", ["place", "doc_id", "row"], "size")

    done = F.col("total") - F.col("size") / 2 + F.col("repeat") * F.col("source_size")
    queue = served.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("repeat"))
    queue = queue.select(
        "row", "doc_id", "source", "source_no", "size", "source_size", "target", "repeat", "place",
        F.when(F.col("target") > 0, done / F.col("target")).otherwise(F.col("repeat")).alias("virtual_time"),
    )
    queue = saved(queue.withColumn("slot", F.floor(F.col("virtual_time") * slots)), "queue")
    timed = _with_running_total(queue, [], "slot", ["virtual_time", "source_no", "place", "doc_id", "row"], "size")
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    taken = F.col("total") - F.col("size") / 2 <= budget
    return timed.where(taken | (F.col("repeat") == 0)).select(
        "row", "doc_id", "source", "size", "source_size", "target",
        F.when(taken, F.col("repeat")).alias("repeat"), "virtual_time",
    )


def _slot(place: str, slots: int) -> Column:
    """Slot of a 64-bit hash, rising with it."""
    return F.floor((F.col(place) / F.lit(2.0**64) + 0.5) * slots)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes from every document of the ``documents`` table."""
    mix = mix_sources(read_table(spark, base_dir, "documents"))
    return mix.groupBy("row", "doc_id", "source", "size", "source_size", "target").agg(
        (F.col("size") * F.count("repeat")).alias("taken")
    ).select("doc_id", "size", "source_size", "target", "taken", "source")
