"""Joins of whole documents with narrow tables about some of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows of a few fixed-width columns that are sent to every executor.
BROADCAST_ROWS = 1_000_000

# A key with more than one in this many rows is hot, so there are fewer hot keys than this.
HOT_KEYS = 10_000


def hinted(small: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``small``, marked for broadcast when it has at most ``max_rows`` rows.

    For saved tables of a few fixed-width columns.  Beyond the bound the join
    shuffles both sides, and adaptive execution splits hot keys.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def keep_matching(docs: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``docs`` whose ``on`` occurs in the saved one-column table ``keys``."""
    return docs.join(hinted(keys), on, "left_semi")


def join_counted(rows: DataFrame, groups: DataFrame, on: list[str]) -> DataFrame:
    """Inner join of two saved tables, of which ``groups`` has one row per key.

    Its column ``n`` is the number of ``rows`` with that key, and is dropped.  Hot keys
    are sent to every executor, so their rows stay where they are; all others are
    shuffled, and none of them fills a task.
    """
    most = rows.count() // HOT_KEYS
    hot = F.broadcast(groups.where(F.col("n") > most))
    others = rows.join(hot.select(on), on, "left_anti").join(groups.where(F.col("n") <= most), on)
    return rows.join(hot, on).unionByName(others).drop("n")
