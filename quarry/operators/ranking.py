"""Best row per group and top-k per group.

``best_per_group`` is an aggregate, not a window: ``min`` (or ``max``) over a
struct whose leading fields encode the ordering.  Spark computes it with a
partial (map-side) aggregate before the shuffle, so a group holding a third of
all rows is reduced to one row per input partition before it moves -- a
window would ship the whole group to one task.

``top_k_per_group`` uses ``row_number() <= k``.  Catalyst plans it with a
``WindowGroupLimit`` on both sides of the shuffle, so at most k rows per group
and partition cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def smallest_first(c: Column) -> list[Column]:
    """Order fields for ``pick='min'``: smaller values win, nulls last."""
    return [c.isNull(), c]


def largest_first(c: Column) -> list[Column]:
    """Order fields for ``pick='min'``: larger numbers win, nulls last."""
    return [c.isNull(), -c]


def best_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
    pick: str = "min",
) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` fields come first.

    ``order`` is compared field by field; with ``pick='min'`` the smallest
    struct wins, with ``pick='max'`` the largest.  Build it from
    ``smallest_first`` / ``largest_first`` so tie-breaks stay explicit and
    the result is deterministic whatever the partitioning.
    """
    fields = [o.alias(f"_k{i}") for i, o in enumerate(order)]
    fields += [F.col(p).alias(f"_p_{p}") for p in payload]
    agg = F.min if pick == "min" else F.max
    best = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._p_{p}").alias(p) for p in payload])


def top_k_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order_by``, numbered from 1."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
