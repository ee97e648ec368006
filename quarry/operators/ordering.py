"""Ordered positions, first rows and slices without funnelling data.

``with_position`` numbers the rows of a whole table in a total order
without a global window (which would move every row into one task):

1. ``orderBy`` range-partitions and sorts the table across all tasks;
2. ``monotonically_increasing_id`` then encodes (partition, row in
   partition), which follows the sorted order;
3. the sorted, numbered table is checkpointed so that both following jobs
   see the same rows in the same places;
4. one small job counts rows per partition (one row per partition comes
   back to the driver) and the running totals become offsets;
5. position = offset of the partition + row within it.

``head_rows`` and ``slice_rows`` are top-n with an offset, which Catalyst
plans as ``TakeOrderedAndProject``: each task keeps only its best n rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

_ROW_BITS = 33


def with_position(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """``df`` with a 1-based bigint position in ``order`` (a total order)."""
    numbered = cut_lineage(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = sorted(
        (r["p"], r["n"]) for r in numbered.groupBy(part.alias("p")).agg(F.count("*").alias("n")).collect()
    )
    starts = [0, *accumulate(n for _, n in counts)][:-1]
    offsets = F.create_map(*[F.lit(x) for (p, _), s in zip(counts, starts) for x in (p, s)]) if counts else None
    row_in_part = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    pos = (offsets[part] if offsets is not None else F.lit(0)) + row_in_part + 1
    return numbered.withColumn(pos_col, pos.cast("bigint")).drop("_mid")


def sort_rows(df: DataFrame, column: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """All rows by ``column`` descending, missing values (null, NaN) last."""
    key = F.nanvl(F.col(column), F.lit(None)) if dict(df.dtypes)[column] in ("double", "float") else F.col(column)
    return df.orderBy(key.desc_nulls_last(), *[F.col(t).asc() for t in tiebreak])


def head_rows(df: DataFrame, order: Sequence[Column], n: int, pos_col: str = "pos") -> DataFrame:
    """The first ``n`` rows in ``order`` with 1-based positions."""
    first = df.orderBy(*order).limit(n)
    return first.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def slice_rows(df: DataFrame, order: Sequence[Column], start: int, stop: int, pos_col: str = "pos") -> DataFrame:
    """Rows at 0-based positions ``start <= p < stop`` in ``order``."""
    part = df.orderBy(*order).offset(start).limit(max(stop - start, 0))
    return part.withColumn(pos_col, (F.row_number().over(Window.orderBy(*order)) + start - 1).cast("bigint"))
