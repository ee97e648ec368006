"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_class(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows of each value of ``label``, or all where there are fewer.

    Rows are picked by a hash of ``key``, so reruns agree and nothing is sorted.
    Adds ``weight``, the number of rows that a picked row stands for.  Rows with a
    null label are left out.  Labels must be few: one row of each goes to the driver.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    weight = F.lit(None).cast("double")
    for value, count in counts:
        weight = F.when(F.col(label) == value, max(1.0, count / size)).otherwise(weight)
    place = F.xxhash64(F.lit("sample"), key) / F.lit(2.0**64) + 0.5
    return rows.withColumn("weight", weight).where(place * F.col("weight") < 1)
