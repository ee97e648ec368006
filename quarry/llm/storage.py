"""Intermediate tables of the training-data jobs, kept in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import work_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a task lost with its executor rereads these files
    instead of repeating the work before them.
    """
    path = work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
