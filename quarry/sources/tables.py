"""Scans of the mirror's raw tables.

Each raw table is a Parquet dataset named ``<base_dir>/<name>.parquet``.
Selecting columns right after the scan lets Catalyst prune the read schema,
and filters written against raw columns reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "series_obs",
    "population_feed",
    "catalog_rows",
    "index_pages",
    "remote_probes",
    "download_attempts",
    "local_files",
    "mirror_objects",
    "queue_messages",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))
