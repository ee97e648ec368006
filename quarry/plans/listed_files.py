"""From directory listings to loaded observations.

Every data file of the publisher's listings is landed, read from where it landed, typed and written
as observations.  Each listed file gets a row that says what became of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import unreadable
from quarry.operators.joins import size_checked
from quarry.plans.downloads import download_outcomes_from
from quarry.plans.links import remote_listing_from
from quarry.plans.mirror import winning_payloads
from quarry.plans.series import clean_series
from quarry.session import cut_lineage, work_dir
from quarry.sources.files import write_payloads
from quarry.sources.landing import own_file_name
from quarry.sources.tables import read_table
from quarry.sources.text_formats import scan_series_lines

# What the names of the publisher's data files have in common.
DATA_FILE = ".data."


def _land(listed: DataFrame, attempts: DataFrame, folder: str) -> DataFrame:
    """Write the payload of each listed URL to ``folder/<file_name>``: ``file_name``, ``n_bytes``, ``store_error``."""
    files = listed.select("url", F.concat(F.lit(folder + "/"), "file_name").alias("path")).distinct()
    stored = cut_lineage(write_payloads(files.join(winning_payloads(attempts), "url")))
    name = F.substring_index("path", "/", -1).alias("file_name")
    return stored.select(name, F.when(F.col("status") != "failed", F.col("n_bytes")).alias("n_bytes"), F.col("error").alias("store_error"))


def _write_observations(listed: DataFrame, folder: str, out_dir: str) -> DataFrame:
    """Typed lines of the files in ``folder`` for every listing of them, written and read back."""
    spark = listed.sparkSession
    typed = clean_series(scan_series_lines(spark, folder), keep_raw=True).drop("value_exact", "raw_period")
    reason = F.when(unreadable("raw_year", F.col("year")), "bad_year").when(
        unreadable("raw_value", F.col("value")), "bad_value"
    )
    files = size_checked(listed.select("page_url", "name", "file_name"))
    typed.withColumn("reason", reason).join(files, "file_name").drop("file_name").write.parquet(f"{out_dir}/observations")
    observations = spark.read.parquet(f"{out_dir}/observations")
    bad = observations.where("reason is not null")
    bad.select("page_url", "name", "line_no", "series_id", "raw_year", "raw_value", "reason").write.parquet(f"{out_dir}/quarantine")
    return observations


def load_listed_files_from(pages: DataFrame, attempts: DataFrame, out_dir: str) -> DataFrame:
    """Load every listed data file into ``out_dir``, a new folder, and account for each.

    ``files`` holds the payloads byte for byte, ``observations`` a row per line with its ``page_url``, ``name`` and
    ``line_no``, and ``quarantine`` the lines whose year or value is there but cannot be read (they are null in
    ``observations``).  Large files are read in splits.  Returns a row per ``page_url`` and ``name``, whose ``status`` is
    ``loaded``, ``empty`` (no observation) or ``failed`` (no payload, or it could not be written).
    """
    # Named after the URL alone, and as plain text, so that a reader does not unpack it.
    landed_name = F.concat(own_file_name(F.col("url")), F.lit(".txt"))
    listed = remote_listing_from(pages).where(F.col("name").contains(DATA_FILE)).withColumn("file_name", landed_name)
    listed = cut_lineage(listed)
    landed = _land(listed, attempts, f"{out_dir}/files")
    result = listed.join(landed, "file_name", "left").join(
        download_outcomes_from(attempts).select("url", F.col("error").alias("download_error")), "url", "left"
    )
    counted = ["n_rows", "n_bad", "n_series", "first_year", "last_year"]
    if landed.where("n_bytes is not null").isEmpty():
        result = result.selectExpr("*", *(f"cast(null as {'int' if 'year' in name else 'long'}) as {name}" for name in counted))
    else:
        per_file = _write_observations(listed, f"{out_dir}/files", out_dir).groupBy("page_url", "name").agg(
            F.count("*").alias("n_rows"),
            F.count("reason").alias("n_bad"),
            F.count_distinct("series_id").alias("n_series"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
        result = result.join(per_file, ["page_url", "name"], "left")
    failed = F.col("n_bytes").isNull()
    error = F.coalesce("store_error", "download_error", F.lit("not attempted"))
    return result.select(
        "page_url",
        "name",
        F.when(failed, "failed").when(F.col("n_rows").isNull(), "empty").otherwise("loaded").alias("status"),
        "n_bytes",
        *(F.when(~failed, F.coalesce(name, F.lit(0))).alias(name) for name in counted[:3]),
        *counted[3:],
        F.when(failed, error).alias("error"),
    )


def load_listed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    pages, attempts = read_table(spark, base_dir, "index_pages"), read_table(spark, base_dir, "download_attempts")
    return load_listed_files_from(pages, attempts, work_dir(spark, "listed-files"))
