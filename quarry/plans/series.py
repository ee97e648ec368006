"""Reports over landed time-series lines.

``series_obs`` holds the lines of tab-separated series files exactly as read:
padded identifiers, padded or malformed numbers, short lines, revisions and
repeated landings.  ``clean_series`` types them once; every report starts
from it.  All work is built-in expressions and aggregates: no Python runs on
the executors, and every grouping pre-aggregates before its shuffle, so a
series or file holding a third of all lines does not overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import (
    decimal_to_double,
    decimal_to_exact,
    digits_to_int,
    trim_spaces,
    unreadable,
)
from quarry.operators.joins import size_checked
from quarry.operators.ranking import best_per_group, largest_first, smallest_first, top_k_per_group
from quarry.plans.population import NATIONAL_URL, population_by_year
from quarry.sources.tables import read_table

CLEAN_COLUMNS = ["series_id", "year", "period", "value", "footnote_codes", "file_name", "line_no"]


def clean_series(obs: DataFrame, keep_raw: bool = False, keep: Sequence[str] = ("file_name",)) -> DataFrame:
    """Trim the text fields and type year (int) and value (double).

    ``value_exact`` carries the same number as an exact decimal so that sums
    are independent of evaluation order.  With ``keep_raw`` the untrimmed
    ``raw_year`` / ``raw_value`` / ``raw_period`` texts are kept as well.  ``keep`` names
    the columns that say which file a line is from.
    """
    cols = [
        trim_spaces("series_id").alias("series_id"),
        digits_to_int("year").alias("year"),
        trim_spaces("period").alias("period"),
        decimal_to_double("value").alias("value"),
        trim_spaces("footnote_codes").alias("footnote_codes"),
        *keep,
        F.col("line_no"),
        decimal_to_exact("value").alias("value_exact"),
    ]
    if keep_raw:
        cols += [F.col("year").alias("raw_year"), F.col("value").alias("raw_value"), F.col("period").alias("raw_period")]
    return obs.select(*cols)


def exact_and_rest(exact: str = "value_exact") -> tuple[Column, Column]:
    """Sum of the exact decimals, and of the values that only a double holds."""
    return F.sum(exact), F.sum(F.when(F.col(exact).isNull(), F.col("value")))


def total_of(exact: Column, rest: Column) -> Column:
    """Total of both sums as a double; null when there was no value at all."""
    exact = exact.cast("double")
    return F.when(rest.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + rest)


def quarantine_reason(df: DataFrame) -> DataFrame:
    """Adds ``reason`` (short_line, bad_year, bad_value or null) to raw-kept rows."""
    reason = (
        F.when(F.col("raw_period").isNull(), "short_line")
        .when(unreadable("raw_year", F.col("year")), "bad_year")
        .when(unreadable("raw_value", F.col("value")), "bad_value")
    )
    return df.withColumn("reason", reason)


def stage_time_series_from(obs: DataFrame) -> DataFrame:
    """The clean, typed series table: one row per landed line."""
    return clean_series(obs).select(*CLEAN_COLUMNS)


def quarantine_bad_series_rows_from(obs: DataFrame) -> DataFrame:
    """Landed lines that are short or whose year or value cannot be read."""
    q = quarantine_reason(clean_series(obs, keep_raw=True)).where(F.col("reason").isNotNull())
    return q.select("file_name", "line_no", "series_id", "raw_year", "raw_value", "reason")


def write_staged_series(obs: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the clean table and the quarantined lines with their reason.

    Both outputs come from one typed projection; the clean table keeps every
    line (bad fields as null) and the quarantine lists those whose year or value
    is there but cannot be read.
    """
    typed = quarantine_reason(clean_series(obs, keep_raw=True))
    typed.select(*CLEAN_COLUMNS).write.mode("overwrite").parquet(clean_path)
    (
        typed.where(F.col("reason").isin("bad_year", "bad_value"))
        .select("file_name", "line_no", "series_id", "raw_year", "raw_value", "reason")
        .write.mode("overwrite")
        .parquet(quarantine_path)
    )


def file_load_report_from(obs: DataFrame) -> DataFrame:
    """Per landed file: lines, repeated lines, short lines and bad values."""
    typed = quarantine_reason(clean_series(obs, keep_raw=True))
    return typed.groupBy("file_name").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("line_no").alias("n_lines"),
        F.sum(F.when(F.col("reason") == "short_line", 1).otherwise(0)).cast("bigint").alias("n_short"),
        F.sum(F.when(F.col("reason").isin("bad_year", "bad_value"), 1).otherwise(0)).cast("bigint").alias("n_bad"),
        F.max("line_no").alias("max_line_no"),
    ).select(
        "file_name",
        "n_rows",
        "n_lines",
        (F.col("n_rows") - F.col("n_lines")).alias("n_repeated"),
        "n_short",
        "n_bad",
        "max_line_no",
    )


def year_totals(clean: DataFrame) -> DataFrame:
    """Sum of value per (series_id, year) over every line; all-null sums null."""
    return clean.groupBy("series_id", "year").agg(
        total_of(*exact_and_rest()).alias("total_value"), F.count("*").alias("n_rows")
    )


def series_year_totals_from(obs: DataFrame) -> DataFrame:
    return year_totals(clean_series(obs))


def best_year_of(totals: DataFrame) -> DataFrame:
    """Per series the year with the largest ``total_value``; earliest year on ties."""
    best = best_per_group(
        totals,
        ["series_id"],
        [*largest_first(F.col("total_value")), *smallest_first(F.col("year"))],
        ["year", "total_value"],
    )
    return best.select("series_id", "year", F.col("total_value").alias("value"))


def best_year_from(obs: DataFrame) -> DataFrame:
    return best_year_of(year_totals(clean_series(obs)))


def series_range_stats_from(obs: DataFrame, lo: int = 2013, hi: int = 2018) -> DataFrame:
    """Per series: count, mean and sample deviation of values in lo..hi."""
    clean = clean_series(obs).where(F.col("year").between(lo, hi))
    return clean.groupBy("series_id").agg(
        F.count("value").alias("n_values"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"),
    )


def best_period_per_series_from(obs: DataFrame) -> DataFrame:
    """Per series the single line with the largest value."""
    clean = clean_series(obs)
    best = best_per_group(
        clean,
        ["series_id"],
        [
            *largest_first(F.col("value")),
            *smallest_first(F.col("year")),
            *smallest_first(F.col("period")),
            *smallest_first(F.col("file_name")),
            *smallest_first(F.col("line_no")),
        ],
        ["year", "period", "value"],
    )
    return best.select("series_id", "year", "period", "value")


def top_series_per_year_from(obs: DataFrame, k: int = 10) -> DataFrame:
    """Per year the k series with the largest totals, ties by series_id."""
    totals = year_totals(clean_series(obs)).where(F.col("year").isNotNull() & F.col("total_value").isNotNull())
    top = top_k_per_group(totals, ["year"], [F.col("total_value").desc(), F.col("series_id").asc()], k)
    return top.select("year", F.col("rank").cast("int").alias("rank"), "series_id", "total_value")


def series_trend_fit_from(obs: DataFrame) -> DataFrame:
    """Least-squares line of yearly totals against year, per series.

    Closed form from population moments: slope = cov(x, y) / var(x),
    intercept = mean(y) - slope * mean(x), r2 = cov^2 / (var(x) var(y)),
    null when all totals are equal.
    """
    totals = year_totals(clean_series(obs)).where(F.col("year").isNotNull() & F.col("total_value").isNotNull())
    x, y = F.col("year").cast("double"), F.col("total_value")
    m = totals.groupBy("series_id").agg(
        F.count("*").alias("n_years"),
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    )
    slope = F.col("cxy") / F.col("vx")
    return m.where(F.col("n_years") >= 2).select(
        "series_id",
        "n_years",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(F.col("vy") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


def series_latest_revision_from(obs: DataFrame) -> DataFrame:
    """Apply revisions: the last line per (file, series, year, period)."""
    clean = clean_series(obs).where(F.col("year").isNotNull() & F.col("period").isNotNull())
    keys = ["file_name", "series_id", "year", "period"]
    best = best_per_group(clean, keys, [F.col("line_no")], ["value", "footnote_codes", "line_no"], pick="max")
    return best.select(*keys, "value", "footnote_codes", "line_no")


def series_yearly_change_from(obs: DataFrame) -> DataFrame:
    """Change of every revised figure against the same period of the year before.

    The frame holds the years exactly one below, so a missing year gives null and no older one
    stands in for it.
    """
    year_before = Window.partitionBy("file_name", "series_id", "period").orderBy("year").rangeBetween(-1, -1)
    rows = series_latest_revision_from(obs).withColumn("previous_value", F.first("value").over(year_before))
    change = F.col("value") - F.col("previous_value")
    return rows.select(
        "file_name",
        "series_id",
        "year",
        "period",
        "value",
        "previous_value",
        change.alias("change"),
        F.when(F.col("previous_value") != 0, 100 * change / F.col("previous_value")).alias("pct_change"),
    )


def merge_revisions(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge revised lines into a current series table.

    Both sides have the ``series_latest_revision`` columns.  A key present in both
    takes the update, whose file may have been landed anew with fewer lines.
    """
    keys = ["file_name", "series_id", "year", "period"]
    tagged = current.withColumn("_src", F.lit(0)).unionByName(updates.withColumn("_src", F.lit(1)))
    best = best_per_group(
        tagged, keys, [F.col("_src"), F.col("line_no")], ["value", "footnote_codes", "line_no"], pick="max"
    )
    return best.select(*keys, "value", "footnote_codes", "line_no")


def series_gaps_from(obs: DataFrame) -> DataFrame:
    """Runs of months or quarters without a value between two that have one, per series.

    Months and quarters are sequences of their own, each running on over the turn of the year.  Annual
    figures (``M13``, ``Q05``) and other periods do not count.  Only distinct periods are shuffled.
    """
    per_year = F.when(F.col("kind") == "M", 12).otherwise(4)
    months, quarters = [f"M{n:02}" for n in range(1, 13)], [f"Q{n:02}" for n in range(1, 5)]
    observed = (
        clean_series(obs)
        .where(F.col("period").isin(*months, *quarters) & F.col("year").isNotNull() & F.col("value").isNotNull())
        .withColumn("kind", F.substring("period", 1, 1))
        .withColumn("place", F.col("year").cast("long") * per_year + F.substring("period", 2, 2).cast("int") - 1)
        .select("series_id", "kind", "place")
        .distinct()
    )
    following = F.lead("place").over(Window.partitionBy("series_id", "kind").orderBy("place"))
    gaps = observed.withColumn("last", following - 1).where(F.col("last") > F.col("place"))

    def year(place: Column) -> Column:
        return F.floor(place / per_year).cast("int")

    def period(place: Column) -> Column:
        return F.concat("kind", F.lpad((place % per_year + 1).cast("string"), 2, "0"))

    first, last = F.col("place") + 1, F.col("last")
    return gaps.select(
        "series_id",
        year(first).alias("first_year"),
        period(first).alias("first_period"),
        year(last).alias("last_year"),
        period(last).alias("last_period"),
        (last - F.col("place")).alias("n_missing"),
    )


def series_coverage_from(obs: DataFrame) -> DataFrame:
    """Per series: year span, rows, distinct periods, null values, files."""
    clean = clean_series(obs)
    period_key = F.when(F.col("year").isNotNull() & F.col("period").isNotNull(), F.struct("year", "period"))
    return clean.groupBy("series_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count("*").alias("n_rows"),
        F.count_distinct(period_key).alias("n_periods"),
        F.sum(F.col("value").isNull().cast("int")).cast("bigint").alias("n_null_values"),
        F.count_distinct("file_name").alias("n_files"),
    )


def approx_series_count_by_year_from(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct series per year (rsd 1%)."""
    clean = clean_series(obs).where(F.col("year").isNotNull())
    return clean.groupBy("year").agg(F.approx_count_distinct("series_id", rsd).alias("approx_series"))


def approx_value_quantiles_from(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per series the approximate median and 90th percentile of values."""
    clean = clean_series(obs).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return clean.groupBy("series_id").agg(F.count("value").alias("n_values"), q.alias("_q")).select(
        "series_id", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def series_with_population_from(
    obs: DataFrame,
    feed: DataFrame,
    series_id: str | None = None,
    year: int | None = None,
    period: str | None = None,
    url: str = NATIONAL_URL,
) -> DataFrame:
    """Series lines left-joined to the national population of their year."""
    clean = clean_series(obs)
    for name, value in (("series_id", series_id), ("year", year), ("period", period)):
        if value is not None:
            clean = clean.where(F.col(name) == F.lit(value))
    dim = population_by_year(feed, url).select(F.col("id_year"), F.col("population"))
    if year is not None:
        dim = dim.where(F.col("id_year") == F.lit(year))
    joined = clean.join(size_checked(dim), clean["year"] == dim["id_year"], "left")
    return joined.select("series_id", "year", "period", "value", "population")


def population_figures(feed: DataFrame, url: str = NATIONAL_URL) -> DataFrame:
    """One figure per year of the snapshot: ``id_year`` and ``population``, the last record if a year repeats."""
    years = population_by_year(feed, url).where(F.col("id_year").isNotNull())
    return best_per_group(years, ["id_year"], [F.col("pos")], ["population"], pick="max")


def series_per_capita_from(obs: DataFrame, feed: DataFrame, url: str = NATIONAL_URL) -> DataFrame:
    """Yearly totals divided by that year's national population."""
    totals = year_totals(clean_series(obs)).where(F.col("year").isNotNull())
    pop = population_figures(feed, url)
    joined = totals.join(size_checked(pop), totals["year"] == pop["id_year"], "inner")
    per_capita = F.when(F.col("population") != 0, F.col("total_value") / F.col("population"))
    return joined.select("series_id", "year", "total_value", "population", per_capita.alias("per_capita"))


# (spark, base_dir) entry points ------------------------------------------------


def _obs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "series_obs")


def stage_time_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_time_series_from(_obs(spark, base_dir))


def quarantine_bad_series_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quarantine_bad_series_rows_from(_obs(spark, base_dir))


def file_load_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return file_load_report_from(_obs(spark, base_dir))


def series_year_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_year_totals_from(_obs(spark, base_dir))


def best_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return best_year_from(_obs(spark, base_dir))


def series_range_stats(spark: SparkSession, base_dir: str, lo: int = 2013, hi: int = 2018) -> DataFrame:
    return series_range_stats_from(_obs(spark, base_dir), lo, hi)


def best_period_per_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return best_period_per_series_from(_obs(spark, base_dir))


def top_series_per_year(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return top_series_per_year_from(_obs(spark, base_dir), k)


def series_trend_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_trend_fit_from(_obs(spark, base_dir))


def series_latest_revision(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_latest_revision_from(_obs(spark, base_dir))


def series_yearly_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_yearly_change_from(_obs(spark, base_dir))


def series_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_gaps_from(_obs(spark, base_dir))


def series_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return series_coverage_from(_obs(spark, base_dir))


def approx_series_count_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_series_count_by_year_from(_obs(spark, base_dir))


def approx_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_value_quantiles_from(_obs(spark, base_dir))


def series_with_population(
    spark: SparkSession,
    base_dir: str,
    series_id: str | None = None,
    year: int | None = None,
    period: str | None = None,
    url: str = NATIONAL_URL,
) -> DataFrame:
    feed = read_table(spark, base_dir, "population_feed")
    return series_with_population_from(_obs(spark, base_dir), feed, series_id, year, period, url)


def series_per_capita(spark: SparkSession, base_dir: str, url: str = NATIONAL_URL) -> DataFrame:
    feed = read_table(spark, base_dir, "population_feed")
    return series_per_capita_from(_obs(spark, base_dir), feed, url)
