"""Directory listings: link harvest, per-page listings, crawl and changes.

``index_pages`` holds one row per fetch of a publisher's HTML directory
page.  A page's *listing* is its latest fetch (largest ``fetched_at``, ties to
the larger ``page_id``) when that fetch returned 200 with HTML; a page whose
latest fetch failed has no listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.functions.html import anchor_hrefs
from quarry.functions.urls import link_file_name, resolve_url
from quarry.operators.ranking import best_per_group
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

# Root index page of the publisher's directory tree.
PUBLISHER_ROOT = "https://data.stat-portal.example/pub/"
# File names of series data files: a four-character series family code, ".data.".
SERIES_FILE_PATTERN = r"[a-z0-9]{4}\.data\."


def ok_fetch(df: DataFrame) -> Column:
    return (F.col("status") == 200) & F.col("html").isNotNull()


def latest_listings(pages: DataFrame) -> DataFrame:
    """Per page_url its latest fetch, kept only when it succeeded."""
    latest = best_per_group(
        pages,
        ["page_url"],
        [F.col("fetched_at"), F.col("page_id")],
        ["page_id", "status"],
        pick="max",
    )
    # The fetch is picked on narrow columns, so only listings that count carry their HTML.
    chosen = latest.where("status = 200").select("page_id")
    return pages.where(ok_fetch(pages)).join(chosen, "page_id", "left_semi").select(
        "page_url", "page_id", "fetched_at", "html"
    )


def anchors(listings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per ``<a>`` start tag: pos (0-based, all anchors) and href.

    ``href`` is null when the tag has no href attribute.
    """
    keep = keep or ["page_url"]
    # The outer form needs no filter on the array, which would parse every page again.
    rows = listings.select(*keep, F.posexplode_outer(anchor_hrefs(F.col("html"))).alias("pos", "href"))
    return rows.where("pos is not null")


def is_file_link(href: Column) -> Column:
    """Kept links: an href that is not empty, ``../``, ``./`` or a directory."""
    return href.isNotNull() & (href != "") & ~href.isin("../", "./") & ~href.endswith("/")


def is_directory_link(href: Column) -> Column:
    return href.isNotNull() & href.endswith("/") & ~href.isin("../", "./")


def file_links(anchor_rows: DataFrame) -> DataFrame:
    """Kept file links with name and absolute url, repeated links included."""
    kept = anchor_rows.where(is_file_link(F.col("href")))
    out = kept.withColumn("name", link_file_name(F.col("href"))).withColumn(
        "url", resolve_url(F.col("page_url"), F.col("href"))
    )
    return out.where(F.col("name") != "")


def harvest_links_from(pages: DataFrame) -> DataFrame:
    """(page_url, pos, href, name, url) for every kept link of every listing."""
    return file_links(anchors(latest_listings(pages))).select("page_url", "pos", "href", "name", "url")


def remote_listing_from(pages: DataFrame) -> DataFrame:
    """One row per (page_url, name); a repeated name keeps its last link."""
    links = harvest_links_from(pages)
    return best_per_group(links, ["page_url", "name"], [F.col("pos")], ["url"], pick="max")


def link_counts_per_page_from(pages: DataFrame) -> DataFrame:
    """Per listing: anchors with an href, kept links and distinct names."""
    listings = latest_listings(pages)
    rows = listings.select("page_url", F.explode_outer(anchor_hrefs(F.col("html"))).alias("href"))
    kept = is_file_link(F.col("href"))
    name = F.when(kept, link_file_name(F.col("href")))
    kept = kept & (name != "")
    return rows.groupBy("page_url").agg(
        F.count(F.col("href")).alias("n_anchors"),
        F.count(F.when(kept, 1)).alias("n_links"),
        F.count_distinct(F.when(kept, name)).alias("n_names"),
    )


def filter_names_by_prefix_from(pages: DataFrame, pattern: str = SERIES_FILE_PATTERN) -> DataFrame:
    """Harvested links whose name matches ``pattern`` at its start."""
    return harvest_links_from(pages).where(F.col("name").rlike(f"^(?:{pattern})"))


def directory_edges(pages: DataFrame) -> DataFrame:
    """(page_url, child_url) for every directory link of every listing."""
    rows = anchors(latest_listings(pages)).where(is_directory_link(F.col("href")))
    return rows.select("page_url", resolve_url(F.col("page_url"), F.col("href")).alias("child_url")).distinct()


def crawl_directory_tree_from(pages: DataFrame, root: str = PUBLISHER_ROOT) -> DataFrame:
    """Breadth-first walk over directory links from ``root``.

    Each level is one join of the frontier with the edge list followed by an
    anti-join with the pages already reached; the loop runs once per level of
    the tree (not per page) and checkpoints the reached set so the plan does
    not grow with depth.
    """
    listed = latest_listings(pages).select("page_url")
    edges = directory_edges(pages).join(
        listed.withColumnRenamed("page_url", "child_url"), "child_url", "left_semi"
    )
    edges = cut_lineage(edges)
    reached = listed.where(F.col("page_url") == root).select("page_url", F.lit(0).alias("depth"))
    reached = cut_lineage(reached)
    frontier = reached
    depth = 0
    while True:
        depth += 1
        nxt = (
            frontier.select("page_url")
            .join(edges, "page_url")
            .select(F.col("child_url").alias("page_url"))
            .distinct()
            .join(reached.select("page_url"), "page_url", "left_anti")
            .select("page_url", F.lit(depth).alias("depth"))
        )
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            break
        reached = cut_lineage(reached.unionByName(nxt))
        frontier = nxt
    return reached.select("page_url", F.col("depth").cast("int").alias("depth"))


def listing_changes_from(pages: DataFrame) -> DataFrame:
    """Names added or removed between each page's two latest good fetches."""
    ok = pages.where(ok_fetch(pages)).select("page_url", "page_id", "fetched_at", "html")
    key = F.struct("fetched_at", "page_id")
    latest = ok.groupBy("page_url").agg(F.max(key).alias("latest"))
    older = ok.join(latest, "page_url").where(key < F.col("latest"))
    previous = older.groupBy("page_url").agg(F.max(key).alias("previous"))
    pair = latest.join(previous, "page_url")
    chosen = ok.join(pair, "page_url").where((key == F.col("latest")) | (key == F.col("previous")))
    chosen = chosen.withColumn("which", F.when(key == F.col("latest"), "latest").otherwise("previous"))
    names = (
        file_links(anchors(chosen, ["page_url", "which", "latest", "previous"]))
        .select("page_url", "which", "name", "latest", "previous")
        .distinct()
    )
    per_name = names.groupBy("page_url", "name").agg(
        F.max(F.col("which") == "latest").alias("in_latest"),
        F.max(F.col("which") == "previous").alias("in_previous"),
        F.first("latest").alias("latest"),
        F.first("previous").alias("previous"),
    )
    changed = per_name.where(F.col("in_latest") != F.col("in_previous"))
    return changed.select(
        "page_url",
        "name",
        F.when(F.col("in_latest"), "added").otherwise("removed").alias("change"),
        F.col("previous.fetched_at").alias("previous_fetched_at"),
        F.col("latest.fetched_at").alias("latest_fetched_at"),
    )


# (spark, base_dir) entry points ------------------------------------------------


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "index_pages")


def harvest_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return harvest_links_from(_pages(spark, base_dir))


def remote_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return remote_listing_from(_pages(spark, base_dir))


def link_counts_per_page(spark: SparkSession, base_dir: str) -> DataFrame:
    return link_counts_per_page_from(_pages(spark, base_dir))


def filter_names_by_prefix(spark: SparkSession, base_dir: str, pattern: str = SERIES_FILE_PATTERN) -> DataFrame:
    return filter_names_by_prefix_from(_pages(spark, base_dir), pattern)


def crawl_directory_tree(spark: SparkSession, base_dir: str, root: str = PUBLISHER_ROOT) -> DataFrame:
    return crawl_directory_tree_from(_pages(spark, base_dir), root)


def listing_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return listing_changes_from(_pages(spark, base_dir))


def write_links(links: DataFrame, path: str) -> int:
    """Write harvested links as Parquet to a new folder; returns how many there are.

    The number is observed while they are written, so the listings are parsed once.
    """
    harvest = Observation("harvest")
    links.observe(harvest, F.count(F.lit(1)).alias("n_links")).write.parquet(path)
    return harvest.get["n_links"]
