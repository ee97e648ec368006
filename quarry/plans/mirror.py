"""Mirror plans: remote manifest, size and fingerprint diffs, stale files.

Every plan is a join of the remote listing (``remote_listing``) with one or
more manifests, followed by a ``when`` chain that names the action and its
reason.  Plans are plain DataFrames: they can be inspected, saved and only
then applied by ``quarry.sources.files``.

Paths map between the three places a file lives:

* remote: ``<publisher root><dir>/<name>`` (the listing page plus name);
* local: ``<local root><dir>/<name>``;
* object store: ``<object root><dir>/<name>``.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.maps import last_wins_map, lower_keys
from quarry.functions.urls import ancestor_directories, base_name, relative_to, strip_quotes
from quarry.operators.ranking import best_per_group
from quarry.plans.downloads import download_outcomes_from, payload_digests_from
from quarry.plans.links import PUBLISHER_ROOT, remote_listing_from
from quarry.session import cut_lineage, work_dir
from quarry.sources.files import digest_files, list_tree, write_payloads
from quarry.sources.landing import land_urls
from quarry.sources.tables import read_table

LOCAL_ROOT = "/srv/mirror/"
OBJECT_ROOT = "mirror/"
# Tag value naming this mirror as the owner of an object.
OWNER = "statmirror"


def _decision(action: str, reason: str) -> Column:
    return F.struct(F.lit(action).alias("a"), F.lit(reason).alias("r"))


def with_destinations(listing: DataFrame, root: str = PUBLISHER_ROOT) -> DataFrame:
    """Adds ``rel_dir`` plus the local ``path`` and ``object_key`` of each file."""
    rel = relative_to(F.col("page_url"), root)
    return (
        listing.withColumn("rel_dir", rel)
        .withColumn("path", F.concat(F.lit(LOCAL_ROOT), F.col("rel_dir"), F.col("name")))
        .withColumn("object_key", F.concat(F.lit(OBJECT_ROOT), F.col("rel_dir"), F.col("name")))
    )


def latest_probes(probes: DataFrame) -> DataFrame:
    """Per url the latest HEAD probe with normalised headers."""
    latest = best_per_group(
        probes,
        ["url"],
        [F.col("probed_at"), F.col("probe_id")],
        ["status", "content_length", "last_modified", "etag"],
        pick="max",
    )
    ok = F.col("status") == 200
    size_text = F.btrim(F.col("content_length"), F.lit(" "))
    etag = strip_quotes(F.col("etag"))
    return latest.select(
        "url",
        F.coalesce(ok, F.lit(False)).alias("probe_ok"),
        F.when(ok & size_text.rlike(r"^[0-9]+$"), size_text.try_cast("bigint")).alias("content_length"),
        F.when(ok, F.col("last_modified")).alias("last_modified"),
        F.when(ok & (etag != ""), etag).alias("etag"),
    )


def remote_manifest(listing: DataFrame, probes: DataFrame) -> DataFrame:
    """Listed files joined to their latest probe (left join: no probe, not ok)."""
    joined = listing.join(latest_probes(probes), "url", "left")
    return joined.select(
        "page_url",
        "name",
        "url",
        F.coalesce(F.col("probe_ok"), F.lit(False)).alias("probe_ok"),
        "content_length",
        "last_modified",
        "etag",
    )


def build_remote_manifest_from(pages: DataFrame, probes: DataFrame) -> DataFrame:
    return remote_manifest(remote_listing_from(pages), probes)


def plan_by_size_from(pages: DataFrame, probes: DataFrame, local: DataFrame) -> DataFrame:
    """Download when the probe failed, the copy is missing or sizes differ."""
    manifest = with_destinations(build_remote_manifest_from(pages, probes))
    local_sizes = local.select("path", F.col("size").alias("local_size"))
    joined = manifest.join(local_sizes, "path", "left")
    action_reason = (
        F.when(~F.col("probe_ok"), _decision("download", "probe_failed"))
        .when(F.col("local_size").isNull(), _decision("download", "no_local_copy"))
        .when(F.col("content_length").isNull(), _decision("download", "size_unknown"))
        .when(F.col("content_length") != F.col("local_size"), _decision("download", "size_differs"))
        .otherwise(_decision("skip", "same_size"))
    )
    return joined.withColumn("_ar", action_reason).select(
        "page_url",
        "name",
        "url",
        "path",
        F.col("content_length").alias("remote_size"),
        "local_size",
        F.col("_ar.a").alias("action"),
        F.col("_ar.r").alias("reason"),
    )


def mirror_pages(listing: DataFrame) -> DataFrame:
    """Pages that list at least one file, with their destination folders."""
    rel = relative_to(F.col("page_url"), PUBLISHER_ROOT)
    return (
        listing.select("page_url")
        .distinct()
        .withColumn("directory", F.concat(F.lit(LOCAL_ROOT), rel))
        .withColumn("prefix", F.concat(F.lit(OBJECT_ROOT), rel))
    )


def stale_local_files_from(pages: DataFrame, local: DataFrame) -> DataFrame:
    """Local files under a mirror page's folder whose name it no longer lists.

    The prefix test is an equi-join: each local path is expanded into its
    ancestor folders (a handful per path) and joined on the folder.  Folders above
    the mirror are left out: every file has them, and no page lies there.
    """
    listing = remote_listing_from(pages)
    dirs = mirror_pages(listing).select("page_url", "directory")
    expanded = local.select(
        "path", "size", F.explode(ancestor_directories(F.col("path"))).alias("directory")
    ).where(F.col("directory").startswith(LOCAL_ROOT))
    under = expanded.join(dirs, "directory").withColumn("name", base_name(F.col("path")))
    stale = under.join(listing.select("page_url", "name"), ["page_url", "name"], "left_anti")
    return stale.select("page_url", "path", "name", "size")


def normalized_objects(objects: DataFrame, owner: str = OWNER) -> DataFrame:
    """Objects with lower-cased metadata keys, tag maps and stripped ETags."""
    tags = last_wins_map(F.col("tag_set"), "key", "value")
    return objects.select(
        "object_key",
        "size",
        strip_quotes(F.col("etag")).alias("etag"),
        lower_keys(F.col("metadata")).alias("metadata"),
        tags.alias("tags"),
    ).withColumn("owned", F.coalesce(F.col("tags")["source"] == F.lit(owner), F.lit(False)))


def normalized_object_manifest_from(objects: DataFrame, owner: str = OWNER) -> DataFrame:
    return normalized_objects(objects, owner)


def _matches(a: Column, b: Column) -> Column:
    """Exact text equality where an empty or missing value never matches."""
    return F.coalesce((a != "") & (b != "") & (a == b), F.lit(False))


def plan_by_fingerprint_from(pages: DataFrame, probes: DataFrame, objects: DataFrame) -> DataFrame:
    """Upload unless an existing object matches by MD5, length+time or ETag.

    Decided from headers alone, before any download: the source MD5 is
    unknown here (empty), so only the length-and-time and ETag rules apply.
    """
    manifest = with_destinations(build_remote_manifest_from(pages, probes))
    objs = normalized_objects(objects).select(
        "object_key", F.col("etag").alias("object_etag"), "metadata", F.lit(True).alias("present")
    )
    joined = manifest.join(objs, "object_key", "left")
    md = F.col("metadata")
    src_md5 = F.lit("")
    src_len = F.coalesce(F.col("content_length").cast("string"), F.lit(""))
    src_mod = F.coalesce(F.col("last_modified"), F.lit(""))
    src_etag = F.coalesce(F.col("etag"), F.lit(""))
    rule_md5 = _matches(src_md5, md["source_md5"])
    rule_len_time = _matches(src_len, md["source_length"]) & _matches(src_mod, md["source_last_modified"])
    rule_etag = _matches(src_etag, md["source_etag"]) | _matches(src_etag, F.col("object_etag"))
    action_reason = (
        F.when(F.col("present").isNull(), _decision("upload", "absent"))
        .when(rule_md5, _decision("skip", "md5"))
        .when(rule_len_time, _decision("skip", "length_and_time"))
        .when(rule_etag, _decision("skip", "etag"))
        .otherwise(_decision("upload", "changed"))
    )
    return joined.withColumn("_ar", action_reason).select(
        "page_url", "name", "object_key", F.col("_ar.a").alias("action"), F.col("_ar.r").alias("reason")
    )


def mirror_summary_from(pages: DataFrame, probes: DataFrame, objects: DataFrame) -> DataFrame:
    """Planned actions counted per page and outcome, plus a per-page total."""
    plan = plan_by_fingerprint_from(pages, probes, objects)
    per_outcome = plan.groupBy("page_url", "action", "reason").agg(F.count("*").alias("n_files"))
    totals = per_outcome.groupBy("page_url").agg(F.sum("n_files").alias("n_files"))
    totals = totals.select("page_url", F.lit("all").alias("action"), F.lit("all").alias("reason"), "n_files")
    return per_outcome.unionByName(totals)


def stale_owned_objects_from(pages: DataFrame, objects: DataFrame, owner: str = OWNER) -> DataFrame:
    """Owned objects under a mirror page's prefix whose name is not listed.

    The ownership tag ``source_url_base`` must equal the page URL, so it is
    the join key; the prefix test is then a filter on the joined rows.
    """
    listing = remote_listing_from(pages)
    prefixes = mirror_pages(listing).select("page_url", "prefix")
    objs = normalized_objects(objects, owner).where(F.col("owned"))
    objs = objs.select("object_key", F.col("tags")["source_url_base"].alias("page_url"))
    under = objs.join(prefixes, "page_url").where(F.col("object_key").startswith(F.col("prefix")))
    under = under.withColumn("name", F.expr("substring(object_key, length(prefix) + 1)"))
    stale = under.join(listing.select("page_url", "name"), ["page_url", "name"], "left_anti")
    return stale.select("page_url", "object_key", "name")


def mirror_consistency_from(pages: DataFrame, local: DataFrame, objects: DataFrame) -> DataFrame:
    """Whether each listed file has a local and an object copy of equal size."""
    listing = with_destinations(remote_listing_from(pages))
    joined = listing.join(local.select("path", F.col("size").alias("local_size")), "path", "left").join(
        objects.select("object_key", F.col("size").alias("object_size")), "object_key", "left"
    )
    has_local, has_obj = F.col("local_size").isNotNull(), F.col("object_size").isNotNull()
    state = (
        F.when(~has_local & ~has_obj, "neither")
        .when(has_local & ~has_obj, "local_only")
        .when(~has_local & has_obj, "object_only")
        .when(F.col("local_size") == F.col("object_size"), "both_equal")
        .otherwise("both_differ")
    )
    return joined.select("page_url", "name", "local_size", "object_size", state.alias("state"))


def provenance_records_from(pages: DataFrame, probes: DataFrame, attempts: DataFrame, owner: str = OWNER):
    """Metadata, tags and integrity header to store with each uploaded file."""
    manifest = with_destinations(build_remote_manifest_from(pages, probes))
    digests = payload_digests_from(attempts)
    joined = manifest.join(digests, "url")
    metadata = F.create_map(
        F.lit("source_md5"), F.col("md5_hex"),
        F.lit("source_length"), F.col("n_bytes").cast("string"),
        F.lit("source_last_modified"), F.coalesce(F.col("last_modified"), F.lit("")),
        F.lit("source_etag"), F.coalesce(F.col("etag"), F.lit("")),
        F.lit("source_url"), F.col("url"),
    )
    tags = F.create_map(F.lit("source"), F.lit(owner), F.lit("source_url_base"), F.col("page_url"))
    tagging = F.concat(
        F.lit("source="), F.url_encode(F.lit(owner)), F.lit("&source_url_base="), F.url_encode(F.col("page_url"))
    )
    return joined.select(
        "page_url",
        "name",
        "object_key",
        metadata.alias("metadata"),
        tags.alias("tags"),
        tagging.alias("tagging"),
        F.col("md5_base64").alias("content_md5"),
    )


def audit_object_integrity_from(objects: DataFrame, attempts: DataFrame) -> DataFrame:
    """Recorded source MD5 of each object against its latest payload's MD5."""
    objs = normalized_objects(objects).select(
        "object_key", F.col("metadata")["source_url"].alias("source_url"), F.col("metadata")["source_md5"].alias("md5")
    )
    objs = objs.where(F.col("source_url").isNotNull() & (F.col("source_url") != ""))
    digests = payload_digests_from(attempts).select(F.col("url").alias("source_url"), F.col("md5_hex").alias("payload_md5"))
    joined = objs.join(digests, "source_url")
    stored = F.when(F.col("md5") != "", F.col("md5"))
    return joined.select(
        "object_key",
        "source_url",
        stored.alias("stored_md5"),
        "payload_md5",
        F.coalesce(stored == F.col("payload_md5"), F.lit(False)).alias("matches"),
    )


def mirror_by_size_from(pages: DataFrame, probes: DataFrame, local: DataFrame, delete: bool = False) -> DataFrame:
    """One status row per file: the size plan plus stale files to delete/keep."""
    plan = plan_by_size_from(pages, probes, local).select("page_url", "name", "path", "action", "reason")
    stale = stale_local_files_from(pages, local).select(
        "page_url",
        "name",
        "path",
        F.lit("delete" if delete else "keep").alias("action"),
        F.lit("not_listed").alias("reason"),
    )
    return plan.unionByName(stale)


# (spark, base_dir) entry points ------------------------------------------------


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def build_remote_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_remote_manifest_from(_t(spark, base_dir, "index_pages"), _t(spark, base_dir, "remote_probes"))


def plan_by_size(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_by_size_from(
        _t(spark, base_dir, "index_pages"), _t(spark, base_dir, "remote_probes"), _t(spark, base_dir, "local_files")
    )


def stale_local_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return stale_local_files_from(_t(spark, base_dir, "index_pages"), _t(spark, base_dir, "local_files"))


def mirror_by_size(spark: SparkSession, base_dir: str, delete: bool = False) -> DataFrame:
    return mirror_by_size_from(
        _t(spark, base_dir, "index_pages"),
        _t(spark, base_dir, "remote_probes"),
        _t(spark, base_dir, "local_files"),
        delete,
    )


def normalized_object_manifest(spark: SparkSession, base_dir: str, owner: str = OWNER) -> DataFrame:
    return normalized_object_manifest_from(_t(spark, base_dir, "mirror_objects"), owner)


def plan_by_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan_by_fingerprint_from(
        _t(spark, base_dir, "index_pages"), _t(spark, base_dir, "remote_probes"), _t(spark, base_dir, "mirror_objects")
    )


def mirror_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return mirror_summary_from(
        _t(spark, base_dir, "index_pages"), _t(spark, base_dir, "remote_probes"), _t(spark, base_dir, "mirror_objects")
    )


def stale_owned_objects(spark: SparkSession, base_dir: str, owner: str = OWNER) -> DataFrame:
    return stale_owned_objects_from(_t(spark, base_dir, "index_pages"), _t(spark, base_dir, "mirror_objects"), owner)


def mirror_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return mirror_consistency_from(
        _t(spark, base_dir, "index_pages"), _t(spark, base_dir, "local_files"), _t(spark, base_dir, "mirror_objects")
    )


def provenance_records(spark: SparkSession, base_dir: str, owner: str = OWNER) -> DataFrame:
    return provenance_records_from(
        _t(spark, base_dir, "index_pages"),
        _t(spark, base_dir, "remote_probes"),
        _t(spark, base_dir, "download_attempts"),
        owner,
    )


def audit_object_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_object_integrity_from(_t(spark, base_dir, "mirror_objects"), _t(spark, base_dir, "download_attempts"))


# Applying plans and whole mirror runs -------------------------------------------


def winning_payloads(attempts: DataFrame) -> DataFrame:
    """(url, content) of each URL's lowest successful attempt.

    The winner is chosen on a payload-free projection; the payload bytes
    then move once, in the join that fetches them.
    """
    ok = attempts.where(F.col("status") == 200)
    winners = ok.groupBy("url").agg(F.min(F.struct("attempt", "attempt_id")).getField("attempt_id").alias("attempt_id"))
    return ok.join(winners, ["url", "attempt_id"]).select("url", F.coalesce("content", F.lit(b"").cast("binary")).alias("content"))


def _planned_downloads(plan: DataFrame, dest_root: str) -> DataFrame:
    """The ``download`` rows of a size plan with their ``target`` under ``dest_root``."""
    below = F.expr(f"substring(path, {len(LOCAL_ROOT) + 1})")
    todo = plan.where(F.col("action") == "download").select("page_url", "name", "url", "path")
    return todo.withColumn("target", F.concat(F.lit(dest_root.rstrip("/") + "/"), below))


def fetch_size_plan(plan: DataFrame, dest_root: str, parallelism: int | None = None) -> DataFrame:
    """Fetch every ``download`` row of a size plan from its URL and land it under ``dest_root``.

    Each task streams its files to their places, so no payload passes through Spark.  Returns a row per
    planned download: ``page_url``, ``name``, ``path``, ``status`` (landed or failed), ``n_bytes``, ``md5_hex`` and ``error``.
    A failed file leaves its local copy as it was.  Reading the rows again fetches nothing.
    """
    todo = _planned_downloads(plan, dest_root)
    files = todo.select("url", F.col("target").alias("path"))
    landed = cut_lineage(land_urls(files.repartition(parallelism) if parallelism else files))
    status = landed.select(F.col("path").alias("target"), "status", "n_bytes", "md5_hex", "error")
    return todo.join(status, "target").select("page_url", "name", "path", "status", "n_bytes", "md5_hex", "error")


def apply_size_plan(plan: DataFrame, attempts: DataFrame, dest_root: str, parallelism: int | None = None) -> DataFrame:
    """Carry out every ``download`` row of a size plan under ``dest_root``, from the download log.

    Each file is written through a temporary name and renamed.  Returns a row per planned download: ``page_url``,
    ``name``, ``path``, ``status``, ``n_bytes`` and ``error``.  A file is ``unchanged`` if its bytes lay there already,
    ``failed`` if it has no payload or could not be written, else ``written``.  The files are written before this
    returns, and reading the rows does not repeat it.
    """
    todo = _planned_downloads(plan, dest_root)
    files = todo.where("target is not null").select("url", F.col("target").alias("path")).distinct()
    payloads = files.join(winning_payloads(attempts), "url")
    stored = cut_lineage(write_payloads(payloads.repartition(parallelism) if parallelism else payloads)).select(
        F.col("path").alias("target"), "n_bytes", "status", F.col("error").alias("store_error")
    )
    outcomes = download_outcomes_from(attempts).select("url", F.col("error").alias("download_error"))
    status = F.coalesce("status", F.lit("failed"))
    failed = status == "failed"
    return todo.join(stored, "target", "left").join(outcomes, "url", "left").select(
        "page_url",
        "name",
        "path",
        status.alias("status"),
        F.when(~failed, F.col("n_bytes")).alias("n_bytes"),
        F.when(failed, F.coalesce("store_error", "download_error", F.lit("not attempted"))).alias("error"),
    )


def apply_size_plan_status_from(plan: DataFrame, attempts: DataFrame, out_dir: str) -> DataFrame:
    """``apply_size_plan`` into ``out_dir/files``, judged by the plan's own sizes.

    A file is ``unchanged`` if its payload is as long as the planned local copy, though it replaces that copy.  The
    rows are saved as ``out_dir/status``, which must be new, and read from it.
    """
    done = apply_size_plan(plan, attempts, f"{out_dir}/files").join(
        plan.select("page_url", "name", "local_size"), ["page_url", "name"]
    )
    same = F.col("local_size") == F.col("n_bytes")  # null for a failed file
    status = F.when(F.col("status") == "failed", "failed").when(same, "unchanged").otherwise("written")
    done.withColumn("status", status).drop("local_size").write.parquet(f"{out_dir}/status")
    return plan.sparkSession.read.parquet(f"{out_dir}/status")


def apply_size_plan_status(spark: SparkSession, base_dir: str) -> DataFrame:
    plan, attempts = plan_by_size(spark, base_dir), _t(spark, base_dir, "download_attempts")
    return apply_size_plan_status_from(plan, attempts, work_dir(spark, "size-mirror"))


def verify_mirror_from(
    spark: SparkSession,
    tree: str,
    attempts: DataFrame,
    mirror_path: Callable[[Column], Column] = lambda below: F.concat(F.lit(LOCAL_ROOT), below),
) -> DataFrame:
    """Compare the files that lie under ``tree`` with the payloads downloaded for them.

    ``mirror_path`` turns a path below ``tree`` into the file's path in the mirror.  Returns ``path``, ``state``,
    ``size`` and ``md5_hex`` of the file on disk.  A file is ``intact`` if it has its payload's bytes, ``damaged`` if
    not, and ``unexpected`` without a payload.  A payload without a file is ``missing``.
    """
    files = digest_files(list_tree(spark, tree).repartition("path"), tree)
    found = cut_lineage(files.withColumn("path", mirror_path(F.col("path"))))
    below = relative_to(F.col("url"), PUBLISHER_ROOT)
    expected = payload_digests_from(attempts).where(below.isNotNull()).select(
        F.concat(F.lit(LOCAL_ROOT), below).alias("path"), F.struct("n_bytes", "md5_hex").alias("payload")
    )
    on_disk = F.struct("size", "md5_hex")
    state = (
        F.when(F.col("size").isNull(), "missing")
        .when(F.col("payload").isNull(), "unexpected")
        .when(on_disk == F.col("payload"), "intact")
        .otherwise("damaged")
    )
    return found.join(expected, "path", "full").select("path", state.alias("state"), "size", "md5_hex")


def mirror_by_fingerprint_from(
    pages: DataFrame, probes: DataFrame, attempts: DataFrame, objects: DataFrame, delete: bool = False, owner: str = OWNER
) -> DataFrame:
    """One decision row per listed file and per stale owned object.

    First pass: skip unchanged files by headers (``plan_by_fingerprint``).
    Files left to upload are checked again with the MD5 and length of their
    downloaded payload: an equal stored MD5, or an equal length and time, skips
    them (their provenance is then refreshed).  The ETag is the same as in the
    first pass.  A file whose download failed is reported with its error.
    Stale owned objects are listed as ``delete`` when asked, else ``keep``.
    """
    plan = plan_by_fingerprint_from(pages, probes, objects)
    stored = normalized_objects(objects, owner).select(
        "object_key",
        F.col("metadata")["source_md5"].alias("stored_md5"),
        F.col("metadata")["source_length"].alias("stored_length"),
        F.col("metadata")["source_last_modified"].alias("stored_time"),
    )
    times = latest_probes(probes).select("url", "last_modified")
    digests = payload_digests_from(attempts).select("url", "md5_hex", "n_bytes")
    listing = remote_listing_from(pages).select("page_url", "name", "url")
    errors = download_outcomes_from(attempts).select("url", F.col("error").alias("download_error"))
    first = plan.join(listing, ["page_url", "name"]).join(stored, "object_key", "left")
    checked = first.join(digests, "url", "left").join(errors, "url", "left").join(times, "url", "left")
    md5_same = _matches(F.col("stored_md5"), F.col("md5_hex"))
    length_and_time_same = _matches(F.col("stored_length"), F.col("n_bytes").cast("string")) & _matches(
        F.col("stored_time"), F.col("last_modified")
    )
    status = (
        F.when(F.col("action") == "skip", F.struct(F.lit("skipped").alias("s"), F.col("reason").alias("r")))
        .when(F.col("md5_hex").isNull(), F.struct(F.lit("failed").alias("s"), F.lit("download_failed").alias("r")))
        .when(md5_same, F.struct(F.lit("skipped").alias("s"), F.lit("md5").alias("r")))
        .when(length_and_time_same, F.struct(F.lit("skipped").alias("s"), F.lit("payload_length_and_time").alias("r")))
        .otherwise(F.struct(F.lit("uploaded").alias("s"), F.col("reason").alias("r")))
    )
    files = checked.withColumn("_st", status).select(
        "page_url",
        "name",
        "object_key",
        F.col("_st.s").alias("status"),
        F.col("_st.r").alias("reason"),
        F.when(F.col("_st.s") == "failed", F.coalesce("download_error", F.lit("not attempted"))).alias("error"),
    )
    stale = stale_owned_objects_from(pages, objects, owner).select(
        "page_url",
        "name",
        "object_key",
        F.lit("delete" if delete else "keep").alias("status"),
        F.lit("not_listed").alias("reason"),
        F.lit(None).cast("string").alias("error"),
    )
    return files.unionByName(stale)


def apply_fingerprint_plan(
    decisions: DataFrame, pages: DataFrame, probes: DataFrame, attempts: DataFrame, store_root: str, provenance_dir: str
) -> DataFrame:
    """Store ``uploaded`` files under ``store_root/<object_key>`` with provenance.

    Files are stored first.  Provenance (metadata map, tags, tagging text and
    content MD5) of those that were stored, and of files skipped after their
    download, is then written as a new Parquet folder ``provenance_dir``.  So a
    file that could not be stored has no record that calls it current.  Returns
    one status row per file to store.
    """
    root = store_root.rstrip("/") + "/"
    uploads = (
        decisions.where(F.col("status") == "uploaded")
        .join(remote_listing_from(pages).select("page_url", "name", "url"), ["page_url", "name"])
        .join(winning_payloads(attempts), "url")
        .select(F.concat(F.lit(root), F.col("object_key")).alias("path"), "content")
    )
    stored = cut_lineage(write_payloads(uploads))
    refreshed = decisions.where((F.col("status") == "skipped") & F.col("reason").isin("md5", "payload_length_and_time"))
    current = (
        stored.where(F.col("status") != "failed")
        .select(F.substring("path", len(root) + 1, F.length("path")).alias("object_key"), F.lit("uploaded").alias("status"))
        .unionByName(refreshed.select("object_key", "status"))
    )
    records = provenance_records_from(pages, probes, attempts).join(current, "object_key")
    records.write.mode("errorifexists").parquet(provenance_dir)
    return stored


def mirror_by_fingerprint(spark: SparkSession, base_dir: str, delete: bool = False) -> DataFrame:
    return mirror_by_fingerprint_from(
        _t(spark, base_dir, "index_pages"),
        _t(spark, base_dir, "remote_probes"),
        _t(spark, base_dir, "download_attempts"),
        _t(spark, base_dir, "mirror_objects"),
        delete,
    )


def mirror_until_stable_from(
    pages: DataFrame, probes: DataFrame, attempts: DataFrame, local: DataFrame
) -> DataFrame:
    """Repeat size-based mirror runs until one moves no file.

    Each round plans against the current local manifest and downloads the
    planned files whose download succeeds.  A download *moves* a file when
    it changes the local copy (new file or new size); a file whose
    advertised size never matches its payload is fetched again each round
    but, once its copy is current, no longer moves.  The loop ends at the
    first round that moves nothing, which is marked ``stable``.  There always is
    one, since the payloads stay the same.  The manifest is checkpointed every round.
    """
    spark = pages.sparkSession
    sizes = cut_lineage(payload_digests_from(attempts).select("url", F.col("n_bytes").alias("new_size")))
    manifest = cut_lineage(local.select("path", "size"))
    rows = []
    for rnd in count(1):
        plan = plan_by_size_from(pages, probes, manifest).where(F.col("action") == "download")
        fetched = plan.join(sizes, "url").select("path", "local_size", F.col("new_size").alias("size"))
        fetched = cut_lineage(fetched)
        counts = fetched.agg(
            F.count("*").alias("n"),
            F.count(F.when(~F.col("local_size").eqNullSafe(F.col("size")), 1)).alias("moved"),
        ).first()
        n_planned = plan.count()
        rows.append((rnd, n_planned, counts["n"], counts["moved"], n_planned - counts["n"], counts["moved"] == 0))
        if counts["moved"] == 0:
            break
        moved = fetched.select("path", "size")
        manifest = cut_lineage(manifest.join(moved.select("path"), "path", "left_anti").unionByName(moved))
    schema = "round int, planned long, downloaded long, moved long, failed long, stable boolean"
    return spark.createDataFrame(rows, schema)


def mirror_until_stable(spark: SparkSession, base_dir: str) -> DataFrame:
    return mirror_until_stable_from(
        _t(spark, base_dir, "index_pages"),
        _t(spark, base_dir, "remote_probes"),
        _t(spark, base_dir, "download_attempts"),
        _t(spark, base_dir, "local_files"),
    )
