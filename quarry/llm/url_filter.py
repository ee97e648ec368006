"""URL filter: host and path rules, and a learned verdict for the rest.

A rule names a host and a path prefix.  URLs that no rule fits are judged by a
logistic regression on hashed character n-grams of host and path, which is
trained from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.joins import hinted, join_counted
from quarry.llm.storage import saved
from quarry.sources.tables import read_table

# Verdict, host and path of the default rules.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

GRAM = 4
BUCKETS = 1 << 14

# Most labelled URLs that the model is fitted on.
TRAINING_URLS = 20_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    start = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    entries = [
        F.struct(F.lit(verdict).alias("verdict"), F.lit(host).alias("rule_host"), F.lit(path).alias("rule_path"))
        for verdict, host, path in rules
    ]
    return spark.range(1).select(F.inline(F.array(*entries)))


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule`` and ``ruled``, the longest fitting rule and its verdict.

    ``urls`` is a saved table with ``host`` and ``path``; ``rules`` has ``verdict``, ``rule_host``
    and ``rule_path``.  A rule fits its host and all subdomains when the path
    starts with the rule's.  Both columns are null where no rule fits.  Rules are
    looked up once per distinct host, by equality with the host and its parents.
    """
    # A rule fits no parent with more labels than its own host has.
    most = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 1
    labels = F.split("host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most))), lambda n: F.array_join(F.slice(labels, -n, n), ".")
    )
    rule = F.struct(
        F.length(F.concat("rule_host", "rule_path")).alias("size"),
        F.concat("rule_host", "rule_path").alias("rule"),
        "rule_path",
        "verdict",
    )
    by_host = (
        urls.groupBy("host").agg(F.count("*").alias("n"))
        .select("host", "n", F.explode(parents).alias("rule_host"))
        .join(hinted(rules), "rule_host", "left")
        .groupBy("host", "n")
        .agg(F.collect_list(F.when(F.col("verdict").isNotNull(), rule)).alias("rules"))
    )
    fitting = F.filter("rules", lambda r: F.col("path").startswith(r["rule_path"]))
    return (
        join_counted(urls, saved(by_host, "rules-by-host"), ["host"])
        .withColumn("best", F.array_max(fitting))
        .select(*urls.columns, F.col("best.rule").alias("rule"), F.col("best.verdict").alias("ruled"))
    )


def _grams(urls: DataFrame) -> DataFrame:
    """Add ``grams``, the character n-grams of host and path between end marks."""
    # Cut into characters once, so that the work grows with the length of the URL and not its square.
    marked = F.split(F.concat(F.lit("^"), "host", F.lit("|"), "path", F.lit("$")), "")

    def grams(marked: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.size(marked) - (GRAM - 1), F.lit(1)))
        return F.transform(places, lambda i: F.array_join(F.slice(marked, i, GRAM), ""))

    return urls.withColumn("grams", F.transform(F.array(marked), grams)[0])


def learned_verdicts(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``block_score``, the model's probability that a URL is to be blocked.

    ``urls`` has ``host`` and ``path``; ``labelled`` has them and ``blocked`` (0.0 or
    1.0).  Without labels of both kinds, every score is their common value, or 0.
    """
    kinds = [row[0] for row in labelled.select("blocked").distinct().collect()]
    if len(kinds) < 2:
        return urls.withColumn("block_score", F.lit(kinds[0] if kinds else 0.0))
    hashing = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features")
    model = LogisticRegression(labelCol="blocked", regParam=0.01, maxIter=30).fit(
        hashing.transform(_grams(labelled))
    )
    scored = model.transform(hashing.transform(_grams(urls)))
    return scored.select(*urls.columns, vector_to_array("probability")[1].alias("block_score"))


def filter_urls(pages: DataFrame, rules: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Verdict on every URL of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest fitting rule, or
    null), ``verdict`` (``allow`` or ``block``: the rule's, else the model's) and
    ``block_score``.  ``labelled`` (``url``, ``blocked``) trains the model.  Without
    it, URLs that the rules decide are the examples, up to ``TRAINING_URLS`` distinct
    ones in hash order.  Every row is judged alone, so nulls and repeats in
    ``page_id`` are fine; a null URL has an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    urls = saved(pages.select("page_id", host.alias("host"), path.alias("path")), "urls")
    ruled = saved(apply_rules(urls, rules), "ruled-urls")
    if labelled is None:
        examples = ruled.where("ruled is not null").select(
            "host", "path", (F.col("ruled") == "block").cast("double").alias("blocked")
        )
    else:
        examples = labelled.select(host.alias("host"), path.alias("path"), F.col("blocked").cast("double"))
    examples = examples.distinct().orderBy(F.xxhash64("host", "path"), "host", "path").limit(TRAINING_URLS)
    scored = learned_verdicts(ruled, saved(examples, "labelled-urls"))
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "block_score")


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every URL of the ``pages`` table under the default rules."""
    return filter_urls(read_table(spark, base_dir, "pages"), _rule_table(spark, RULES))
