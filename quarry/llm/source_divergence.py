"""How far the vocabulary of each source is from the rest of its language, and in which words.

Words are counted per language and source.  Two results come from the counts:

* the distance between every two sources of a language, summed over all its words;
* the words that set a source apart from its language.

For the second, a word ranks before another if it is at least as frequent in the source, at most as
frequent in the language, and earlier in byte order: it dominates the other.  Each task keeps only its
skyband, the words that fewer than k others dominate.  Skybands are merged, and only what is left is
ranked exactly.  No word of the k first can be lost, as all that dominate a word rank before it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.joins import hinted
from quarry.llm.storage import saved
from quarry.sources.tables import read_table

MIN_DOCS = 10
TOP_TERMS = 10

# Counted words that a task holds before it hands them on.
HELD_TERMS = 1_000_000

# Words compared with a skyband at once.
BLOCK = 512

# Bytes of a word: ASCII letters, in lower case, and all of other characters.  Others become spaces.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and word of a task: how often it occurs, and in how many documents."""
    found, docs = defaultdict(Counter), defaultdict(Counter)

    def counts() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in found.items():
            size = len(terms)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.repeat(lang, size),
                    pa.repeat(source, size),
                    pa.array(list(terms), pa.binary()).cast(pa.string()),
                    pa.array(list(terms.values()), pa.int64()),
                    pa.array(list(map(docs[lang, source].__getitem__, terms)), pa.int64()),
                ],
                names=["lang", "source", "term", "n", "n_docs"],
            )
        found.clear()
        docs.clear()

    unseen = 0
    for batch in batches:
        for lang, source, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2]):
            terms = text.as_py().translate(_TERM_BYTES).split()
            held = found[lang, source]
            unseen -= len(held)
            held.update(terms)
            unseen += len(held)
            docs[lang, source].update(set(terms))
            if unseen >= HELD_TERMS:
                yield from counts()
                unseen = 0
    yield from counts()


def _shares(counts: np.ndarray, totals: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (count + 2) / (total + 2 * n_terms))`` in exact 64-bit arithmetic.

    Long division by thousands keeps all numbers in range up to totals of 9e15.
    """
    divisor = totals + 2 * n_terms
    rest, share = np.broadcast_to(counts + 2, np.broadcast_shapes(counts.shape, divisor.shape)), 0
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, divisor)
        share = share * 1000 + digit
    return 1 + share


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _by_lang(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch, np.ndarray, np.ndarray, int]]:
    """Rows of each language with their counts (words x sources), the sources' totals and the number of words."""
    for lang in pc.unique(batch["lang"]).to_pylist():
        rows = batch.filter(pc.equal(batch["lang"], lang))
        counts = rows["counts"].flatten().to_numpy().reshape(rows.num_rows, -1)
        yield lang, rows, counts, np.array(rows["totals"][0].as_py(), np.int64), rows["n_terms"][0].as_py()


def _sum_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every two sources of a language, the distance over the words of a task."""
    sums = {}
    for batch in batches:
        for lang, _, counts, totals, n_terms in _by_lang(batch):
            p = _shares(counts, totals, n_terms)
            own = sums.setdefault(lang, np.zeros((len(totals), len(totals)), np.int64))
            for i in range(len(totals)):
                own[i] += _distance(p[:, i : i + 1], p).sum(axis=0)
    for lang, own in sums.items():
        size = len(own)
        for i in range(size):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.repeat(lang, size),
                    pa.repeat(pa.scalar(i, pa.int32()), size),
                    pa.array(range(size), pa.int32()),
                    pa.array(own[i]),
                ],
                names=["lang", "a", "b", "value"],
            )


def skyband(high: np.ndarray, low: np.ndarray, early: np.ndarray, k: int) -> np.ndarray:
    """Places of the items that fewer than ``k`` others dominate.

    An item dominates another if its ``high`` is not lower, its ``low`` not higher and its ``early`` lower.
    """
    order = np.lexsort((early, low, -high))  # what dominates an item stands before it
    kept = order[:0]
    for start in range(0, len(order), BLOCK):
        block = order[start : start + BLOCK]
        rivals = np.append(kept, block)
        dominators = (
            (high[rivals] >= high[block, None])
            & (low[rivals] <= low[block, None])
            & (early[rivals] < early[block, None])
        )
        kept = np.append(kept, block[dominators.sum(axis=1) < k])
    return kept


def _byte_order(terms: pa.Array) -> np.ndarray:
    """Rank of each word in the order of its UTF-8 bytes."""
    return pc.rank(terms.cast(pa.binary()), tiebreaker="dense").to_numpy().astype(np.int64)


def _task_skybands(k: int):
    """For every source, the skyband of a batch among words more usual in the source than in its language."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows, counts, totals, n_terms in _by_lang(batch):
                in_lang, early = counts.sum(axis=1), _byte_order(rows["term"])
                p, q = _shares(counts, totals, n_terms), _shares(in_lang, totals.sum(), np.int64(n_terms))
                for i in range(len(totals)):
                    more = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > q))
                    kept = more[skyband(counts[more, i], in_lang[more], early[more], k)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            rows["lang"].take(pa.array(kept)),
                            pa.repeat(pa.scalar(i, pa.int32()), len(kept)),
                            rows["term"].take(pa.array(kept)),
                            pa.array(counts[kept, i]),
                            pa.array(in_lang[kept]),
                            pa.array(_distance(p[kept, i], q[kept])),
                        ],
                        names=["lang", "a", "item", "n", "n_lang", "value"],
                    )

    return pick


def _merged_skyband(k: int):
    def merge(rows: pa.Table) -> pa.Table:
        early = _byte_order(rows["item"].combine_chunks())
        return rows.take(pa.array(skyband(rows["n"].to_numpy(), rows["n_lang"].to_numpy(), early, k)))

    return merge


def _ranked(rows: DataFrame) -> DataFrame:
    """``rank`` from 1 in each group, the highest value first and ties in byte order."""
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _text(name: str) -> Column:
    return F.coalesce(name, F.lit("")).alias(name)


def kept_terms(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Words in at least ``min_docs`` documents of their language: ``lang``, ``term`` and ``by_source``.

    ``by_source`` maps the sources that have the word to its number of occurrences there.
    """
    texts = docs.select(_text("lang"), _text("source"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, n_docs long")
    # Tasks have summed up already, so one exchange by word serves both sums below.
    return (
        counts.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
        .groupBy("lang", "term")
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source"),
        )
        .where(F.col("n_docs") >= min_docs)
        .drop("n_docs")
    )


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Distances between sources and the words that set each source apart, per language.

    ``docs`` has ``text``, ``lang`` and ``source``, nulls being empty texts; other columns are not read.  A word is a
    run of letters A to Z, in lower case, and characters outside ASCII.  Words of at least ``min_docs`` documents of a
    language count.  The share of a word in a source or language is smoothed by two and scaled to whole numbers:
    ``p = 1 + floor(10**9 * (count + 2) / (total + 2 * words))``; two shares are ``floor((p - q)**2 / (p + q))`` apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, the highest value first, ties in
    byte order):

    * part ``pair``: for every other source (``item``) of the language the sum over all words, 0 without words;
    * part ``term``: the ``top`` words (``item``) whose share in the source exceeds that in the language.

    Every source of a language has a column in the tasks' matrices, so there may be thousands of them, not millions.
    """
    terms = saved(kept_terms(docs, min_docs), "kept-terms")
    by_source = terms.select("lang", F.explode("by_source").alias("source", "n"))
    totals = by_source.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = (
        docs.select(_text("lang"), _text("source"))
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n")))).alias("sources"))
    )
    langs = saved(
        sources.join(terms.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang", "left").select(
            "lang", F.col("sources.source").alias("sources"), F.col("sources.n").alias("totals"), "n_terms"
        ),
        "language-totals",
    )
    count = F.transform("sources", lambda source: F.coalesce(F.try_element_at("by_source", source), F.lit(0)))
    rows = terms.join(hinted(langs), "lang").select("lang", "term", count.alias("counts"), "totals", "n_terms")

    def named(table: DataFrame) -> DataFrame:
        """With the name of source ``a``."""
        return table.join(hinted(langs), "lang").withColumn("source", F.element_at("sources", F.col("a") + 1))

    distances = (
        rows.mapInArrow(_sum_distances, "lang string, a int, b int, value long")
        .groupBy("lang", "a", "b")
        .agg(F.sum("value").alias("value"))
    )
    every = langs.select("lang", "sources", F.posexplode("sources").alias("a", "source")).select(
        "lang", "a", "source", F.posexplode("sources").alias("b", "item")
    )
    pairs = every.where("a <> b").join(distances, ["lang", "a", "b"], "left")
    pairs = pairs.withColumn("value", F.coalesce("value", F.lit(0)))

    columns = "lang string, a int, item string, n long, n_lang long, value long"
    candidates = rows.mapInArrow(_task_skybands(top), columns)
    merged = candidates.groupBy("lang", "a").applyInArrow(_merged_skyband(top), columns)
    first = _ranked(named(merged)).where(F.col("rank") <= top)

    def part(name: str, table: DataFrame) -> DataFrame:
        return table.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")

    return part("pair", _ranked(pairs)).unionByName(part("term", first))


def document_source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Divergence of the sources of ``documents`` within each language."""
    return source_divergence(read_table(spark, base_dir, "documents"))
