"""Quality rules: plain counts, and divergence from the language's usual text.

A text's characters fall into classes and its words into common words of its
language and others.  Both histograms are compared with those of all texts of the
language by the Jensen-Shannon distance.  Texts too short for a stable histogram are
not judged by it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.joins import hinted
from quarry.llm.storage import saved
from quarry.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 5

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

# Character classes, removed one after the other; the rest is the last class.
CLASSES = (r"\p{Ll}+", SPACE, r"\p{Lu}+", r"[.,;:'\"!?()-]+", r"\p{N}+", r"\p{L}+")

# So many of the most common words of each language are told apart.
COMMON_WORDS = 20

# A text is judged from this many characters or words on, and fails above the distance.
LEAST_CHARACTERS = 200
CLASS_DISTANCE = 0.33
LEAST_COMMON_WORDS = 100
WORD_DISTANCE = 0.28


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once per row, also inside lambdas."""
    return F.transform(F.array(value), then)[0]


def repeated_window_words(words: Column) -> Column:
    """Words that lie in five-word windows found twice or more, the first included."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i + 1, WINDOW_WORDS)))

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(
            pairs,
            lambda p: F.filter(
                F.transform(
                    p,
                    lambda x, k: F.when(
                        (x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"]), x["i"]
                    ),
                ),
                lambda i: i.isNotNull(),
            ),
        )
        # Each window adds the words that the one before it did not reach.
        total = F.aggregate(
            F.sort_array(twice),
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last")),
            lambda s, i: F.struct(
                (s["n"] + F.least(F.lit(WINDOW_WORDS), i - s["last"])).alias("n"), i.alias("last")
            ),
        )
        return total["n"]

    found = _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) < WINDOW_WORDS, 0).otherwise(found)


def _distance(left: Column, right: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms of counts; null if one is empty."""

    def share(histogram: Column) -> Column:
        total = F.aggregate(histogram, F.lit(0.0), lambda s, x: s + x)
        return _let(total, lambda t: F.transform(histogram, lambda x: F.when(t > 0, x / t)))

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(share(left), share(right), lambda p, q: F.when(p.isNotNull() & q.isNotNull(), part(p, q) + part(q, p)))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def common_words(docs: DataFrame) -> DataFrame:
    """The most common words of each language in ``docs``: ``of_lang`` and ``listed``."""
    words = docs.where("lang is not null").select("lang", F.explode(F.split("text", SPACE)).alias("word")).where("word <> ''")
    counts = words.groupBy("lang", "word").count()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    most = counts.withColumn("place", place).where(F.col("place") <= COMMON_WORDS)
    return most.groupBy(F.col("lang").alias("of_lang")).agg(F.sort_array(F.collect_list("word")).alias("listed"))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts and histograms of every row of ``docs`` (``doc_id``, ``lang``, ``text``).

    ``common`` has the histogram of common words by language: that of the text, or all
    languages for a text without one.
    """
    listed = saved(common_words(docs), "common-words")
    every = listed.agg(F.map_from_entries(F.collect_list(F.struct("of_lang", "listed"))).alias("lists"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "lang", text.alias("text"),
        F.array_remove(F.split(text, SPACE), "").alias("words"),
    )
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD))
    for number, pattern in enumerate(CLASSES):
        before = "text" if number == 0 else f"rest{number - 1}"
        rows = rows.withColumn(f"rest{number}", F.regexp_replace(before, pattern, ""))
    lengths = [F.length("text"), *(F.length(f"rest{n}") for n in range(len(CLASSES)))]
    classes = F.array(*(a - b for a, b in zip(lengths, lengths[1:])), lengths[-1])

    def common(listed: Column) -> Column:
        known = F.filter("words", lambda w: F.array_contains(listed, w))
        counts = _let(known, lambda k: F.transform(listed, lambda c: F.size(F.filter(k, lambda w: w == c))))
        return _let(counts, lambda c: F.concat(c, F.array(F.size("words") - F.aggregate(c, F.lit(0), lambda s, x: s + x))))

    rows = rows.crossJoin(F.broadcast(every))
    own = F.map_filter("lists", lambda lang, words: F.col("lang").isNull() | (lang == F.col("lang")))
    by_language = F.transform_values(own, lambda lang, words: common(words))
    return rows.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        (F.length("text") - F.length("rest0") + F.length("rest1")).cast("long").alias("word_chars"),
        F.regexp_count(f"rest{len(CLASSES) - 1}", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words"),
        classes.alias("classes"),
        by_language.alias("common"),
    )


def _reference(histogram: str, size: int) -> Column:
    return F.array(*(F.sum(F.coalesce(F.get(histogram, F.lit(i)), F.lit(0)).cast("double")) for i in range(size)))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Verdict on the text of every row of ``docs`` (``doc_id``, ``lang``, ``text``).

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words``
    (words in five-word windows found twice or more), ``base_failed`` (fewer than 10
    words, or over 20 % repeated), ``class_distance``, ``word_distance`` and ``kept``.

    The references are the summed histograms of all texts of a language that pass the
    counts.  The common words of a language are those of its texts.  Texts without ``lang``
    have usual characters of their own, and their words are compared with the nearest
    language.  A short text is not judged by them.  A null text counts
    as empty.  Each row is judged alone, so nulls and repeats in ``doc_id`` are fine.
    """
    measured = text_measures(docs)
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    measured = saved(measured.withColumn("base_failed", failed), "text-measures")
    measured_own = measured.withColumn("own", F.when(F.col("lang").isNotNull(), F.map_values("common")[0]))
    references = measured_own.where(~F.col("base_failed")).groupBy(F.col("lang").alias("of_lang")).agg(
        _reference("classes", len(CLASSES) + 1).alias("usual_classes"),
        _reference("own", COMMON_WORDS + 1).alias("usual_common"),
    )
    references = saved(references, "language-references")
    usual = references.where("of_lang is not null").agg(
        F.map_from_entries(F.collect_list(F.struct("of_lang", "usual_common"))).alias("usual_words")
    )
    compared = measured.join(
        hinted(references, 10_000), F.col("lang").eqNullSafe(F.col("of_lang")), "left"
    ).crossJoin(F.broadcast(usual))
    characters = F.aggregate("classes", F.lit(0), lambda s, x: s + x)
    class_distance = F.when(characters >= LEAST_CHARACTERS, _distance(F.col("classes"), F.col("usual_classes")))
    # A language with fewer words than places has a shorter histogram; the rest is empty.
    nearest = F.array_min(
        F.transform(
            F.filter(F.map_entries("common"), lambda e: F.col("usual_words")[e["key"]].isNotNull()),
            lambda e: _distance(e["value"], F.slice(F.col("usual_words")[e["key"]], F.lit(1), F.size(e["value"]))),
        )
    )
    word_distance = F.when(F.col("n_words") >= LEAST_COMMON_WORDS, nearest)
    far = (F.coalesce("class_distance", F.lit(0.0)) > CLASS_DISTANCE) | (
        F.coalesce("word_distance", F.lit(0.0)) > WORD_DISTANCE
    )
    return (
        compared.withColumn("class_distance", class_distance)
        .withColumn("word_distance", word_distance)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & ~far).alias("kept"), "class_distance", "word_distance",
        )
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality verdict on every document of the ``documents`` table."""
    return judge_quality(read_table(spark, base_dir, "documents"))
