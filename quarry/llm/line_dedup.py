"""Removal of repeated runs of lines by winnowing.

A text is cut into lines, and long lines after each sentence end, so a passage is
found even inside another paragraph.  Lines that are still long are cut after the word
with the least hash of each window of words.  So equal passages are cut at equal places,
whatever stands around them.  Every pair of neighbouring pieces is hashed.
Of each window of such hashes the least is a fingerprint, which guarantees that two
texts with ``MIN_RUN`` equal pieces in a row share one.  Positions that share a
fingerprint are joined, and each match is extended by the piece before it and the piece
after it.  Longer runs are chains of such matches, since the fingerprints of a run
overlap.  The first occurrence of a run stays, and later ones are deleted.

A match carries its fingerprint and two piece hashes, never a text or its lines.  So the
work grows with the number of repeats, however common a passage or long a text is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.joins import join_counted
from quarry.llm.storage import saved
from quarry.sources.tables import read_table

# Pieces that are hashed together, and hashes in a window.
GRAM_LINES = 2
WINDOW = 2

# Shortest run that is found: a fingerprint and one piece beside it.
MIN_RUN = GRAM_LINES + WINDOW - 1

# A repeated passage of this many words is always found.  A piece of a long line has at most
# CUT_WORDS words.  So many may be lost at the start of the passage and one fewer at its end, so what
# is left has RUN_WORDS words or more, in at least MIN_RUN pieces.
PASSAGE_WORDS = 50
CUT_WORDS = 12
RUN_WORDS = PASSAGE_WORDS - (2 * CUT_WORDS - 1)

# A line ends after a line feed, or after a sentence end and a space.
LINE_END = r"(?<=\n)|(?<=[.!?] )"
WORD_START = r"(?<=\s)(?=\S)"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once per row, also inside lambdas."""
    return F.transform(F.array(value), then)[0]


def text_lines(text: Column) -> Column:
    """Lines of a text, each with its own end, so that joining them gives the text."""
    return F.split(F.coalesce(text, F.lit("")), LINE_END, -1)


def _line_pieces(line: Column) -> Column:
    """Pieces of a line, cut after the word with the least hash of each window; the last of equals."""

    def cut(words: Column) -> Column:
        marks = F.transform(words, lambda w, i: F.struct(F.xxhash64(F.btrim(w, F.lit(" \t\r\n"))).alias("h"), (-i).alias("back")))
        windows = F.sequence(F.lit(1), F.size(words) - CUT_WORDS + 1)
        least = _let(marks, lambda m: F.transform(windows, lambda i: 1 - F.array_min(F.slice(m, i, CUT_WORDS))["back"]))
        ends = F.array_distinct(F.concat(least, F.array(F.size(words))))

        def between(ends: Column) -> Column:
            def piece(end: Column, i: Column) -> Column:
                start = F.coalesce(F.get(ends, i - 1), F.lit(0))
                return F.array_join(F.slice(words, start + 1, end - start), "")

            return F.transform(ends, piece)

        return _let(ends, between)

    return _let(F.split(line, WORD_START, -1), lambda w: F.when(F.size(w) < CUT_WORDS, F.array(line)).otherwise(cut(w)))


def text_pieces(text: Column) -> Column:
    """Pieces of a text in order: ``text``, and ``line``, the number of the line it is from."""
    return F.flatten(
        F.transform(
            text_lines(text),
            lambda line, n: F.transform(_line_pieces(line), lambda p: F.struct(p.alias("text"), n.alias("line"))),
        )
    )


def _long_runs(pieces: Column, found: Column) -> Column:
    """Those of the ``found`` positions whose run has ``RUN_WORDS`` words or ``MIN_RUN`` whole lines."""

    def runs(at: Column) -> Column:
        firsts = F.filter(at, lambda x, i: (i == 0) | (F.get(at, i - 1) != x - 1))
        lasts = F.filter(at, lambda x, i: (i == F.size(at) - 1) | (F.get(at, i + 1) != x + 1))
        return F.zip_with(firsts, lasts, lambda a, b: F.struct(a.alias("first"), b.alias("last")))

    def long(run: Column) -> Column:
        first, last = run["first"], run["last"]

        def line(i: Column) -> Column:
            return F.coalesce(F.get(pieces, i)["line"], F.lit(-1))

        begun = (line(first - 1) == line(first)).cast("int")
        unended = (line(last + 1) == line(last)).cast("int")
        own = F.slice(pieces, first + 1, last - first + 1)
        words = F.aggregate(own, F.lit(0), lambda n, p: n + F.regexp_count(p["text"], F.lit(r"\S+")))
        return (line(last) - line(first) + 1 - begun - unended >= MIN_RUN) | (words >= RUN_WORDS)

    kept = F.filter(_let(F.array_sort(found), runs), long)
    return F.flatten(F.transform(kept, lambda run: F.sequence(run["first"], run["last"])))


def _row_key(docs: DataFrame) -> Column:
    """Place of a row in the corpus: by ``doc_id``, null first, then by text."""
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"),
        F.xxhash64("text").alias("digest"),
    )


def _fingerprints(hashes: Column) -> Column:
    """Selected pairs of pieces: ``gram``, ``line`` and the hashes of the pieces around them.

    Of each window the least gram is taken, and the last of equals.
    """
    places = F.sequence(F.lit(0), F.size(hashes) - GRAM_LINES)
    grams = F.transform(
        places,
        lambda i: F.struct(
            F.xxhash64(*(F.get(hashes, i + j) for j in range(GRAM_LINES))).alias("gram"), (-i).alias("back")
        ),
    )
    windows = F.sequence(F.lit(0), F.size(hashes) - MIN_RUN)
    least = _let(grams, lambda g: F.transform(windows, lambda i: F.least(*(F.get(g, i + j) for j in range(WINDOW)))))
    # Neighbouring windows often select the same place; it is kept once.
    once = _let(least, lambda x: F.filter(x, lambda mark, i: (i == 0) | (mark != F.get(x, i - 1))))
    marks = F.transform(
        once,
        lambda m: F.struct(
            m["gram"].alias("gram"),
            (-m["back"]).alias("line"),
            F.get(hashes, -m["back"] - 1).alias("before"),
            F.get(hashes, GRAM_LINES - m["back"]).alias("after"),
        ),
    )
    return F.when(F.size(hashes) >= MIN_RUN, marks)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Repeated pieces: ``key`` (see ``_row_key``) and ``lines``, their positions from 0."""
    hashes = F.transform(text_pieces(F.col("text")), lambda p: F.xxhash64(F.btrim(p["text"], F.lit(" \t\r\n"))))
    lined = docs.select(_row_key(docs).alias("key"), hashes.alias("hashes"))
    marks = saved(lined.select("key", F.inline(_fingerprints(F.col("hashes")))), "line-fingerprints")
    shared = marks.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")

    # A run is named by its fingerprint and the line that extends it on one side.
    sides = F.array(
        F.struct(F.lit(-1).alias("side"), F.col("before").alias("next"), (F.col("line") - 1).alias("line")),
        F.struct(F.lit(1).alias("side"), F.col("after").alias("next"), F.col("line").alias("line")),
    )
    extended = join_counted(marks, saved(shared, "shared-fingerprints"), ["gram"]).select("gram", "key", F.inline(sides))
    runs = saved(
        extended.where("next is not null").select("gram", "side", "next", F.struct("key", "line").alias("at")),
        "line-runs",
    )
    name = ["gram", "side", "next"]
    first = runs.groupBy(name).agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n"))
    later = join_counted(runs, saved(first.where("first <> last").drop("last"), "first-runs"), name).where("at <> first")
    starts = later.groupBy("at.key").agg(F.collect_set("at.line").alias("starts"))
    lines = F.transform("starts", lambda i: F.sequence(i, i + MIN_RUN - 1))
    return starts.select("key", F.array_distinct(F.flatten(lines)).alias("lines"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later repeats of runs of lines deleted from ``text``.

    ``docs`` needs ``doc_id`` (integer) and ``text``; all its columns are kept, and
    ``n_removed``, the number of lines that were deleted or cut, is added or replaced.  A run
    goes if it has three whole lines, or is what is found of 50 equal words.  "Later" goes by
    ``doc_id`` and, within a text, by position.  Lines are compared without the white
    space around them.  A null text stays null, and a text that consists of repeats
    becomes empty.  Rows that are equal in ``doc_id`` and text are one document: they
    are not repeats of each other.  Rows without ``doc_id`` come first, by text.
    """
    runs = saved(repeated_runs(docs), "repeated-runs").select(
        F.col("key").alias("_run_key"), F.col("lines").alias("_run_lines")
    )

    def without_runs(pieces: Column) -> Column:
        def rest(gone: Column) -> Column:
            left = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), gone)
            return F.struct(
                F.array_join(F.transform(left, lambda i: F.get(pieces, i)["text"]), "").alias("text"),
                F.size(F.array_distinct(F.transform(gone, lambda i: F.get(pieces, i)["line"]))).alias("n_removed"),
            )

        return _let(_long_runs(pieces, F.col("_run_lines")), rest)

    cut = F.when(F.col("_run_lines").isNotNull(), _let(text_pieces(F.col("text")), without_runs))
    joined = docs.drop("n_removed").join(runs, _row_key(docs) == F.col("_run_key"), "left").withColumn("_cut", cut)
    columns = [F.coalesce("_cut.text", "text").alias(c) if c == "text" else F.col(c) for c in docs.columns if c != "n_removed"]
    return joined.select(*columns, F.coalesce("_cut.n_removed", F.lit(0)).alias("n_removed"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document of the ``documents`` table without repeated runs of lines."""
    docs = read_table(spark, base_dir, "documents")
    return remove_repeated_lines(docs).select("doc_id", "n_removed", "text")
