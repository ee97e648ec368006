"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams of one to three
characters, in order.  A document is given the language whose profile its own
list is closest to, by the out-of-place distance: how far each n-gram lies from
its rank in the profile, or the full length where the profile lacks it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.sampling import sample_per_class
from quarry.sources.tables import read_table

PROFILE_SIZE = 300

# Documents per language that the profiles are learned from.
PROFILE_DOCUMENTS = 1_500

UNKNOWN = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of one to three characters and their counts, most frequent first.

    Letters are in lower case and everything between them is one space.  An
    n-gram is coded as an integer of 21 bits per character.  Ties are ordered by
    this code.  Both arrays are empty if the text has no letters.
    """
    cleaned = _NOT_LETTERS.sub(" ", text.lower()).strip() if text else ""
    if not any(map(str.isalpha, cleaned)):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    one = np.frombuffer(f" {cleaned} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    two = one[:-1] << 21 | one[1:]
    three = two[:-1] << 21 | one[2:]
    codes = np.concatenate([one[one != 32], two, three])
    codes.sort()
    starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    counts = np.diff(np.append(starts, len(codes)))
    order = np.argsort(-counts, kind="stable")
    return codes[starts[order]], counts[order]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, n) of each document."""
    for batch in batches:
        for lang, text in zip(batch[0].to_pylist(), batch[1]):
            codes, counts = gram_counts(text.as_py())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)],
                names=["lang", "gram", "n"],
            )


def language_profiles(labelled: DataFrame) -> dict[str, list[int]]:
    """Most frequent n-grams of each ``lang`` of ``labelled`` (``doc_id``, ``lang``, ``text``)."""
    sample = sample_per_class(labelled, "lang", "doc_id", PROFILE_DOCUMENTS).select("lang", "text")
    grams = sample.mapInArrow(_count_grams, "lang string, gram long, n long")
    ranked = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in ranked.withColumn("rank", rank).where(F.col("rank") <= PROFILE_SIZE).orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class RankOrder:
    """Out-of-place distances of a text to all profiles at once."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.languages = sorted(profiles)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.ranks = np.full((len(self.grams), len(self.languages)), -PROFILE_SIZE, np.int64)
        for column, language in enumerate(self.languages):
            own = np.array(profiles[language], np.int64)
            self.ranks[np.searchsorted(self.grams, own), column] = np.arange(len(own))

    def closest(self, text: str | None) -> tuple[str, float]:
        """The closest language, and 1 less its share of the largest distance."""
        codes = gram_counts(text)[0][:PROFILE_SIZE]
        if not len(codes) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, codes), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == codes)[:, None], self.ranks[at], -PROFILE_SIZE)
        apart = np.where(ranks < 0, PROFILE_SIZE, np.abs(ranks - np.arange(len(codes))[:, None]))
        distances = apart.sum(axis=0)
        best = int(distances.argmin())
        return self.languages[best], 1 - float(distances[best]) / (PROFILE_SIZE * len(codes))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the ``doc_id`` of every row of ``docs``.

    Only ``text`` is used.  ``lang_pred`` is ``und`` and ``score`` 0 where the text
    is null or has no letters, or there are no profiles.  ``score`` is 1 when the
    text's n-grams are ranked exactly as in the profile, and 0 when it shares none.
    Of languages at equal distance, the first by name is taken.  Each row is judged
    alone, so nulls and repeats in ``doc_id`` are fine.
    """
    model = RankOrder(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.closest(text.as_py()) for text in batch[1]]
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document of the ``documents`` table.

    A fifth of the documents, by checksum of ``doc_id``, is held out: the profiles
    are learned from labelled documents among the others.
    """
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    profiles = language_profiles(docs.where(~held_out & F.col("lang").isNotNull()))
    return identify_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
