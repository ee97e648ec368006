"""Toxicity from the nearest labelled examples by TF-IDF cosine.

Terms are words without surrounding punctuation, and their first four characters,
so that inflected forms agree.  The vocabulary keeps the terms that occur clearly
more often in toxic examples; the rest of a text says nothing about its toxicity
and would only blur the cosine.

The examples are held in an inverted index whose postings are cut into blocks
with their largest weights.  These bound the cosine of every example in a block,
so a search opens blocks from the highest bound down and stops when no other
block can hold a nearer example.  The neighbours found are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructType

from quarry.llm.sampling import sample_per_class
from quarry.llm.storage import saved
from quarry.sources.tables import read_table

STEM = 4
PUNCTUATION = ".,;:!?\"'()[]{}<>*#$%&|-_"

# Examples of each label that the index holds, and terms of its vocabulary.
EXAMPLES_PER_LABEL = 5_000
VOCABULARY = 2_000

# A term counts when it is in this many toxic examples, and its odds there are this many
# times as high as in clean ones.  No share of all toxic examples is asked for, since the
# words of a language with few examples would not reach it.
LEAST_EXAMPLES = 4
LEAST_ODDS = 40.0

NEIGHBOURS = 15
BLOCK = 64
THRESHOLD = 0.3


def text_terms(text: str | None) -> list[str]:
    """Stems and longer words of a text, repeats included."""
    words = [word.strip(PUNCTUATION) for word in text.lower().split()] if text else []
    return [word[:STEM] for word in words] + [word for word in words if len(word) > STEM]


class BlockMaxIndex:
    """Labelled examples by term, with the largest weight of each block."""

    def __init__(self, idf: dict[str, float], examples: Iterable[tuple[int, int, float, dict[str, int]]]):
        """``examples``: id, label, the rows it stands for, and its terms' counts."""
        self.idf = idf
        self.places = {term: place for place, term in enumerate(sorted(idf))}
        rows = sorted(examples, key=lambda e: (sorted(e[3]), e[0]))  # like examples share blocks
        filled = [row for row in rows if self.vector(row[3])]
        self.ids = np.array([row[0] for row in filled], np.int64)
        self.labels = np.array([row[1] for row in filled], float)
        self.weights = np.array([row[2] for row in filled], float)
        silent = [row for row in rows if not self.vector(row[3])]
        # What an example without any term is: the score of such texts.
        self.prior = sum(r[1] * r[2] for r in silent) / (sum(r[2] for r in silent) or 1.0)
        blocks = -(-len(filled) // BLOCK)
        self.largest = np.zeros((len(self.places), blocks))
        postings: list[list[tuple[int, float]]] = [[] for _ in self.places]
        for number, row in enumerate(filled):
            for place, weight in self.vector(row[3]).items():
                postings[place].append((number, weight))
                self.largest[place, number // BLOCK] = max(self.largest[place, number // BLOCK], weight)
        self.postings = [
            (np.array([n for n, _ in p], np.int64), np.array([w for _, w in p], float)) for p in postings
        ]
        edges = np.arange(blocks + 1) * BLOCK
        self.cuts = [np.searchsorted(numbers, edges) for numbers, _ in self.postings]

    def vector(self, counts: dict[str, int]) -> dict[int, float]:
        """Unit TF-IDF vector over the vocabulary; empty if no term is in it."""
        known = {self.places[t]: (1 + math.log(n)) * self.idf[t] for t, n in counts.items() if t in self.places}
        norm = math.sqrt(sum(w * w for w in known.values()))
        return {place: w / norm for place, w in known.items()} if norm else {}

    def nearest(self, vector: dict[int, float]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the nearest examples with a cosine above 0."""
        bounds = sum(w * self.largest[place] for place, w in vector.items())
        numbers, cosines = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable"):
            full = len(cosines) == NEIGHBOURS
            if bounds[block] <= (cosines[-1] if full else 0.0):
                break
            scores = np.zeros(BLOCK)
            for place, w in vector.items():
                own = slice(*self.cuts[place][block : block + 2])
                scores[self.postings[place][0][own] - block * BLOCK] += w * self.postings[place][1][own]
            found = np.flatnonzero(scores)
            numbers = np.concatenate([numbers, found + block * BLOCK])
            cosines = np.concatenate([cosines, scores[found]])
            order = np.argsort(-cosines, kind="stable")[:NEIGHBOURS]
            numbers, cosines = numbers[order], cosines[order]
        return numbers, cosines

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """Probability of label 1 and the ids of the examples that speak for it."""
        counts = Counter(term for term in text_terms(text) if term in self.places)
        vector = self.vector(counts)
        if not vector:
            return self.prior, []
        numbers, cosines = self.nearest(vector)
        votes = cosines * self.weights[numbers]
        if not len(votes):
            return self.prior, []
        toxic = float((votes * self.labels[numbers]).sum() / votes.sum())
        return toxic, self.ids[numbers[self.labels[numbers] == (toxic >= 0.5)]].tolist()


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [Counter(text_terms(text.as_py())) for text in batch[3]]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array([list(c.items()) for c in counts], pa.map_(pa.string(), pa.int32()))],
            names=["doc_id", "toxic", "weight", "terms"],
        )


def toxicity_index(labelled: DataFrame) -> BlockMaxIndex:
    """Index of the examples in ``labelled`` (``doc_id``, ``text``, ``toxic`` 0 or 1).

    It goes to the driver and to every task, so the examples must be few, as from ``labelled_documents``.
    ``weight``, the number of rows that one stands for, is 1 where there is no such column.
    """
    weight = F.col("weight") if "weight" in labelled.columns else F.lit(1.0)
    columns = [F.col("doc_id").cast("long"), F.col("toxic").cast("int"), weight.alias("weight"), "text"]
    examples = saved(
        labelled.where("toxic is not null").select(*columns).mapInArrow(_example_terms, "doc_id long, toxic int, weight double, terms map<string,int>"),
        "toxicity-examples",
    )
    sizes = {row["toxic"]: row["count"] for row in examples.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    odds = (F.col("t") + 0.5) / (toxic - F.col("t") + 0.5) * (clean - F.col("c") + 0.5) / (F.col("c") + 0.5)
    telling = (
        examples.select("toxic", F.explode(F.map_keys("terms")).alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
        .where((F.col("t") >= LEAST_EXAMPLES) & (odds >= LEAST_ODDS) & (F.col("term") != ""))
        .orderBy(F.desc("t"), "term")
        .limit(VOCABULARY)
        .collect()
    )
    idf = {row["term"]: math.log((1 + toxic + clean) / (row["t"] + row["c"])) for row in telling}
    known = F.map_filter("terms", lambda term, n: F.array_contains(F.lit(list(idf)), term)) if idf else F.lit(None)
    rows = examples.select("doc_id", "toxic", "weight", known.alias("terms")).collect()
    return BlockMaxIndex(idf, [(r["doc_id"], r["toxic"], r["weight"], r["terms"] or {}) for r in rows])


def score_toxicity(docs: DataFrame, index: BlockMaxIndex, keep_columns: bool = False) -> DataFrame:
    """Toxicity of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from ``THRESHOLD`` on) and
    ``evidence`` (ids of the nearest examples on the side of the score); with
    ``keep_columns``, all columns of ``docs`` before them, of which those three names
    are replaced.  Neighbours vote by cosine, times the labelled rows that each stands
    for.  A null or empty text, like any text without a term of the vocabulary, has the
    share of toxic ones among such examples.  Each row is scored alone, so nulls and
    repeats in ``doc_id`` are fine.
    """
    results = ("score", "predicted", "evidence")
    if keep_columns:
        rows = docs.drop(*results)
    else:
        rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    text_at = rows.columns.index("text")
    kept = [i for i, name in enumerate(rows.columns) if keep_columns or name == "doc_id"]
    schema = StructType([rows.schema[i] for i in kept])
    schema.add("score", DoubleType()).add("predicted", IntegerType()).add("evidence", ArrayType(LongType()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.score(text.as_py()) for text in batch[text_at]]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[i] for i in kept),
                    pa.array([x[0] for x in found], pa.float64()),
                    pa.array([int(x[0] >= THRESHOLD) for x in found], pa.int32()),
                    pa.array([x[1] for x in found], pa.list_(pa.int64())),
                ],
                names=schema.names,
            )

    return rows.mapInArrow(predict, schema)


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of about ``EXAMPLES_PER_LABEL`` documents of each toxicity label, and their ``weight``.

    The quarter of the labels held out by checksum of ``doc_id`` is left alone.  The documents are chosen by
    id, and only the chosen ids go to the texts, which stay where they are.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    present = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = saved(sample_per_class(present, "toxic", "doc_id", EXAMPLES_PER_LABEL), "toxicity-sample")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def held_out() -> Column:
    """Whether a row's label is kept back to measure the scores."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document of the ``documents`` table, learned from ``labels``."""
    docs = read_table(spark, base_dir, "documents")
    index = toxicity_index(labelled_documents(docs, read_table(spark, base_dir, "labels")))
    return score_toxicity(docs, index).select("doc_id", held_out().alias("held_out"), "score", "predicted", "evidence")
