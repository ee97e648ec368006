"""How corpus filters overlap, and what each removes in every order of applying them.

The words of all documents form a sparse document-term matrix.  Each task counts the words of its
documents into shards of compressed sparse rows (CSR), whose column numbers are local.  The words of
all shards are then sorted and numbered once, which is the global dictionary, and every shard
gets its global column numbers.  The sum of a row is its number of words, its nonzero entries are
its distinct words.

With the other flags attached, documents are counted by the set of filters that they fail.  All
orders follow from these few counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.joins import hinted
from quarry.llm.storage import saved
from quarry.sources.tables import read_table

# Entries after which a task closes a shard; it ends with a whole document.
SHARD_ENTRIES = 1_000_000

# Words of one task have numbers from one range of this size.
TASK_IDS = 1 << 40


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """CSR shards with local column numbers, each with its own words in the order of these numbers."""
    number = TaskContext.get().partitionId() << 32
    docs, sizes, columns, counts, words = [], [], [], [], {}

    def shard() -> pa.RecordBatch:
        rows = pa.concat_arrays(docs)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([number], pa.int64()),
                pa.ListArray.from_arrays([0, len(rows)], rows),
                pa.array([np.array(sizes, "<i4").tobytes()]),
                pa.array([np.concatenate(columns).tobytes()]),
                pa.array([np.concatenate(counts).tobytes()]),
                pa.ListArray.from_arrays([0, len(words)], pa.array(list(words), pa.binary()).cast(pa.string())),
            ],
            names=["shard", "docs", "sizes", "columns", "counts", "words"],
        )

    entries = 0
    for batch in batches:
        start = 0
        for i in range(batch.num_rows):
            found = Counter(batch["text"][i].as_py().split())  # bytes are split at ASCII white space only
            sizes.append(len(found))
            columns.append(np.array([words.setdefault(word, len(words)) for word in found], "<i4"))
            counts.append(np.array(list(found.values()), "<i4"))
            entries += len(found)
            if entries >= SHARD_ENTRIES:
                docs.append(batch["doc"].slice(start, i + 1 - start))
                yield shard()
                start, entries, number = i + 1, 0, number + 1
                docs, sizes, columns, counts, words = [], [], [], [], {}
        if start < batch.num_rows:
            docs.append(batch["doc"].slice(start))
    if sizes:
        yield shard()


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A number for each word of a partition that is sorted by word."""
    last, number = None, TaskContext.get().partitionId() * TASK_IDS
    for batch in batches:
        if not batch.num_rows:
            continue
        word = batch["word"]
        new = np.ones(batch.num_rows, np.int64)
        new[1:] = np.asarray(pc.not_equal(word[1:], word[:-1]))
        new[0] = word[0].as_py() != last
        numbers = number + np.cumsum(new)
        last, number = word[-1].as_py(), int(numbers[-1])
        yield pa.RecordBatch.from_arrays(
            [batch["shard"], batch["place"], word, pa.array(numbers)], names=["shard", "place", "word", "term"]
        )


def _with_global_columns(shard: pa.Table, terms: pa.Table) -> pa.Table:
    """A shard whose column numbers are those of the global dictionary."""
    numbers = np.empty(terms.num_rows, np.int64)
    numbers[terms["place"].to_numpy()] = terms["term"].to_numpy()
    local = np.frombuffer(shard["columns"][0].as_py(), "<i4")
    return shard.set_column(shard.schema.get_field_index("columns"), "columns", pa.array([numbers[local].tobytes()]))


def term_matrix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Document-term matrix in CSR shards, and its dictionary.

    ``docs`` has ``doc`` (any struct that stands for the document) and ``text``.  The first table has a row per
    shard: ``shard``, ``docs`` (array of ``doc``), ``sizes`` (entries of each row, 32-bit integers),
    ``columns`` (64-bit term numbers) and ``counts`` (32-bit), all little-endian.  The second has ``word`` and
    ``term``.  Words are what ASCII white space separates, case kept.  A document without words is an empty row.
    """
    shards = saved(
        docs.select("doc", F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(
            _shards,
            f"shard long, docs array<{docs.schema['doc'].dataType.simpleString()}>, "
            "sizes binary, columns binary, counts binary, words array<string>",
        ),
        "matrix-shards",
    )
    words = shards.select("shard", F.posexplode("words").alias("place", "word"))
    terms = saved(
        words.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(_number_words, "shard long, place int, word string, term long"),
        "matrix-terms",
    )
    local = shards.drop("words")
    matrix = (
        local.groupBy("shard")
        .cogroup(terms.select("shard", "place", "term").groupBy("shard"))
        .applyInArrow(_with_global_columns, local.schema)
    )
    return matrix, terms.select("word", "term").distinct()


def row_counts(matrix: DataFrame) -> DataFrame:
    """``doc``, ``n_words`` (sum of its row) and ``n_distinct`` (nonzero entries) of every document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sizes = np.frombuffer(batch["sizes"][i].as_py(), "<i4")
                counts = np.frombuffer(batch["counts"][i].as_py(), "<i4")
                entries = len(batch["columns"][i].as_py()) // 8
                ends = np.cumsum(sizes, dtype=np.int64)
                if len(ends) and ends[-1] != entries:
                    raise ValueError("a shard's rows do not cover its entries")
                before = np.append(0, np.cumsum(counts, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["docs"][i].values,
                        pa.array(before[ends] - before[ends - sizes], pa.int64()),
                        pa.array(sizes, pa.int64()),
                    ],
                    names=["doc", "n_words", "n_distinct"],
                )

    doc = matrix.schema["docs"].dataType.elementType.simpleString()
    return matrix.mapInArrow(count, f"doc {doc}, n_words long, n_distinct long")


def failed_filters(docs: DataFrame) -> DataFrame:
    """Which of five filters each row of ``docs`` (``doc_id``, ``text``, ``lang``) fails.

    Returns ``doc_id``, ``part`` (``lang``, empty if null) and a boolean per filter, true where the text fails:

    * ``A``: it has under 100 words;
    * ``B``: under 80 % of its words are distinct;
    * ``C``: over 10 % of its characters are capital letters A to Z;
    * ``D``: it holds one of ``#$%&*|``;
    * ``E``: a row with a smaller ``doc_id`` has the same text.

    A null text is an empty one.  Rows that share the least ``doc_id`` of a text, and rows without
    ``doc_id``, do not fail ``E``.  Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    doc = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 10 * F.length(text).cast("long")).alias("C"),
        text.rlike(r"[#$%&*|]").alias("D"),
    )
    matrix, _ = term_matrix(docs.select(doc.alias("doc"), "text"))
    counted = saved(row_counts(matrix).select("doc.*", "n_words", "n_distinct"), "matrix-rows")
    repeated = counted.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    return counted.join(hinted(saved(repeated.drop("n"), "repeated-texts")), "digest", "left").select(
        "doc_id",
        "part",
        (F.col("n_words") < 100).alias("A"),
        (100 * F.col("n_distinct") < 80 * F.col("n_words")).alias("B"),
        "C",
        "D",
        F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)).alias("E"),
    )


def _steps(filters: str) -> list[tuple]:
    """What each step of each order does to documents that fail a given set of filters (a bit for each)."""
    rows = []
    for order in permutations(filters):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << filters.index(name)
            for failed in range(1 << len(filters)):
                here, gone = bool(failed & bit), bool(failed & before)
                rows.append(
                    ("".join(order), step, failed, not here and not gone, here and not gone, here and gone, failed == bit)
                )
            before |= bit
    return rows


def audit_filters(flags: DataFrame, filters: str) -> DataFrame:
    """Effect of every filter at every place of every order, for each ``part`` of ``flags``.

    ``flags`` has ``part``, a boolean column per letter of ``filters`` (true: the document fails) and the booleans
    ``good`` and ``toxic``; nulls are false.  A row per part, ``filter_order`` and ``step`` counts documents:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fails, but was removed before), ``unique_fails`` (fails
    no other filter), ``good_lost`` and ``toxic_lost`` (removed here) and ``shapley`` (removed by this filter,
    summed over all orders).  The number of rows grows with the factorial of the number of filters.
    """
    spark = flags.sparkSession

    def bit(name: str) -> Column:
        return F.when(F.col(name), 1 << filters.index(name)).otherwise(0)

    groups = flags.groupBy("part", sum((bit(name) for name in filters), F.lit(0)).alias("failed")).agg(
        F.count("*").alias("n"), F.count_if("good").alias("n_good"), F.count_if("toxic").alias("n_toxic")
    )
    # Of the documents that fail k filters, each of the k meets them first in one k-th of all orders.
    shares = factorial(len(filters)) / F.greatest(F.bit_count("failed"), F.lit(1))
    steps = spark.createDataFrame(
        _steps(filters),
        "filter_order string, step int, failed int, keeps boolean, removes boolean, repeats boolean, alone boolean",
    )

    def total(n: str, when: Column) -> Column:
        return F.sum(F.when(when, F.col(n)).otherwise(0)).cast("long")

    return (
        groups.withColumn("n_orders", F.col("n") * shares.cast("long"))
        .join(F.broadcast(steps), "failed")
        .groupBy("part", "filter_order", "step")
        .agg(
            total("n", F.col("keeps")).alias("kept"),
            total("n", F.col("removes")).alias("removed"),
            total("n", F.col("repeats")).alias("redundant"),
            total("n", F.col("alone")).alias("unique_fails"),
            total("n_good", F.col("removes")).alias("good_lost"),
            total("n_toxic", F.col("removes")).alias("toxic_lost"),
            total("n_orders", F.col("removes") | F.col("repeats")).alias("shapley"),
        )
    )


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of the five filters over ``documents``, with quality and toxicity from ``labels``."""
    flags = failed_filters(read_table(spark, base_dir, "documents"))
    labels = (
        read_table(spark, base_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
        .where("good or toxic")
    )
    return audit_filters(flags.join(hinted(labels), "doc_id", "left"), "ABCDE")
