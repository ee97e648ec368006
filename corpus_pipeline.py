"""Training corpus from the ``documents`` table, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which ``run`` writes
as Parquet in the shared work folder and reads back as the next stage's ``docs``:

1. toxic documents are removed;
2. later repeats of runs of lines are deleted, and texts that were nothing else;
3. of each group of near-duplicates one document stays;
4. sources are mixed to their target weights, so a document may go or come twice;
5. the texts become SentencePiece ids.

All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.line_dedup import remove_repeated_lines
from quarry.llm.near_duplicates import near_duplicate_components
from quarry.llm.sentencepiece_lattice import default_model_file, encode_documents
from quarry.llm.source_mixing import mix_sources
from quarry.llm.storage import saved
from quarry.llm.toxicity import labelled_documents, score_toxicity, toxicity_index
from quarry.sources.tables import read_table


def _with_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """``docs`` joined with a table that has one row or more per ``doc_id``, null included."""
    renamed = decisions.withColumnRenamed("doc_id", "_decided_id")
    return docs.join(renamed, docs["doc_id"].cast("long").eqNullSafe(F.col("_decided_id"))).select(docs["*"])


def remove_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the nearest labelled examples do not call toxic."""
    index = toxicity_index(labelled_documents(docs, read_table(spark, base_dir, "labels")))
    return score_toxicity(docs, index, keep_columns=True).where("predicted = 0").select(docs.columns)


def remove_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without repeated runs of lines; ``n_chars`` follows the text."""
    cut = remove_repeated_lines(docs).where("n_removed = 0 or trim(text) <> ''")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates, and all that have none."""
    kept = near_duplicate_components(docs).where("kept").select("doc_id").distinct()
    return _with_decisions(docs, kept)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in the mix, repeated as often as it takes them."""
    taken = mix_sources(docs).where("repeat is not null").select("doc_id", "repeat").distinct()
    return _with_decisions(docs, taken)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``doc_id`` and SentencePiece ``ids`` of every document."""
    return encode_documents(docs, default_model_file()).select("doc_id", "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeats),
    ("near_duplicates", keep_one_of_each),
    ("source_mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name)
    return docs
