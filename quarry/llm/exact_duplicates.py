"""Exact duplicate documents by an exchange of Golomb-coded fingerprints.

Every partition sorts the 48-bit fingerprints of its texts and sends them, cut
into ranges and Golomb-coded, to the owner of each range.  An owner decodes
what it receives, finds fingerprints that occur twice or more, and answers
each sender with a bitmap over the list it sent.  Only texts whose bit is set
are then grouped, by their bytes.  Texts that occur once are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.joins import hinted, keep_matching
from quarry.llm.storage import saved
from quarry.sources.tables import read_table

FINGERPRINT_BITS = 48

# Fingerprints that one owner compares, on average.
OWNED_FINGERPRINTS = 1_000_000

_BLOCK = pa.schema(
    [(name, pa.int32()) for name in ("sender", "owner", "size", "bits")]
    + [(name, pa.binary()) for name in ("quotients", "remainders")]
)


def golomb_encode(values: np.ndarray, remainder_bits: int) -> tuple[bytes, bytes]:
    """Gaps of sorted non-negative integers as unary quotients and fixed-width remainders."""
    gaps = np.diff(values, prepend=0)
    ends = np.cumsum((gaps >> remainder_bits) + 1)
    unary = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    low = (gaps[:, None] >> np.arange(remainder_bits)) & 1
    return np.packbits(unary).tobytes(), np.packbits(low.astype(np.uint8)).tobytes()


def golomb_decode(quotients: bytes, remainders: bytes, size: int, remainder_bits: int) -> np.ndarray:
    """The sorted integers that ``golomb_encode`` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:size] + 1
    high = np.diff(ends, prepend=0) - 1
    low = np.unpackbits(np.frombuffer(remainders, np.uint8), count=size * remainder_bits)
    low = low.reshape(size, remainder_bits).astype(np.int64) @ (1 << np.arange(remainder_bits, dtype=np.int64))
    return np.cumsum((high << remainder_bits) + low)


def _coded_blocks(owners: int):
    """One row per owner with the partition's sorted fingerprints in its range.

    A fingerprint that the partition holds several times is sent twice, which
    is enough for its owner to know.
    """
    width = -(-(1 << FINGERPRINT_BITS) // owners)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch[0].to_numpy(zero_copy_only=False) for batch in batches]
        if not found:
            return
        values, counts = np.unique(np.concatenate(found), return_counts=True)
        values = np.repeat(values, np.minimum(counts, 2))
        rows = []
        cuts = np.searchsorted(values, np.arange(owners + 1) * width)
        for owner in np.flatnonzero(np.diff(cuts)):
            part = values[cuts[owner] : cuts[owner + 1]] - owner * width
            bits = max(0, int(part[-1] // len(part)).bit_length() - 1)
            rows.append((TaskContext.get().partitionId(), int(owner), len(part), bits, *golomb_encode(part, bits)))
        yield pa.RecordBatch.from_pylist([dict(zip(_BLOCK.names, row)) for row in rows], _BLOCK)

    return encode


def _duplicate_bitmaps(blocks: pd.DataFrame) -> pd.DataFrame:
    """For one owner: per sender, which of its fingerprints occur twice or more."""
    lists = [
        golomb_decode(b.quotients, b.remainders, b.size_, b.bits)
        for b in blocks.rename(columns={"size": "size_"}).itertuples()
    ]
    values, counts = np.unique(np.concatenate(lists), return_counts=True)
    repeated = values[counts > 1]
    bitmaps = [np.packbits(np.isin(x, repeated)).tobytes() for x in lists]
    return pd.DataFrame({"sender": blocks["sender"], "owner": blocks["owner"], "bitmap": bitmaps})


def _suspects(owners: int):
    """Fingerprints of a sender whose bit is set in the owner's answer."""
    width = -(-(1 << FINGERPRINT_BITS) // owners)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                values = golomb_decode(b["quotients"], b["remainders"], b["size"], b["bits"])
                marked = np.unpackbits(np.frombuffer(b["bitmap"], np.uint8), count=b["size"]).astype(bool)
                found = np.unique(values[marked]) + b["owner"] * width
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["fingerprint"])

    return pick


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Distinct values that occur twice or more in a one-column table of fingerprints."""
    owners = max(1, -(-fingerprints.count() // OWNED_FINGERPRINTS))
    blocks = saved(
        fingerprints.mapInArrow(
            _coded_blocks(owners), "sender int, owner int, size int, bits int, quotients binary, remainders binary"
        ),
        "fingerprint-blocks",
    )
    bitmaps = blocks.groupBy("owner").applyInPandas(_duplicate_bitmaps, "sender int, owner int, bitmap binary")
    return blocks.join(bitmaps, ["sender", "owner"]).mapInArrow(_suspects(owners), "fingerprint long").distinct()


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group of identical texts of every row of ``docs``.

    ``docs`` needs ``doc_id`` (integer) and ``text``; a null text counts as
    empty and other columns are not read.  Returns one row per input row:
    ``doc_id``, ``keep_id`` (largest ``doc_id`` of its group), ``group_size``
    (rows with this text), ``kept`` (``doc_id`` is ``keep_id``) and
    ``text_sha256`` (lower-case hex of the UTF-8 text).

    A row without ``doc_id`` stays only if its whole group has none.  Rows that
    repeat both ``doc_id`` and text share one decision.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(text, 256)
    fingerprint = F.conv(F.substring(digest, 1, FINGERPRINT_BITS // 4), 16, 10).cast("long")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), fingerprint.alias("fingerprint")
    )
    digests = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(digest).alias("sha")), "digests")
    stored = F.conv(F.hex(F.substring("sha", 1, FINGERPRINT_BITS // 8)), 16, 10).cast("long")
    suspects = saved(repeated_fingerprints(digests.select(stored.alias("fingerprint"))), "suspects")
    groups = (
        keep_matching(texts, suspects, "fingerprint")
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.unhex(F.sha2("text", 256)).alias("sha"), "keep_id", "group_size")
    )
    grouped = digests.join(hinted(saved(groups, "groups")), "sha", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return grouped.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of identical texts of every document of the ``documents`` table."""
    return exact_duplicate_groups(read_table(spark, base_dir, "documents"))
