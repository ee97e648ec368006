"""Near-duplicate documents: MinHash banding, verification, connected components.

Two texts are linked when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more.  The job runs in these steps:

1. Every text is read once and reduced to the size of its shingle set, a key of
   the whole set and 128 minima of universal hashes.  Texts with equal sets
   are one class from here on, so thousands of copies cost as much as one.
2. The minima form 32 bands of 4.  Classes that agree in a whole band share a
   bucket; a pair at the threshold shares none with probability 5e-6.
3. Inside each bucket the full signatures are compared, and likely links are
   joined into families by large-star and small-star steps.
4. Only members of families are read again.  Their full shingle sets are
   compared exactly, and the links that hold give the final components.

Buckets and families are compared in cells of bounded size.  A larger group
is dealt into several cells, so no task ever holds a whole group, and each cell gets
a copy of the group's leader.  Members that are linked with the leader are
linked with each other.  Only the others have to meet the members of other cells, so
the work for one large group of near-copies grows with its size, not with its square.
A comparison returns at most one link per member, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.joins import hinted, keep_matching
from quarry.llm.storage import saved
from quarry.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS = 32
ROWS_PER_BAND = 4
MINIMA = BANDS * ROWS_PER_BAND

# Signatures that agree in fewer minima than this are not linked.  The count
# for a pair at the threshold has mean 96 and standard deviation 4.9.
LEAST_AGREEING = 76

# Most members of one cell; a comparison holds two cells at most.
CELL_MEMBERS = 512

_RANDOM = np.random.default_rng(20240131)
_FACTORS = _RANDOM.integers(0, 2**31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 2**32, MINIMA, dtype=np.uint32)
_PLACES = _RANDOM.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_FACTORS = _RANDOM.integers(0, 2**63, (BANDS, ROWS_PER_BAND), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HEAD = 8
_SIGNATURE = 4 * MINIMA


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case.  A text with fewer than five words has one shingle, the whole
    sequence; a text without words has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    size = len(words) - width + 1
    out = np.full(size, width, np.uint64)
    for place in range(width):
        out += hashes[place : place + size] * _PLACES[place]
    out ^= out >> np.uint64(31)
    out *= _PLACES[0]
    out ^= out >> np.uint64(29)
    out.sort()
    return out[np.append(True, out[1:] != out[:-1])]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Least value of each universal hash over a non-empty shingle set."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 2**32 - 1, np.uint32)
    for start in range(0, len(keys), 512):
        hashed = np.multiply.outer(_FACTORS, keys[start : start + 512])
        hashed += _OFFSETS[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, n_shingles, set_key, bands and packed signature of each text."""
    for batch in batches:
        ids, sizes, keys, packed, minima = [], [], [], [], []
        for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
            shingles = shingle_set(text.as_py())
            ids.append(doc_id)
            sizes.append(len(shingles))
            if len(shingles) == 0 or doc_id is None:
                keys.append(None)
                packed.append(None)
                minima.append(np.zeros(MINIMA, np.uint32))
                continue
            least = signature(shingles)
            keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            packed.append(np.int64(doc_id).tobytes() + least.tobytes())
            minima.append(least)
        if not ids:
            continue
        rows = np.stack(minima).reshape(len(ids), BANDS, ROWS_PER_BAND).astype(np.uint64)
        bands = (rows * _BAND_FACTORS).sum(axis=2, dtype=np.uint64)
        bands ^= bands >> np.uint64(32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(keys, pa.binary()),
                pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * BANDS, bands.view(np.int64).ravel()),
                pa.array(packed, pa.binary()),
            ],
            names=["doc_id", "n_shingles", "set_key", "bands", "packed"],
        )


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id and its packed signature followed by the full shingle set."""
    for batch in batches:
        ids, packed = [], []
        for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
            shingles = shingle_set(text.as_py())
            if len(shingles):
                ids.append(doc_id)
                packed.append(
                    np.int64(doc_id).tobytes() + signature(shingles).tobytes() + shingles.tobytes()
                )
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], names=["doc_id", "packed"]
        )


def _agreeing_links(packed: list[bytes], exact: bool) -> list[tuple[int, int]]:
    """Links that connect the members of one comparison.

    Pairs are tried only while their ends are not connected yet, so there is at
    most one link fewer than members.  With ``exact``, the full sets decide.
    """
    ids = np.array([np.frombuffer(p, np.int64, 1)[0] for p in packed])
    rows = np.stack([np.frombuffer(p, np.uint32, MINIMA, _HEAD) for p in packed])
    sets = [np.frombuffer(p, np.uint64, -1, _HEAD + _SIGNATURE) for p in packed] if exact else []
    group = np.arange(len(ids))
    links = []
    for i in range(len(ids) - 1):
        near = np.count_nonzero(rows[i + 1 :] == rows[i], axis=1) >= LEAST_AGREEING
        for j in np.flatnonzero(near & (group[i + 1 :] != group[i])) + i + 1:
            if group[i] == group[j]:
                continue
            if exact:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                either = len(sets[i]) + len(sets[j]) - both
                if 100 * both < SIMILARITY_PERCENT * either:
                    continue
            group[group == group[j]] = group[i]
            links.append((int(ids[i]), int(ids[j])))
    return links


def _apart(packed: list[bytes], links: list[tuple[int, int]], leader: int) -> list[int]:
    """Members that no chain of links joins with the leader."""
    near = {}
    for u, v in links:
        near.setdefault(u, []).append(v)
        near.setdefault(v, []).append(u)
    joined, todo = {leader}, [leader]
    while todo:
        for other in near.get(todo.pop(), ()):
            if other not in joined:
                joined.add(other)
                todo.append(other)
    return [i for i in (int(np.frombuffer(p, np.int64, 1)[0]) for p in packed) if i not in joined]


def _links(exact: bool):
    """Links ``u``, ``v`` of each comparison; a member apart from the leader is a ``u`` without ``v``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for grp, leader, members in zip(*(column.to_pylist() for column in batch.columns[:2]), batch[2]):
                packed = members.as_py()
                links = _agreeing_links(packed, exact)
                out += [(grp, u, v) for u, v in links]
                if leader is not None:
                    out += [(grp, u, None) for u in _apart(packed, links, leader)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in out], pa.int64()) for k in range(3)], names=["grp", "u", "v"]
            )

    return compare


def _compared(rows: DataFrame, packed: DataFrame, cell: list[str], exact: bool) -> DataFrame:
    members = F.collect_list("packed").alias("members")
    sets = rows.join(packed, "doc_id").groupBy("grp", *cell).agg(F.max("leader").alias("leader"), members)
    together = sets.where(F.size("members") > 1).select("grp", "leader", "members")
    return together.mapInArrow(_links(exact), "grp long, u long, v long")


def _compare(members: DataFrame, packed: DataFrame, exact: bool) -> DataFrame:
    """Links that connect the alike members of each group of ``members`` (grp, doc_id, n_members).

    A group of more than ``CELL_MEMBERS`` is dealt into cells, each with a copy of the group's least member, the
    leader.  Members that nothing in their cell joins with the leader are then compared with every cell.
    """
    no_leader = F.lit(None).cast("long").alias("leader")

    def part(cells: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(cells))

    dealt = members.select("grp", "doc_id", F.ceil(F.col("n_members") / CELL_MEMBERS).alias("cells"))
    leaders = dealt.where("cells > 1").groupBy("grp", "cells").agg(F.min("doc_id").alias("doc_id"))
    every_cell = F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)).alias("cell")
    rows = dealt.select("grp", "doc_id", part("cells").alias("cell"), no_leader).union(
        leaders.select("grp", "doc_id", every_cell, F.col("doc_id").alias("leader"))
    )
    found = saved(_compared(rows, packed, ["cell"], exact), "cell-links")
    links = found.where("v is not null").select("u", "v")
    apart = found.where("v is null").select("grp", F.col("u").alias("doc_id"))
    if apart.isEmpty():
        return links

    sides = apart.groupBy("grp").agg(F.ceil(F.count("*") / CELL_MEMBERS).alias("sides"))
    sides = hinted(saved(sides.join(leaders.select("grp", "cells"), "grp"), "groups-apart"))
    every_side = F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1)).alias("side")
    # A member may meet itself; such a link changes nothing.
    rows = apart.join(sides, "grp").select("grp", "doc_id", part("sides").alias("side"), every_cell, no_leader).union(
        dealt.drop("cells").join(sides, "grp").select("grp", "doc_id", every_side, part("cells").alias("cell"), no_leader)
    )
    return links.union(_compared(rows, packed, ["side", "cell"], exact).select("u", "v"))


def _by_row(docs: DataFrame) -> DataFrame:
    """Components where different texts share a ``doc_id``: found by row, then named by the least ``doc_id``."""
    number = F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())
    rows = saved(docs.select(F.col("doc_id").cast("long").alias("own_id"), number.alias("doc_id"), "text"), "numbered")
    found = near_duplicate_components(rows).join(rows.select("doc_id", "own_id"), "doc_id", "left")
    found = saved(found, "numbered-components")
    least = found.groupBy("component_id").agg(F.min("own_id").alias("least_id"))
    return found.join(least, "component_id", "left").select(
        F.col("own_id").alias("doc_id"),
        "n_shingles",
        F.col("least_id").alias("component_id"),
        F.coalesce(F.col("own_id") == F.col("least_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """Component of near-duplicate texts of every row of ``docs``.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are not
    read.  Returns one row per input row: ``doc_id``, ``n_shingles`` (size of
    its shingle set), ``component_id`` (least ``doc_id`` reachable over links,
    itself included) and ``kept`` (``doc_id`` is that least one).

    A null or blank text has no shingles and is linked with nothing.  A row
    without ``doc_id`` cannot be named by others: it is kept and its
    ``component_id`` is null.  Rows that repeat a ``doc_id`` are each judged by
    their own text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    signed = saved(
        texts.mapInArrow(
            _signed, "doc_id long, n_shingles long, set_key binary, bands array<long>, packed binary"
        ),
        "signatures",
    )
    classes = signed.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("rep"))
    if not classes.groupBy("rep").count().where("count > 1").isEmpty():
        return _by_row(docs)
    reps = signed.join(classes, "set_key").where("doc_id = rep").dropDuplicates(["doc_id"])
    reps = saved(reps.select("doc_id", "bands", "packed"), "representatives")

    banded = reps.select("doc_id", F.posexplode("bands").alias("band", "value"))
    banded = banded.select("doc_id", F.xxhash64("band", "value").alias("grp"))
    shared = banded.groupBy("grp").agg(F.count("*").alias("n_members")).where("n_members > 1")
    likely = _compare(banded.join(shared, "grp"), reps.select("doc_id", "packed"), exact=False)
    families = connected_components(likely)

    # The least member is the family's name and has no row of its own.
    family = families.union(families.select("component", "component").distinct())
    family = saved(family.toDF("doc_id", "grp"), "families")
    sizes = family.groupBy("grp").agg(F.count("*").alias("n_members"))
    sets = keep_matching(texts, family.select("doc_id"), "doc_id").mapInArrow(_with_sets, "doc_id long, packed binary")
    linked = connected_components(_compare(family.join(sizes, "grp"), sets, exact=True))

    named = classes.join(linked, F.col("rep") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "rep").alias("least_id")
    )
    component = F.coalesce("least_id", "doc_id")
    return signed.join(named, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate component of every document of the ``documents`` table."""
    return near_duplicate_components(read_table(spark, base_dir, "documents"))
