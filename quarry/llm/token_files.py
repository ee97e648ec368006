"""Token-id files, compressed by a range asymmetric numeral system.

A dataset is a folder with two Parquet tables:

* ``frequencies``: the shared table of ``token`` and ``frequency``, whose sum is
  ``2 ** SCALE_BITS``;
* ``blocks``: one row per block of whole documents, in folders ``part=N``.  Parts, and
  the blocks of a part by ``start``, follow the order of ``doc_id``.

A block's ids are dealt over ``LANES`` interleaved coders that share one stream of
32-bit words.  Every ``CHECKPOINT_STEPS`` steps the state of all lanes and the place in
the stream are recorded, so a reader can start at any checkpoint.  A CRC-32 of the
ids guards each block.  Blocks need only the frequency table, so they are written and
read in parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.storage import saved
from quarry.session import work_dir
from quarry.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

SCALE_BITS = 20
LANES = 1024
CHECKPOINT_STEPS = 128
BLOCK_TOKENS = 1 << 18
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)  # not below SCALE_BITS, so a step moves one word at most
_SCALE = np.uint64(SCALE_BITS)

# Pieces, and words within them, whose ids a task remembers.
CACHED_PIECES = 1 << 18

# Text that is cut into pieces at once.
SLICE_BYTES = 1 << 22

# White space as the tokenizer sees it; it never joins text across these borders.
_SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = re.compile(rf" ?[^{_SPACES}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")

# A space that does not begin a word, so its text cannot be cut before every space.
_LOOSE_SPACE = rf" [{_SPACES}]| \z|\x00"

# How the tokenizer splits a piece of printable ASCII, line feeds and Latin letters into words.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_PLAIN = re.compile(rf"[\n -~{_LETTERS}]*")
_WORDS = re.compile(
    rf"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTERS}]+| ?[0-9]+| ?[^{_LETTERS}0-9 \n]+|[ \n]+(?![^ \n])|[ \n]+"
)

# How it writes bytes in words: printable ones as they are, others as characters from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_CHARS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_SPACE = chr(_BYTE_CHARS[0x20])


class Coder:
    """Interleaved coder over a shared frequency table."""

    def __init__(self, tokens: np.ndarray, frequencies: np.ndarray):
        order = np.argsort(tokens)
        tokens, frequencies = tokens[order], frequencies[order].astype(np.uint64)
        size = int(tokens[-1]) + 1 if len(tokens) else 0
        self.frequency = np.zeros(size, np.uint64)
        self.frequency[tokens] = frequencies
        self.first = np.zeros(size, np.uint64)
        self.first[tokens] = np.cumsum(frequencies) - frequencies
        self.token = np.repeat(tokens.astype(np.min_scalar_type(size)), frequencies.astype(np.int64))

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
        """Stream, and the places and lane states of its checkpoints."""
        states = np.full(LANES, _LOW)
        words, saved_at, saved_states = [], [], []
        steps = -(-len(ids) // LANES)
        frequencies, firsts = self.frequency.take(ids), self.first.take(ids)
        limits, gaps = frequencies << (np.uint64(63) - _SCALE), np.uint64(1 << SCALE_BITS) - frequencies
        for step in range(steps - 1, -1, -1):
            own = slice(step * LANES, (step + 1) * LANES)
            frequency = frequencies[own]
            state = states[: len(frequency)]
            full = np.flatnonzero(state >= limits[own])
            moved = state.take(full)
            words.append(moved.astype("<u4"))  # the lower half
            state[full] = moved >> _WORD
            # The quotient moves up by SCALE_BITS, and the remainder stays.
            state += state // frequency * gaps[own] + firsts[own]
            if step % CHECKPOINT_STEPS == 0:
                saved_at.append(len(words))
                saved_states.append(states.copy())
        sizes = np.array([len(w) for w in reversed(words)], np.int64)
        before = np.append(0, np.cumsum(sizes))
        places = [before[steps - count] for count in reversed(saved_at)]
        stream = np.concatenate(words[::-1]) if words else np.empty(0, "<u4")
        return (
            stream.tobytes(),
            np.array(places, "<i8").tobytes(),
            np.concatenate(saved_states[::-1]).astype("<u8").tobytes() if saved_states else b"",
        )

    def decode(self, stream: bytes, places: bytes, states: bytes, size: int, checkpoint: int = 0) -> np.ndarray:
        """Ids of a block of ``size`` ids, from the given checkpoint to the end."""
        words = np.frombuffer(stream, "<u4").astype(np.uint64)
        out = np.empty(size, np.int64)
        start = checkpoint * CHECKPOINT_STEPS
        if start * LANES >= size:
            return out[size:]
        at = int(np.frombuffer(places, "<i8")[checkpoint])
        states = np.frombuffer(states, "<u8").reshape(-1, LANES)[checkpoint].copy()
        mask = np.uint64((1 << SCALE_BITS) - 1)
        for step in range(start, -(-size // LANES)):
            own = out[step * LANES : (step + 1) * LANES]
            state = states[: len(own)]
            slot = state & mask
            own[:] = self.token.take(slot.view(np.int64))
            state = self.frequency.take(own) * (state >> _SCALE) + slot - self.first.take(own)
            empty = np.flatnonzero(state < _LOW)
            state[empty] = state.take(empty) << _WORD | words[at : at + len(empty)]
            at += len(empty)
            states[: len(own)] = state
        return out[start * LANES :]


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Positive counts scaled to the sum ``2 ** SCALE_BITS``, each at least 1."""
    total = 1 << SCALE_BITS
    scaled = np.maximum(1, (counts.astype(float) * (total - len(counts)) / counts.sum()).astype(np.int64))
    scaled[np.argmax(scaled)] += total - scaled.sum()
    return scaled


@lru_cache(1)
def _text_encoder(tokenizer: str) -> Callable[[pa.Array], list[bytes]]:
    """Function from texts to their ids as little-endian 32-bit integers.

    It stays with a Python worker, and so does its cache of pieces.  Added tokens, such as
    special ones, have ids of their own wherever their strings occur, also across pieces.
    """
    model = Tokenizer.from_str(tokenizer)
    added = [token.content for token in model.get_added_tokens_decoder().values()]
    # The longest of those that start at a place counts, as in the tokenizer.
    borders = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})") if added else None

    words = model.model

    @lru_cache(CACHED_PIECES)
    def word_ids(word: str) -> bytes:
        if word.isascii() and word.isprintable():
            chars = word.replace(" ", _SPACE)
        else:
            chars = word.encode().decode("latin-1").translate(_BYTE_CHARS)
        return array("I", [token.id for token in words.tokenize(chars)]).tobytes()

    @lru_cache(CACHED_PIECES)
    def piece_ids(piece: str) -> bytes:
        if piece[:1] == " " and piece[1:].isalpha() and piece.isascii():
            return word_ids(piece)
        if _PLAIN.fullmatch(piece):
            return b"".join(map(word_ids, _WORDS.findall(piece)))
        return array("I", model.encode(piece, add_special_tokens=False).ids).tobytes()

    def text_ids(text: str) -> bytes:
        ids = []
        for i, part in enumerate(borders.split(text) if borders else [text]):
            if i % 2:  # every second part is an added token
                ids.append(array("I", [model.token_to_id(part)]).tobytes())
            else:
                ids += map(piece_ids, _PIECES.findall(part))
        return b"".join(ids)

    def spaced_ids(texts: pa.Array) -> Iterator[bytes]:
        """Ids of texts that can be cut before every space; each distinct piece is looked up once."""
        pieces = pc.split_pattern(pc.replace_substring(texts, " ", "\0 "), "\0")
        coded = pieces.flatten().dictionary_encode()
        found = list(map(piece_ids, coded.dictionary.to_numpy(zero_copy_only=False)))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        firsts = np.cumsum(sizes) - sizes
        places = coded.indices.to_numpy()
        own = sizes[places]
        ends = np.append(0, np.cumsum(own))
        at = np.repeat(firsts[places] - ends[:-1], own)
        at += np.arange(len(at))
        ids = np.frombuffer(b"".join(found), "<u4").take(at)
        borders = ends[np.append(0, np.cumsum(pieces.value_lengths().to_numpy()))].tolist()
        return (ids[start:end].tobytes() for start, end in zip(borders, borders[1:]))

    def encode(texts: pa.Array) -> list[bytes]:
        loose = pc.match_substring_regex(texts, _LOOSE_SPACE)
        for token in added:
            loose = pc.or_(loose, pc.match_substring(texts, token))
        spaced = spaced_ids(texts.filter(pc.invert(loose)))
        others = map(text_ids, texts.filter(loose).to_pylist())
        return [next(others if x else spaced) for x in loose.to_pylist()]

    return encode


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Parts of an array of texts, each of about ``SLICE_BYTES`` or one longer text."""
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // SLICE_BYTES
    borders = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return (texts[start:end] for start, end in zip(borders, borders[1:]))


def _tokenize(tokenizer: str):
    """Chunks of whole documents with their ids, in the order of the partition."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _text_encoder(tokenizer)
        end = np.array([END_ID], "<u4").tobytes()
        part, before = TaskContext.get().partitionId(), 0
        doc_ids, ids = [], []

        def chunk() -> pa.RecordBatch:
            joined = b"".join(ids)
            counts = np.bincount(np.frombuffer(joined, "<u4"))
            tokens = np.flatnonzero(counts)
            row = {
                "part": part,
                "before": before,
                "doc_ids": doc_ids,
                "lengths": [len(x) // 4 for x in ids],
                "ids": joined,
                "tokens": tokens,
                "counts": counts[tokens],
            }
            return pa.RecordBatch.from_pylist([row], _CHUNK)

        size = 0
        for batch in batches:
            encoded = chain.from_iterable(map(encode, _slices(batch[1].fill_null(""))))
            for doc_id, own in zip(batch[0].to_pylist(), encoded):
                doc_ids.append(doc_id)
                ids.append(own + end)
                size += len(ids[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield chunk()
                    before += size
                    doc_ids, ids, size = [], [], 0
        if doc_ids:
            yield chunk()

    return tokenize


_CHUNK = pa.schema(
    [
        ("part", pa.int32()),
        ("before", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int32())),
        ("ids", pa.binary()),
        ("tokens", pa.list_(pa.int32())),
        ("counts", pa.list_(pa.int32())),
    ]
)
_CHUNK_COLUMNS = (
    "part int, before long, doc_ids array<long>, lengths array<int>, ids binary, tokens array<int>, counts array<int>"
)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Write the token ids of ``docs`` (``doc_id``, ``text``) as a dataset at ``path``.

    Documents are in ascending order of ``doc_id``, null first, and each ends with
    ``END_ID``.  A null text is an empty one.  Rows that repeat a ``doc_id`` stand next
    to each other.  ``path`` must not exist.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").orderBy("doc_id")
    chunks = saved(ordered.mapInArrow(_tokenize(tokenizer), _CHUNK_COLUMNS), "token-chunks")
    counts = chunks.select(F.inline(F.arrays_zip("tokens", "counts"))).groupBy("tokens").agg(F.sum("counts"))
    counted = np.array(counts.collect(), np.int64).reshape(-1, 2)  # a row per token of the vocabulary at most
    tokens = counted[:, 0]
    frequencies = scaled_frequencies(counted[:, 1]) if len(tokens) else tokens
    table = list(zip(tokens.tolist(), frequencies.tolist()))
    spark.createDataFrame(table, "token long, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")

    sizes = chunks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda s, x: s + x)))
    starts, total = {}, 0
    for part, size in sorted(sizes.collect()):  # a row per partition
        starts[part] = total
        total += size

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(tokens, frequencies)
        for batch in batches:
            for row in batch.to_pylist():
                stream, places, states = coder.encode(np.frombuffer(row["ids"], "<u4").astype(np.int64))
                block = {
                    "part": row["part"],
                    "start": starts[row["part"]] + row["before"],
                    "doc_ids": row["doc_ids"],
                    "lengths": row["lengths"],
                    "crc32": zlib.crc32(row["ids"]),
                    "stream": stream,
                    "places": places,
                    "states": states,
                }
                yield pa.RecordBatch.from_pylist([block], _BLOCK)

    blocks = chunks.drop("tokens", "counts").mapInArrow(encode, _BLOCK_COLUMNS)
    blocks.sortWithinPartitions("part", "start").write.partitionBy("part").option("compression", "none").parquet(
        f"{path}/blocks"
    )


_BLOCK = pa.schema(
    [
        ("part", pa.int32()),
        ("start", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int32())),
        ("crc32", pa.int64()),
        ("stream", pa.binary()),
        ("places", pa.binary()),
        ("states", pa.binary()),
    ]
)
_BLOCK_COLUMNS = (
    "part int, start long, doc_ids array<long>, lengths array<int>, crc32 long, "
    "stream binary, places binary, states binary"
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a dataset: ``doc_id``, ``start`` (ids before it) and ``ids``.

    ``ids`` holds little-endian 32-bit integers.  A block whose checksum does not hold
    stops the job.
    """
    table = np.array(spark.read.parquet(f"{path}/frequencies").collect(), np.int64).reshape(-1, 2)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(table[:, 0], table[:, 1])
        for batch in batches:
            for b in batch.to_pylist():
                ends = np.cumsum(b["lengths"])
                ids = coder.decode(b["stream"], b["places"], b["states"], int(ends[-1])).astype("<u4").tobytes()
                if zlib.crc32(ids) != b["crc32"]:
                    raise ValueError(f"wrong checksum in the block that starts at token {b['start']}")
                starts = ends - b["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(b["doc_ids"], pa.int64()),
                        pa.array(starts + b["start"], pa.int64()),
                        pa.array([ids[4 * s : 4 * e] for s, e in zip(starts, ends)], pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    blocks = spark.read.schema(_BLOCK_COLUMNS).parquet(f"{path}/blocks")
    return blocks.mapInArrow(decode, "doc_id long, start long, ids binary")


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of the token ids of every document of ``documents``.

    The ids are written as a dataset in the shared work folder and read back from it.
    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = work_dir(spark, "token-files")
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer_file)
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
