"""SentencePiece encoding and decoding over a lattice of pieces.

The distinct words of the documents are encoded as a relation.  Every substring of a word is
joined with the pieces, character by character, so that only beginnings of pieces are followed.
The matches of a word are its lattice, and a fold turns that into one segmentation.  The model
at hand is a byte-pair model, whose scores are the ranks of its merges.  So the fold joins the
best neighbours until no piece spans two of them, as the model does; the path with the best sum
of scores would be another segmentation.

Each task does this for the words of its own documents, many words at a time in arrays.  All
matches of a word are found where the word is, so neither they nor any text are ever shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quarry.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"

# Text whose words are encoded together, and words whose ids a task remembers for the next ones.
# A worker takes over 20 times as much memory for it, and keeps that for whatever runs afterwards.
TEXT_BYTES = 1 << 20
REMEMBERED_WORDS = 1 << 18

# Characters in the lattices that are folded together, and the longest word among them.
LATTICE_CHARACTERS = 1 << 16
SHORT_WORD = 100

# Pieces have their space marks in front, so none spans two of these words.
_WORDS = f"{SPACE}*[^{SPACE}]+|{SPACE}+"

# Unicode characters take 21 bits; this one is none, and stands around words.
_CHARACTER_BITS = 21
_NO_CHARACTER = (1 << _CHARACTER_BITS) - 1


class Lattice:
    """Finds the pieces in words and folds them into ids.

    A character that is no piece becomes its UTF-8 bytes, whose ids start at ``first_byte``.
    """

    def __init__(self, pieces: Iterable[str], ids: Iterable[int], scores: Iterable[float], first_byte: int):
        pieces = list(pieces)
        self.first_byte = first_byte
        self.longest = max(map(len, pieces), default=1)
        # Piece 0 stands for none, and has the lowest rank.
        self.ids = np.array([0, *ids], np.int32)
        self.ranks = np.append(0, np.unique(np.array(list(scores)), return_inverse=True)[1] + 1).astype(np.int32)
        # Beginnings of pieces: one is found by the number of the one before it and its last character.
        numbers, keys = {"": 0}, []
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in numbers:
                    keys.append(numbers[piece[: end - 1]] << _CHARACTER_BITS | ord(piece[end - 1]))
                    numbers[piece[:end]] = len(keys)
        whole = np.zeros(len(keys) + 1, np.min_scalar_type(len(pieces)))
        whole[[numbers[piece] for piece in pieces]] = range(1, len(pieces) + 1)
        order = np.argsort(keys)
        self.keys = np.append(np.array(keys, np.int64)[order], np.iinfo(np.int64).max)
        self.numbers, self.whole = order + 1, whole

    def _edges(self, characters: np.ndarray) -> np.ndarray:
        """Pieces by word, start and length less one, of equally long words.

        There is a place before and after each word, and a length above the longest, without pieces.
        """
        words, size = characters.shape
        edges = np.zeros((words, size + 2, self.longest + 1), self.whole.dtype)
        flat = edges.reshape(-1, self.longest + 1)
        text = np.pad(characters.astype(np.int64), ((0, 0), (1, 1)), constant_values=_NO_CHARACTER).ravel()
        at = np.flatnonzero(text != _NO_CHARACTER)
        beginning = np.zeros(len(at), np.int64)
        for length in range(self.longest):
            wanted = beginning << _CHARACTER_BITS | text[at + length]
            place = np.searchsorted(self.keys, wanted)
            found = np.flatnonzero(self.keys[place] == wanted)
            at, beginning = at[found], self.numbers[place[found]]
            flat[at, length] = self.whole[beginning]
        return edges

    def _fold(self, edges: np.ndarray) -> np.ndarray:
        """Ends of the segments by word and start, 0 where none starts, after all merges."""
        words, width, lengths = edges.shape
        pieces, ranks = edges.ravel(), self.ranks

        def rank(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
            return ranks[pieces[(row + start) * lengths + np.minimum(end - start, lengths) - 1]]

        ends = np.tile(np.arange(1, width + 1), (words, 1))
        ends[:, -1] = width + lengths
        before = np.tile(np.arange(-1, width - 1), (words, 1)).ravel()
        best = ranks[edges[:, :, 1]]
        going, after, flat = np.arange(words), ends.ravel(), best.ravel()
        while len(going):
            first = best[going].argmax(1)
            merges = flat[going * width + first] > 0
            going, first = going[merges], first[merges]
            row = going * width
            second = after[row + first]
            end = after[row + second]
            after[row + first], after[row + second], flat[row + second] = end, 0, 0
            before[row + end] = first
            flat[row + first] = rank(row, first, after[row + end])
            left = before[row + first]
            flat[row + left] = rank(row, left, end)
        return ends

    def _fold_long(self, edges: np.ndarray) -> np.ndarray:
        """The same for one word with a heap, whose time hardly grows faster than the word."""
        width, lengths = edges.shape[1:]
        pieces, ranks = edges[0], self.ranks
        ends, before = [*range(1, width), width + lengths], list(range(-1, width - 1))
        pairs = ranks[pieces[:, 1]]
        heap = [(-int(pairs[i]), int(i), int(i) + 2) for i in np.flatnonzero(pairs)]
        heapify(heap)

        def push(start: int, end: int) -> None:
            if end - start < lengths and (rank := int(ranks[pieces[start, end - start - 1]])):
                heappush(heap, (-rank, start, end))

        while heap:
            _, first, end = heappop(heap)
            second = ends[first]
            if not second or ends[second] != end:
                continue  # one of the two has been joined to another meanwhile
            ends[first], ends[second], before[end] = end, 0, first
            push(first, ends[end])
            push(before[first], end)
        return np.array([ends])

    def _ids(self, characters: np.ndarray, edges: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Ids of each word as the bytes of 32-bit integers."""
        inner = ends[:, 1:-1]
        word, start = np.nonzero(inner)
        piece = edges[word, start + 1, inner[word, start] - start - 2]
        ids, sizes, none = self.ids[piece], np.ones(len(piece), np.int64), piece == 0
        if none.any():
            spelled = [chr(c).encode("utf-8", "replace") for c in characters[word[none], start[none]]]
            sizes[none] = [len(s) for s in spelled]
            ids, word = np.repeat(ids, sizes), np.repeat(word, sizes)
            ids[np.repeat(none, sizes)] = np.frombuffer(b"".join(spelled), np.uint8) + np.int32(self.first_byte)
        stops = (4 * np.cumsum(np.bincount(word, minlength=len(ends)))).tolist()
        joined = ids.tobytes()
        return [joined[a:b] for a, b in zip([0, *stops], stops)]

    def encode(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of distinct words, each as the bytes of 32-bit integers."""
        by_size: dict[int, list[str]] = {}
        for word in words:
            by_size.setdefault(len(word), []).append(word)
        found = {"": b""} if by_size.pop(0, None) else {}
        for size, group in by_size.items():
            step = max(1, LATTICE_CHARACTERS // size) if size <= SHORT_WORD else 1
            for i in range(0, len(group), step):
                some = group[i : i + step]
                text = "".join(some).encode("utf-32-le", "surrogatepass")
                characters = np.frombuffer(text, np.uint32).reshape(-1, size)
                edges = self._edges(characters)
                ends = self._fold(edges) if size <= SHORT_WORD else self._fold_long(edges)
                found.update(zip(some, self._ids(characters, edges, ends)))
        return found


class PieceTable:
    """Pieces of a byte-pair SentencePiece model without further normalization."""

    def __init__(self, model_proto: bytes):
        model = SentencePieceProcessor(model_proto=model_proto)
        every = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in every]
        self.ids = {
            model.id_to_piece(i): i for i in every if not special[i] and not model.is_byte(i)
        }
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.first_byte = model.piece_to_id("<0x00>")
        self.bytes = [
            bytes([i - self.first_byte]) if model.is_byte(i)
            else b"" if special[i]
            else model.id_to_piece(i).replace(SPACE, " ").encode()
            for i in every
        ]

    def rows(self, spark: SparkSession) -> DataFrame:
        """The table as ``piece``, ``id`` and ``score``."""
        rows = [(piece, i, self.scores[piece]) for piece, i in self.ids.items()]
        return spark.createDataFrame(rows, "piece string, id int, score double")

    def lattice(self) -> Lattice:
        return Lattice(self.ids, self.ids.values(), self.scores.values(), self.first_byte)

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word; characters that are no piece become their UTF-8 bytes."""
        return _unpacked(self.lattice().encode([word])[word]).tolist()

    def decode(self, ids: list[int]) -> str:
        """Text of a list of ids; the space that encoding puts in front is removed."""
        return b"".join([self.bytes[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")


def _unpacked(ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, np.int32)


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))


def encode_words(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """``word`` and ``ids`` of the distinct words of a one-column table.

    ``pieces`` has ``piece``, ``id`` and ``score``, and is sent to every task: its size is
    that of the model.  Words that consist of pieces are returned; others, which need single
    bytes, are left out.
    """
    # Bytes get ids below 0 here, by which such words are known.
    lattice = Lattice(*pieces.select("piece", "id", "score").toArrow().to_pydict().values(), first_byte=-256)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {word: _unpacked(ids) for word, ids in lattice.encode(batch[0].drop_null().to_pylist()).items()}
            found = {word: ids for word, ids in found.items() if (ids >= 0).all()}
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), _lists([*found.values()])], names=["word", "ids"])

    return words.mapInArrow(encode, "word string, ids array<int>")


@lru_cache(1)
def _task_table(model_proto: bytes) -> tuple[PieceTable, Lattice, dict[str, bytes]]:
    """The table, its lattice and the ids of words met so far, which stay with a Python worker."""
    table = PieceTable(model_proto)
    return table, table.lattice(), {}


def _by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about ``TEXT_BYTES`` of text."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // TEXT_BYTES)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        yield batch.slice(start, end - start)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` (text of the ids) of every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``.  A null or empty text has no ids.  Ids are
    those of the SentencePiece library.  The decoded text equals the text unless this
    holds the space mark U+2581 itself, which becomes a space.  Each row is encoded
    alone, so nulls and repeats in ``doc_id`` are fine.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, lattice, known = _task_table(model)
        split = re.compile(_WORDS).findall
        for batch in (part for whole in batches for part in _by_size(whole)):
            texts = batch["text"].to_pylist()
            words = [split(SPACE + text.replace(" ", SPACE)) if text else () for text in texts]
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            known.update(lattice.encode(set().union(*words).difference(known)))
            ids = [_unpacked(b"".join([known[word] for word in row])) for row in words]
            decoded = [None if text is None else table.decode(own.tolist()) for text, own in zip(texts, ids)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], _lists(ids), pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, decoded string"
    )


def default_model_file() -> str:
    """The model in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_pieces(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document of the ``documents`` table, and a digest of their text."""
    encoded = encode_documents(read_table(spark, base_dir, "documents"), model_file or default_model_file())
    return encoded.select(
        "doc_id", F.size("ids").alias("n_pieces"), "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )
