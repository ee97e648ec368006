"""Byte-pair encoding and decoding with words cut where no token can lie.

Two neighbouring bytes that stand together in no token of the vocabulary are never merged.
Between them is a forced boundary: what stands left and right of it is encoded independently, and
the ids are concatenated.  The short fragments recur far more often than whole words, and a very
long word costs no more than its fragments.

The operator takes a file of the tokenizers library that holds a byte-level byte-pair model with or
without a word-end suffix.  Normalising and finding words are left to the library's own parts, except in Latin
text, where the file's word pattern gives the same words faster.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"

# Words and fragments that a Python worker remembers, and the longest that it does.
CACHED = 1 << 18
CACHED_LENGTH = 64

# Documents in a batch that goes back to Spark.
BATCH_DOCS = 256


def pairs_inside_tokens(tokens: list[str], suffix: str) -> tuple[set[str], set[str]]:
    """Neighbouring symbols of all tokens: those before a word's last symbol, and those with it."""
    inside, at_end = set(), set()
    for token in tokens:
        inside.update(map("".join, zip(token, token[1:])))
        if suffix and token.endswith(suffix):
            at_end.add(token[: -len(suffix)][-2:])
    return inside, at_end if suffix else inside


def fragments(word: str, inside: set[str], at_end: set[str]) -> list[str]:
    """``word`` cut at its forced boundaries."""
    cuts = [i for i in range(1, len(word) - 1) if word[i - 1 : i + 1] not in inside]
    if len(word) > 1 and word[-2:] not in at_end:
        cuts.append(len(word) - 1)
    return [word[start:end] for start, end in zip([0, *cuts], [*cuts, len(word)])]


def _byte_symbols() -> dict[int, str]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + i) for i, byte in enumerate(others)}


def _latin_words(spec: dict) -> Callable[[str], list[str]] | None:
    """Words of a Latin text, if the file composes, lowers and then finds words by a pattern; else None.

    Latin letters have had the same properties in all versions of Unicode, so the pattern finds here what it
    finds in the library.
    """
    steps = [step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])]
    parts = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    if steps != ["NFC", "Replace", "Lowercase"] or [part["type"] for part in parts] != ["Split", "ByteLevel"]:
        return None
    split, to_bytes = parts
    if split["behavior"] != "Removed" or not split["invert"] or to_bytes["use_regex"] or to_bytes["add_prefix_space"]:
        return None
    pattern, symbols = regex.compile(split["pattern"]["Regex"]), _byte_symbols()

    def words(text: str) -> list[str]:
        found = pattern.findall(text.lower())
        return found if text.isascii() else [w.encode().decode("latin-1").translate(symbols) for w in found]

    return words


# Text that lowering and composing leave alone but for its capitals: printable ASCII and Latin letters.
_LATIN = re.compile(r"[!-~\u00c0-\u012f\u0132-\u017f]*")


@lru_cache(1)
def _text_encoder(tokenizer: str) -> Callable[[str], bytes]:
    """Function from a text to its ids as little-endian 32-bit integers; it stays with a Python worker."""
    spec = json.loads(tokenizer)
    suffix = spec["model"]["end_of_word_suffix"] or ""
    inside, at_end = pairs_inside_tokens(list(spec["model"]["vocab"]), suffix)
    library = Tokenizer.from_str(tokenizer)
    normalizer, splitter, last_model = library.normalizer, library.pre_tokenizer, library.model
    # Fragments before the last one of a word end without the suffix.
    spec["model"]["end_of_word_suffix"] = None
    inner_model = Tokenizer.from_str(json.dumps(spec)).model if suffix else last_model
    added = {token.content: i for i, token in library.get_added_tokens_decoder().items()}
    # The longest of those that start at a place counts, as in the library.
    borders = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})") if added else None

    def plain_fragment(fragment: str, last: bool) -> bytes:
        model = last_model if last else inner_model
        return array("I", [token.id for token in model.tokenize(fragment)]).tobytes()

    cached_fragment = lru_cache(CACHED)(plain_fragment)

    latin_words = _latin_words(spec)

    def words_of(text: str) -> list[str]:
        if latin_words and _LATIN.fullmatch(text):
            return latin_words(text)
        return [word for word, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]

    def plain_word(text: str) -> bytes:
        ids = []
        for word in words_of(text):
            parts = fragments(word, inside, at_end)
            for i, part in enumerate(parts, 1):
                encode = cached_fragment if len(part) <= CACHED_LENGTH else plain_fragment
                ids.append(encode(part, i == len(parts)))
        return b"".join(ids)

    cached_word = lru_cache(CACHED)(plain_word)

    def text_ids(text: str) -> bytes:
        ids = []
        for i, section in enumerate(borders.split(text) if borders else [text]):
            if i % 2:  # every second section is an added token
                ids.append(np.array([added[section]], "<u4").tobytes())
                continue
            words = section.replace("\n", " ").split(" ")
            if max(map(len, words)) <= CACHED_LENGTH:
                ids += map(cached_word, words)
            else:
                ids += [cached_word(word) if len(word) <= CACHED_LENGTH else plain_word(word) for word in words]
        return b"".join(ids)

    return text_ids


def _check_supported(tokenizer: str) -> None:
    spec = json.loads(tokenizer)
    model = spec["model"]
    if model["type"] != "BPE" or model["dropout"] or model["continuing_subword_prefix"] or model["ignore_merges"]:
        raise ValueError("only plain byte-pair models can be cut at forced boundaries")
    if any(token["normalized"] or token["single_word"] for token in spec["added_tokens"]):
        raise ValueError("added tokens must be found in the text as it is")


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of the ``text`` of every row: ``doc_id`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the same as from the library without special
    tokens of its own, truncation or padding.  A null or empty text has no ids.  Rows are judged one by one,
    so repeated rows and null ``doc_id`` stay; other columns are not read.  White space must separate words in
    the tokenizer, that is, no token holds a space between other characters.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    _check_supported(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_ids = _text_encoder(tokenizer)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_DOCS):
                part = batch.slice(start, BATCH_DOCS)
                ids = pa.array([text_ids(text or "") for text in part[1].to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([part[0], ids], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids binary"
    )


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``ids`` as the library gives it, special tokens included.

    Without a decoder in the tokenizer's file that text is the tokens with a space between them.  Null
    ``ids`` give an empty text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    joined = json.loads(tokenizer)["decoder"] is None

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = Tokenizer.from_str(tokenizer)
        tokens = {i: token for token, i in library.get_vocab(with_added_tokens=True).items()}
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_DOCS):
                part = batch.slice(start, BATCH_DOCS)
                ids = [np.frombuffer(x or b"", "<u4").tolist() for x in part["ids"].to_pylist()]
                if joined:
                    texts = [" ".join(map(tokens.__getitem__, x)) for x in ids]
                else:
                    texts = [library.decode(x, skip_special_tokens=False) for x in ids]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=names)

    kept = encoded.drop("decoded")
    names = [*kept.columns, "decoded"]
    return kept.mapInArrow(decode, kept.withColumn("decoded", F.lit("")).schema)


def document_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of the token ids of every document of ``documents``, and the digest of their text.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoded = encode_texts(read_table(spark, base_dir, "documents"), tokenizer_file)
    return decode_ids(encoded, tokenizer_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
