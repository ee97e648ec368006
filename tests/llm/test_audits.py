"""Filter audits, source divergence and forced-boundary encoding against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import filter_interactions, source_divergence
from quarry.llm.forced_boundary_bpe import TOKENIZER_FILE, decode_ids, document_round_trip, encode_texts
from quarry.sources.tables import read_table

DOCS = "doc_id long, text string, lang string, source string"


def _documents(spark, base_dir: str) -> list:
    return read_table(spark, base_dir, "documents").select("doc_id", "text", "lang", "source").collect()


# Filter audit.


def _plain_audit(docs: list, good: set, toxic: set) -> set[tuple]:
    first, failed = {}, []
    for doc_id, text, *_ in docs:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, lang, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        flags = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < doc_id,
        }
        failed.append((lang or "", {name for name, fails in flags.items() if fails}, doc_id))
    out, shapley = {}, Counter()
    for order in permutations("ABCDE"):
        for part, fails, doc_id in failed:
            gone = False
            for step, name in enumerate(order, 1):
                row = out.setdefault((part, "".join(order), step), [0] * 6)
                here = name in fails
                removed = here and not gone
                row[0] += not here and not gone
                row[1] += removed
                row[2] += here and gone
                row[3] += fails == {name}
                row[4] += removed and doc_id in good
                row[5] += removed and doc_id in toxic
                shapley[part, name] += removed
                gone |= here
    return {(*key, *row, shapley[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_filter_audit_equals_a_plain_version(spark, odd_dir):
    labels = read_table(spark, odd_dir, "labels").collect()
    expected = _plain_audit(
        _documents(spark, odd_dir),
        {row.doc_id for row in labels if row.quality == 1},
        {row.doc_id for row in labels if row.toxic == 1},
    )
    found = [tuple(row) for row in filter_interactions.document_filter_audit(spark, odd_dir).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_shards_share_one_dictionary(spark, monkeypatch):
    monkeypatch.setattr(filter_interactions, "SHARD_ENTRIES", 3)
    texts = ["a b a", None, "", "b c  b b", "c a b d", "d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3, "doc_id")
    matrix, dictionary = filter_interactions.term_matrix(docs.select(F.struct("doc_id").alias("doc"), "text"))
    word = {term: word for word, term in dictionary.collect()}
    assert sorted(word.values()) == ["a", "b", "b c", "c", "d"]
    found = {}
    for shard in matrix.collect():
        ends = np.cumsum(np.frombuffer(shard.sizes, "<i4"))
        columns, counts = np.frombuffer(shard.columns, "<i8"), np.frombuffer(shard["counts"], "<i4")
        for doc, start, end in zip(shard.docs, [0, *ends], ends):
            found[doc.doc_id] = {word[c]: int(n) for c, n in zip(columns[start:end], counts[start:end])}
    assert found == {i: dict(Counter(re.findall("[^ ]+", text or ""))) for i, text in enumerate(texts)}


def test_filter_flags_of_odd_rows(spark):
    long = " ".join(map(str, range(200_000)))
    rows = [(1, "x", None, None), (1, "x", "en", "s"), (2, "x", "en", "s"), (None, "x", "en", "s"), (3, long, "en", "s")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("digest", F.lit(0)).withColumn("A", F.lit(0))
    found = filter_interactions.failed_filters(docs).collect()
    assert Counter((row.doc_id, row.part, row.A, row.E) for row in found) == Counter(
        [(1, "", True, False), (1, "en", True, False), (2, "en", True, True), (None, "en", True, False), (3, "en", False, False)]
    )
    empty = filter_interactions.failed_filters(docs.limit(0)).withColumns({"good": F.lit(None), "toxic": F.lit(None)})
    assert filter_interactions.audit_filters(empty, "ABCDE").count() == 0


# Source divergence.


def _plain_divergence(docs: list, min_docs: int, top: int) -> set[tuple]:
    counts, spread, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in docs:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in found]
        counts[lang or "", source or ""].update(terms)
        spread[lang or ""].update(set(terms))
        groups[lang or ""].add(source or "")
    out = set()
    for lang, sources in groups.items():
        kept = [term for term, n in spread[lang].items() if n >= min_docs]
        whole = sum((counts[lang, source] for source in sources), Counter())

        def shares(count):
            total = sum(count[term] for term in kept) + 2 * len(kept)
            return {term: 1 + 10**9 * (count[term] + 2) // total for term in kept}

        p, q = {source: shares(counts[lang, source]) for source in sources}, shares(whole)

        def apart(a, b):
            return (a - b) ** 2 // (a + b)

        for source in sources:
            pairs = [(other, sum(apart(p[source][t], p[other][t]) for t in kept)) for other in sources - {source}]
            more = [t for t in kept if counts[lang, source][t] and p[source][t] > q[t]]
            terms = [(t, apart(p[source][t], q[t])) for t in more]
            for part, items in ("pair", pairs), ("term", terms):
                items.sort(key=lambda item: (-item[1], item[0].encode()))
                last = top if part == "term" else len(items)
                out |= {(lang, source, part, *item, rank) for rank, item in enumerate(items[:last], 1)}
    return out


def test_divergence_equals_a_plain_version(spark, odd_dir):
    expected = _plain_divergence(_documents(spark, odd_dir), 10, 10)
    found = [tuple(row) for row in source_divergence.document_source_divergence(spark, odd_dir).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_divergence_of_odd_rows(spark):
    # Made up: repeated rows, nulls, a very long word and a language without kept words.
    rows = [
        (1, "B b a Écl", "en", "s"), (1, "B b a Écl", "en", "s"), (2, "é É a-a", "en", None), (3, None, "en", ""),
        (4, "b" * 100_000, "en", "t"), (5, "1 2 3", None, "s"), (6, None, None, "t"), (7, "x", "fr", "s"),
    ]
    docs = spark.createDataFrame(rows, DOCS).withColumn("term", F.lit(0)).withColumn("n", F.lit(0))
    found = [tuple(row) for row in source_divergence.source_divergence(docs, min_docs=2, top=1).collect()]
    assert len(found) == len(set(found)) and set(found) == _plain_divergence(rows, 2, 1)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_skyband_keeps_all_that_few_dominate(monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK", 7)
    random = np.random.default_rng(1)
    high, low = random.integers(0, 9, (2, 300))
    early = random.permutation(300)
    dominators = [np.sum((high >= high[i]) & (low <= low[i]) & (early < early[i])) for i in range(300)]
    expected = np.flatnonzero(np.array(dominators) < 3)
    assert sorted(source_divergence.skyband(high, low, early, 3)) == expected.tolist()


def test_shares_are_exact_for_large_counts():
    count, total, terms = 4 * 10**15 + 7, 8 * 10**15 + 1, 12345
    found = source_divergence._shares(np.array([count]), np.array([total]), np.array([terms]))
    assert found.tolist() == [1 + 10**9 * (count + 2) // (total + 2 * terms)]


# Encoding at forced boundaries.


@pytest.fixture(scope="module")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


# Made up: odd white space, special strings, scripts and long words.
ODD_TEXTS = [
    "ÀÉÎ Ÿŀ ĲŒ ſŉ ǅ ª º µ ß ½ ×÷ ŠĪ,ñ",
    None, "", " ", "\n\n", "a", "It's WE'LL they'd 'S '", "x<|endoftext|>y <|startoftext|><|endoftext|>", "<|endoftext",
    "é ́e Ǻ ẛ̣", "Straße ΟΔΟΣ İstanbul ǅ", "日本語テキスト 한국어 ไทย 🤷🏽‍♀️", "tab\there\x0b\x1c\x85 z q",
    "zqxjkvbzzqqxxjj 1234567 ...!!??--__", "a</w>b </w> w>", "ab" * 30_000, "é" * 5_000 + "q" * 5_000, "\x00\x7f�",
]


def test_ids_and_text_equal_the_library(spark, tokenizer_dir, sf_small):
    path = os.path.join(tokenizer_dir, TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    texts = ODD_TEXTS + [row.text for row in read_table(spark, sf_small, "documents").select("text").limit(300).collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit(1))
    found = {row.doc_id: row for row in decode_ids(encode_texts(docs, path), path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids, repr(text)[:80]
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_round_trip_digests(spark, tokenizer_dir, odd_dir):
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, TOKENIZER_FILE))
    found = {tuple(row) for row in document_round_trip(spark, odd_dir).collect()}
    expected = set()
    for doc_id, text, *_ in _documents(spark, odd_dir):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), decoded.encode())]
        expected.add((doc_id, len(ids), *digests))
    assert found == expected


def test_encoding_an_empty_table(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, TOKENIZER_FILE)
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(docs, path), path).count() == 0
