"""Token files, pieces, the source mix and the pipeline."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import sentencepiece_lattice, source_mixing, token_files
from quarry.session import work_dir

# Made up: odd white space, special strings, scripts and long words.
TEXTS = [
    None, "", " ", "Hello  world", "a\n\n b\t c ", "it's <|endoftext|> 12ab", "a  <|endoftext|><|endoftext|>\n b<|endoftext|", "x\u00a0y\u3000 z", "naïve 日本語 😀", "\x00a",
    "▁", "ab" * 3000, "the cat and the hat " * 40,
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows[::-1], "doc_id long, text string, start string")


def test_coder_round_trip_from_every_checkpoint():
    rng = np.random.default_rng(3)
    for size in (1, 1023, 1024, 300_000):
        ids = np.minimum(rng.geometric(0.01, size), 5000)
        tokens, counts = np.unique(ids, return_counts=True)
        coder = token_files.Coder(tokens, token_files.scaled_frequencies(counts))
        coded = coder.encode(ids)
        for checkpoint in range(len(coded[1]) // 8):
            start = checkpoint * token_files.CHECKPOINT_STEPS * token_files.LANES
            assert (coder.decode(*coded, size, checkpoint) == ids[start:]).all()


def test_token_files_hold_the_tokenizers_ids(spark, texts):
    path = work_dir(spark, "test-token-files")
    file = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    token_files.write_token_files(texts, path, file)
    tokenizer = Tokenizer.from_file(file)
    found = {r.doc_id: (r.start, bytes(r.ids)) for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID], "<u4")
        assert found[i] == (start, ids.tobytes())
        assert zlib.crc32(found[i][1]) == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_texts_encoded_together_have_the_tokenizers_ids(monkeypatch):
    monkeypatch.setattr(token_files, "SLICE_BYTES", 1 << 12)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    # Made up: words, signs and white space in any order.
    parts = [
        " the", " x", " é", " ", "  ", "\n", "\t", "\r\n", "\x00", "\x1c", "\x7f", "\x85", "\xa0", "\xad", "a", "Z", "ß", "×", "ɏ", "ɐ",
        "µ", "²", "12", "It's", "'ll", "'", ".", ",", "_", "—", "日本", "<|endoftext|>",
    ]
    rng = random.Random(4)
    made = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(5000)] + ["the cat's " * 2000 + "end"]
    encode, model = token_files._text_encoder(tokenizer), Tokenizer.from_str(tokenizer)
    slices = list(token_files._slices(pa.array(made)))
    assert len(slices) > 5
    found = [ids for part in slices for ids in encode(part)]
    assert found == [np.array(model.encode(text, add_special_tokens=False).ids, "<u4").tobytes() for text in made]


def test_pieces_are_the_librarys(spark, texts):
    file = sentencepiece_lattice.default_model_file()
    model = SentencePieceProcessor(model_file=file)
    for row in sentencepiece_lattice.encode_documents(texts, file).collect():
        text = TEXTS[row.doc_id]
        assert row.ids == model.encode(text or "")
        assert row.decoded == (text if text is None else text.replace("▁", " ") if text != "▁" else row.decoded)


def test_relational_words_are_the_librarys(spark):
    file = sentencepiece_lattice.default_model_file()
    with open(file, "rb") as f:
        table = sentencepiece_lattice.PieceTable(f.read())
    words = ["▁the", "▁representation", "▁▁▁x", "ing", "▁unbelievably"]
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    found = {r.word: r.ids for r in sentencepiece_lattice.encode_words(frame, table.rows(spark)).collect()}
    assert found == {w: table.encode_word(w) for w in words}


def test_a_worker_encodes_little_text_at_a_time():
    # Made-up documents of 2,000 characters each, 10 MB in all.
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(5000)), "text": ["some words " * 182] * 5000})
    parts = list(sentencepiece_lattice._by_size(batch))
    assert max(sum(map(len, part["text"].to_pylist())) for part in parts) < 2 << 20
    assert pa.Table.from_batches(parts) == pa.Table.from_batches([batch])


def test_words_of_any_length_pass_the_lattice(spark):
    file = sentencepiece_lattice.default_model_file()
    model = SentencePieceProcessor(model_file=file)
    with open(file, "rb") as f:
        table = sentencepiece_lattice.PieceTable(f.read())
    # Made-up words, on both sides of the length from which a heap folds them.
    letters = np.random.default_rng(5).choice(list("eeettaaoinnshrdé"), 4000)
    short = sentencepiece_lattice.SHORT_WORD
    sizes = [1, 2, 3, 23, 24, 25, short - 2, short - 1, short, 254, 255, 256, 4000]
    words = ["▁" + "".join(letters[:size]) for size in sizes]
    expected = {word: model.encode(word[1:]) for word in words}
    frame = spark.createDataFrame([(word,) for word in [*words, "▁\x00😀"]], "word string")
    assert {r.word: r.ids for r in sentencepiece_lattice.encode_words(frame, table.rows(spark)).collect()} == expected
    assert {word: table.encode_word(word) for word in words} == expected
    assert table.encode_word("▁a\x00😀") == model.encode("a\x00😀")


def test_mix_meets_its_targets(spark):
    rows = [(i, f"s{i % 4}" if i % 4 else None, "w " * (1 + i % 7)) for i in range(2000)] + [(5000, "s1", None)]
    mix = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    sizes, taken, targets = {}, {}, {}
    for i, source, text in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    for r in mix:
        taken[r.source] = taken.get(r.source, 0) + (r.repeat is not None) * r.size
        targets[r.source] = r.target
    assert {r.doc_id for r in mix} == {r[0] for r in rows}
    # Weights 5, 2, 1, 5 in the order s1, s2, s3, null; the first and last are capped.
    total = sum(sizes.values()) * 1.5
    rest = total - 2 * sizes["s1"] - 2 * sizes[None]
    assert targets["s1"] == 2 * sizes["s1"] and targets[None] == 2 * sizes[None]
    assert targets["s2"] == pytest.approx(rest * 2 / 3) and targets["s3"] == pytest.approx(rest / 3)
    assert all(abs(taken[s] - targets[s]) <= 14 for s in sizes)


def test_repeated_rows_are_mixed_one_by_one(spark, scratch_dir):
    # Equal rows, made up for the test.
    docs = spark.createDataFrame([(1, "a", "one two three four five")] * 4, "doc_id long, source string, text string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    mix = source_mixing.source_mix(spark, scratch_dir).collect()
    assert len(mix) == 4 and all(row.taken <= 2 * row["size"] for row in mix)
    assert sum(row.taken for row in mix) == 30


def test_pipeline_stages(spark, sf_small, odd_dir):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(200), sf_small).columns == docs.columns, name
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
