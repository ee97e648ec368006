"""Language, toxicity, quality and URL verdicts on small rows made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import distribution_quality, language_id, toxicity, url_filter


def test_languages_of_held_out_documents(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "lang")
    found = language_id.document_languages(spark, sf_small).where("held_out").join(docs, "doc_id")
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.97 * total


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, "der und die"), (2, None), (3, "12 _ !"), (None, "the of and"), (4, "")]
    labelled = spark.createDataFrame([(1, "de", "der die und das"), (2, "en", "the and of that")], "doc_id long, lang string, text string")
    profiles = language_id.language_profiles(labelled)
    found = dict(language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), profiles).select("doc_id", "lang_pred").collect())
    assert found == {1: "de", 2: "und", 3: "und", None: "en", 4: "und"}


def test_nearest_examples_are_exact():
    rng = random.Random(2)
    idf = {f"t{i}": rng.uniform(1, 5) for i in range(30)}
    examples = [(n, rng.randrange(2), 1.0, {t: rng.randint(1, 4) for t in rng.sample(sorted(idf), rng.randint(0, 6))}) for n in range(700)]
    index = toxicity.BlockMaxIndex(idf, examples)
    for _ in range(50):
        query = index.vector({t: rng.randint(1, 3) for t in rng.sample(sorted(idf), 4)})
        every = sorted((sum(w * index.vector(e[3]).get(p, 0) for p, w in query.items()) for e in examples), reverse=True)
        assert np.allclose(index.nearest(query)[1], every[: toxicity.NEIGHBOURS])


def test_toxicity_of_held_out_documents(spark, sf_small):
    labels = spark.read.parquet(os.path.join(sf_small, "labels.parquet"))
    found = toxicity.document_toxicity(spark, sf_small)
    judged = found.where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted")).collect()
    shares = dict(judged)
    assert shares[1] >= 0.5 and shares[0] <= 0.1


def test_toxic_words_of_a_language_with_few_examples_count(spark):
    # Made up: two invented toxic words, one of a language with 6 of 406 toxic examples.
    texts = [("common grobian", 1)] * 400 + [("raro zoquete", 1)] * 6 + [("common raro", 0)] * 2500
    labelled = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, text string, toxic int")
    rows = spark.createDataFrame([(1, "un zoquete"), (2, "the grobian"), (3, "raro")], "doc_id long, text string")
    found = toxicity.score_toxicity(rows, toxicity.toxicity_index(labelled)).collect()
    assert {r.doc_id: r.predicted for r in found} == {1: 1, 2: 1, 3: 0}


def test_toxicity_without_labels(spark):
    rows = spark.createDataFrame([(1, "text"), (None, None)], "doc_id long, text string")
    index = toxicity.toxicity_index(rows.withColumn("toxic", F.lit(None).cast("int")))
    assert {(r.doc_id, r.score, r.predicted) for r in toxicity.score_toxicity(rows, index).collect()} == {(1, 0.0, 0), (None, 0.0, 0)}


def test_quality_counts_match_python(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("the of and a# B|c é".split()) for _ in range(n)) for n in (3, 5, 12, 40, 200)]
    texts += [None, "", "x\n\nx\n x\nx", " \t\n", "one two three four five six seven eight nine ten", "a b c d e f a b c d e"]
    rows = spark.createDataFrame([(i, None, t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    found = {r.doc_id: r for r in distribution_quality.judge_quality(rows).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if line.split()]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))
        assert found[i][1:6] == expected
        assert found[i].base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (found[i].kept and found[i].base_failed)


def test_words_are_judged_in_every_language_and_without_one(spark):
    # Made up: an invented language with its own common words, and texts that have none of them.
    rng = random.Random(6)

    def text(common):
        return " ".join(rng.choice(common) if i % 2 else "".join(rng.choices("abcdefgh", k=5)) for i in range(200))

    usual, other = [f"{a}{b}" for a in "klmn" for b in "aeiou"], ["".join(rng.choices("abcdefgh", k=5)) for _ in range(900)]
    rows = [(i, "xx", text(usual)) for i in range(40)] + [(50, "xx", text(other)), (51, None, text(other)), (52, None, text(usual))]
    found = distribution_quality.judge_quality(spark.createDataFrame(rows, "doc_id long, lang string, text string")).collect()
    assert {r.doc_id for r in found if not r.kept} == {50, 51}


def test_url_rules_and_model(spark):
    urls = [
        "http://a.example.NET/en/1", "http://example.net/de/", "https://x.example.com/de/1?q=/en/", "http://example.org/fr/",
        "http://notexample.com/de/", "no scheme", None, "http://EXAMPLE.com", "http://h/p://q?x",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = url_filter._rule_table(spark, url_filter.RULES)
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules).collect()}
    assert found[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[1] == ("example.net", "/de/", "net/", "block")
    assert found[2] == ("x.example.com", "/de/1", "example.com/de/", "block")
    assert found[3] == ("example.org", "/fr/", "org/fr/", "allow")
    assert found[4][:3] == ("notexample.com", "/de/", None)
    assert found[5][:3] == found[6][:3] == ("", "", None)
    assert found[7][:3] == ("example.com", "", None)
    assert found[8][:3] == ("h", "/p://q", None)
    assert {x[3] for x in found.values()} == {"allow", "block"}


def test_very_long_urls_are_judged_in_linear_time(spark):
    # Made up for the test: a path of a million characters, and a host with 50,000 labels.
    urls = ["http://example.net/en/" + "x" * 1_000_000, "http://" + "a." * 50_000 + "example.com/de/", "http://example.org/é😀/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = url_filter._rule_table(spark, url_filter.RULES)
    found = {r.page_id: r.rule for r in url_filter.filter_urls(pages, rules).collect()}
    assert found == {0: "example.net/en/", 1: "example.com/de/", 2: None}
