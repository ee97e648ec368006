"""Duplicate operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest

from quarry.llm import near_duplicates
from quarry.llm.components import connected_components
from quarry.llm.exact_duplicates import exact_duplicate_groups, golomb_decode, golomb_encode
from quarry.llm.line_dedup import remove_repeated_lines
from quarry.llm.near_duplicates import near_duplicate_components

SCHEMA = "doc_id long, text string, extra string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n)]


@pytest.fixture(scope="module")
def near_rows():
    rng = random.Random(5)
    rows = [(None, "a row without an id", "x"), (900, None, "x"), (901, "", None), (902, " \n\t ", "x"), (903, "One two", "x"), (904, "one TWO", "x")]
    for base in range(12):
        text = words(rng, 60 + base)
        for copy in range(5):
            changed = list(text)
            for _ in range(copy):
                changed[rng.randrange(len(changed))] = "changed"
            rows.append((base * 10 + copy, " ".join(changed), "x"))
    return rows


def expected_components(rows):
    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t, _ in rows if i is not None}
    least = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    return {i: (len(sets[i]), least[i], least[i] == i) for i in sets}


def test_near_duplicates_match_all_pairs(spark, near_rows):
    found = near_duplicate_components(spark.createDataFrame(near_rows, SCHEMA)).collect()
    assert len(found) == len(near_rows)
    by_id = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found}
    assert by_id.pop(None) == (1, None, True)
    assert by_id == expected_components(near_rows)


def test_near_duplicates_in_many_cells(spark, near_rows, monkeypatch):
    # Cells of three members: groups of five copies are spread, and some copies are unlike their leader.
    monkeypatch.setattr(near_duplicates, "CELL_MEMBERS", 3)
    found = near_duplicates.near_duplicate_components(spark.createDataFrame(near_rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} == expected_components(near_rows)


def test_near_duplicates_of_texts_that_share_an_id(spark):
    rng = random.Random(6)
    one, two = words(rng, 80), words(rng, 80)
    rows = [(1, one), (1, two), (2, [*two[:-1], "changed"]), (3, [*one[:-1], "changed"]), (4, words(rng, 80)), (None, two)]
    docs = spark.createDataFrame([(doc_id, " ".join(text), "x") for doc_id, text in rows], SCHEMA)
    found = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicate_components(docs).collect())
    assert found == [(0, None, True), (1, 1, True), (1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True)]


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicate_components(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "u long, v long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)}


def test_golomb_round_trip():
    rng = np.random.default_rng(1)
    for size, top, bits in ((1, 1, 0), (1000, 10**12, 28), (50, 10, 0), (300, 2**40, 33)):
        values = np.sort(rng.integers(0, top, size))
        assert (golomb_decode(*golomb_encode(values, bits), size, bits) == values).all()


def test_exact_duplicates(spark):
    rows = [(1, "a", "x"), (2, "a", "x"), (3, "A", "x"), (4, None, "x"), (5, "", "x"), (6, "a ", "x"), (None, "a", "x"), (None, "z", "x")]
    found = {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size, r.kept) for r in exact_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        (1, sha("a")): (2, 3, False),
        (2, sha("a")): (2, 3, True),
        (None, sha("a")): (2, 3, False),
        (3, sha("A")): (3, 1, True),
        (4, sha("")): (5, 2, False),
        (5, sha("")): (5, 2, True),
        (6, sha("a ")): (6, 1, True),
        (None, sha("z")): (None, 1, True),
    }
    assert exact_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_runs_of_lines_go_and_the_first_stays(spark):
    passage = "First of all. Second comes this! Third is here? Fourth ends it."
    rows = [
        (1, f"Own start.\n{passage}\nOwn end.", "x"),
        (2, f"Another text, with {passage} And more of it.", "x"),
        (3, passage, "x"),
        (4, "First of all. Second comes this! Something else.", "x"),  # two lines are no run
        (5, None, "x"),
        (6, "", "x"),
        (7, "a.\nb.\nc.\na.\nb.\nc.\n", "x"),
    ]
    frame = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("extra", "n_removed")
    found = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(frame).collect()}
    assert found == {
        1: (rows[0][1], 0),
        2: ("Another text, with First of all. And more of it.", 3),
        3: ("", 4),
        4: (rows[3][1], 0),
        5: (None, 0),
        6: ("", 0),
        7: ("a.\nb.\nc.\n", 3),
    }
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_passages_without_sentence_ends_go(spark):
    rng = random.Random(8)
    rows, own = [], {}
    for n in range(3000):
        passage = words(rng, 50)
        for doc_id in (n, 3000 + n):
            before, after = words(rng, rng.randrange(30)), words(rng, rng.randrange(30))
            own[doc_id] = (before, passage, after)
            rows.append((doc_id, " ".join(before + passage + after), "x"))
    found = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    for doc_id, text, _ in rows:
        before, passage, after = own[doc_id]
        left = found[doc_id].text.split()
        if doc_id < 3000:
            assert (found[doc_id].text, found[doc_id].n_removed) == (text, 0)
        else:
            assert len(left) <= len(before) + 23 + len(after) and found[doc_id].n_removed == 1
            assert left[: len(before)] == before and left[len(left) - len(after) :] == after
