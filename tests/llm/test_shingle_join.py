"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np

from deskhouse.llm.shingle_join import near_duplicate_groups
from deskhouse.llm.signatures import signatures

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def brute_force(rows):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            common, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if a < b and union and 100 * common >= 75 * union and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in ids}


def edited(rng, words, edits):
    words = list(words)
    for place in rng.integers(0, len(words), edits):
        words[place] = f"x{rng.integers(1 << 30)}"
    return " ".join(words)


def test_groups_equal_all_pairs(spark):
    # made-up texts: copies with more and more edits, a shared passage, short and odd texts
    rng, texts = np.random.default_rng(1), []
    shared = " ".join(f"s{i}" for i in range(60))
    for size in (6, 7, 9, 12, 20, 33, 64, 90, 200, 600, 3000):
        words = [f"w{size}-{i}" for i in rng.integers(0, 4 * size, size)]
        texts += [" ".join(words), " ".join(words).upper() + "\n", *(edited(rng, words, e) for e in (1, 1, 2, size // 40, size // 25, size // 20, size // 10))]
        texts.append(" ".join(words) + " " + shared)
    texts += [None, "", " \t\n", "one", "ONE ", "one two", "one two three four", "one two three four five", "\x0bone\x0ctwo", "a\u00a0b c d e f", "\u00c4 b c d e", "\u00e4 b c d e"]
    rows = [(int(i), t) for i, t in zip(rng.permutation(len(texts)), texts, strict=True)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id bigint, text string, set_id int, filed string")
    assert {tuple(r) for r in near_duplicate_groups(docs).collect()} == brute_force(rows)


def test_large_group_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr("deskhouse.llm.shingle_join.PART_SETS", 40)  # the group meets in parts
    rng, words = np.random.default_rng(2), [f"w{i}" for i in range(120)]
    rows = [(i, edited(rng, words, int(rng.integers(0, 7)))) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {tuple(r) for r in near_duplicate_groups(docs).collect()} == brute_force(rows)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicate_groups(empty).count() == 0
    twice = spark.createDataFrame([(3, "a b c d e f"), (3, "a b c d e f"), (5, "a b c d e f")], "doc_id bigint, text string")
    assert sorted(map(tuple, near_duplicate_groups(twice).collect())) == [(3, 2, 3), (3, 2, 3), (5, 2, 3)]


def test_documents_without_ids(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(None, " ".join(words)), (None, " ".join(words[:-1])), (8, " ".join(words[1:])), (None, "a b c d e f"), (None, "A b c d e f"), (None, None)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [(None, 56, 8), (None, 55, 8), (8, 55, 8), (None, 2, None), (None, 2, None), (None, 0, None)]))


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for size in [*range(1, 60), 100, 255, 256, 700, 1100]:
        for _ in range(6):
            one = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            kept = int(np.ceil(size * rng.uniform(0.75, 1)))
            more = rng.integers(0, int((kept - 0.75 * size) / 0.75) + 1)
            other = np.r_[one[:kept], rng.integers(0, 1 << 63, more, dtype=np.uint64)]
            assert kept >= 0.75 * (size + more)
            assert np.intersect1d(signatures(np.sort(one)), signatures(np.sort(other))).size
