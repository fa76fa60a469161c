"""Periodic runs and repeated passages against comparisons of every word."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskhouse.llm import repeated_passages
from deskhouse.llm.periodic_runs import collapse_runs, find_runs

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, kept int, block string"


def runs_by_hand(words, shortest=12):
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(shortest, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e, p) for (s, e), p in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=30), st.lists(st.integers(0, 3), min_size=1, max_size=9), st.integers(0, 9), st.lists(st.integers(0, 2), max_size=30))
def test_runs_of_any_sequence(before, period, times, after):
    words = before + period * times + after + before + period * 2
    assert [tuple(map(int, r)) for r in find_runs(np.array(words))] == runs_by_hand(words)


def test_long_runs():
    assert find_runs(np.zeros(200_000, np.int64)).tolist() == [[0, 200_000, 1]]
    rare = np.random.default_rng(1).permutation(100_000)
    assert not len(find_runs(rare))
    assert find_runs(np.r_[rare, rare]).tolist() == [[0, 200_000, 100_000]]


def test_runs_of_texts(spark):
    # made-up texts
    line = "see page one "
    texts = {1: "go  " + line * 5 + "\nend", 2: None, 3: "", 4: " \t ", 5: line * 5, 6: line * 3, 7: "a b " * 5 + "c", 8: "é " * 40, 9: "x" * 300_000 + " y" * 12}
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()] + [(None, line * 5, 0, "x")], SCHEMA)
    got = {r["doc_id"]: ([tuple(x) for x in r["found"]["runs"]], r["found"]["collapsed"]) for r in df.select("doc_id", collapse_runs(F.col("text")).alias("found")).collect()}
    assert got == {
        1: ([(1, 15, 3)], "go see page one end"), 2: ([], ""), 3: ([], ""), 4: ([], ""), 5: ([(0, 15, 3)], "see page one"), None: ([(0, 15, 3)], "see page one"),
        6: ([], (line * 3).strip()), 7: ([], ("a b " * 5 + "c")), 8: ([(0, 40, 1)], "é"), 9: ([(1, 12, 1)], "x" * 300_000 + " y"),
    }


def cut_by_hand(rows, length):
    words = [WORDS.findall(t or "") for _, t in rows]
    seen = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    out = Counter()
    for (doc_id, _), w in zip(rows, words, strict=True):
        gone = {i + j for i in range(len(w) - length + 1) if seen[tuple(w[i : i + length])] > 1 for j in range(length)}
        out[doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    return out


@pytest.mark.parametrize("block_bytes", [1 << 24, 2000])
def test_repeated_passages(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block_bytes)
    # made-up texts: a passage in a third of them, repeated rows and ids, one text that repeats itself
    dice = np.random.default_rng(4)
    prose = lambda n: " ".join(f"w{i}" for i in dice.integers(0, 400, n))
    passage = prose(50)
    rows = [(i, prose(30) + ("\n" + passage if i % 3 == 0 else "") + " " + prose(20)) for i in range(90)]
    own = prose(36)
    rows += [(7, prose(80)), rows[1], rows[1], (None, rows[2][1]), (None, None), (91, ""), (92, own + " x " + own), (93, own.upper()), (94, passage[: passage.rindex(" ")])]
    df = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)
    got = repeated_passages.remove_repeats(df, 35).collect()
    assert Counter(map(tuple, got)) == cut_by_hand(rows, 35)


def test_no_documents(spark):
    assert repeated_passages.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
