"""Periodic runs in texts, found on a grammar that Re-Pair makes of their words.

A run is a stretch of words that repeats itself with some period, such as a line
printed over and over.  Re-Pair replaces frequent pairs of symbols by new symbols,
so that each repeated passage becomes one symbol with two parts.  A run that
crosses the boundary between both parts is looked for once and then carried over
to every place where the symbol stands.  What is left in the end is paired up like
a balanced tree.  Each run crosses the boundary of the smallest symbol that holds
it, so none is missed; those that go on beyond their symbol are found in a larger
one.

Many texts are worked on at once.  Their words get different numbers, so nothing
repeats across texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from deskhouse.llm.common import bound_batches
from deskhouse.llm.shingles import joined_words, mixed, text_chunks, word_hashes

#: Words of the shortest run.
SHORTEST = 12
#: Places compared at once.
BLOCK = 1 << 20

_NO_RUNS = np.empty((0, 3), np.int64)


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Numbers from 0 for the keys, equal ones alike, and how many there are."""
    order = np.argsort(keys, kind="stable")
    fresh = np.ones(len(keys), bool)
    np.not_equal(keys[order[1:]], keys[order[:-1]], out=fresh[1:])
    out = np.empty(len(keys), np.int64)
    out[order] = np.cumsum(fresh) - 1
    return out, int(fresh.sum())


class Words:
    """A sequence of word numbers that tells how far it agrees at two places.

    Stretches of 1, 2, 4, ... words are numbered, equal ones alike, up to the length
    at which none occurs twice."""

    def __init__(self, ids: np.ndarray):
        self.ids, self.n = ids, len(ids)
        self.names, count = [ids], 0
        while len(self.names[-1]) > (step := 1 << len(self.names) - 1) and count < len(self.names[-1]):
            last = self.names[-1]
            name, count = _numbered(last[:-step] * self.n + last[step:])
            self.names.append(name)
        self.order = np.argsort(ids, kind="stable")
        self.places = ids[self.order] * self.n + self.order

    def agree(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` > a on, or those
        before ``a`` those before ``b``."""
        total = np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            name, step = self.names[level], 1 << level
            one, other = (a + total, b + total) if forward else (a - total - step, b - total - step)
            inside = (other < len(name)) & (one >= 0)
            total += step * (inside & (name[np.where(inside, one, 0)] == name[np.where(inside, other, 0)]))
        return total

    def same_word(self, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(number of the query, place) for all places from ``low`` up to ``high``
        that hold the word ``at`` a place, in blocks."""
        first = np.searchsorted(self.places, self.ids[at] * self.n + low)
        counts = np.maximum(np.searchsorted(self.places, self.ids[at] * self.n + high) - first, 0)
        ends = np.cumsum(counts)
        for start in range(0, int(ends[-1]) if len(ends) else 0, BLOCK):
            flat = np.arange(start, min(start + BLOCK, int(ends[-1])))
            query = np.searchsorted(ends, flat, "right")
            yield query, self.order[first[query] + flat - (ends - counts)[query]]


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row for each stretch: a run of period q also has the periods 2q, 3q, ..."""
    runs = runs[np.lexsort(runs.T[::-1])]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :-1] != runs[:-1, :-1]).any(axis=1)
    return runs[fresh]


def crossing_runs(words: Words, low: np.ndarray, middle: np.ndarray, high: np.ndarray, shortest: int) -> np.ndarray:
    """Runs within ``low`` to ``high`` that hold the words on both sides of
    ``middle``: rows of (symbol, start, end, period)."""
    found = [np.empty((0, 4), np.int64)]
    # a run of period q equals itself q words on, either from the last word before the
    # middle, or up to the first word after it
    for at, begin, end in ((middle - 1, middle, high), (middle, low, middle)):
        for symbol, place in words.same_word(at, begin, end):
            one, other = np.minimum(at[symbol], place), np.maximum(at[symbol], place)
            before = np.minimum(words.agree(one, other, False), one - low[symbol])
            after = np.minimum(words.agree(one, other, True), high[symbol] - other)
            runs = np.stack([symbol, one - before, other + after, other - one], axis=1)
            length = runs[:, 2] - runs[:, 1]
            found.append(_smallest_periods(runs[(length >= shortest) & (length >= 2 * runs[:, 3])]))
    return _smallest_periods(np.concatenate(found))


def _frequent_pairs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs to replace, and the number of the pair at each.

    Pairs that occur more often than those they overlap with go first, all at once.
    Of equal symbols in a row, every second place begins a pair."""
    pair, count = _numbered(symbols[:-1] * (int(symbols.max()) + 1) + symbols[1:])
    alike = symbols[:-1] == symbols[1:]
    at = np.arange(len(alike))
    stretch = np.maximum.accumulate(np.where(alike, -1, at))  # last place before the row of equal symbols
    begins = ~alike | ((at - stretch) % 2 == 1)
    often = np.bincount(pair[begins], minlength=count)
    rank = np.empty(count, np.int64)
    rank[np.argsort(often, kind="stable")] = np.arange(count)
    weight = np.where(begins & (often[pair] > 1), rank[pair], -1)
    around = np.r_[-1, weight, -1]
    chosen = np.flatnonzero((weight >= 0) & (weight > around[:-2]) & (weight > around[2:]))
    chosen = chosen[np.bincount(pair[chosen], minlength=count)[pair[chosen]] > 1]
    return chosen, pair[chosen]


def find_runs(ids: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """All maximal runs of at least ``shortest`` words and two periods in a sequence
    of word numbers: rows of (start, end, smallest period)."""
    n = len(ids)
    if n < shortest:
        return _NO_RUNS
    words = Words(ids)
    found, symbols, starts = [_NO_RUNS], ids.copy(), np.arange(n + 1)
    while len(symbols) > 1:
        chosen, pair = _frequent_pairs(symbols)
        if not len(chosen):
            break
        order = np.argsort(pair, kind="stable")
        at, pair = chosen[order], pair[order]
        first = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
        uses = np.diff(np.r_[first, len(pair)])
        long = np.flatnonzero(starts[at[first] + 2] - starts[at[first]] >= shortest)
        low = starts[at[first[long]]]
        runs = crossing_runs(words, low, starts[at[first[long]] + 1], starts[at[first[long]] + 2], shortest)
        # every place of the symbol has the same run
        symbol, times = runs[:, 0], uses[long][runs[:, 0]]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        shift = starts[at[np.repeat(first[long][symbol], times) + nth]] - np.repeat(low[symbol], times)
        carried = np.repeat(runs[:, 1:], times, axis=0)
        carried[:, :2] += shift[:, None]
        found.append(carried)

        symbols[at] = symbols.max() + 1 + np.repeat(np.arange(len(first)), uses)
        symbols, starts = np.delete(symbols, at + 1), np.delete(starts, at + 1)
    while len(starts) > 2:
        pairs = (len(starts) - 1) // 2 * 2
        low, middle, high = starts[:pairs:2], starts[1:pairs:2], starts[2 : pairs + 1 : 2]
        found.append(crossing_runs(words, low, middle, high, shortest)[:, 1:])
        starts = np.delete(starts, np.arange(1, pairs, 2))

    runs = np.concatenate(found)
    start, end, period = runs.T
    goes_on = (start > 0) & (ids[start - 1] == ids[start - 1 + period])
    goes_on |= (end < n) & (ids[np.minimum(end, n - 1)] == ids[end - period])
    return _smallest_periods(runs[~goes_on])


def _texts_with_repeats(hashes: np.ndarray, text: np.ndarray, count: int, length: int) -> np.ndarray:
    """Which texts hold a stretch of ``length`` words twice; a run does."""
    repeats = np.zeros(count, bool)
    if len(hashes) > length:
        n = len(hashes) - length + 1
        stretch = hashes[:n].copy()
        for i in range(1, length):
            stretch = mixed(stretch) + hashes[i : n + i]
        order = np.argsort(stretch)
        same = stretch[order[1:]] == stretch[order[:-1]]
        repeats[text[order[1:][same]]] = True
    return repeats


def _collapse(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """For texts in chunks: the number of each one's runs, all runs as rows of
    (start, length, period), and the texts without the repetitions."""
    for _, data, ends in text_chunks(texts):
        count = len(ends) - 1
        hashes, at = word_hashes(data, ends[:-1], fold_case=False)
        bounds = np.searchsorted(at, ends)
        text = np.repeat(np.arange(count), np.diff(bounds))
        hashes = mixed(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        place = np.flatnonzero(_texts_with_repeats(hashes, text, count, SHORTEST // 2)[text])
        runs = find_runs(_numbered(hashes[place])[0]) if len(place) else _NO_RUNS
        start, period = place[runs[:, 0]], runs[:, 2]
        length = runs[:, 1] - runs[:, 0]
        order = np.lexsort((period, start))
        start, period, length = start[order], period[order], length[order]

        change = np.zeros(len(at) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        kept = np.cumsum(change[:-1]) == 0
        collapsed = joined_words(data, ends, at, kept)
        yield np.bincount(text[start], minlength=count), np.stack([start - bounds[text[start]], length, period], axis=1), collapsed


def collapse_runs(text: Column) -> Column:
    """The periodic runs of a text, and the text with each run cut to its first period:
    a struct of ``runs`` (array of start, length and period in words, ordered by start
    and period) and ``collapsed`` (the kept words joined by single spaces).

    A run is a stretch of at least twelve words and two periods that no neighbouring
    word extends; its period is the smallest one.  Words are runs of characters other
    than ASCII white space, compared by 64-bit hashes.  A word is dropped if it lies
    behind the first period of any run.  NULL and texts without words have no runs and
    an empty ``collapsed``.
    """
    bound_batches()
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(texts: pa.Array) -> pa.Array:
        parts = list(_collapse(texts))
        counts = np.concatenate([np.empty(0, np.int64), *(p[0] for p in parts)])
        rows = np.concatenate([_NO_RUNS, *(p[1] for p in parts)])
        runs = pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], fields=list(run))
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), runs)
        collapsed = pa.concat_arrays([pa.array([], pa.large_string()), *(p[2] for p in parts)]).cast(pa.string())
        return pa.StructArray.from_arrays([lists, collapsed], ["runs", "collapsed"])

    return F.arrow_udf(collapse, "runs array<struct<start bigint, length bigint, period bigint>>, collapsed string")(text)
