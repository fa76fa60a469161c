"""Scores documents by a masked pseudo-likelihood.

Every word is predicted from the two words on either side, as if it were masked,
and the logarithms of the probabilities are summed.  The vocabulary is every word of
the corpus.

1. A small network predicts the word's class from the classes of its neighbours.
   The most frequent words are classes of their own; all others are classed by
   their shape: which kinds of characters they hold, and whether they are long.
   Within its class, a word is as likely as it is frequent.
2. Each word around it then corrects this by how often the two stand at that
   distance in the corpus, the nearest last.  The more often a neighbour was seen,
   the less is left of the prediction before it.

Only other documents count as evidence: a text can't vouch for itself, however often
it repeats its words.

The counts of words and pairs grow with the corpus.  They stay spread over the
cluster: each block of documents asks for the counts of its own words and pairs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskhouse.llm.common import bound_batches, stored
from deskhouse.llm.shingles import mixed, text_chunks, word_hashes

#: Token 0 stands before and after a text, then come shapes, then frequent words.
SHAPES, WORDS = 64, 63
VOCABULARY = 1 + SHAPES + WORDS
LONG_WORD = 8
HIDDEN = 24
#: Words on either side that correct a prediction.
REACH = 2
#: How many sightings of a neighbour weigh as much as the prediction before it; the
#: one that predicts the corpus best is taken.
STRENGTHS = (1.0, 4.0, 16.0, 64.0, 256.0)
#: Words and pairs whose counts are added up at once, about.
PART_KEYS = 2_000_000
#: Bytes that tell the keys of one part from each other.  About one key in 2,000
#: shares its count with another.
KEY_BYTES = 4

_SIDES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

_KIND = np.full(256, 16, np.uint8)  # anything else: part of a character beyond ASCII
_KIND[:128] = 8  # punctuation and symbols
_KIND[ord("a") : ord("z") + 1], _KIND[ord("A") : ord("Z") + 1], _KIND[ord("0") : ord("9") + 1] = 1, 2, 4
_KIND[[9, 10, 11, 12, 13, 32]] = 0


def tokens(data: np.ndarray, ends: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class of every word of some texts, the words' bounds of each text, and the
    words' hashes.  ``frequent`` holds the sorted hashes of the frequent words."""
    hashes, at = word_hashes(data, ends[:-1])
    bounds = np.searchsorted(at, ends)
    if not len(at):
        return np.empty(0, np.int64), bounds, hashes
    kinds = np.bitwise_or.reduceat(_KIND[data], at).astype(np.int64)
    lengths = np.add.reduceat((_KIND[data] > 0).astype(np.int32), at)
    found = 1 + kinds + 32 * (lengths > LONG_WORD)
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        found = np.where(frequent[place] == hashes, 1 + SHAPES + place, found)
    return found, bounds, hashes


def _windows(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """(left, right, token) of every word as one number; texts begin and end with 0."""
    left, right = np.r_[0, found[:-1]], np.r_[found[1:], 0]
    starts, lasts = bounds[:-1][bounds[1:] > bounds[:-1]], bounds[1:][bounds[1:] > bounds[:-1]] - 1
    left[starts], right[lasts] = 0, 0
    return (left * VOCABULARY + right) * VOCABULARY + found


class WindowNetwork:
    """Predicts a token from its neighbours: their vectors are added, squashed and
    compared with every token's output vector."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.weights = [rng.standard_normal(shape) * 0.1 for shape in ((VOCABULARY, HIDDEN), (VOCABULARY, HIDDEN), (HIDDEN,), (HIDDEN, VOCABULARY), (VOCABULARY,))]

    def _states(self) -> np.ndarray:
        left, right, bias, *_ = self.weights
        return np.tanh(left[:, None] + right[None] + bias).reshape(-1, HIDDEN)

    def log_probabilities(self) -> np.ndarray:
        """For every window, as numbered by left * VOCABULARY + right, the
        log-probability of each token."""
        scores = self._states() @ self.weights[3] + self.weights[4]
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def fit(self, counts: np.ndarray, steps: int = 150, rate: float = 0.05) -> WindowNetwork:
        """Adam on the counts of all windows, (left and right, token); the likelihood
        of the whole corpus is computed in each step."""
        total = max(counts.sum(), 1)
        seen = counts.sum(axis=1, keepdims=True)
        frequency = counts.sum(axis=0) + 1
        self.weights[4] = np.log(frequency / frequency.sum())
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            states = self._states()
            error = (np.exp(self.log_probabilities()) * seen - counts) / total
            inner = ((error @ self.weights[3].T) * (1 - states**2)).reshape(VOCABULARY, VOCABULARY, HIDDEN)
            slopes = [inner.sum(1), inner.sum(0), inner.sum((0, 1)), states.T @ error, error.sum(0)]
            for w, g, m, s in zip(self.weights, slopes, mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-9)
        return self


def frequent_words(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the most frequent words, counted over all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, ends in text_chunks(batch["text"]):
                words, counts = np.unique(word_hashes(data, ends[:-1])[0], return_counts=True)
                yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "word").limit(WORDS).collect()
    return np.sort(np.array([r["word"] for r in top], np.int64).view(np.uint64))


def window_counts(docs: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often each token stands in each window, over all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(VOCABULARY**3, np.int64)
        for batch in batches:
            for _, data, ends in text_chunks(batch["text"]):
                windows, counts = np.unique(_windows(*tokens(data, ends, frequent)[:2]), return_counts=True)
                total[windows] += counts
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["window", "n"])

    counted = docs.select("text").mapInArrow(count, "window bigint, n bigint").groupBy("window").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(VOCABULARY**3)
    out[counted["window"].to_numpy()] = counted["n"].to_numpy()
    return out.reshape(-1, VOCABULARY)


def _packed(raw: bytes, level: int = 1) -> bytes:
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", level).compress(raw, asbytes=True)


def _unpacked(packed: bytes) -> bytes:
    return pa.Codec("zstd").decompress(packed[8:], int.from_bytes(packed[:8], "little"), asbytes=True)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each batch of documents, under a number of its own."""
    for batch in batches:
        if batch.num_rows:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as stream:
                stream.write_batch(batch)
            number = int.from_bytes(os.urandom(8)) >> 1
            yield pa.record_batch([pa.array([number]), pa.array([_packed(sink.getvalue().to_pybytes(), 6)])], ["block", "docs"])


def _documents(packed: bytes) -> tuple[pa.Array, pa.Array]:
    """Ids and texts of a block."""
    docs = pa.ipc.open_stream(_unpacked(packed)).read_next_batch()
    return docs["doc_id"], docs["text"]


def _read(texts: pa.Array, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``tokens`` of all texts of a block."""
    found, bounds, hashes, n = [np.empty(0, np.int64)], [np.zeros(1, np.int64)], [np.empty(0, np.uint64)], 0
    for _, data, ends in text_chunks(texts):
        classes, own, words = tokens(data, ends, frequent)
        found.append(classes)
        bounds.append(own[1:] + n)
        hashes.append(words)
        n += len(words)
    return np.concatenate(found), np.concatenate(bounds), np.concatenate(hashes)


def _keys(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Keys of all words, then of all pairs within a text at distance 1, 2, ...; and
    for each distance the places of the pairs' later words."""
    place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    later = [np.flatnonzero(place >= distance) for distance in range(1, REACH + 1)]
    pairs = [mixed(words[at - d] * _SIDES[0] + words[at] * _SIDES[1] + np.uint64(d)) for d, at in enumerate(later, 1)]
    return np.concatenate([words, *pairs]), later


def _asked(blocks: DataFrame, parts: int) -> DataFrame:
    """The distinct keys of each block and their counts in it, by the part of all keys
    that they belong to."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, docs in zip(batch["block"], batch["docs"], strict=True):
                _, bounds, words = _read(_documents(docs.as_py())[1], np.empty(0, np.uint64))
                keys, counts = np.unique(_keys(words, bounds)[0], return_counts=True)
                part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else np.empty(0, np.int64)
                # places within the part, highest bytes last; they ascend, so that equal bytes stand together
                short = (keys * np.uint64(parts)).view(np.uint8).reshape(-1, 8)[:, -KEY_BYTES:]
                ranges = list(zip(starts, [*starts[1:], len(keys)], strict=False))
                columns = [pa.array([block.as_py()] * len(starts), pa.int64()), pa.array(part[starts])]
                columns += [pa.array([_packed(x[a:b].T.tobytes()) for a, b in ranges], pa.binary()) for x in (short, counts.astype(np.uint32))]
                yield pa.record_batch(columns, ["block", "part", "keys", "counts"])

    return blocks.mapInArrow(ask, "block bigint, part bigint, keys binary, counts binary")


def _add_up(asked: pa.Table) -> pa.Table:
    """Replaces each block's counts by those of the whole corpus."""
    lists = [np.frombuffer(_unpacked(x), np.uint8).reshape(KEY_BYTES, -1).T for x in asked["keys"].to_pylist()]
    ends = np.cumsum([0, *map(len, lists)])
    keys = np.zeros((ends[-1], 8), np.uint8)
    keys[:, :KEY_BYTES] = np.concatenate(lists)
    _, place = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)
    totals = np.bincount(place, np.frombuffer(b"".join(map(_unpacked, asked["counts"].to_pylist())), np.uint32))[place].astype(np.float32)
    answers = pa.array([_packed(totals[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
    return pa.table({"block": asked["block"], "part": asked["part"], "totals": answers})


def counts_elsewhere(keys: np.ndarray, text: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """For each place, how often its key occurs in other texts.  ``totals`` has the
    corpus's count of each distinct key, in order; equal keys stand in order of texts."""
    order = np.argsort(keys, kind="stable")
    new_key = np.r_[True, keys[order[1:]] != keys[order[:-1]]]
    new = np.flatnonzero(new_key | np.r_[True, text[order[1:]] != text[order[:-1]]])
    own = np.diff(np.r_[new, len(keys)])
    elsewhere = np.empty(len(keys))
    elsewhere[order] = np.repeat(np.maximum(totals[np.cumsum(new_key)[new] - 1] - own, 0), own)
    return elsewhere


def corrected(base: np.ndarray, words: np.ndarray, pairs: list[np.ndarray], later: list[np.ndarray], strength: float) -> np.ndarray:
    """Probability of every word, given its probability by class, the counts of all
    words, and for each distance the counts of the pairs and the places of their
    later words.  All counts are those of other texts."""
    p = base.copy()
    for distance in range(REACH, 0, -1):
        at, count = later[distance - 1], pairs[distance - 1]
        for word, neighbour in ((at - distance, at), (at, at - distance)):
            p[word] = (count + strength * p[word]) / (np.maximum(words[neighbour], count) + strength)
    return p


def score_texts(docs: DataFrame) -> DataFrame:
    """For each document doc_id, ``n_tokens``, ``log_likelihood`` (the sum over its
    words) and ``mean_log_likelihood``, which compares texts of different lengths.

    ``docs`` has doc_id and text, from which the predictions are learnt; other columns
    are ignored.  Texts without words and NULL texts have no tokens, a sum of 0 and a
    NULL mean.
    """
    bound_batches()
    docs = docs.select("doc_id", "text")
    frequent = frequent_words(docs)
    counts = window_counts(docs, frequent)
    learnt = WindowNetwork().fit(counts).log_probabilities().astype(np.float32).ravel()
    shared = docs.sparkSession.sparkContext.broadcast(learnt)  # VOCABULARY^3 numbers, 8 MB
    sizes = counts.sum(axis=0)

    blocks = stored(docs.mapInArrow(_blocks, "block bigint, docs binary"), "pseudo_likelihood")
    parts = 1 + int(sizes.sum()) * (1 + REACH) // PART_KEYS
    totals = _asked(blocks, parts).groupBy("part").applyInArrow(_add_up, "block bigint, part bigint, totals binary")

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        ids, texts = _documents(block["docs"][0].as_py())
        found, bounds, words = _read(texts, frequent)
        sums = np.zeros((len(texts), len(STRENGTHS)))
        if len(words):
            keys, later = _keys(words, bounds)
            seen = np.frombuffer(b"".join(map(_unpacked, answers.sort_by("part")["totals"].to_pylist())), np.float32).astype(np.float64)
            text = np.repeat(np.arange(len(texts)), np.diff(bounds))
            seen = counts_elsewhere(keys, np.concatenate([text, *(text[at] for at in later)]), seen)
            own, *pairs = np.split(seen, np.cumsum([len(words), *map(len, later)])[:-1])
            base = np.exp(shared.value[_windows(found, bounds)].astype(np.float64)) * (own + 0.5) / sizes[found]
            for n, strength in enumerate(STRENGTHS):
                running = np.r_[0, np.cumsum(np.log(corrected(base, own, pairs, later, strength)))]
                sums[:, n] = running[bounds[1:]] - running[bounds[:-1]]
        lists = pa.FixedSizeListArray.from_arrays(pa.array(sums.ravel()), len(STRENGTHS)).cast(pa.list_(pa.float64()))
        return pa.table({"doc_id": ids, "n_tokens": pa.array(np.diff(bounds)), "sums": lists})

    scored = blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, "doc_id bigint, n_tokens bigint, sums array<double>")
    scored = stored(scored, "pseudo_likelihood")
    overall = scored.agg(*(F.sum(F.col("sums")[n]) for n in range(len(STRENGTHS)))).first()
    best = int(np.argmax([x or 0.0 for x in overall]))
    scored = scored.select("doc_id", "n_tokens", F.col("sums")[best].alias("log_likelihood"))
    return scored.withColumn("mean_log_likelihood", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))
