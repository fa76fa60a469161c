"""Removes passages that occur more than once in a corpus.

Every window of so many words has a fingerprint.  Documents are dealt into blocks
of bounded size; each block sorts the fingerprints of its windows and sends them to
shards by their value.  A shard sees which ones come from several blocks and answers
with one bit for each.  The block then knows which of its windows occur elsewhere
and removes their words.

Only distinct fingerprints leave a block, so a passage in a third of all documents
is sent once per block and not once per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskhouse.llm.common import bound_batches
from deskhouse.llm.shingles import joined_words, mixed, text_chunks, word_hashes

#: Words of a window.
WINDOW_WORDS = 35
#: Bytes of text in a block.  There are as many shards as blocks.
BLOCK_BYTES = 16 << 20

_FACTOR = 0x9E3779B97F4A7C15


def window_fingerprints(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit fingerprint of every ``length`` successive words."""
    found, width, done = np.zeros(max(0, len(hashes) - length + 1), np.uint64), 1, 0
    power, run = _FACTOR, hashes
    # windows of 1, 2, 4, ... words add up to the wanted length
    while length >= width:
        if length & width:
            found = found * np.uint64(power) + run[done : done + len(found)]
            done += width
        run = run[:-width] * np.uint64(power) + run[width:] if len(run) > width else run[:0]
        power, width = power * power % 2**64, 2 * width
    return mixed(found)


def _windows(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in chunks: their bytes, where they end, where words begin, and the
    fingerprints and first words of all windows within one text."""
    for _, data, ends in text_chunks(texts):
        hashes, at = word_hashes(data, ends[:-1], fold_case=False)
        first = np.searchsorted(at, ends)
        left = np.repeat(first[1:], np.diff(first)) - np.arange(len(at))  # words from here to the text's end
        begins = np.flatnonzero(left >= length)
        yield data, ends, at, window_fingerprints(hashes, length)[begins], begins


def _shard_bounds(fingerprints: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard begins in sorted fingerprints, and the end of the last."""
    limits = [min((shard << 64) // shards, 2**64 - 1) for shard in range(shards)]
    return np.r_[np.searchsorted(fingerprints, np.array(limits, np.uint64)), len(fingerprints)]


def _send(length: int, shards: int):
    def send(block: pa.Table) -> pa.Table:
        found = np.unique(np.concatenate([np.empty(0, np.uint64), *(w[3] for w in _windows(block["text"].combine_chunks(), length))]))
        bounds = _shard_bounds(found, shards)
        full = np.flatnonzero(np.diff(bounds))
        parts = pa.array([found[bounds[s] : bounds[s + 1]].tobytes() for s in full], pa.binary())
        number = block["block"][0].as_py()
        return pa.table({"block": pa.array([number] * len(full), pa.int32()), "shard": pa.array(full.astype(np.int32)), "sent": parts})

    return send


def _compare(shard: pa.Table) -> pa.Table:
    """One bit for each fingerprint that was sent: whether another block has it too."""
    sent = [np.frombuffer(s.as_buffer(), np.uint64) for s in shard["sent"]]
    every = np.concatenate(sent)
    order = np.argsort(every, kind="stable")
    same = every[order[1:]] == every[order[:-1]]
    shared = np.zeros(len(every), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    ends = np.cumsum([0, *map(len, sent)])
    bits = [np.packbits(shared[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return pa.table({"block": shard["block"], "shard": shard["shard"], "shared": pa.array(bits, pa.binary())})


def _cut(length: int, shards: int):
    def cut(block: pa.Table, answers: pa.Table) -> pa.Table:
        chunks = list(_windows(block["text"].combine_chunks(), length))
        every = np.concatenate([np.empty(0, np.uint64), *(c[3] for c in chunks)])
        order = np.argsort(every, kind="stable")
        fresh = np.ones(len(every), bool)
        np.not_equal(every[order[1:]], every[order[:-1]], out=fresh[1:])
        repeated = np.diff(np.r_[np.flatnonzero(fresh), len(every)]) > 1
        bounds = _shard_bounds(every[order[fresh]], shards)
        for shard, bits in zip(answers["shard"].to_pylist(), answers["shared"], strict=True):
            size = bounds[shard + 1] - bounds[shard]
            repeated[bounds[shard] : bounds[shard + 1]] |= np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=size).astype(bool)
        window = np.empty(len(every), bool)
        window[order] = repeated[np.cumsum(fresh) - 1]

        words, removed, kept, done = [], [], [pa.array([], pa.large_string())], 0
        for data, ends, at, found, begins in chunks:
            covered = np.zeros(len(at) + 1, np.int64)
            hit = begins[window[done : done + len(found)]]
            done += len(found)
            covered[hit] += 1
            covered[hit + length] -= 1
            gone = np.cumsum(covered[:-1]) > 0
            first = np.searchsorted(at, ends)
            words.append(np.diff(first))
            removed.append(np.diff(np.r_[0, np.cumsum(gone)][first]))
            kept.append(joined_words(data, ends, at, ~gone))
        counts = [pa.array(np.concatenate([np.empty(0, np.int64), *c])) for c in (words, removed)]
        return pa.table({"doc_id": block["doc_id"], "n_words": counts[0], "n_removed": counts[1], "kept": pa.concat_arrays(kept).cast(pa.string())})

    return cut


def remove_repeats(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """For each document ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by single spaces.

    A word is removed if it lies in a window of ``length`` words that also begins
    anywhere else, in the same document or another one.  All windows are judged on
    the given texts.  Words are runs of characters other than ASCII white space,
    unchanged; windows are compared by 64-bit fingerprints.

    ``docs`` has doc_id and text; other columns are ignored.  NULL texts count as
    empty, and texts shorter than a window are kept.  Of repeated rows, each one
    occurs elsewhere, so all lose the passages that are long enough.  NULL and
    repeated ids keep all their rows.
    """
    bound_batches()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    # spread by place in the table, so that no text or id fills a block, however often it occurs
    dealt = docs.select("doc_id", "text", F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).cast("int").alias("block"))
    sent = dealt.groupBy("block").applyInArrow(_send(length, blocks), "block int, shard int, sent binary")
    answers = sent.groupBy("shard").applyInArrow(_compare, "block int, shard int, shared binary")
    cut = dealt.groupBy("block").cogroup(answers.groupBy("block"))
    return cut.applyInArrow(_cut(length, blocks), "doc_id bigint, n_words bigint, n_removed bigint, kept string")
