"""Sets of word shingles as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Words of a shingle.
SHINGLE_WORDS = 5
#: Bytes of text that are hashed at once; a longer text is hashed alone.
CHUNK_BYTES = 1 << 19

_RNG = np.random.default_rng(20)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_PLACES = _RNG.integers(0, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[SPACE] = 0
_FOLDED = _BYTES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads hashes so that every bit depends on all of them."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2^64."""
    both = np.full((2, n), [[_BASE], [_INVERSE]])
    both[:, :1] = 1
    up, down = np.multiply.accumulate(both, axis=1)
    return up, down


def word_hashes(data: np.ndarray, starts: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in ``data`` and the place where it begins; no word runs
    across one of the ``starts`` of texts.  A-Z count as a-z with ``fold_case``."""
    space = SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    inner = starts[starts < len(data)]
    begins[inner] = ~space[inner]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.empty(0, np.uint64), at
    up, down = _powers(max(CHUNK_BYTES, len(data)))
    sums = np.add.reduceat((_FOLDED if fold_case else _BYTES)[data] * up[: len(data)], at)
    return mixed(sums * down[at]), at


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts in chunks of about CHUNK_BYTES: the number of the first text, the UTF-8
    bytes of all, and where each begins, with the end of the last.  NULL counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw, first = np.frombuffer(texts.buffers()[2] or b"", np.uint8), 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def joined_words(data: np.ndarray, ends: np.ndarray, at: np.ndarray, kept: np.ndarray) -> pa.LargeStringArray:
    """Texts of the ``kept`` ones among the words that begin ``at`` a place in
    ``data``, joined by single spaces; texts end at ``ends``, which begins with 0."""
    byte, data = np.zeros(len(data), bool), data.copy()
    if len(at):
        byte[at[0] :] = np.repeat(kept, np.diff(np.r_[at, len(data)]))
        byte &= ~SPACE[data]
        words = at[kept]
        text = np.searchsorted(ends, words, "right")
        gaps = words[1:][text[1:] == text[:-1]] - 1  # there is white space before each further word
        data[gaps], byte[gaps] = 32, True
    sizes = np.r_[0, np.cumsum(byte)][ends]
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[byte]))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text its distinct shingles as sorted hashes.

    A-Z count as a-z; words are runs of characters other than ASCII white space.
    A text of fewer words than a shingle has its whole sequence as the only one;
    one without words, or NULL, has none."""
    for _, data, ends in text_chunks(texts):
        words, at = word_hashes(data, ends[:-1])
        n = max(0, len(words) - SHINGLE_WORDS + 1)
        shingles = np.zeros(n, np.uint64)
        for i in range(SHINGLE_WORDS if n else 0):
            shingles += words[i : n + i] * _PLACES[i]
        shingles = mixed(shingles)
        bounds = np.searchsorted(at, ends)
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - begin >= SHINGLE_WORDS:
                found = np.sort(shingles[begin : end - SHINGLE_WORDS + 1])
                fresh = np.ones(len(found), bool)
                np.not_equal(found[1:], found[:-1], out=fresh[1:])
                yield found[fresh]
            elif end > begin:
                few = words[begin:end]
                yield mixed(np.array([(few * _PLACES[: len(few)]).sum(dtype=np.uint64) + np.uint64(len(few))]))
            else:
                yield np.empty(0, np.uint64)
