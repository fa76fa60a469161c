"""PartEnum signatures: sets that are similar enough share at least one.

Two sets of a and b elements with a Jaccard similarity of at least 3/4 differ in
at most (a + b) / 7 elements.  The domain of elements is hashed into parts, so at
most that many parts differ and all others are equal in both sets.

* Small sets (few differences d): d + 2 parts, and each choice of two parts gives
  one signature, the hash of what the set holds in them.
* Larger sets: each part that isn't empty is a signature of its own.  At least
  parts - d - (empty parts) of them are equal, so in any common order of signatures
  the first d + 1 of both sets have one in common; only those are given.  Parts
  with many elements come first, as they are the least likely to agree by chance.

The number of parts depends on the size band, and a band's sizes double.  A set
also gets the signatures of the next band if a partner may lie there.
"""

from __future__ import annotations

import numpy as np

from deskhouse.llm.shingles import mixed

#: Elements for each part in the largest sets of a band.
FILL = 2.2
#: Up to so many differences, choices of two parts are enumerated.
FEW = 5


def band(size: int) -> int:
    return size.bit_length()


def signatures(elements: np.ndarray, spare: int = 0) -> np.ndarray:
    """Signatures of one set, given as distinct 64-bit hashes.  With ``spare``,
    similar sets of more than a few elements share 1 + spare of them."""
    size = len(elements)
    if not size:
        return np.empty(0, np.uint64)
    largest = size * 4 // 3
    own = band(size)
    found = [_of_band(elements, own, min(largest, (1 << own) - 1), spare)]
    if band(largest) > own:
        found.append(_of_band(elements, own + 1, largest, spare))
    return np.concatenate(found)


def _of_band(elements: np.ndarray, at: int, largest: int, spare: int) -> np.ndarray:
    top = (1 << at) - 1
    most = 2 * top // 7  # differences between any two partners of the band
    salt = mixed(np.array([at], np.uint64))[0]
    if most <= FEW:
        parts = most + 2
        part = (elements % np.uint64(parts)).astype(np.int64)
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, part, mixed(elements))
        one, other = np.triu_indices(parts, 1)
        return mixed(sums[one] + sums[other] + salt * (one * parts + other + 1).astype(np.uint64))
    parts = int(top / FILL)
    part = (elements % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    part = part[order]
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    held = np.diff(np.r_[starts, len(part)])
    sums = mixed(np.add.reduceat(mixed(elements[order]), starts) + salt * (part[starts] + 1).astype(np.uint64))
    differ = (len(elements) + largest) // 7
    equal = len(sums) - differ  # parts that agree with any partner and aren't empty
    if equal < 1 + spare:
        # so many empty parts that all others may differ: such sets also share one signature among themselves
        return np.r_[sums, mixed(np.array([salt]))]
    first = np.lexsort((sums, -held))[: differ + 1 + spare]
    return sums[first]
