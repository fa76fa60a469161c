"""Byte-level BPE encoding and decoding as a reduction over halves of a text.

Encodings of neighbouring texts are joined by an associative operation: tokens
near the seam are dropped and the text between two places where no merge can
cross is encoded again.  The window grows from the seam until it ends at such
places, so all tokens outside it are those of the whole text.  A text is halved
until its pieces are short, and the pieces are joined up the tree; decoding
concatenates bytes up the same kind of tree.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from deskhouse.llm.common import bound_batches

#: How the rank files' tokenizers split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Matches where a split always begins, whatever precedes or follows: no match of
#: SPLIT_PATTERN holds a letter and then something else, a number and then
#: something else, or white space after anything but white space.
_SPLIT = regex.compile(r"(?<=\p{L})\P{L}|(?<=\p{N})\P{N}|(?<=\S)[ \t\r\n]")

LEAF_CHARS = 1024
LEAF_TOKENS = 4096
FIRST_WINDOW = 32


class BytePairCodec:
    """Encodes texts to token ids and back by the ranks of a ``.tiktoken`` file."""

    def __init__(self, rank_file: str, leaf_chars: int = LEAF_CHARS):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._leaf = tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._leaf_chars = leaf_chars

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self._leaf_chars:
            return self._leaf(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int, left: list[int], right: list[int]) -> list[int]:
        """Tokens of text[start:end] from those of its two parts."""
        last = self._next_split(text, middle, end)
        if last == middle:
            return left + right
        first = self._previous_split(text, start, middle)
        keep = len(left) - self._covering(reversed(left), text[first:middle])
        skip = self._covering(right, text[middle:last])
        return left[:keep] + self._leaf(text[first:last]) + right[skip:]

    @staticmethod
    def _next_split(text: str, middle: int, end: int) -> int:
        found = _SPLIT.search(text, middle, end)
        return found.start() if found else end

    @staticmethod
    def _previous_split(text: str, start: int, middle: int) -> int:
        window = FIRST_WINDOW
        while middle - window > start:
            places = [m.start() for m in _SPLIT.finditer(text, middle - window, middle)]
            if places:
                return places[-1]
            window *= 2
        places = [m.start() for m in _SPLIT.finditer(text, start + 1, middle)]
        return places[-1] if places else start

    def _covering(self, tokens: Iterable[int], part: str) -> int:
        """How many of the tokens, in the order given, make up the bytes of ``part``."""
        left, n = len(part.encode("utf-8")), 0
        for token in tokens:
            if left <= 0:
                break
            left -= len(self._bytes[token])
            n += 1
        return n

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of the tokens; raises KeyError for an id without a token."""
        if len(ids) <= LEAF_TOKENS:
            return b"".join(map(self._bytes.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def _codec(rank_file: str) -> BytePairCodec:
    return BytePairCodec(rank_file)


def encode_texts(text: Column, rank_file: str) -> Column:
    """Token ids of each whole text as array<int>; a NULL text counts as empty
    and gives an empty array.  ``rank_file`` must be readable on the executors."""

    bound_batches()

    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(rank_file)
        ids = [np.asarray(codec.encode(t.as_py() or ""), dtype=np.int32) for t in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

    return F.arrow_udf(encode, "array<int>")(text)


def decode_ids(ids: Column, rank_file: str) -> Column:
    """The UTF-8 bytes behind each array of token ids as binary; NULL for NULL."""

    def decode(rows: pa.Array) -> pa.Array:
        codec, ends, tokens = _codec(rank_file), rows.offsets.to_numpy(), rows.values.to_numpy(zero_copy_only=False)
        given = rows.is_valid().to_numpy(zero_copy_only=False)
        return pa.array([codec.decode(tokens[a:b].tolist()) if g else None for a, b, g in zip(ends[:-1], ends[1:], given, strict=True)], pa.binary())

    # not handed over as it is: Spark would run an encoding once more inside this call
    return F.arrow_udf(decode, "binary")(F.when(ids.isNotNull(), ids))
