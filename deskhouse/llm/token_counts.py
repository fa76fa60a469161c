"""Token counts without encoding: most splits of a text are single tokens.

For each string of the vocabulary it is settled once whether the string, met as
a split of its own, encodes as exactly one token.  Splits of a text that are such
strings count one without any merging; only the rest is merged, and what is
learnt about frequent strings is kept for the following texts.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from deskhouse.llm.common import bound_batches

#: White space as in Unicode's White_Space property.
_SPACE = r"\t-\r \x85\xA0  -     　"
_SPLITS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def _byte_letters() -> dict[int, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + n for n, b in enumerate(others)}


class _Counts(dict):
    """Tokens of each split: whole-token strings from the start, others as they
    are met.  At ``most`` entries the learnt ones are forgotten, which bounds
    memory and changes no count."""

    def __init__(self, whole: set[str], merge, most: int = 1_000_000):
        super().__init__(dict.fromkeys(whole, 1))
        self._whole, self._merge, self._most = whole, merge, most

    def __missing__(self, split: str) -> int:
        if len(self) >= self._most:
            self.clear()
            self.update(dict.fromkeys(self._whole, 1))
        n = self._merge(split)
        if len(split) <= 64:
            self[split] = n
        return n


class TokenCounter:
    """Counts tokens as the tokenizer of a byte-level BPE ``.json`` file would."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model, self._letters = tokenizer.model, _byte_letters()
        added = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self._added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.whole_tokens = self._find_whole_tokens(tokenizer.get_vocab(with_added_tokens=False))
        self._counts = _Counts(self.whole_tokens, self._merged)

    def _merged(self, split: str) -> int:
        return len(self._model.tokenize(split.encode("utf-8").decode("latin-1").translate(self._letters)))

    def _find_whole_tokens(self, vocabulary) -> set[str]:
        """Vocabulary strings that are one split and that merging leaves whole."""
        to_byte = {chr(letter): byte for byte, letter in self._letters.items()}
        found = set()
        for token in vocabulary:
            try:
                text = bytes(to_byte[c] for c in token).decode("utf-8")
            except (KeyError, UnicodeDecodeError):
                continue  # not a text of its own: part of a character, or no byte letters
            if _SPLITS.fullmatch(text) and self._merged(text) == 1:
                found.add(text)
        return found

    def count(self, text: str) -> int:
        """Tokens of the whole text; each added token's string counts one."""
        if self._added is None or not self._added.search(text):
            return sum(map(self._counts.__getitem__, _SPLITS.findall(text)))
        parts = self._added.split(text)
        return len(parts) - 1 + sum(sum(map(self._counts.__getitem__, _SPLITS.findall(part))) for part in parts)


@lru_cache(maxsize=2)
def _counter(tokenizer_file: str) -> TokenCounter:
    return TokenCounter(tokenizer_file)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of each whole text as bigint; 0 for NULL and empty texts.
    ``tokenizer_file`` must be readable on the executors."""

    bound_batches()

    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(tokenizer_file)
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return F.arrow_udf(count, "bigint")(text)
