"""Token ids, decoding and token counts against the tokenizers' own libraries."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskhouse.llm.byte_bpe import BytePairCodec, decode_ids, encode_texts
from deskhouse.llm.token_counts import TokenCounter, token_count

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

ODD = [
    None, "", " ", "   \n\n  x", "it's we'll I'd 'S", "a" * 5000, "日本語" * 700, "x  " * 900 + "y", "1234567890" * 300, "!?'s" * 800,
    "e\u0301\u0300 \u00a0\u2003z\x1c\x1d\x85 \u200b", "<|endoftext|>a <|endoftext|>", "\U0001f600" * 999, "tab\t\tend ", "\x00\x01 b",
]


def random_texts(n: int) -> list[str]:
    rng = np.random.default_rng(4)
    pieces = ["the", " ", "  ", "\n", "'", "ll", "s", "7", "42", "é", "ß", "语", "!", "...", "Word", "\t", "\u00a0", "_"]
    return ["".join(rng.choice(pieces, rng.integers(1, 400))) for _ in range(n)]


@pytest.mark.parametrize("leaf", [1, 7, 64])
def test_joined_encodings_equal_whole_encodings(leaf):
    codec = BytePairCodec(RANKS, leaf_chars=leaf)
    for text in [t or "" for t in ODD] + random_texts(150):
        ids = codec.encode(text)
        assert ids == codec._leaf(text)
        assert codec.decode(ids) == text.encode()


def test_columns(spark):
    from tokenizers import Tokenizer

    library, codec = Tokenizer.from_file(TOKENIZER), BytePairCodec(RANKS)
    rows = list(enumerate(ODD + random_texts(50)))
    df = spark.createDataFrame(rows, "id bigint, text string").withColumn("ids", encode_texts(F.col("text"), RANKS))
    df = df.withColumns({"bytes": decode_ids(F.col("ids"), RANKS), "n": token_count(F.col("text"), TOKENIZER)})
    for r in df.collect():
        assert r["ids"] == codec._leaf(r["text"] or "")
        assert bytes(r["bytes"]) == (r["text"] or "").encode()
        assert r["n"] == len(library.encode(r["text"] or "", add_special_tokens=False))
    assert df.where("false").count() == 0


def test_whole_tokens_are_single_tokens():
    from tokenizers import Tokenizer

    library, counter = Tokenizer.from_file(TOKENIZER), TokenCounter(TOKENIZER)
    assert len(counter.whole_tokens) > 40_000
    for encoded in library.encode_batch(sorted(counter.whole_tokens)[::50], add_special_tokens=False):
        assert len(encoded.ids) == 1
