"""Finds the main text of web pages with a recurrent block labeller.

A bidirectional LSTM, written in numpy, reads a page's blocks in order.  Each block
comes as hashed vectors of its tag path and of its words with a few lengths, and is
labelled as article or surroundings with the whole page as context.  The network is
trained on made-up layouts of known structure, the same in every run.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from deskhouse.llm.common import bound_batches
from deskhouse.llm.html_blocks import PATH_BINS, page_blocks
from deskhouse.llm.page_layouts import MAIN, OTHER, example_pages
from deskhouse.llm.shingles import word_hashes

WORD_BINS, LENGTHS = 16, 3
INPUTS = PATH_BINS + WORD_BINS + LENGTHS
HIDDEN = 16
#: Blocks that are read at once: pages times the longest page's blocks.  Longer pages
#: are read in stretches of this length, each of which goes on from the state of the last.
BATCH_BLOCKS = 8192


def block_vectors(blocks: Sequence[tuple[str, int, int]]) -> np.ndarray:
    """One row for each block: hashed path, hashed words, and lengths."""
    out = np.zeros((len(blocks), INPUTS), np.float32)
    if not len(blocks):
        return out
    paths = np.frombuffer(b"".join(path.to_bytes(PATH_BINS // 8, "little") for _, path, _ in blocks), np.uint8)
    out[:, :PATH_BINS] = np.unpackbits(paths.reshape(len(blocks), -1), axis=1, bitorder="little")
    texts = [text.encode("utf-8", "replace") for text, _, _ in blocks]
    starts = np.cumsum([0, *map(len, texts)])
    hashes, at = word_hashes(np.frombuffer(b"".join(texts), np.uint8), starts[:-1])
    owner = np.searchsorted(starts, at, "right") - 1
    words = np.bincount(owner, minlength=len(blocks)).astype(np.float32)
    bins = np.bincount(owner * WORD_BINS + (hashes % np.uint64(WORD_BINS)).astype(np.int64), minlength=len(blocks) * WORD_BINS)
    out[:, PATH_BINS : PATH_BINS + WORD_BINS] = bins.reshape(-1, WORD_BINS) / np.maximum(words, 1)[:, None]
    chars = np.array([len(text) for text, _, _ in blocks], np.float32)
    out[:, -3], out[:, -2] = np.log1p(words) / 5, np.log1p(chars) / 8
    out[:, -1] = np.array([linked for _, _, linked in blocks]) / chars
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM with a logistic output for each step.  ``weights`` holds
    for both directions the input, recurrent and bias weights, then the output's."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = []
        for _ in range(2):
            bias = np.zeros(4 * HIDDEN, np.float32)
            bias[HIDDEN : 2 * HIDDEN] = 1  # remember at first
            self.weights += [draw(INPUTS, 4 * HIDDEN), draw(HIDDEN, 4 * HIDDEN), bias]
        self.weights += [draw(2 * HIDDEN, 1), np.zeros(1, np.float32)]

    def _read(self, x: np.ndarray, mask: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray, state: np.ndarray | None = None):
        """States of one direction for (step, page, input); padding leaves them unchanged.
        With a ``state`` to go on from, it is updated, and nothing is kept for training."""
        steps, pages, _ = x.shape
        h, c = np.zeros((2, pages, HIDDEN), np.float32) if state is None else state.copy()
        inputs, kept = x @ w + b, []
        out = np.empty((steps, pages, HIDDEN), np.float32)
        for t in range(steps):
            gates = inputs[t] + h @ u
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN :])
            m = mask[t][:, None]
            new = f * c + i * g
            squashed = np.tanh(new)
            if state is None:
                kept.append((h, c, i, f, o, g, squashed))
            h, c = np.where(m, o * squashed, h), np.where(m, new, c)
            out[t] = h
        if state is not None:
            state[:] = h, c
        return out, kept

    def scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Log-odds for (step, page)."""
        return self._forward(x, mask)[0]

    def page_scores(self, pages: list[Sequence[tuple[str, int, int]]]) -> np.ndarray:
        """Log-odds for (step, page), read in stretches: beside the blocks themselves
        only one stretch's vectors are held, however long a page is."""
        total = np.full((max(map(len, pages)), len(pages)), self.weights[7][0], np.float32)
        starts, read = list(range(0, len(total), BATCH_BLOCKS)), None
        for back in (False, True):
            state = np.zeros((2, len(pages), HIDDEN), np.float32)
            for start in reversed(starts) if back else starts:
                if start != read:  # the way back begins with the stretch just read
                    x, mask = padded([block_vectors(p[start : start + BATCH_BLOCKS]) for p in pages])
                    read = start
                turn = slice(None, None, -1 if back else 1)
                out, _ = self._read(x[turn], mask[turn], *self.weights[3 * back : 3 * back + 3], state=state)
                total[start : start + len(out)] += out[turn] @ self.weights[6][HIDDEN * back : HIDDEN * (back + 1), 0]
        return total

    def _forward(self, x, mask):
        ahead, kept = self._read(x, mask, *self.weights[:3])
        back, kept_back = self._read(x[::-1], mask[::-1], *self.weights[3:6])
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return (both @ self.weights[6] + self.weights[7])[:, :, 0], both, kept, kept_back

    def _unread(self, x, mask, u, kept, upstream):
        """Gradients of one direction's weights by back-propagation through time."""
        steps, pages, _ = x.shape
        dh, dc = np.zeros((2, pages, HIDDEN), np.float32)
        gates = np.empty((steps, pages, 4 * HIDDEN), np.float32)
        for t in range(steps - 1, -1, -1):
            h, c, i, f, o, g, squashed = kept[t]
            m = mask[t][:, None]
            dh = dh + upstream[t]
            dnew = np.where(m, dc + dh * o * (1 - squashed**2), 0)
            do = np.where(m, dh * squashed, 0)
            gates[t] = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f), do * o * (1 - o), dnew * i * (1 - g**2)], axis=1)
            dh = np.where(m, 0, dh) + gates[t] @ u.T
            dc = np.where(m, dnew * f, dc)
        flat = gates.reshape(-1, 4 * HIDDEN)
        before = np.stack([k[0] for k in kept]).reshape(-1, HIDDEN)
        return [x.reshape(-1, INPUTS).T @ flat, before.T @ flat, flat.sum(0)]

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        score, both, kept, kept_back = self._forward(x, mask)
        error = ((_sigmoid(score) - labels) * mask / mask.sum()).astype(np.float32)[:, :, None]
        upstream = error @ self.weights[6].T
        ahead = self._unread(x, mask, self.weights[1], kept, upstream[:, :, :HIDDEN])
        back = self._unread(x[::-1], mask[::-1], self.weights[4], kept_back, upstream[::-1, :, HIDDEN:])
        return ahead + back + [both.reshape(-1, 2 * HIDDEN).T @ error.reshape(-1, 1), error.sum((0, 1))]

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int, rate: float = 0.01, batch: int = 32, seed: int = 4) -> Labeller:
        """Adam over (vectors, labels) of pages."""
        rng, step = np.random.default_rng(seed), 0
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(pages))
            for start in range(0, len(pages), batch):
                some = [pages[i] for i in order[start : start + batch]]
                x, mask = padded([v for v, _ in some])
                labels = np.zeros(mask.shape, np.float32)
                for n, (_, own) in enumerate(some):
                    labels[: len(own), n] = own
                step += 1
                for w, g, m, s in zip(self.weights, self.gradients(x, mask, labels), mean, square, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        return self


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side as (step, page, input), and which steps they have."""
    x = np.zeros((max(map(len, pages)), len(pages), INPUTS), np.float32)
    mask = np.zeros(x.shape[:2], bool)
    for n, vectors in enumerate(pages):
        x[: len(vectors), n], mask[: len(vectors), n] = vectors, True
    return x, mask


def labelled_examples(n: int, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    examples = []
    for html in example_pages(n, seed):
        blocks = page_blocks(html)
        labels = np.array([text[0] == MAIN for text, _, _ in blocks], np.float32)
        examples.append((block_vectors([(text.strip(MAIN + OTHER), path, linked) for text, path, linked in blocks]), labels))
    return examples


def train_labeller(pages: int = 900, epochs: int = 5, seed: int = 1) -> Labeller:
    return Labeller().fit(labelled_examples(pages, seed), epochs)


def main_blocks(pages: list[list[tuple[str, int, int]]], labeller: Labeller) -> list[np.ndarray]:
    """For each page, which of its blocks belong to the article."""
    found: list[np.ndarray] = [np.empty(0, bool)] * len(pages)
    order = sorted((n for n in range(len(pages)) if pages[n]), key=lambda n: len(pages[n]))
    while order:
        most = max(1, BATCH_BLOCKS // len(pages[order[-1]]))
        some, order = order[-most:], order[:-most]
        score = labeller.page_scores([pages[n] for n in some])
        for k, n in enumerate(some):
            found[n] = score[: len(pages[n]), k] > 0
    return found


def main_text(html: Column, labeller: Labeller) -> Column:
    """The article of each whole page: its blocks in page order, joined by line
    breaks.  Empty for NULL, empty and text-free pages and where no block belongs
    to an article."""

    bound_batches()

    def extract(pages: pa.Array) -> pa.Array:
        texts = []
        for start in range(0, len(pages), 512):
            blocks = [page_blocks(p.as_py()) for p in pages[start : start + 512]]
            for own, keep in zip(blocks, main_blocks(blocks, labeller), strict=True):
                texts.append("\n".join(text for (text, _, _), k in zip(own, keep, strict=True) if k))
        return pa.array(texts, pa.string())

    return F.arrow_udf(extract, "string")(html)
