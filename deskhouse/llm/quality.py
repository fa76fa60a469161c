"""A quality classifier trained by co-training on two views of a document.

One classifier sees only the text, the other only what is recorded about it: its
language, source and length.  Both start from labelled documents.  In each round,
either one labels the unlabelled documents it is most certain of, and the other
learns from them too; what it learns is summed up over all of them by Spark.  In the end, the scores of both are calibrated and weighed
against each other on labelled documents that neither has seen.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskhouse.llm.common import bound_batches, stored
from deskhouse.llm.shingles import text_chunks, word_hashes

#: Most labelled documents that the classifier is fitted on.  All unlabelled ones take part.
LABELLED_DOCUMENTS = 20_000
ROUNDS = 4
#: Steps that either classifier learns from the other's labels in a round.
STEPS = 2
#: A pseudo-label needs this probability.
CERTAIN = 0.98
#: Documents are kept from this score on.
LEAST = 0.5

_GROUPS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\t\r\n\v\f", ".", ",", "!?", ":;", "|", "#", "$", "%", "&", "*", "'\"-()", "@/\\_=+~^<>[]{}`")
_GROUP = np.full(256, len(_GROUPS), np.uint8)
_GROUP[:32] = len(_GROUPS) + 1
for _n, _characters in enumerate(_GROUPS):
    _GROUP[[ord(c) for c in _characters]] = _n
_KINDS = len(_GROUPS) + 2
TEXT_FEATURES = 2 * _KINDS + 6
METADATA_BINS = 32


def text_features(texts: pa.Array) -> np.ndarray:
    """One row for each text: shares of kinds of characters and their square roots,
    lengths of text, words and lines, and how often words repeat."""
    out = np.zeros((len(texts), TEXT_FEATURES), np.float32)
    for first, data, ends in text_chunks(texts):
        n = len(ends) - 1
        sizes = np.maximum(np.diff(ends), 1)
        owner = np.repeat(np.arange(n), np.diff(ends))
        shares = np.bincount(owner * _KINDS + _GROUP[data], minlength=n * _KINDS).reshape(n, _KINDS) / sizes[:, None]
        words, at = word_hashes(data, ends[:-1])
        bounds = np.searchsorted(at, ends)
        count = np.diff(bounds)
        whose = np.repeat(np.arange(n), count)
        again = np.r_[False, (words[1:] == words[:-1]) & (whose[1:] == whose[:-1])] if len(words) else np.empty(0, bool)
        distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
        rows = out[first : first + n]
        rows[:, :_KINDS], rows[:, _KINDS : 2 * _KINDS] = shares, np.sqrt(shares)
        repeats = np.bincount(whose[again], minlength=n) / np.maximum(count, 1)
        rows[:, 2 * _KINDS :] = np.stack([np.log1p(sizes), np.log1p(count), sizes / np.maximum(count, 1) / 10, repeats, np.sqrt(repeats), distinct / np.maximum(count, 1)], axis=1)
    return out


def metadata_features(lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> np.ndarray:
    """One row for each document: hashed language and source, and recorded length."""
    out = np.zeros((len(lang), METADATA_BINS + 2), np.float32)
    for column, values in enumerate((lang, source)):
        codes = values.cast(pa.string()).dictionary_encode()
        bins = np.array([crc32(f"{column}{v}".encode("utf-8", "replace")) % METADATA_BINS for v in codes.dictionary.to_pylist()] + [0], np.int64)
        out[np.arange(len(values)), bins[codes.indices.fill_null(-1).to_numpy(zero_copy_only=False)]] = 1
    length = n_chars.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False)
    out[:, -2], out[:, -1] = np.log1p(np.maximum(length, 0)), np.asarray(n_chars.is_null())
    return out


@dataclass
class Logistic:
    """Logistic regression on standardised features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, steps: int = 25) -> Logistic:
        """Newton's method from zero, until the weights stay."""
        x = x.astype(np.float64)
        model = cls(x.mean(0), x.std(0) + 1e-6, np.zeros(x.shape[1] + 1))
        for _ in range(steps):
            before, model = model, model.improved(*model.slopes(x, y))
            if np.abs(model.weights - before.weights).max() < 1e-6:
                break
        return model

    def slopes(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient and second derivatives of the misfit on some rows; those of
        several sets of rows add up."""
        z = np.c_[(x - self.centre) / self.scale, np.ones(len(x))]
        p = _probability(z @ self.weights)
        return z.T @ (p - y), (z * (p * (1 - p))[:, None]).T @ z

    def improved(self, gradient: np.ndarray, curvature: np.ndarray, penalty: float = 1.0) -> Logistic:
        """The model after one step of Newton's method with a quadratic penalty."""
        ridge = np.r_[np.full(len(self.centre), penalty), 1e-3]
        step = np.linalg.solve(curvature + np.diag(ridge), gradient + ridge * self.weights)
        # far steps overshoot where most rows are told apart already
        return Logistic(self.centre, self.scale, self.weights - step * min(1, 1 / max(np.abs(step).max(), 1e-300)))

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.scale @ self.weights[:-1] + self.weights[-1], -20, 20)


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


@dataclass
class QualityModel:
    text: Logistic
    metadata: Logistic
    combined: Logistic

    def probability(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """How likely each document is of good quality."""
        return _probability(self.combined.log_odds(np.stack([self.text.log_odds(text), self.metadata.log_odds(metadata)], axis=1)))


Views = tuple[np.ndarray, np.ndarray]
Models = tuple[Logistic, Logistic]


def taught_slopes(views: Views, teachers: Models, students: Models) -> list[np.ndarray]:
    """What unlabelled documents teach each student: how many the other view's
    teacher is certain of, and the slopes on these."""
    found = []
    for n, student in enumerate(students):
        p = _probability(teachers[1 - n].log_odds(views[1 - n]))
        sure = np.maximum(p, 1 - p) >= CERTAIN
        found += [np.array([sure.sum()], float), *student.slopes(views[n][sure], p[sure] > 0.5)]
    return found


def co_train(views: Views, labels: np.ndarray, unlabelled: Callable[[Models, Models], list[np.ndarray]], rounds: int = ROUNDS) -> QualityModel:
    """Fits both views on documents labelled 1 or 0 and on what ``unlabelled`` gives
    for teachers and students: the sum of ``taught_slopes`` over all others.  However
    many these are, together they weigh no more than the labelled ones.  A quarter
    of the labelled rows of either kind is kept for weighing the views."""
    rng = np.random.default_rng(11)
    held = np.concatenate([rng.permutation(np.flatnonzero(labels == kind))[::4] for kind in (0, 1)])
    taught = np.setdiff1d(np.arange(len(labels)), held)
    models = tuple(Logistic.fit(v[taught], labels[taught]) for v in views)
    for _ in range(rounds):
        teachers = models
        for _ in range(STEPS):
            others, students = unlabelled(teachers, models), []
            for n, model in enumerate(models):
                count, *slopes = others[3 * n : 3 * n + 3]
                share = min(1.0, len(taught) / max(count[0], 1))
                own = model.slopes(views[n][taught], labels[taught])
                students.append(model.improved(*(a + share * b for a, b in zip(own, slopes, strict=True))))
            models = tuple(students)
    scores = np.stack([m.log_odds(v[held]) for m, v in zip(models, views, strict=True)], axis=1)
    return QualityModel(*models, Logistic.fit(scores, labels[held]))


def _views(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    column = lambda name: c.combine_chunks() if isinstance(c := rows[name], pa.ChunkedArray) else c
    return text_features(column("text")), metadata_features(column("lang"), column("source"), column("n_chars"))


def train_quality_model(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED_DOCUMENTS) -> QualityModel | None:
    """Fits the classifier on at most ``labelled`` documents with a label, those with
    the smallest hashes of their ids, and on all documents without one.  None if there
    aren't at least two labelled ones of either kind."""
    bound_batches()
    given = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    given = given.join(docs.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)
    given = F.broadcast(given)  # bounded by the limit

    width = TEXT_FEATURES + METADATA_BINS + 2

    def features(batches):
        for batch in batches:
            both = np.concatenate(_views(batch), axis=1)
            values = pa.FixedSizeListArray.from_arrays(pa.array(both.ravel()), width).cast(pa.list_(pa.float32()))
            yield pa.record_batch([batch["doc_id"], values], ["doc_id", "features"])

    def views_of(rows: pa.Table | pa.RecordBatch) -> Views:
        column = rows["features"].combine_chunks() if isinstance(rows, pa.Table) else rows["features"]
        both = column.flatten().to_numpy().reshape(-1, width)
        return both[:, :TEXT_FEATURES], both[:, TEXT_FEATURES:]

    # joins take the features, which are much smaller than the texts
    rows = docs.select("doc_id", "text", "lang", "source", "n_chars").mapInArrow(features, "doc_id bigint, features array<float>")
    rows = stored(rows, "quality")
    sample = rows.join(given, "doc_id").toArrow().sort_by("doc_id")
    known = sample["label"].to_numpy()
    if min((known == 0).sum(), (known == 1).sum()) < 2:
        return None
    others = stored(rows.join(labels.select("doc_id"), "doc_id", "left_anti").select("features"), "quality")

    sizes = [1, TEXT_FEATURES + 1, (TEXT_FEATURES + 1) ** 2, 1, METADATA_BINS + 3, (METADATA_BINS + 3) ** 2]

    def unlabelled(teachers: Models, students: Models) -> list[np.ndarray]:
        def add_up(batches):
            total = np.zeros(sum(sizes))
            for batch in batches:
                total += np.concatenate([x.ravel() for x in taught_slopes(views_of(batch), teachers, students)])
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "total"])

        total = np.zeros(sum(sizes))
        for cell, value in others.mapInArrow(add_up, "cell bigint, total double").groupBy("cell").agg(F.sum("total")).collect():
            total[cell] = value
        parts = np.split(total, np.cumsum(sizes)[:-1])
        return [p.reshape(len(q), len(q)) if n % 3 == 2 else p for n, (p, q) in enumerate(zip(parts, [None, *parts], strict=False))]

    return co_train(views_of(sample), known, unlabelled)


def quality_score(model: QualityModel | None) -> Column:
    """The probability that a document with text, lang, source and n_chars is of good
    quality; 1 without a model.  NULLs and empty texts are scored like any other value."""
    if model is None:
        return F.lit(1.0)
    bound_batches()

    def score(text: pa.Array, lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> pa.Array:
        return pa.array(model.probability(text_features(text), metadata_features(lang, source, n_chars)), pa.float64())

    return F.arrow_udf(score, "double")("text", "lang", "source", "n_chars")


def classify(docs: DataFrame, model: QualityModel | None, least: float = LEAST) -> DataFrame:
    """``docs`` with ``quality_score`` and ``keep``, whether it is at least ``least``;
    columns of the same names are replaced."""
    return docs.withColumn("quality_score", quality_score(model)).withColumn("keep", F.col("quality_score") >= least)
