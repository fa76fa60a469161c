"""Approximate nearest neighbours by cross-polytope hashing.

A table rotates every unit vector with sign flips and fast Hadamard transforms,
which act like a random rotation, and files it under the signed axis nearest to
it.  A query looks under its several nearest signed axes in each of some tables;
all vectors found there are ranked by their exact inner product.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskhouse.llm.common import stored, usable_vector
from deskhouse.llm.exact_search import ids_of, matrix, with_ids

#: Most vectors and queries of a bucket that meet in one task.
PART_VECTORS, PART_QUERIES = 8192, 4096


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, lengths preserved; the number
    of columns is a power of two."""
    n, width, half = *rows.shape, 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(n, width)
        half *= 2
    return rows / math.sqrt(width)


def rotate(rows: np.ndarray, table: int, seed: int) -> np.ndarray:
    """The pseudo-rotation of one table: three times sign flips and a transform."""
    width = 1 << max(0, rows.shape[1] - 1).bit_length()
    rows = np.pad(rows, ((0, 0), (0, width - rows.shape[1])))
    signs = np.random.default_rng((seed, table)).choice([-1.0, 1.0], (3, width))
    for flip in signs:
        rows = hadamard(rows * flip)
    return rows


def nearest_axes(rows: np.ndarray, most: int) -> np.ndarray:
    """For each row its ``most`` nearest signed axes, nearest first: 2 * axis, plus
    1 on the negative side."""
    signed = np.stack([rows, -rows], axis=2).reshape(len(rows), -1)
    return np.argsort(-signed, axis=1, kind="stable")[:, :most].astype(np.int32)


def _axes(tables: int, probes: int, seed: int, width: int):
    """Arrow function: a list of buckets, table * 2 * axes + signed axis, for each vector."""

    def buckets(vectors: pa.Array) -> pa.Array:
        rows = matrix(vectors)
        rows = np.pad(rows, ((0, 0), (0, width - rows.shape[1])))
        rows = rows / np.maximum(np.abs(rows).max(axis=1, keepdims=True, initial=0), 1e-300)
        axes = [nearest_axes(rotate(rows, t, seed), probes) for t in range(tables)]
        spread = 2 * (1 << max(0, width - 1).bit_length())
        codes = np.concatenate([a + t * spread for t, a in enumerate(axes)], axis=1)
        ends = np.arange(0, codes.size + 1, max(1, codes.shape[1]), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(codes.ravel()))

    return F.arrow_udf(buckets, "array<int>")


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, tables: int = 8, probes: int = 16, seed: int = 1) -> DataFrame:
    """For each vector that ``is_query`` selects, the ``k`` nearest found by inner
    product in double precision, itself excluded: query_id, rank from 1, vec_id and
    score.  Ties go to the smaller vec_id; with at most k others, all are returned.

    ``vectors`` has vec_id and embedding; other columns are ignored.  Vectors that
    are NULL, empty or zero or hold a NULL or non-finite component take no part.
    Missing components at the end of shorter vectors count as 0.

    Every vector is filed in all ``tables``.  Of equal vectors only the k + 1
    smallest ids can be among anyone's k nearest, so no more are filed, and a
    vector that is very common fills no bucket.  Buckets are split into parts of
    bounded size by their counted rows; a query visits all parts.  A query for which
    too few are found searches on in all buckets.

    Rows that repeat an id are never each other's results, and an id is found once
    for a query, with its best score.  As queries, equal rows count once and different
    ones each get their own ranks.  NULL ids ask nothing and count as one id that comes
    last among equals.
    """
    usable = vectors.where(usable_vector(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
    usable = stored(usable.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks")), "approximate_search")
    width, n = usable.agg(F.max(F.size("embedding")), F.count(F.lit(1))).first()
    width = width or 1

    same = F.dense_rank().over(Window.partitionBy("embedding").orderBy(F.asc_nulls_last("vec_id")))
    filed = usable.select("vec_id", "embedding", same.alias("same")).where(F.col("same") <= k + 1)
    filed = stored(filed.select("vec_id", "embedding", F.explode(_axes(tables, 1, seed, width)("embedding")).alias("bucket")), "approximate_search")
    queries = usable.where("asks AND vec_id IS NOT NULL").dropDuplicates(["vec_id", "embedding"]).select("vec_id", "embedding")
    found = stored(_ranked(filed, queries, _axes(tables, probes, seed, width), k), "approximate_search")

    # queries that lie far from everything found too few: they look into every bucket of one table
    asker = F.xxhash64("embedding").alias("asker")
    enough = found.where(F.col("rank") >= min(k, n - 1)).select(F.col("query_id").alias("vec_id"), "asker")
    short = queries.select("vec_id", "embedding", asker).join(enough, ["vec_id", "asker"], "left_anti").select("vec_id", "embedding")
    short = stored(short, "approximate_search")
    if not short.isEmpty():
        every = _axes(1, 2 * (1 << max(0, width - 1).bit_length()), seed, width)
        asked_again = short.select(F.col("vec_id").alias("query_id"), asker)
        found = found.join(asked_again, ["query_id", "asker"], "left_anti").unionByName(_ranked(filed, short, every, k))
    return found.select("query_id", "rank", "vec_id", "score")


def _ranked(filed: DataFrame, queries: DataFrame, buckets, k: int) -> DataFrame:
    """The ``k`` nearest of the ``filed`` vectors in the ``buckets`` of each query, which
    is known by its id and ``asker``, a hash of its vector."""
    queries = queries.select("vec_id", "embedding", F.xxhash64("embedding").alias("asker"), F.explode(buckets("embedding")).alias("bucket"))
    # one row for each table and signed axis, however many vectors there are
    parts = F.broadcast(filed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / PART_VECTORS).cast("int").alias("parts")))
    asked = F.broadcast(queries.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / PART_QUERIES).cast("int").alias("asked")))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    counted = parts.join(asked, "bucket")
    held = filed.join(F.broadcast(counted), "bucket").select("vec_id", "embedding", "bucket", own("parts").alias("part"), every("asked").alias("block"))
    asking = queries.join(F.broadcast(counted), "bucket").select("vec_id", "embedding", "asker", "bucket", every("parts").alias("part"), own("asked").alias("block"))

    def rank_bucket(asking: pa.Table, held: pa.Table) -> pa.Table:
        found = [(*(np.empty(0, np.int64),) * 3, np.empty(0))]
        if asking.num_rows and held.num_rows:
            q, v = matrix(asking["embedding"]), matrix(held["embedding"])
            asks, askers, ids = asking["vec_id"].to_numpy(), asking["asker"].to_numpy(), ids_of(held)
            width = max(q.shape[1], v.shape[1])
            q, v = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (q, v))
            lengths = np.linalg.norm(v, axis=1).max()
            for start in range(0, len(q), 256):
                rough = q[start : start + 256] @ v.T
                rough[asks[start : start + 256, None] == ids] = -np.inf
                for own_id, asker, query, row in zip(asks[start:], askers[start:], q[start:], rough, strict=False):
                    # matrix products round differently from place to place, so all that
                    # may be among the k best are summed again in one fixed order
                    least = np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else -np.inf
                    near = np.flatnonzero((row >= least - 1e-12 * width * lengths * np.linalg.norm(query)) & (row > -np.inf))
                    score = (v[near] * query).sum(axis=1)
                    best = np.lexsort((ids[near], -score))[:k]
                    found.append((np.full(len(best), own_id), np.full(len(best), asker), ids[near[best]], score[best]))
        columns = map(np.concatenate, zip(*found, strict=True))
        return with_ids(pa.table(dict(zip(("query_id", "asker", "vec_id", "score"), columns, strict=True))))

    keys = ("bucket", "part", "block")
    pairs = asking.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(rank_bucket, "query_id bigint, asker bigint, vec_id bigint, score double")
    once = pairs.groupBy("query_id", "asker", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id", "asker").orderBy(F.desc("score"), F.asc_nulls_last("vec_id")))
    return once.withColumn("rank", rank).where(F.col("rank") <= k)
