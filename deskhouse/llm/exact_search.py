"""Exact top-k search by integer inner product, dimension block by block.

Components become whole numbers, so scores are exact and ties are real.  Vectors
are held dimension by dimension.  For each query, partial scores are summed over
one block of dimensions after the other, those with most of the query's mass
first.  What the remaining dimensions can still add or take is at most the product
of both remaining lengths; candidates whose best case is below the k-th best worst
case are dropped, and the arrays shrink to those that survive.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskhouse.llm.common import stored, usable_vector

#: Vectors and queries that meet in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 2048
DIMENSIONS = 8
SCALE = 256


def matrix(vectors: pa.ChunkedArray | pa.Array, dtype=np.float64) -> np.ndarray:
    """List column as one row per vector; shorter vectors are filled with zeros."""
    column = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(column.offsets.to_numpy()) if len(column) else np.empty(0, np.int64)
    width = int(lengths.max(initial=0))
    out = np.zeros((len(column), width), dtype)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


#: Stands for a NULL id, so that it comes last.
NO_ID = np.iinfo(np.int64).max


def ids_of(rows: pa.Table) -> np.ndarray:
    """The ids of the rows, NULL as NO_ID."""
    return pc.fill_null(rows["vec_id"], NO_ID).to_numpy()


def with_ids(found: pa.Table) -> pa.Table:
    """``found`` with NULL for NO_ID."""
    ids = found["vec_id"]
    return found.set_column(found.column_names.index("vec_id"), "vec_id", pc.if_else(pc.equal(ids, NO_ID), pa.scalar(None, pa.int64()), ids))


def best_of_block(query: np.ndarray, own: int, columns: np.ndarray, ids: np.ndarray, rest_mass: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest inner products of one query with the vectors in ``columns``
    (a row for each dimension), ties to smaller ids, without the id ``own``.

    ``rest_mass`` has each vector's squared length by block of dimensions."""
    blocks = len(rest_mass)
    parts = np.pad(query, (0, blocks * DIMENSIONS - len(query))).reshape(blocks, DIMENSIONS)
    mass = (parts.astype(np.float64) ** 2).sum(1)
    order = np.argsort(-mass, kind="stable")
    alive = np.flatnonzero(ids != own)
    score = np.zeros(len(alive), columns.dtype)
    theirs = rest_mass.sum(0)[alive]
    for n, b in enumerate(order):
        dims = slice(b * DIMENSIONS, min((b + 1) * DIMENSIONS, len(query)))
        score = score + query[dims] @ columns[dims, alive] if len(alive) < columns.shape[1] // 2 else score + (query[dims] @ columns[dims])[alive]
        theirs = theirs - rest_mass[b, alive]
        if len(alive) <= k or n == blocks - 1:
            continue
        # a little above the true bound, for rounding
        reach = np.sqrt(np.maximum(theirs, 0) * mass[order[n + 1 :]].sum()) * (1 + 1e-9) + 1
        floor = np.partition(score - reach, len(alive) - k)[len(alive) - k]
        keep = score + reach >= floor
        alive, score, theirs = alive[keep], score[keep], theirs[keep]
    top = np.lexsort((ids[alive], -score))[:k]
    return ids[alive[top]], score[top]


def _whole_numbers(vectors: pa.ChunkedArray) -> np.ndarray:
    """floor(SCALE * x) as floats where sums stay exact in them, else as integers."""
    values = np.floor(SCALE * matrix(vectors))
    largest = np.abs(values).max(initial=0)
    return values if largest * largest * max(1, values.shape[1]) < 2**52 else values.astype(np.int64)


def exact_top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For each vector that ``is_query`` selects, the ``k`` vectors with the highest
    inner product of floor(256 * x), itself excluded: query_id, rank from 1,
    vec_id and score.  Ties go to the smaller vec_id; with fewer than k others,
    all of them are returned.

    ``vectors`` has vec_id and embedding; other columns are ignored.  Vectors that
    are NULL or empty or hold a NULL or non-finite component take no part.  Missing
    components at the end of shorter vectors count as 0.  Of rows with the same
    vec_id, none is another's result; as queries, equal ones count once and
    different ones each get their own ranks.  A NULL id asks nothing and comes last
    among equals.

    Rows are dealt into blocks of bounded size by hashing their ids, and each block
    of queries meets each block of vectors once.
    """
    usable = stored(vectors.where(usable_vector(F.col("embedding"))).select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks")), "exact_search")
    n, n_queries = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shares, asked = max(1, math.ceil(n / BLOCK_VECTORS)), max(1, math.ceil(n_queries / BLOCK_QUERIES))
    share = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    data = usable.select("vec_id", "embedding", share(shares).alias("share"), every(asked).alias("asked"))
    queries = usable.where("asks AND vec_id IS NOT NULL").dropDuplicates(["vec_id", "embedding"])
    queries = queries.select("vec_id", "embedding", F.xxhash64("embedding").alias("asker"), share(asked).alias("asked"), every(shares).alias("share"))

    def search(asking: pa.Table, held: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 4]
        if asking.num_rows and held.num_rows:
            q, v = _whole_numbers(asking["embedding"]), _whole_numbers(held["embedding"])
            width = max(q.shape[1], v.shape[1])
            q, v = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (q, v))
            kind = np.int64 if np.int64 in (q.dtype, v.dtype) else np.float64
            ids, columns = ids_of(held), np.ascontiguousarray(v.T.astype(kind))
            squares = np.add.reduceat(columns.astype(np.float64) ** 2, np.arange(0, width, DIMENSIONS), axis=0)
            for own, asker, query in zip(asking["vec_id"].to_pylist(), asking["asker"].to_pylist(), q.astype(kind), strict=True):
                near, score = best_of_block(query, own, columns, ids, squares, k)
                found.append((np.full(len(near), own), np.full(len(near), asker), near, score.astype(np.int64)))
        columns = map(np.concatenate, zip(*found, strict=True))
        return with_ids(pa.table(dict(zip(("query_id", "asker", "vec_id", "score"), columns, strict=True))))

    pairs = queries.groupBy("share", "asked").cogroup(data.groupBy("share", "asked")).applyInArrow(search, "query_id bigint, asker bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id", "asker").orderBy(F.desc("score"), F.asc_nulls_last("vec_id")))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
