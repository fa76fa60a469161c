"""Whitening of embeddings: uncorrelated components of unit variance.

Components become whole numbers, so equal vectors are truly equal and sums are
exact.  Equal vectors are grouped and carry their count as weight.  The covariance
is a weighted product of centred matrices, added up over all partitions.  Each
distinct vector is whitened once, and the result joined to all of its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskhouse.llm.common import finite_vector, stored
from deskhouse.llm.exact_search import matrix

#: Whole numbers are floor(SCALE * x) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Components beyond this are cut to it, so that sums over many rows fit 64 bits.
LARGEST = 1 << 40
#: Vectors with more than one row in so many are joined by broadcast: there are
#: fewer of them than this, however large the table.
COMMON = 1000


def whole_numbers(vector: Column) -> Column:
    """The vector's components as whole numbers."""
    bound = lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(c)))
    return F.transform(vector, lambda c: bound(SCALE * c.cast("double")) + SHIFT)


def _key(x: Column) -> Column:
    """128 bits that stand for a vector in joins."""
    return F.struct(F.xxhash64(x).alias("one"), F.xxhash64(F.lit(1), F.reverse(x)).alias("other"))


def _cells(totals: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["cell", "total"])


def weighted_products(width: int, centred: Callable[[pa.Array], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per partition, the sum of weight * r r' over its rows r, cell by cell."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = centred(batch["row"])
            total += (rows * batch["weight"].to_numpy()[:, None]).T @ rows
        yield _cells(total)

    return add_up


def _square(df: DataFrame, width: int) -> np.ndarray:
    """The summed cells as a matrix of the vectors' width."""
    out = np.zeros(width * width)
    for cell, total in df.groupBy("cell").agg(F.sum("total")).collect():
        out[cell] = total
    return out.reshape(width, width)


def principal_axes(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit vectors as columns, each
    with a positive sum.  Directions without variance get 0."""
    values, axes = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:most]
    values, axes = values[order], axes[:, order]
    values = np.where(values > 1e-12 * max(values.max(initial=0), 1e-300), values, 0.0)
    return values, axes * np.where(axes.sum(axis=0) < 0, -1.0, 1.0)


def whiten(vectors: DataFrame, components: int = 8, by_count: bool = True) -> DataFrame:
    """For each vector and component: vec_id, component from 1, n (the weight of all
    vectors), deviation, whitened, explained and identity_error.

    The fit counts every row, or with ``by_count=False`` every distinct vector once.
    ``deviation`` is the sum of (n * x - S)^2 over the dimensions, S being the sum of
    all x; it is exact, and NULL where it exceeds 64 bits.  ``explained`` is the
    component's share of all variance, ``identity_error`` the largest difference
    between the covariance of the whitened vectors and the identity.

    ``vectors`` has vec_id and embedding; other columns are ignored.  NULL vectors
    and those with a NULL or non-finite component are left out.  Missing components
    at the end of shorter vectors count as 0.  Repeated and NULL ids keep all their
    rows.  There are as many components as dimensions, if those are fewer.  A
    component without variance, as when all vectors are equal, has NULL in
    ``whitened``; if no component has any, ``explained`` is NULL too.
    """
    rows = vectors.where(finite_vector(F.col("embedding"))).select("vec_id", F.col("embedding").alias("x"))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    missing = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("x"))
    rows = rows.select("vec_id", whole_numbers(F.concat(F.col("x").cast("array<double>"), missing)).alias("x"))
    counted = rows.groupBy("x").agg(F.count(F.lit(1)).alias("rows"))
    distinct = stored(counted.withColumn("weight", F.col("rows") if by_count else F.lit(1).cast("long")), "whitening")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width + 1, np.int64)
        for batch in batches:
            weight = batch["weight"].to_numpy()
            total[:width] += (matrix(batch["x"], np.int64) * weight[:, None]).sum(axis=0)
            total[width] += weight.sum()
        yield _cells(total)

    total = np.zeros(width + 1, np.int64)
    for cell, value in distinct.select("x", "weight").mapInArrow(sums, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total")).collect():
        total[cell] = value
    n = int(total[width])

    def scaled(x: pa.Array) -> np.ndarray:
        """n * x - S, exact."""
        return matrix(x, np.int64) * n - total[:width]

    products = weighted_products(width, lambda x: scaled(x) / max(n, 1))
    covariance = _square(distinct.select(F.col("x").alias("row"), "weight").mapInArrow(products, "cell bigint, total double"), width) / max(n, 1)
    values, axes = principal_axes(covariance, components)
    varied = int((values > 0).sum())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = scaled(batch["x"])
            squares = (apart * apart).sum(axis=1)
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            white = apart / max(n, 1) @ axes[:, :varied] / np.sqrt(values[:varied])
            ends = np.arange(0, white.size + 1, varied, dtype=np.int32) if varied else np.zeros(len(apart) + 1, np.int32)
            yield pa.record_batch(
                [batch["x"], batch["rows"], batch["weight"], pa.array(squares, mask=~fits), pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))],
                ["x", "rows", "weight", "deviation", "white"],
            )

    white = distinct.mapInArrow(project, "x array<bigint>, rows bigint, weight bigint, deviation bigint, white array<double>")
    white = stored(white.select(_key(F.col("x")).alias("key"), "rows", "weight", "deviation", "white"), "whitening")
    spread = weighted_products(varied, lambda w: matrix(w))
    found = _square(white.select(F.col("white").alias("row"), "weight").mapInArrow(spread, "cell bigint, total double"), varied) / max(n, 1)
    error = float(np.abs(found - np.eye(varied)).max(initial=0))

    keyed = rows.select("vec_id", _key(F.col("x")).alias("key"))
    common = F.col("rows") * COMMON > F.lit(white.agg(F.sum("rows")).first()[0] or 0)
    outcome = ("key", "deviation", "white")
    often = keyed.join(F.broadcast(white.where(common).select(*outcome)), "key", "left")
    rest = often.where("white IS NULL").select("vec_id", "key").join(white.where(~common).select(*outcome), "key")
    share = F.array(*(F.lit(float(v)) for v in values / max(np.trace(covariance), 1e-300))) if varied else F.array(F.lit(None).cast("double"))
    each = F.explode(F.sequence(F.lit(1), F.lit(len(values)))) if len(values) else F.explode(F.array().cast("array<int>"))
    return (
        often.where("white IS NOT NULL")
        .unionByName(rest)
        .select("vec_id", each.alias("component"), "deviation", "white")
        .select(
            "vec_id",
            "component",
            F.lit(n).cast("long").alias("n"),
            "deviation",
            F.get("white", F.col("component") - 1).alias("whitened"),
            F.get(share, F.col("component") - 1).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
