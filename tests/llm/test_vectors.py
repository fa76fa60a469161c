"""Vector searches against a comparison with every vector."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from deskhouse.llm.approximate_search import nearest_neighbours
from deskhouse.llm.exact_search import exact_top_k

SCHEMA = "vec_id bigint, embedding array<float>, rank int, score string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0, "x") for i, v in vectors], SCHEMA)


def unit_vectors(n, seed=6):
    # made-up vectors: some in tight groups, some equal
    x = np.random.default_rng(seed).standard_normal((n, 24))
    x[n // 2 : n // 2 + 30] = x[0] + 0.05 * x[n // 2 : n // 2 + 30]
    x[-40:] = x[1]
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


def expected(x, ids, queries, k, scale=None):
    x = np.floor(scale * x.astype(float)) if scale else x.astype(float)
    found = []
    for q in queries:
        scores = x @ x[list(ids).index(q)]
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != q][:k]
        found += [(q, n + 1, int(ids[j]), scores[j]) for n, j in enumerate(order)]
    return found


ODD = [(9001, None), (9002, []), (9003, [1.0, None]), (9004, [float("nan")] * 24), (9005, [float("inf")] * 24)]


def test_exact_search(spark):
    x = unit_vectors(900)
    df = table(spark, [*((i, v.tolist()) for i, v in enumerate(x)), *ODD])
    got = exact_top_k(df, F.col("vec_id") % 50 == 0, 5).collect()
    want = expected(x, np.arange(900), range(0, 900, 50), 5, 256)
    assert sorted(map(tuple, got)) == [(q, r, v, int(s)) for q, r, v, s in want]


def test_approximate_search(spark):
    x = unit_vectors(3000)
    df = table(spark, [*((i, v.tolist()) for i, v in enumerate(x)), *ODD, (9006, [0.0] * 24)])
    got = nearest_neighbours(df, F.col("vec_id") % 20 == 0, 20).collect()
    want = expected(x, np.arange(3000), range(0, 3000, 20), 20)
    assert len({(r["query_id"], r["vec_id"]) for r in got} & {(q, v) for q, _, v, _ in want}) >= 0.9 * len(want)
    assert all(abs(r["score"] - float(x[r["query_id"]].astype(float) @ x[r["vec_id"]].astype(float))) < 1e-9 for r in got)
    # of many equal vectors, the smallest ids are found
    assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == 2980] == [1, *range(2960, 2979)]


def test_few_distinct_vectors_far_apart(spark):
    """Queries whose buckets hold nothing else search on until they have enough."""
    df = table(spark, [(i, [1.0, 0.0] if i % 100 else [-1.0, 0.01]) for i in range(200)])
    got = nearest_neighbours(df, F.col("vec_id") % 20 == 0, 20).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in got} == dict.fromkeys(range(0, 200, 20), 20)


def test_repeated_and_missing_ids(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [0.5, 0.25]), (2, [0.25, 0.5]), (None, [0.5, 0.25])]
    best = [(0, 1, 1), (0, 2, None), (0, 1, 2), (0, 2, 1)]  # both texts that share the id have results of their own
    for search in (nearest_neighbours, exact_top_k):
        got = search(table(spark, rows), F.coalesce(F.col("vec_id") == 0, F.lit(True)), 2).select("query_id", "rank", "vec_id").collect()
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, best))


def test_few_and_no_vectors(spark):
    few = table(spark, [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])])
    assert sorted(map(tuple, nearest_neighbours(few, F.col("vec_id") == 0, 20).select("rank", "vec_id").collect())) == [(1, 1), (2, 2)]
    assert sorted(map(tuple, exact_top_k(few, F.col("vec_id") == 0, 5).collect())) == [(0, 1, 1, 32768), (0, 2, 2, -65536)]
    none = table(spark, [])
    assert nearest_neighbours(none, F.lit(True), 3).count() == exact_top_k(none, F.lit(True), 3).count() == 0
