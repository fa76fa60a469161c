"""Approximate queries stay within their stated error bounds of exact answers."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from deskhouse.plans import analytics_jobs as A
from deskhouse.plans import inputs
from deskhouse.functions.text import co_executor_names
from deskhouse.functions import dates as D
from deskhouse.operators import analytics


def _within(estimate, exact, rel=0.05, small=100, absolute=2):
    if exact <= small:
        return abs(estimate - exact) <= absolute
    return abs(estimate - exact) <= rel * exact


def test_distinct_containers_estimate(spark, sf01):
    exact = {(r["year"], r["month"]): r["containers"] for r in A.distinct_containers_per_period(spark, sf01).collect()}
    est = {(r["year"], r["month"]): r["containers_estimate"] for r in A.distinct_containers_per_period_approx(spark, sf01).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[k], exact[k]) for k in exact)


def test_distinct_people_estimate(spark, sf01):
    fact = inputs.fact(spark, sf01).where(F.col("creation_date").isNotNull())
    names = F.concat(F.array(F.col("initiator"), F.col("responsible")), co_executor_names(F.col("co_executors")))
    exploded = fact.select(D.month_start(F.col("creation_date")).alias("month"), F.explode(names).alias("n")).where(F.col("n").isNotNull())
    exact = {r["month"]: r["c"] for r in exploded.groupBy("month").agg(F.count_distinct("n").alias("c")).collect()}
    est = {r["month"]: r["people_estimate"] for r in analytics.distinct_people_approx(inputs.fact(spark, sf01)).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[k], exact[k]) for k in exact)


def test_heavy_hitters(spark, sf01):
    totals = {r["container"]: r["rows"] for r in A.container_monthly_counts(spark, sf01).groupBy("container").agg(F.sum("rows").alias("rows")).collect()}
    m = sum(totals.values())
    got = {r["container"]: r["estimated_rows"] for r in A.heavy_hitter_containers_approx(spark, sf01).collect()}
    must = {c for c, n in totals.items() if n >= 0.01 * m}
    assert must <= set(got)
    assert all(totals[c] >= 0.009 * m and abs(got[c] - totals[c]) <= 0.001 * m for c in got)


def test_percentiles_are_members_with_bounded_rank(spark, sf01):
    state = inputs.latest_state(spark, sf01)
    closed = analytics.closed_with_hours(state)
    groups = collections.defaultdict(list)
    for r in closed.select("group_", "hours").collect():
        groups[r["group_"]].append(r["hours"])
    for r in A.resolution_time_percentiles_approx(spark, sf01).collect():
        values = sorted(groups[r["group_"]])
        n = len(values)
        assert r["tickets"] == n
        for q, v in ((0.5, r["p50_hours"]), (0.9, r["p90_hours"]), (0.99, r["p99_hours"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk / n - q) for rk in ranks) <= 0.01 + 1 / n
