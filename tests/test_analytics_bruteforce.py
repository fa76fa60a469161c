"""State-based analytics against brute-force pandas versions on the odd tables.

Both sides start from the same current-state rows, so the comparison checks
the aggregation logic itself."""

from __future__ import annotations

import collections
import datetime as dt
import itertools

import pandas as pd
import pytest

from deskhouse import config
from deskhouse.operators import analytics
from deskhouse.plans import inputs

AS_OF = config.DEFAULT_AS_OF


def unit(name):
    if name is None:
        return None
    for u, names, prefix in config.DEPARTMENT_RULES:
        if name in names or (prefix is not None and name.startswith(prefix)):
            return u
    return name


def pieces(text):
    if text is None:
        return []
    return [p.strip(" ") for p in text.split(", ") if p.strip(" ") != ""]


def overdue(created, closed, end):
    if created is None:
        return None
    stop = closed if closed is not None else end
    return (stop.date() - created.date()).days > 1


@pytest.fixture(scope="module")
def state(spark, odd_dir):
    df = inputs.latest_state(spark, odd_dir)
    rows = [r.asDict() for r in df.collect()]
    return spark.createDataFrame(rows, df.schema), rows


def _spark_rows(df, cols):
    return collections.Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_weekly_volume(state):
    df, rows = state
    want = collections.Counter()
    agg = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in rows:
        if r["creation_date"] is None:
            continue
        d = r["creation_date"].date()
        key = (d - dt.timedelta(days=d.weekday()), unit(r["responsibles_department"]))
        a = agg[key]
        a[0] += 1
        a[1] += r["status"] in config.COMPLETED_STATUSES
        a[2] += bool(overdue(r["creation_date"], r["closing_date"], AS_OF))
        a[3] += r["closing_date"] is None
    want = collections.Counter(k + tuple(v) for k, v in agg.items())
    cols = ["week_start", "unit", "created", "completed", "overdue", "still_open"]
    assert _spark_rows(analytics.weekly_ticket_volume_by_unit(df), cols) == want


def test_rolling_rate(state):
    df, _ = state
    weekly = analytics.weekly_ticket_volume_by_unit(df)
    w = [r.asDict() for r in weekly.collect()]
    got = {(r["week_start"], r["unit"]): (r["created_4w"], r["overdue_4w"], r["rate"]) for r in analytics.overdue_rate_rolling_4w(weekly).collect()}
    for r in w:
        window = [x for x in w if x["unit"] == r["unit"] and 0 <= (r["week_start"] - x["week_start"]).days <= 21]
        c = sum(x["created"] for x in window)
        o = sum(x["overdue"] for x in window)
        assert got[(r["week_start"], r["unit"])][:2] == (c, o)
        assert abs(got[(r["week_start"], r["unit"])][2] - o / c) < 1e-12


def test_backlog(state):
    df, rows = state
    want = collections.Counter()
    for r in rows:
        c, z = r["creation_date"], r["closing_date"]
        if c is None or c > AS_OF or (z is not None and z <= AS_OF):
            continue
        age = (AS_OF - c) // dt.timedelta(days=1)
        bucket = "0-1" if age <= 1 else "2-7" if age <= 7 else "8-30" if age <= 30 else "31+"
        want[(r["group_"], unit(r["responsibles_department"]), bucket)] += 1
    want = collections.Counter({k + (v,): 1 for k, v in want.items()})
    assert _spark_rows(analytics.open_backlog_as_of(df), ["group_", "unit", "bucket", "tickets"]) == want


def test_resolution_time(state):
    df, rows = state
    groups = collections.defaultdict(list)
    for r in rows:
        c, z = r["creation_date"], r["closing_date"]
        if c is not None and z is not None and z >= c:
            groups[r["request_type"]].append((z - c).total_seconds() / 3600)
    got = {r["request_type"]: r for r in analytics.resolution_time_by_type(analytics.resolution_times(df)).collect()}
    assert set(got) == set(groups)
    for k, hs in groups.items():
        s = pd.Series(hs)
        g = got[k]
        assert g["tickets"] == len(hs)
        assert abs(g["avg_hours"] - s.mean()) < 1e-9 and abs(g["median_hours"] - s.median()) < 1e-9 and abs(g["max_hours"] - s.max()) < 1e-9


def test_handoffs_heatmap_status_and_flag(state):
    df, rows = state
    hand = collections.Counter()
    closed = collections.Counter()
    for r in rows:
        k = (unit(r["initiators_department"]), unit(r["responsibles_department"]))
        hand[k] += 1
        closed[k] += r["closing_date"] is not None
    assert _spark_rows(analytics.department_handoffs(df), ["from_unit", "to_unit", "tickets", "closed"]) == collections.Counter(
        {k + (v, closed[k]): 1 for k, v in hand.items()}
    )
    heat = collections.Counter((r["creation_date"].isoweekday(), r["creation_date"].hour) for r in rows if r["creation_date"] is not None)
    total = sum(heat.values())
    got = {(r["weekday"], r["hour"]): (r["tickets"], r["share"]) for r in analytics.hourly_creation_heatmap(df).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(heat)
    assert all(abs(v[1] - heat[k] / total) < 1e-12 for k, v in got.items())
    status = collections.Counter((r["group_"], r["status"]) for r in rows)
    open_ = collections.Counter((r["group_"], r["status"]) for r in rows if r["closing_date"] is None)
    assert _spark_rows(analytics.status_distribution_by_group(df), ["group_", "status", "tickets", "open"]) == collections.Counter(
        {k + (v, open_[k]): 1 for k, v in status.items()}
    )
    flag = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in rows:
        if r["creation_date"] is None:
            continue
        comp = overdue(r["creation_date"], r["closing_date"], r["arrived_at"])
        f = r["overdue_indicator"]
        a = flag[unit(r["responsibles_department"])]
        a[0] += 1
        a[1] += f and comp
        a[2] += f and not comp
        a[3] += (not f) and comp
        a[4] += (not f) and not comp
    assert _spark_rows(analytics.exported_vs_computed_overdue(df), ["unit", "tickets", "both", "flag_only", "computed_only", "neither"]) == collections.Counter(
        {(k, *v): 1 for k, v in flag.items()}
    )


def test_people_activity_and_workload(state):
    df, rows = state
    act = collections.defaultdict(set)
    for r in rows:
        if r["creation_date"] is None:
            continue
        m = r["creation_date"].date().replace(day=1)
        for person, role in ((r["initiator"], "initiator"), (r["responsible"], "responsible")):
            if person is not None:
                act[(person, m, role)].add(r["number"])
        for p in pieces(r["co_executors"]):
            act[(p, m, "co_executor")].add(r["number"])
    assert _spark_rows(analytics.people_activity_monthly(df), ["person", "month", "role", "tickets"]) == collections.Counter(
        {k + (len(v),): 1 for k, v in act.items()}
    )
    work = collections.defaultdict(lambda: [0, 0, 0, set()])
    for r in rows:
        if r["responsible"] is not None:
            w = work[r["responsible"]]
            w[0] += 1
            w[1] += r["closing_date"] is not None
            w[2] += bool(overdue(r["creation_date"], r["closing_date"], AS_OF))
        for p in set(pieces(r["co_executors"])):
            work[p][3].add(r["number"])
    assert _spark_rows(analytics.responsible_workload(df), ["person", "assigned", "closed", "overdue", "co_executed"]) == collections.Counter(
        {(k, w[0], w[1], w[2], len(w[3])): 1 for k, w in work.items()}
    )


def test_co_executor_pairs(spark, state):
    df, rows = state
    pairs = collections.Counter()
    for r in rows:
        team = set(pieces(r["co_executors"]))
        if r["responsible"] is not None:
            team.add(r["responsible"])
        for a, b in itertools.combinations(sorted(team), 2):
            pairs[(a, b)] += 1
    got = analytics.co_executor_pairs(df)
    assert _spark_rows(got, ["person_a", "person_b", "tickets"]) == collections.Counter({k + (v,): 1 for k, v in pairs.items()})


def test_peak_open_tickets(state):
    df, rows = state
    spans = collections.defaultdict(list)
    for r in rows:
        start, end = r["creation_date"], r["closing_date"]
        if r["responsible"] is not None and start is not None and (end is None or end > start):
            spans[r["responsible"]].append((start, end or dt.datetime.max))
    want = collections.Counter()
    for name, own in spans.items():
        at = {m: sum(a <= m < b for a, b in own) for m, _ in own}
        peak = max(at.values())
        want[name, peak, min(m for m, n in at.items() if n == peak), len(own)] += 1
    assert _spark_rows(analytics.peak_open_tickets(df), ["responsible", "peak", "peak_at", "tickets"]) == want
