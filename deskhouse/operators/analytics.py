"""Help-desk analytics over the current ticket state (one row per ticket).

All of these are single aggregations (partial, then final) or a window over
an already aggregated, small table; none collects rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskhouse import config
from deskhouse.functions import dates as D
from deskhouse.functions.rules import is_completed, is_overdue, rename_department
from deskhouse.functions.text import co_executor_names


def with_share(df: DataFrame, count_col: str, share_col: str) -> DataFrame:
    """Add ``count_col`` divided by its total over all rows.  The total is a
    scalar subquery (computed once, then inlined), neither a join nor an
    unpartitioned window."""
    total = df.agg(F.sum(count_col)).scalar()
    return df.withColumn(share_col, (F.col(count_col) / total).cast("double"))


def _unit(c: str = "responsibles_department") -> F.Column:
    return rename_department(F.col(c))


def weekly_ticket_volume_by_unit(state: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Weekly intake per assignee unit with completed, overdue and open counts."""
    s = state.where(F.col("creation_date").isNotNull())
    return s.groupBy(D.monday_of(F.col("creation_date")).alias("week_start"), _unit().alias("unit")).agg(
        F.count(F.lit(1)).alias("created"),
        F.count_if(is_completed(F.col("status"))).alias("completed"),
        F.count_if(is_overdue(F.col("creation_date"), F.col("closing_date"), as_of)).alias("overdue"),
        F.count_if(F.col("closing_date").isNull()).alias("still_open"),
    )


def overdue_rate_rolling_4w(weekly: DataFrame) -> DataFrame:
    """Four-week rolling created and overdue sums per unit and their ratio.
    The window is a range of 21 days over ``week_start``, so missing weeks add
    nothing; NULL units form their own series."""
    day = F.unix_date(F.col("week_start"))
    w = Window.partitionBy("unit").orderBy(day).rangeBetween(-21, 0)
    created = F.sum("created").over(w)
    overdue = F.sum("overdue").over(w)
    return weekly.select(
        "week_start",
        "unit",
        created.cast("bigint").alias("created_4w"),
        overdue.cast("bigint").alias("overdue_4w"),
        (overdue / created).cast("double").alias("rate"),
    )


def open_backlog_as_of(state: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Tickets open at ``as_of`` per group, unit and age bucket."""
    a = D.as_of_column(as_of)
    open_ = state.where(
        (F.col("creation_date") <= a) & (F.col("closing_date").isNull() | (F.col("closing_date") > a))
    )
    age = D.whole_days_between(F.col("creation_date"), a)
    bucket = (
        F.when(age <= 1, F.lit("0-1"))
        .when(age <= 7, F.lit("2-7"))
        .when(age <= 30, F.lit("8-30"))
        .otherwise(F.lit("31+"))
    )
    return open_.groupBy("group_", _unit().alias("unit"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("tickets")
    )


def closed_with_hours(state: DataFrame) -> DataFrame:
    """Closed tickets (both times present, closing not before creation) with
    their resolution time in hours."""
    closed = state.where(
        F.col("creation_date").isNotNull()
        & F.col("closing_date").isNotNull()
        & (F.col("closing_date") >= F.col("creation_date"))
    )
    return closed.withColumn("hours", D.hours_between(F.col("creation_date"), F.col("closing_date")))


def resolution_times(state: DataFrame) -> DataFrame:
    """How many tickets of each request type took how many hours."""
    return closed_with_hours(state).groupBy("request_type", "hours").agg(F.count(F.lit(1)).alias("n"))


def resolution_time_by_type(times: DataFrame) -> DataFrame:
    """Exact count, mean, median and maximum resolution hours per request type from
    :func:`resolution_times`, which is read twice.

    A type may have very many different times.  Counts by whole hours show in which
    of them its middle lies; only times within those are put in order."""
    same_type = Window.partitionBy("request_type")
    by_hour = times.groupBy("request_type", F.floor("hours").alias("hour")).agg(
        F.sum("n").alias("n"), F.sum(F.col("hours") * F.col("n")).alias("total"), F.max("hours").alias("longest")
    )
    before = lambda order: F.sum("n").over(same_type.orderBy(order)) - F.col("n")
    # the middle one of an odd number of tickets, or the middle two
    low, high = F.floor((F.col("tickets") - 1) / 2), F.floor(F.col("tickets") / 2)
    holds = lambda place: (F.col("before") <= place) & (place < F.col("before") + F.col("n"))
    middle = by_hour.withColumn("tickets", F.sum("n").over(same_type)).withColumn("before", before("hour")).where(holds(low) | holds(high))
    middle = middle.select(F.col("request_type").alias("_type"), F.col("hour").alias("_hour"), F.col("before").alias("_before"), "tickets")
    near = times.join(middle, F.col("request_type").eqNullSafe(F.col("_type")) & (F.floor("hours") == F.col("_hour")))
    same_hour = Window.partitionBy("request_type", "_hour").orderBy("hours")
    near = near.withColumn("before", F.col("_before") + F.sum("n").over(same_hour) - F.col("n")).where(holds(low) | holds(high))
    medians = near.groupBy(F.col("request_type").alias("_type")).agg(((F.min("hours") + F.max("hours")) / 2).alias("median_hours"))
    totals = by_hour.groupBy("request_type").agg(
        F.sum("n").alias("tickets"), (F.sum("total") / F.sum("n")).alias("avg_hours"), F.max("longest").alias("max_hours")
    )
    return totals.join(medians, F.col("request_type").eqNullSafe(F.col("_type"))).select(
        "request_type", "tickets", "avg_hours", "median_hours", "max_hours"
    )


def resolution_time_percentiles_approx(state: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile hours per work group in one
    pass; each value is a member of its group with rank error at most
    ``1/accuracy``."""
    c = closed_with_hours(state)
    p = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    agg = c.groupBy("group_").agg(F.count(F.lit(1)).alias("tickets"), p.alias("_p"))
    return agg.select(
        "group_",
        "tickets",
        F.col("_p")[0].alias("p50_hours"),
        F.col("_p")[1].alias("p90_hours"),
        F.col("_p")[2].alias("p99_hours"),
    )


def responsible_workload(state: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Per person: tickets assigned, closed and overdue among them, and
    distinct tickets co-executed."""
    assigned = state.where(F.col("responsible").isNotNull()).select(
        F.col("responsible").alias("person"),
        F.lit(1).alias("a"),
        F.col("closing_date").isNotNull().cast("int").alias("c"),
        F.coalesce(is_overdue(F.col("creation_date"), F.col("closing_date"), as_of), F.lit(False)).cast("int").alias("o"),
        F.lit(0).alias("x"),
    )
    co = (
        state.select("number", F.explode(F.array_distinct(co_executor_names(F.col("co_executors")))).alias("person"))
        .select("person", F.lit(0).alias("a"), F.lit(0).alias("c"), F.lit(0).alias("o"), F.lit(1).alias("x"))
    )
    both = assigned.unionByName(co)
    return both.groupBy("person").agg(
        F.sum("a").cast("bigint").alias("assigned"),
        F.sum("c").cast("bigint").alias("closed"),
        F.sum("o").cast("bigint").alias("overdue"),
        F.sum("x").cast("bigint").alias("co_executed"),
    )


def department_handoffs(state: DataFrame) -> DataFrame:
    """Tickets (and closed tickets) from requesting unit to assignee unit."""
    return state.groupBy(
        _unit("initiators_department").alias("from_unit"), _unit("responsibles_department").alias("to_unit")
    ).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("closing_date").isNotNull()).alias("closed"),
    )


def hourly_creation_heatmap(state: DataFrame) -> DataFrame:
    """Ticket creations per weekday (Monday 1) and hour, with their share."""
    s = state.where(F.col("creation_date").isNotNull())
    counts = s.groupBy(
        D.weekday_number(F.col("creation_date"), "calendar").alias("weekday"),
        D.event_hour(F.col("creation_date")).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("tickets"))
    return with_share(counts, "tickets", "share").select("weekday", "hour", "tickets", "share")


def status_distribution_by_group(state: DataFrame) -> DataFrame:
    """Current tickets per work group and exported status, with open counts."""
    return state.groupBy("group_", "status").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("closing_date").isNull()).alias("open"),
    )


def exported_vs_computed_overdue(state: DataFrame) -> DataFrame:
    """Exported overdue flag against the rule computed from the times (open
    tickets measured to their file's arrival), per assignee unit."""
    s = state.where(F.col("creation_date").isNotNull())
    computed = is_overdue(F.col("creation_date"), F.col("closing_date"), F.col("arrived_at"))
    flag = F.col("overdue_indicator")
    return s.groupBy(_unit().alias("unit")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(flag & computed).alias("both"),
        F.count_if(flag & ~computed).alias("flag_only"),
        F.count_if(~flag & computed).alias("computed_only"),
        F.count_if(~flag & ~computed).alias("neither"),
    )


def people_activity_monthly(state: DataFrame) -> DataFrame:
    """Distinct tickets per person, creation month and role."""
    s = state.where(F.col("creation_date").isNotNull()).select(
        "number", D.month_start(F.col("creation_date")).alias("month"), "initiator", "responsible", "co_executors"
    )
    roles = F.array(
        F.struct(F.col("initiator").alias("person"), F.lit("initiator").alias("role")),
        F.struct(F.col("responsible").alias("person"), F.lit("responsible").alias("role")),
    )
    singles = s.select("number", "month", F.explode(roles).alias("r")).select("number", "month", "r.person", "r.role")
    co = s.select(
        "number", "month", F.explode(co_executor_names(F.col("co_executors"))).alias("person"), F.lit("co_executor").alias("role")
    )
    pooled = singles.unionByName(co).where(F.col("person").isNotNull())
    return pooled.groupBy("person", "month", "role").agg(F.count_distinct("number").alias("tickets"))


def tag_usage_by_month(state: DataFrame, repaired_tags: DataFrame) -> DataFrame:
    """Current tickets per tag and creation month with the repaired tag id."""
    s = state.where(F.col("tag").isNotNull() & F.col("creation_date").isNotNull())
    counts = s.groupBy("tag", D.month_start(F.col("creation_date")).alias("month")).agg(
        F.count_distinct("number").alias("tickets")
    )
    tags = repaired_tags.select(F.col("tag_name").alias("_tag"), "tag_id")
    joined = counts.join(tags, counts["tag"] == tags["_tag"], "left")
    return joined.select("tag", "month", "tag_id", "tickets")


def distinct_people_approx(fact: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct active names per creation month (HyperLogLog++,
    relative standard deviation ``relative_sd``)."""
    s = fact.where(F.col("creation_date").isNotNull()).select(
        D.month_start(F.col("creation_date")).alias("month"), "initiator", "responsible", "co_executors"
    )
    names = F.concat(F.array(F.col("initiator"), F.col("responsible")), co_executor_names(F.col("co_executors")))
    exploded = s.select("month", F.explode(names).alias("name")).where(F.col("name").isNotNull())
    return exploded.groupBy("month").agg(F.approx_count_distinct("name", relative_sd).alias("people_estimate"))


def ticket_teams(state: DataFrame) -> DataFrame:
    """(number, person) for the team of each ticket: its responsible and its
    co-executors, repeats removed."""
    names = F.array_union(
        F.filter(F.array(F.col("responsible")), lambda x: x.isNotNull()), co_executor_names(F.col("co_executors"))
    )
    return state.select("number", F.explode(F.array_distinct(names)).alias("person"))


def co_executor_pairs(state: DataFrame) -> DataFrame:
    """Tickets shared by each unordered pair of people of one team.

    The result is by definition every pair within a team, so each ticket
    with k team members contributes k*(k-1)/2 pairs; they are formed by a
    join of the (already de-duplicated) team rows on the ticket number and
    counted with a partial-then-final aggregation."""
    teams = ticket_teams(state)
    a = teams.select("number", F.col("person").alias("person_a"))
    b = teams.select("number", F.col("person").alias("person_b"))
    pairs = a.join(b, "number").where(F.col("person_a") < F.col("person_b"))
    return pairs.groupBy("person_a", "person_b").agg(F.count(F.lit(1)).alias("tickets"))


def peak_open_tickets(state: DataFrame) -> DataFrame:
    """Per assignee the largest number of tickets open at one moment, the earliest such
    moment and the number of tickets that are ever open.

    A ticket is open from its creation up to, but not at, its closing.  Openings and
    closings are summed within each day first; the days of an assignee are then few,
    so an assignee with very many tickets is spread over tasks."""
    end = F.col("closing_date")
    opened = state.where(F.col("responsible").isNotNull() & F.col("creation_date").isNotNull() & (end.isNull() | (end > F.col("creation_date"))))
    event = lambda moment, change, begun: F.struct(F.col(moment).alias("moment"), F.lit(change).alias("change"), F.lit(begun).alias("begun"))
    changes = (
        opened.select("responsible", F.inline(F.array(event("creation_date", 1, 1), event("closing_date", -1, 0))))
        .where(F.col("moment").isNotNull())
        .groupBy("responsible", "moment")
        .agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
        .withColumn("day", F.to_date("moment"))
    )
    within = Window.partitionBy("responsible", "day").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    days = (
        changes.withColumn("open", F.sum("change").over(within))
        .groupBy("responsible", "day")
        .agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"), F.min(F.struct((-F.col("open")).alias("fewer"), "moment")).alias("highest"))
    )
    earlier = Window.partitionBy("responsible").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    peak = F.coalesce(F.sum("change").over(earlier), F.lit(0)) - F.col("highest.fewer")
    return (
        days.select("responsible", "begun", peak.alias("peak"), F.col("highest.moment").alias("moment"))
        .groupBy("responsible")
        .agg(F.max("peak").alias("peak"), F.min(F.struct((-F.col("peak")).alias("fewer"), "moment"))["moment"].alias("peak_at"), F.sum("begun").alias("tickets"))
    )
