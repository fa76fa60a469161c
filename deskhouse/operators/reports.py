"""Weekly help-desk reports over the wide ticket table.

Two published variants share one builder:

* ``calendar`` mode counts Monday boundaries, numbers weeks from 1 January,
  gives Sunday weekday 7 and decides "current week" with Sunday-start weeks;
* ``iso`` mode uses ISO week numbers (ignoring the year), gives Sunday
  weekday 0, tests the department filter on the raw assignee department and
  folds the assignee unit with its own rule variant.

Each report is a filter and a single projection: no shuffle.  The creation
window and the year test are also written as timestamp ranges so that they
reach the Parquet scan of the ticket table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskhouse import config
from deskhouse.functions import dates as D
from deskhouse.functions.rules import (
    contains_none,
    is_completed,
    is_overdue,
    rename_department,
    rename_responsible_department_iso,
)
from deskhouse.schemas import SUMMARY_COLUMNS, WIDE_COLUMNS

MODES = ("calendar", "iso")


def derived_columns(df: DataFrame, as_of, mode: str, cfg: config.ReportConfig = config.DEFAULT_CONFIG, keep: tuple = ()) -> DataFrame:
    """The 27 report columns for every row of ``df`` (no filtering), plus
    the columns named in ``keep``."""
    created = F.col("creation_date")
    closed = F.col("closing_date")
    raw_init = F.col("initiators_department")
    raw_resp = F.col("responsibles_department")
    init_unit = rename_department(raw_init, cfg.department_rules)
    if mode == "calendar":
        resp_unit = rename_department(raw_resp, cfg.department_rules)
        weeks_since = D.weeks_since_calendar
        week_number = D.week_number_calendar
    elif mode == "iso":
        resp_unit = rename_responsible_department_iso(
            raw_resp, raw_init, cfg.department_rules, cfg.iso_extra_network_names
        )
        weeks_since = D.weeks_since_iso
        week_number = D.week_number_iso
    else:
        raise ValueError(f"unknown mode {mode!r}")
    cols = [F.col(c) for c in WIDE_COLUMNS]
    cols[WIDE_COLUMNS.index("initiators_department")] = init_unit.alias("initiators_department")
    cols[WIDE_COLUMNS.index("responsibles_department")] = resp_unit.alias("responsibles_department")
    extra = [
        is_completed(F.col("status_name"), cfg.completed_statuses).alias("is_completed"),
        is_overdue(created, closed, as_of).alias("is_overdue"),
        D.event_hour(created).alias("creation_hour"),
        D.event_hour(closed).alias("closing_hour"),
        D.event_day(created).alias("creation_day"),
        D.event_day(closed).alias("closing_day"),
        weeks_since(created, as_of).alias("weeks_since_creation"),
        weeks_since(closed, as_of).alias("weeks_since_closing"),
        D.weekday_number(created, mode).alias("creation_weekday"),
        week_number(created).alias("creation_week"),
        week_number(closed).alias("closing_week"),
        D.day_name(created, cfg.day_names).alias("day_name"),
        D.week_period(created).alias("week_period"),
        D.is_current_week(closed, as_of, mode).alias("is_current_week"),
    ]
    return df.select(*cols, *extra, *[F.col(k) for k in keep])


def _creation_window(as_of, mode: str, cfg: config.ReportConfig):
    """A timestamp range that contains every row the week filter can keep,
    for pushdown; the exact week test is applied as well."""
    if not isinstance(as_of, _dt.datetime):
        return None
    day = as_of.date()
    if mode == "calendar":
        monday = day - _dt.timedelta(days=day.weekday())
        lo = monday - _dt.timedelta(weeks=cfg.max_weeks)
        hi = monday - _dt.timedelta(weeks=cfg.min_weeks - 1)
        return D.as_of_column(_dt.datetime.combine(lo, _dt.time())), D.as_of_column(_dt.datetime.combine(hi, _dt.time()))
    return None


def report_creation_times(as_of: _dt.datetime, mode: str, cfg: config.ReportConfig = config.DEFAULT_CONFIG) -> tuple[_dt.datetime, _dt.datetime]:
    """First time and end of the creation times a report at ``as_of`` can keep:
    the eight-week window in calendar mode, the year of ``as_of`` in ISO mode (ISO
    week numbers ignore the year)."""
    year_lo = _dt.datetime(as_of.year, 1, 1)
    year_hi = _dt.datetime(as_of.year + 1, 1, 1)
    if mode == "calendar":
        day = as_of.date()
        monday = day - _dt.timedelta(days=day.weekday())
        lo = max(year_lo, _dt.datetime.combine(monday - _dt.timedelta(weeks=cfg.max_weeks), _dt.time()))
        hi = min(year_hi, _dt.datetime.combine(monday - _dt.timedelta(weeks=cfg.min_weeks - 1), _dt.time()))
        return lo, max(lo, hi)
    return year_lo, year_hi


def report_creation_range(as_of, mode: str, cfg: config.ReportConfig = config.DEFAULT_CONFIG):
    """:func:`report_creation_times` as columns."""
    lo, hi = report_creation_times(as_of, mode, cfg)
    return D.as_of_column(lo), D.as_of_column(hi)


def filter_groups(df: DataFrame, groups=config.REPORT_GROUPS) -> DataFrame:
    """Keep the report's work groups (NULL drops the row)."""
    return df.where(F.col("group_name").isin(list(groups)))


def exclude_responsibles(df: DataFrame, fragments=config.EXCLUDED_RESPONSIBLE_FRAGMENTS) -> DataFrame:
    """Drop assignees whose name contains any fragment (case-sensitive; NULL drops)."""
    return df.where(contains_none(F.col("responsible"), fragments))


def exclude_departments(df: DataFrame, fragment=config.EXCLUDED_DEPARTMENT_FRAGMENT, column: str = "responsibles_department") -> DataFrame:
    """Drop rows whose department column contains ``fragment`` (NULL drops).
    The ISO report tests the raw assignee department, the calendar report
    the folded unit; callers apply it before or after folding."""
    return df.where(~F.col(column).contains(fragment))


def filter_recent_weeks(df: DataFrame, as_of, mode: str, lo: int = 1, hi: int = 8) -> DataFrame:
    """Keep tickets created ``lo`` to ``hi`` weeks before ``as_of`` in the
    mode's week arithmetic."""
    weeks = D.weeks_since_calendar if mode == "calendar" else D.weeks_since_iso
    return df.where(weeks(F.col("creation_date"), as_of).between(lo, hi))


def filter_current_year(df: DataFrame, as_of) -> DataFrame:
    """Keep tickets created in the calendar year of ``as_of`` (a range that
    reaches the Parquet scan when ``as_of`` is a literal)."""
    return df.where(D.year_range_filter(F.col("creation_date"), as_of))


def request_summary(combined: DataFrame, as_of=config.DEFAULT_AS_OF, mode: str = "calendar", cfg: config.ReportConfig = config.DEFAULT_CONFIG, keep: tuple = ()) -> DataFrame:
    """Tickets created ``min_weeks`` to ``max_weeks`` weeks before ``as_of`` in
    the year of ``as_of``, in the kept groups, without excluded assignees or
    departments, with the 14 derived columns.  A NULL in any tested column
    drops the row."""
    created = F.col("creation_date")
    pre = exclude_responsibles(filter_groups(combined, cfg.groups), cfg.excluded_responsible_fragments)
    pre = filter_current_year(pre, as_of)
    window = _creation_window(as_of, mode, cfg)
    if window is not None:
        pre = pre.where((created >= window[0]) & (created < window[1]))
    if mode == "iso":
        pre = exclude_departments(pre, cfg.excluded_department_fragment)
    pre = filter_recent_weeks(pre, as_of, mode, cfg.min_weeks, cfg.max_weeks)
    out = derived_columns(pre, as_of, mode, cfg, keep)
    if mode == "calendar":
        out = exclude_departments(out, cfg.excluded_department_fragment)
    return out.select(*SUMMARY_COLUMNS, *keep)


def request_summary_calendar(combined: DataFrame, as_of=config.DEFAULT_AS_OF, cfg: config.ReportConfig = config.DEFAULT_CONFIG) -> DataFrame:
    """The flagship weekly report with Monday-week semantics."""
    return request_summary(combined, as_of, "calendar", cfg)


def request_summary_iso(combined: DataFrame, as_of=config.DEFAULT_AS_OF, cfg: config.ReportConfig = config.DEFAULT_CONFIG) -> DataFrame:
    """The weekly report with ISO-week semantics."""
    return request_summary(combined, as_of, "iso", cfg)


def ticket_calendar_attributes(combined: DataFrame, as_of=config.DEFAULT_AS_OF, cfg: config.ReportConfig = config.DEFAULT_CONFIG) -> DataFrame:
    """Every wide row with the calendar report's derived columns, unfiltered."""
    return derived_columns(combined, as_of, "calendar", cfg).select(*SUMMARY_COLUMNS)


def compare_summary_modes(calendar: DataFrame, iso: DataFrame) -> DataFrame:
    """Per ticket number, whether and how often it appears in each variant."""
    c = calendar.groupBy(F.col("request_number").alias("_c_number")).agg(F.count(F.lit(1)).alias("calendar_rows"))
    i = iso.groupBy(F.col("request_number").alias("_i_number")).agg(F.count(F.lit(1)).alias("iso_rows"))
    j = c.join(i, F.col("_c_number").eqNullSafe(F.col("_i_number")), "full")
    number = F.coalesce(F.col("_c_number"), F.col("_i_number"))
    cal = F.coalesce(F.col("calendar_rows"), F.lit(0)).cast("bigint")
    iso_n = F.coalesce(F.col("iso_rows"), F.lit(0)).cast("bigint")
    return j.select(
        number.alias("request_number"),
        (cal > 0).alias("in_calendar"),
        (iso_n > 0).alias("in_iso"),
        cal.alias("calendar_rows"),
        iso_n.alias("iso_rows"),
    )


def summary_by_week_period(summary: DataFrame) -> DataFrame:
    """Ticket, completion, overdue and closed-this-week counts per creation
    week, week label and assignee unit."""
    return summary.groupBy("creation_week", "week_period", "responsibles_department").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("is_completed")).alias("completed"),
        F.count_if(F.col("is_overdue")).alias("overdue"),
        F.count_if(~F.col("is_current_week")).alias("closed_this_week"),
    )


def _candidate_report_dates(created: F.Column, mode: str, cfg: config.ReportConfig) -> F.Column:
    """Array of the weekly report dates (Wednesdays) whose report can contain
    a ticket created at ``created``: at most ``max_weeks - min_weeks + 1``
    per ticket, so the backfill never pairs every ticket with every week."""
    span = list(range(cfg.min_weeks, cfg.max_weeks + 1))
    if mode == "calendar":
        monday = D.monday_of(created)
        days = [F.date_add(monday, 7 * j + 2) for j in span]
    else:
        week1_monday = F.trunc(F.make_date(F.year(created), F.lit(1), F.lit(4)), "week")
        w = D.week_number_iso(created)
        days = [F.date_add(week1_monday, (w + F.lit(j) - F.lit(1)) * F.lit(7) + F.lit(2)) for j in span]
    return F.array(*days)


def summary_backfill_weekly(
    combined: DataFrame,
    first: _dt.date,
    last: _dt.date,
    report_time: _dt.time = _dt.time(12, 0, 0),
    cfg: config.ReportConfig = config.DEFAULT_CONFIG,
) -> DataFrame:
    """For every weekly report date from ``first`` to ``last`` (7-day steps)
    and both variants: rows, overdue rows and completed rows of the report
    at that date, zero rows included.

    Each ticket row is expanded only to the report dates that can hold it,
    then the variant's own filter decides with ``as_of`` as a column; the
    per-date counts are a single aggregation."""
    spark = combined.sparkSession
    start = D.as_of_column(_dt.datetime.combine(first, report_time))
    end = D.as_of_column(_dt.datetime.combine(last, report_time))
    seconds = report_time.hour * 3600 + report_time.minute * 60 + report_time.second
    counted = []
    for mode in MODES:
        pre = combined.where(F.col("group_name").isin(list(cfg.groups)) & F.col("creation_date").isNotNull())
        cand = pre.withColumn("_day", F.explode(_candidate_report_dates(F.col("creation_date"), mode, cfg)))
        cand = cand.withColumn(
            "_as_of", (F.col("_day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds)))
        )
        cand = cand.where((F.col("_as_of") >= start) & (F.col("_as_of") <= end) & (F.datediff(F.col("_day"), F.lit(first)) % 7 == 0))
        rows = request_summary(cand, F.col("_as_of"), mode, cfg, keep=("_as_of",))
        counted.append(
            rows.groupBy(F.col("_as_of").alias("as_of")).agg(
                F.count(F.lit(1)).alias("report_rows"),
                F.count_if(F.col("is_overdue")).alias("overdue"),
                F.count_if(F.col("is_completed")).alias("completed"),
            ).withColumn("mode", F.lit(mode))
        )
    counts = counted[0].unionByName(counted[1])
    grid = spark.range(1).select(
        F.explode(F.sequence(start, end, F.make_dt_interval(F.lit(7)))).alias("as_of")
    ).select("as_of", F.explode(F.array(*[F.lit(m) for m in MODES])).alias("mode"))
    out = grid.join(counts, ["as_of", "mode"], "left")
    return out.select(
        "as_of",
        "mode",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("report_rows", "overdue", "completed")],
    )
