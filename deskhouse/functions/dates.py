"""Calendar column functions of the weekly reports.

All functions take and return :class:`~pyspark.sql.Column` values built from
Spark's own date expressions, so they stay inside whole-stage code generation.
Inputs are ``timestamp_ntz`` (or ``date``) columns; nothing depends on the
session time zone.  ``as_of`` may be a Python ``datetime`` or a column.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_column(as_of) -> Column:
    """A ``timestamp_ntz`` literal (or the column itself) for a report date."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, _dt.datetime):
        return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    if isinstance(as_of, _dt.date):
        return F.lit(as_of.isoformat()).cast("timestamp_ntz")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def _day(c: Column) -> Column:
    return F.to_date(c)


def monday_of(c: Column) -> Column:
    """The Monday on or before the day of ``c``."""
    return F.trunc(_day(c), "week")


def event_hour(c: Column) -> Column:
    """Hour of day, 0-23."""
    return F.hour(c).cast("int")


def event_day(c: Column) -> Column:
    """Calendar day of a timestamp."""
    return _day(c)


def weeks_since_calendar(c: Column, as_of) -> Column:
    """Number of Monday boundaries between ``c`` and ``as_of``."""
    a = as_of_column(as_of)
    return (F.datediff(monday_of(a), monday_of(c)) / F.lit(7)).cast("int")


def weeks_since_iso(c: Column, as_of) -> Column:
    """ISO week number of ``as_of`` minus that of ``c``; the year is ignored."""
    a = as_of_column(as_of)
    return (F.weekofyear(_day(a)) - F.weekofyear(_day(c))).cast("int")


def weekday_number(c: Column, mode: str) -> Column:
    """Monday is 1; Sunday is 7 in ``calendar`` mode and 0 in ``iso`` mode."""
    if mode == "calendar":
        return (F.weekday(_day(c)) + 1).cast("int")
    if mode == "iso":
        return (F.dayofweek(_day(c)) - 1).cast("int")
    raise ValueError(f"unknown mode {mode!r}")


def week_number_iso(c: Column) -> Column:
    """ISO 8601 week number, 1-53."""
    return F.weekofyear(_day(c)).cast("int")


def week_number_calendar(c: Column) -> Column:
    """Week of the year with 1 January in week 1 and a new week each Monday, 1-54."""
    d = _day(c)
    first_monday_week = F.trunc(F.trunc(d, "year"), "week")
    return (F.datediff(F.trunc(d, "week"), first_monday_week) / F.lit(7) + F.lit(1)).cast("int")


def sunday_week_number(c: Column) -> Column:
    """Week of the year counted in Sunday-start weeks; week 1 begins on the
    year's first Sunday and earlier days are week 0."""
    d = _day(c)
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("int")


def day_name(c: Column, names) -> Column:
    """Name of the weekday of ``c``, ``names`` listed from Monday; NULL for NULL."""
    d = _day(c)
    return F.when(d.isNotNull(), F.elt(F.weekday(d) + F.lit(1), *[F.lit(n) for n in names]))


def week_period(c: Column) -> Column:
    """Monday-to-Sunday label of the week of ``c``, such as ``04.03-10.03``."""
    m = monday_of(c)
    return F.concat(F.date_format(m, "dd.MM"), F.lit("-"), F.date_format(F.date_add(m, 6), "dd.MM"))


def is_current_week(closed: Column, as_of, mode: str) -> Column:
    """False when the closing week number equals that of ``as_of``; true
    otherwise, open tickets included.  The year is ignored."""
    a = as_of_column(as_of)
    if mode == "iso":
        w = week_number_iso
    elif mode == "calendar":
        w = sunday_week_number
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return ~w(closed).eqNullSafe(w(a))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` rounded down (negative when ``end``
    is earlier), for timestamps."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(86_400_000_000)).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a double."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return (micros / F.lit(3_600_000_000.0)).cast("double")


def month_start(c: Column) -> Column:
    """First day of the month of ``c``."""
    return F.trunc(_day(c), "month")


def year_range_filter(c: Column, as_of) -> Column:
    """``c`` lies in the calendar year of ``as_of``, as a half-open range that
    Parquet can push down."""
    if isinstance(as_of, _dt.datetime) or isinstance(as_of, _dt.date):
        lo = _dt.datetime(as_of.year, 1, 1)
        hi = _dt.datetime(as_of.year + 1, 1, 1)
        return (c >= as_of_column(lo)) & (c < as_of_column(hi))
    a = as_of_column(as_of)
    return F.year(c) == F.year(a)
