"""Calendar functions: hand-computed cases and agreement with Python's calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from deskhouse.functions import dates as D

AS_OF_A = dt.datetime(1999, 2, 24, 12, 0, 0)
AS_OF_B = dt.datetime(1999, 6, 13, 12, 0, 0)


def _one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "t timestamp_ntz")
    return df.select(expr(F.col("t")).alias("x")).first()["x"]


def test_week_differences_at_the_turn_of_the_year(spark):
    t = dt.datetime(1999, 1, 1, 10, 0, 0)
    assert _one(spark, t, lambda c: D.weeks_since_iso(c, AS_OF_A)) == -45
    assert _one(spark, t, lambda c: D.weeks_since_calendar(c, AS_OF_A)) == 8


def test_week_numbers_and_period(spark):
    t = dt.datetime(1999, 1, 1, 10, 0, 0)
    assert _one(spark, t, D.week_number_iso) == 53
    assert _one(spark, t, D.week_number_calendar) == 1
    assert _one(spark, t, D.week_period) == "28.12-03.01"
    assert _one(spark, dt.datetime(2012, 12, 31, 8, 0, 0), D.week_number_calendar) == 54


def test_sunday_weekday_in_both_modes(spark):
    sunday = dt.datetime(1999, 6, 13, 9, 0, 0)
    assert _one(spark, sunday, lambda c: D.weekday_number(c, "iso")) == 0
    assert _one(spark, sunday, lambda c: D.weekday_number(c, "calendar")) == 7


def test_day_name_of_null_is_null(spark):
    names = ("Понедельник", "Вторник", "Среда", "Четверг", "Пятница", "Суббота", "Воскресенье")
    assert _one(spark, None, lambda c: D.day_name(c, names)) is None
    assert _one(spark, dt.datetime(1999, 6, 13), lambda c: D.day_name(c, names)) == "Воскресенье"


def test_current_week_flag(spark):
    closed = dt.datetime(1999, 6, 12, 18, 0, 0)
    assert _one(spark, closed, lambda c: D.is_current_week(c, AS_OF_B, "iso")) is False
    assert _one(spark, closed, lambda c: D.is_current_week(c, AS_OF_B, "calendar")) is True
    assert _one(spark, None, lambda c: D.is_current_week(c, AS_OF_B, "iso")) is True
    assert _one(spark, None, lambda c: D.is_current_week(c, AS_OF_B, "calendar")) is True


def _python_calendar_week(d: dt.date) -> int:
    jan1 = dt.date(d.year, 1, 1)
    first_monday_week = jan1 - dt.timedelta(days=jan1.weekday())
    monday = d - dt.timedelta(days=d.weekday())
    return (monday - first_monday_week).days // 7 + 1


def _python_sunday_week(d: dt.date) -> int:
    jan1 = dt.date(d.year, 1, 1)
    first_sunday = jan1 + dt.timedelta(days=(6 - jan1.weekday()) % 7)
    return 0 if d < first_sunday else (d - first_sunday).days // 7 + 1


def test_week_numbers_match_python_calendar_over_many_years(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(0, 365 * 8)]
    df = spark.createDataFrame([(dt.datetime.combine(d, dt.time(13, 0)),) for d in days], "t timestamp_ntz")
    got = df.select(
        "t",
        D.week_number_iso(F.col("t")).alias("iso"),
        D.week_number_calendar(F.col("t")).alias("cal"),
        D.sunday_week_number(F.col("t")).alias("sun"),
        D.weekday_number(F.col("t"), "calendar").alias("wd"),
        D.week_period(F.col("t")).alias("period"),
    ).collect()
    for r in got:
        d = r["t"].date()
        monday = d - dt.timedelta(days=d.weekday())
        assert r["iso"] == d.isocalendar()[1]
        assert r["cal"] == _python_calendar_week(d)
        assert r["sun"] == _python_sunday_week(d)
        assert r["wd"] == d.isoweekday()
        assert r["period"] == f"{monday:%d.%m}-{monday + dt.timedelta(days=6):%d.%m}"


def test_whole_days_and_hours(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 4, 23, 59), dt.datetime(2024, 3, 6, 0, 1)), (dt.datetime(2024, 3, 6), dt.datetime(2024, 3, 4))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = df.select(D.whole_days_between(F.col("a"), F.col("b")).alias("d"), D.hours_between(F.col("a"), F.col("b")).alias("h")).collect()
    assert got[0]["d"] == 1 and abs(got[0]["h"] - (24 + 2 / 60)) < 1e-9
    assert got[1]["d"] == -2
