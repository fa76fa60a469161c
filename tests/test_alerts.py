"""Overdue alerts over files built by the test (tickets and files are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from deskhouse.streaming.overdue_alerts import AlertTable, first_overdue

DAY = [dt.datetime(2025, 3, d, 12) for d in range(1, 10)]
COLUMNS = "number bigint, creation_date timestamp_ntz, closing_date timestamp_ntz, source_file string, arrived_at timestamp_ntz"


def rows(spark, data):
    return spark.createDataFrame(data, COLUMNS)


DATA = [
    (1, DAY[0], None, "a.csv", DAY[1]),  # one day old: not overdue yet
    (1, DAY[0], None, "b.csv", DAY[2]),
    (1, DAY[0], DAY[3], "b.csv", DAY[2]),
    (1, DAY[0], DAY[0], "c.csv", DAY[4]),
    (2, DAY[0], DAY[4], "b.csv", DAY[2]),
    (2, DAY[0], None, "a2.csv", DAY[2]),
    (3, DAY[0], DAY[1], "c.csv", DAY[4]),
    (4, None, None, "c.csv", DAY[4]),
    (None, DAY[0], None, "c.csv", DAY[4]),
]
ALERTS = [(1, "b.csv", DAY[2], True), (2, "a2.csv", DAY[2], True)]


def test_first_file_that_shows_a_ticket_overdue(spark):
    assert sorted(map(tuple, first_overdue(rows(spark, DATA + DATA)).collect())) == ALERTS


def test_each_ticket_is_reported_once(spark, scratch):
    table, files = AlertTable(scratch), lambda *names: spark.createDataFrame([(n,) for n in names], "file_name string")
    assert table.read(spark) is None
    early, late = [r for r in DATA if r[4] <= DAY[2]], [(1, DAY[0], None, "d.csv", DAY[8]), (5, DAY[0], None, "d.csv", DAY[8])]
    table.report(spark, 0, rows(spark, early), files("a.csv", "b.csv", "a2.csv"))
    table.report(spark, 2, rows(spark, late), files("d.csv"))
    table.report(spark, 2, rows(spark, late), files("d.csv"))  # the batch is replayed
    assert sorted(map(tuple, table.read(spark).collect())) == [*ALERTS, (5, "d.csv", DAY[8], True)]
    assert table.processed_files(spark, below=2).where(F.col("file_name") == "b.csv").count() == 1
