"""Sinks: JSON round trip, two-sink retries, sorted table, snapshots, SQL surface."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from deskhouse.operators import catalog
from deskhouse.plans import inputs
from deskhouse.plans import warehouse_jobs as W
from deskhouse.schemas import FACT_COLUMNS, FACT_SCHEMA


def _fact(spark):
    # made-up tickets, with NULLs, Cyrillic text, quotes and a repeated row
    data = [
        (1, "Анна \"А\"", None, "Вера, Глеб", dt.datetime(2025, 1, 2, 3, 4, 5), None, "Отдел", None, "#HelpDesk", "Инцидент", None, "Склад", "VPN, сеть", True, None),
        (1, "Анна \"А\"", None, "Вера, Глеб", dt.datetime(2025, 1, 2, 3, 4, 5), None, "Отдел", None, "#HelpDesk", "Инцидент", None, "Склад", "VPN, сеть", True, None),
        (None, None, "Борис\nНовиков", None, None, dt.datetime(2025, 1, 3), None, "Завершена", None, None, None, None, None, False, 3),
    ]
    return spark.createDataFrame(data, FACT_SCHEMA)


def test_snapshot_publishes_only_clean_warehouse(spark, scratch, sf001):
    from deskhouse.operators import warehouse

    clean = _fact(spark).where(F.col("number").isNotNull()).dropDuplicates()
    tables = warehouse.build_warehouse(clean)
    ok = W.publish_snapshot(spark, tables, scratch)
    assert {r["published"] for r in ok.collect()} == {True}
    first = W.current_snapshot(spark, scratch)
    broken = warehouse.build_warehouse(inputs.fact(spark, sf001))
    bad = W.publish_snapshot(spark, broken, scratch)
    report = {r["table_name"]: (r["violations"], r["published"]) for r in bad.collect()}
    assert report["requests"][0] >= 1 and not report["requests"][1]
    assert W.current_snapshot(spark, scratch)["requests"].count() == first["requests"].count()


def test_department_function_in_sql(spark):
    catalog.register_department_function(spark)
    got = spark.sql("SELECT rename_department('Отдел КСБ') AS a, rename_department('Бухгалтерия') AS b, rename_department(NULL) AS c").first()
    assert (got["a"], got["b"], got["c"]) == ("УССИ", "Бухгалтерия", None)


def test_warehouse_ddl_and_column_translation(spark, scratch):
    from deskhouse.functions.cleaning import translate_columns

    names = catalog.create_warehouse_tables(spark, "deskhouse_test", os.path.join(scratch, "tables"))
    assert len(names) == 9
    assert spark.table("deskhouse_test.requests").columns[0] == "request_number"
    again = catalog.create_warehouse_tables(spark, "deskhouse_test", os.path.join(scratch, "tables"))
    assert again == names
    df = spark.createDataFrame([("1", "x", "y")], "number string, teg string, kommentarij string")
    assert translate_columns(df).columns == ["number", "tag", "kommentarij"]


def test_report_filters_drop_nulls(spark):
    from deskhouse.operators import reports

    df = spark.createDataFrame(
        [("#HelpDesk", "Анна", "Склад"), (None, "Анна", "Склад"), ("#HelpDesk", None, "Склад"), ("#HelpDesk", "Servicedesk", "Склад"),
         ("#HelpDesk", "Анна", None), ("#HelpDesk", "Анна", "Аппарат генерального директора")],
        "group_name string, responsible string, responsibles_department string",
    )
    kept = reports.exclude_departments(reports.exclude_responsibles(reports.filter_groups(df)))
    assert kept.count() == 1
