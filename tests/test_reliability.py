"""Repeated landings, successive loads, tie-breaking and unusual values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskhouse.functions.cleaning import parse_integer
from deskhouse.functions.text import company_name_key, normalize_container
from deskhouse.operators.ml import predict_exported_overdue
from deskhouse.operators.state import latest_ticket_state
from deskhouse.plans import inputs
from deskhouse.schemas import STATE_COLUMNS, WIDE_SCHEMA
from deskhouse.streaming.inbox_stream import judge_batch
from deskhouse.streaming.wide_refresh import WideTable


def test_file_landed_twice_counts_once(spark, sf001, scratch):
    listing, rows = inputs.inbox(spark, sf001)
    for n in range(2):
        rows.write.parquet(f"{scratch}/lines{n}")
    landed = [listing.withColumn("lines_path", F.lit(f"{scratch}/lines{n}")) for n in range(2)]
    once = judge_batch(landed[0], None, None)[1].count()
    assert once > 0
    assert judge_batch(landed[0].unionByName(landed[1]), None, None)[1].count() == once


def test_current_row_does_not_depend_on_row_order(spark, odd_dir):
    rows = inputs.accepted_rows(spark, odd_dir)
    forward = latest_ticket_state(rows.coalesce(1).sortWithinPartitions("status", "closing_date"))
    backward = latest_ticket_state(rows.coalesce(1).sortWithinPartitions(F.desc("status"), F.desc("closing_date")))
    assert forward.columns == list(STATE_COLUMNS)
    assert forward.exceptAll(backward).count() == 0


def test_fraction_beyond_ten_digits_is_no_integer(spark):
    df = spark.createDataFrame([("3.00000000001",), ("3.000",), ("4",), ("4.5",), ("1e-11",)], "c string")
    value, bad = parse_integer(F.col("c"))
    assert [tuple(r) for r in df.select(value, bad).collect()] == [(None, True), (3, False), (4, False), (None, True), (None, True)]


def test_model_takes_any_number_of_departments(spark, sf001):
    state = inputs.latest_state(spark, sf001, also=("overdue_text",))
    many = state.withColumn("responsibles_department", F.concat(F.lit("unit "), F.col("number") % 100))
    assert predict_exported_overdue(many, F.col("number") % 5 == 0).count() == many.where("number % 5 = 0").count()


def test_wide_table_rewrites_only_touched_months(spark, scratch):
    def rows(*tickets):  # made-up tickets: (number, creation month, status)
        data = [(n, dt.datetime(2025, month, 3), status) for n, month, status in tickets]
        df = spark.createDataFrame(data, "request_number bigint, creation_date timestamp_ntz, status_name string")
        return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in WIDE_SCHEMA.fields])

    table = WideTable(scratch, buckets=1)
    update = lambda seq, new: table.update(spark, seq, new.select(F.col("request_number").alias("number"), "creation_date"), new)
    update(0, rows((1, 1, "new"), (2, 1, "new"), (3, 2, "new")))
    before = dict(table._entries(spark, 0))
    for _ in range(2):  # the second time as a replay
        update(1, rows((3, 2, "done")))
    after = dict(table._entries(spark, 1))
    assert after["2025-01_0"] == before["2025-01_0"] and after["2025-02_0"] != before["2025-02_0"]
    assert sorted((r["request_number"], r["status_name"]) for r in table.read(spark).collect()) == [(1, "new"), (2, "new"), (3, "done")]
    assert table.read(spark, 0).where("status_name = 'new'").count() == 3


def test_no_break_spaces_are_white_space(spark):
    row = spark.createDataFrame([("msku\u00a0123 4565\u202f", "ООО\u00a0 «Ель»")], "code string, name string")
    assert tuple(row.select(normalize_container(F.col("code")), company_name_key(F.col("name"))).first()) == ("MSKU1234565", "ООО ЕЛЬ")
