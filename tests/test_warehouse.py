"""Warehouse build, wide join-back, surrogate keys and integrity checks on a
small fact built by the test (people and tickets are made up)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from deskhouse.functions.keys import surrogate_key
from deskhouse.operators import quality, warehouse
from deskhouse.schemas import FACT_SCHEMA

D1 = dt.datetime(2025, 2, 3, 9, 0, 0)
D2 = dt.datetime(2025, 2, 4, 10, 0, 0)


def r(number, ini, resp, co, created, closed, idep, rdep, status="Завершена", group="#HelpDesk", tag="VPN"):
    return (number, ini, resp, co, created, closed, idep, status, group, "Инцидент", None, rdep, tag, True, None)


def fact_rows():
    return [
        r(1, "Анна", "Борис", "Вера, Глеб", D1, D2, "Отдел разработки", "Бухгалтерия"),
        r(2, "Анна", "Борис", "Глеб,Вера", D1, None, "Отдел разработки", "Бухгалтерия", status="В работе", tag=None),
        r(3, None, "Борис", "", D1, D2, None, "Бухгалтерия"),
        r(4, "Анна", None, None, None, None, "Отдел разработки", None, status=None, group=None),
        r(5, "Дина", "Ева", "Вера, Вера", D2, D2, "Склад", "Склад"),
        r(5, "Дина", "Ева", "Вера, Вера", D2, D2, "Склад", "Склад"),
        r(6, "Дина", "Ева", None, D2, D2, "Склад №2", "Склад"),
        r(None, "Жанна", "Ева", "Вера", D1, D2, "Склад", "Склад"),
    ]


def test_round_trip_and_defects(spark):
    fact = spark.createDataFrame(fact_rows(), FACT_SCHEMA)
    tables = warehouse.build_warehouse(fact)
    people = {r["people_name"] for r in tables["people"].collect()}
    assert people == {"Анна", "Борис", "Вера", "Глеб,Вера", "Глеб", "Дина", "Ева", "Жанна"}
    wide = {}
    for r in warehouse.combined_requests(tables).collect():
        wide.setdefault(r["request_number"], []).append(r)
    assert len(wide[1]) == 1 and wide[1][0]["initiator"] == "Анна" and wide[1][0]["initiators_department"] == "Отдел разработки"
    assert wide[1][0]["co_executors"] == "Вера, Глеб"
    assert wide[2][0]["co_executors"] == "Глеб,Вера" and wide[2][0]["closing_date"] is None and wide[2][0]["tag_name"] is None
    assert wide[3][0]["initiator"] is None and wide[3][0]["responsible"] == "Борис" and wide[3][0]["co_executors"] is None
    assert wide[4][0]["initiator"] is None and wide[4][0]["initiators_department"] is None
    # ticket 5 was loaded twice and 6 shares its person and times in another department:
    # each role match doubles, and the co-executor list repeats per fact row
    assert len(wide[5]) == 4 and len(wide[6]) == 2
    assert {r["co_executors"] for r in wide[5]} == {"Вера, Вера, Вера, Вера"}
    assert len(wide[None]) == 1 and wide[None][0]["co_executors"] is None

    pk = {(r["table_name"], r["key_value"]): r["row_count"] for r in quality.check_primary_keys(tables).collect()}
    assert pk[("requests", "5")] == 4 and pk[("requests", "6")] == 2
    assert ("requests", "NULL") in pk
    assert pk[("request_co_executors", "5|" + str(_id(spark, "Вера")))] == 4
    assert quality.check_foreign_keys(tables).count() == 0
    nn = {(r["table_name"], r["column_name"]): r["null_count"] for r in quality.check_not_nulls(tables).collect()}
    assert nn[("requests", "request_number")] == 1


def _id(spark, name):
    return spark.createDataFrame([(name,)], "n string").select(surrogate_key(F.col("n")).alias("k")).first()["k"]


def test_foreign_key_orphans_are_reported_and_nulls_allowed(spark):
    req = spark.createDataFrame([(1, 10), (2, None), (3, 99), (4, 99)], "request_number bigint, tag_id bigint")
    tag = spark.createDataFrame([(10, "a")], "tag_id bigint, tag_name string")
    got = quality.check_foreign_key(req, "requests", "tag_id", tag, "tag_id").collect()
    assert [(r["value"], r["row_count"]) for r in got] == [(99, 2)]


def test_surrogate_keys_are_stable_and_position_aware(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", "b"), ("a", "b")], "x string, y string")
    k = surrogate_key(F.col("x"), F.col("y"))
    one = [r["k"] for r in df.select(k.alias("k")).collect()]
    other = sorted(r["k"] for r in df.repartition(3).select(k.alias("k")).collect())
    assert sorted(one) == other
    assert one[0] != one[1] and one[2] == one[3] and all(v is not None and v >= 0 for v in one)


def test_duplicate_tags_and_repair_is_idempotent(spark):
    tags = spark.createDataFrame([(1, "x"), (2, "y"), (3, "x"), (4, "VPN"), (5, "VPN ")], "tag_id bigint, tag_name string")
    dups = quality.find_duplicate_names(tags, "tag_name").collect()
    assert [(r["tag_name"], r["count"]) for r in dups] == [("x", 2)]
    kept, removed = quality.dedupe_keep_max_id(tags, "tag_name", "tag_id")
    assert sorted(r["tag_id"] for r in kept.collect()) == [2, 3, 4, 5]
    assert [r["tag_id"] for r in removed.collect()] == [1]
    again, _ = quality.dedupe_keep_max_id(kept, "tag_name", "tag_id")
    assert sorted(r["tag_id"] for r in again.collect()) == [2, 3, 4, 5]


def test_window_build_equals_full_rows_in_window(spark, sf01):
    import datetime as _d

    from deskhouse.functions.dates import as_of_column
    from deskhouse.plans import inputs
    from helpers import rows

    fact = inputs.fact(spark, sf01)
    lo, hi = _d.datetime(2025, 11, 3), _d.datetime(2026, 1, 5)
    full = warehouse.combined_requests(warehouse.build_warehouse(fact))
    want = full.where((F.col("creation_date") >= as_of_column(lo)) & (F.col("creation_date") < as_of_column(hi)))
    got = warehouse.combined_requests(warehouse.build_warehouse_for_creation_window(fact, as_of_column(lo), as_of_column(hi)))
    assert rows(got) == rows(want) and sum(rows(got).values()) > 0


def test_equal_ids_are_settled_the_same_way_in_every_run(spark):
    names = spark.range(400).select(F.concat(F.lit("name "), F.col("id").cast("string")).alias("name"))
    short = names.withColumn("id", F.pmod(surrogate_key(F.col("name")), F.lit(256)))  # 8 bits, so that many are equal
    ids = lambda keys: {r["name"]: r["id"] for r in warehouse.settle_equal_ids(keys, ["name"], "id", bits=8).collect()}
    first, before = ids(short), {r["name"]: r["id"] for r in short.collect()}
    assert len(set(before.values())) < 256 and len(set(first.values())) == 400
    assert first == ids(short.repartition(5).orderBy(F.desc("name")))
    assert all(first[name] % 256 == given for name, given in before.items())
    shared = Counter(before.values())
    assert all(first[name] == given for name, given in before.items() if shared[given] == 1)
