"""Loads into stores that are kept: each file once, and reruns that add nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from deskhouse.plans import inputs
from deskhouse.plans import warehouse_jobs as W

HEADER = "number,date_sozdaniya,date_zakritiya,teg,Недель назад закрыто,postanovshik,otvetstvennij,soispolniteli,podrazdelenie_postanovshika,sostoyanie,gruppa,tip_obrasheniya,podrazdelenie_otvetstvennogo,proekt_avtomatizacii,priznak_prosrochki"


def _file(*lines: str, end: str = "\n", start: str = "") -> bytes:
    return (start + end.join([HEADER, *lines])).encode()


# made-up landings: (id, file name, day, bytes)
LANDINGS = [
    (1, "a.csv", 1, _file("1,2024-03-05 10:11:12,,vpn,2,Ann", "", '2,2024-03-05 10:11:12,,"say ""hi"",\nbye",,')),
    (2, "a.csv", 2, _file("3,2024-03-05 10:11:12")),
    (3, "b.csv", 1, _file("4,no date")),
    (4, "b.csv", 2, _file("5,2024-03-05 10:11:12", "5,2024-03-05 10:11:12", end="\r\n", start="﻿")),
    (5, "c.csv", 1, (HEADER + "\n6,,,Тег").encode("cp1251")),
    (6, "d.csv", 1, _file('7,2024-03-05 10:11:12,,"open')),
    (7, "e.csv", 1, _file("8" + "," * 15)),
    (8, "f.csv", 1, b""),
    (9, "g.csv", 1, None),
    (10, "h.csv", 1, HEADER.encode()),
    (11, "error_i.csv", 1, _file("9,2024-03-05 10:11:12")),
    (12, "j.csv", 1, b"date_sozdaniya\n2024-03-05 10:11:12"),
]


def _landed(spark, folder, some):
    data = [(n, name, dt.datetime(2024, 4, day), content) for n, name, day, content in some]
    spark.createDataFrame(data, "landing_id bigint, file_name string, landed_at timestamp, content binary").write.parquet(f"{folder}/landed_exports.parquet")
    return folder


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_current_warehouse_holds_each_ticket_once(spark, data_dir, scratch, folder):
    tables_dir = os.path.join(data_dir, folder)
    tags = {r["tag_name"]: r["tag_id"] for r in W.repaired_tags(spark, tables_dir)[0].collect() if r["tag_name"] is not None}
    want = {}
    for r in inputs.latest_state(spark, tables_dir).collect():
        names = sorted({n.strip(" ") for n in (r["co_executors"] or "").split(", ")} - {""})
        role = lambda person, unit: (r[person], r[unit]) if r[person] is not None and r["creation_date"] is not None else (None, None)
        tag = r["tag"] if r["tag"] in tags else None
        want[r["number"]] = (
            r["request_type"], r["automation_project"], r["creation_date"], r["closing_date"], r["status"], r["group_"], tag,
            *role("initiator", "initiators_department"), *role("responsible", "responsibles_department"), ", ".join(names) or None, tags.get(tag),
        )
    for _ in range(2):
        got = W.load_current_warehouse(spark, tables_dir, f"test_{folder.replace('.', '_')}", scratch).collect()
        assert len(got) == len(want)
        assert {r[0]: tuple(r[1:]) for r in got} == want
