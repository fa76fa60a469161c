"""Department folding, completion and overdue rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from deskhouse.functions.rules import is_completed, is_overdue, rename_department, rename_responsible_department_iso

DEPARTMENTS = [
    ("Отдел запуска и сопровождения удаленных объектов", "Управление эксплуатации"),
    ("Отдел поддержки пользователей", "Управление эксплуатации"),
    ("Управление сетевой и серверной инфраструктурой", "УССИ"),
    ("Отдел системного администрирования", "УССИ"),
    ("Отдел КСБ", "УССИ"),
    ("Отдел комплексной системы безопасности", "УССИ"),
    ("Отдел мониторинга", "УССИ"),
    ("Отдел сети передачи данных", "УССИ"),
    ("Группа монтажа СПД", "УССИ"),
    ("Административно-хозяйственный отдел", "АХО"),
    ("Департамент информационных технологий", "ДИТ"),
    ("Департамент цифрового развития", "ДЦР"),
    ("Отдел управления данными", "ДЦР"),
    ("Группа администрирования корпоративного портала", "ДЦР"),
    ("Отдел разработки", "ДЦР"),
    ("Проектный офис.", "ДЦР"),
    ("Проектный офис", "ДЦР"),
    ("Отдел сети передачи данных (филиал)", "УССИ"),
    ("Отдел СПД", "Отдел СПД"),
    ("Аппарат генерального директора", "Аппарат генерального директора"),
    ("Отдел сети передачи данных при генеральном директоре", "УССИ"),
    ("Генеральная дирекция", "Генеральная дирекция"),
    ("Бухгалтерия", "Бухгалтерия"),
    ("отдел разработки", "отдел разработки"),
    (" Отдел разработки", " Отдел разработки"),
    (None, None),
]


def test_rename_department_rules(spark):
    df = spark.createDataFrame([(d,) for d, _ in DEPARTMENTS], "d string")
    got = [r["u"] for r in df.select(rename_department(F.col("d")).alias("u")).collect()]
    assert got == [u for _, u in DEPARTMENTS]


def test_iso_assignee_unit_reads_initiator_department_for_later_rules(spark):
    df = spark.createDataFrame(
        [("Бухгалтерия", "Отдел разработки"), ("Отдел разработки", "Бухгалтерия"), ("Отдел СПД", None), ("Отдел мониторинга", "Отдел разработки")],
        "resp string, init string",
    )
    got = [
        (r["plain"], r["iso"])
        for r in df.select(
            rename_department(F.col("resp")).alias("plain"),
            rename_responsible_department_iso(F.col("resp"), F.col("init")).alias("iso"),
        ).collect()
    ]
    assert got == [("Бухгалтерия", "ДЦР"), ("ДЦР", "Отдел разработки"), ("Отдел СПД", "УССИ"), ("УССИ", "УССИ")]


def test_completion_and_overdue(spark):
    df = spark.createDataFrame(
        [
            ("Завершена", dt.datetime(2024, 3, 4, 23, 59), dt.datetime(2024, 3, 6, 0, 1)),
            ("Условно завершена", dt.datetime(2024, 3, 4, 0, 0), dt.datetime(2024, 3, 5, 23, 59)),
            (None, dt.datetime(2024, 3, 1, 0, 0), None),
            ("Завершена ", None, None),
        ],
        "s string, a timestamp_ntz, b timestamp_ntz",
    )
    as_of = dt.datetime(2024, 3, 2, 12, 0, 0)
    got = [(r["c"], r["o"]) for r in df.select(is_completed(F.col("s")).alias("c"), is_overdue(F.col("a"), F.col("b"), as_of).alias("o")).collect()]
    assert got == [(True, True), (True, False), (False, False), (False, None)]
