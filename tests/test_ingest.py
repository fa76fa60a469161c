"""Inbox judgement and cleaning on a small inbox built by the test.

The file names, people and tickets below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from deskhouse.operators import ingest
from deskhouse.schemas import LISTING_SCHEMA, RAW_EXPORT_COLUMNS, RAW_EXPORT_SCHEMA

FULL = [
    "number", "postanovshik", "otvetstvennij", "soispolniteli", "date_sozdaniya", "date_zakritiya",
    "podrazdelenie_postanovshika", "sostoyanie", "gruppa", "tip_obrasheniya", "proekt_avtomatizacii",
    "podrazdelenie_otvetstvennogo", "teg", "priznak_prosrochki", "nedel_nazad_zakrito",
]
T0 = dt.datetime(2025, 1, 10, 8, 0, 0)


def _line(file, **cells):
    base = {c: None for c in RAW_EXPORT_COLUMNS}
    base["source_file"] = file
    for c in FULL:
        base[c] = ""
    base.update(cells)
    return tuple(base[c] for c in RAW_EXPORT_COLUMNS)


def _line_without(file, missing, **cells):
    row = dict(zip(RAW_EXPORT_COLUMNS, _line(file, **cells)))
    for m in missing:
        row[m] = None
    return tuple(row[c] for c in RAW_EXPORT_COLUMNS)


def inbox(spark):
    files = [
        ("good.csv", 1, T0, FULL, False),
        ("fraction.csv", 2, T0, FULL, True),
        ("missing.csv", 3, T0, [c for c in FULL if c != "number"], False),
        ("empty.csv", 4, T0, FULL, False),
        ("dateonly.csv", 5, T0, FULL, False),
        ("notag.csv", 6, T0, [c for c in FULL if c != "teg"], False),
        ("tsep.csv", 7, T0, FULL, False),
        ("feb30.csv", 8, T0, FULL, False),
        ("seven.csv", 9, T0, FULL, False),
        ("weeks.csv", 10, T0, FULL, False),
        ("error_a.csv", 11, T0, FULL, False),
        ("errors.csv", 12, T0, FULL, False),
        ("a.CSV", 13, T0, FULL, False),
        ("done/a.csv", 14, T0, FULL, False),
    ]
    listing = spark.createDataFrame(files, LISTING_SCHEMA)
    ok = dict(date_sozdaniya="2024-03-05 10:11:12", date_zakritiya="", priznak_prosrochki="0", nedel_nazad_zakrito="")
    lines = [
        _line("good.csv", number="101", postanovshik="Иванов Иван", soispolniteli="А, Б", date_sozdaniya="2024-03-05 10:11:12.999999",
              date_zakritiya="2024-3-5 1:2:3", priznak_prosrochki="Нет", nedel_nazad_zakrito="3.0", teg="VPN, сеть"),
        _line("good.csv", number="101", postanovshik="Иванов Иван", soispolniteli="А, Б", date_sozdaniya="2024-03-05 10:11:12.999999",
              date_zakritiya="2024-3-5 1:2:3", priznak_prosrochki="Нет", nedel_nazad_zakrito="3.0", teg="VPN, сеть"),
        _line("good.csv", number="102.0", otvetstvennij="NULL", date_sozdaniya="2024-03-06 09:00:00", date_zakritiya="",
              priznak_prosrochki="False", nedel_nazad_zakrito=""),
        _line("good.csv", number="", date_sozdaniya="", date_zakritiya="", priznak_prosrochki="", nedel_nazad_zakrito="nan"),
        _line("fraction.csv", number="3.5", **ok),
        _line("fraction.csv", number="104", **ok),
        _line_without("missing.csv", ["number"], **ok),
        _line("dateonly.csv", number="105", date_sozdaniya="2024-03-05", date_zakritiya="", priznak_prosrochki="1", nedel_nazad_zakrito=""),
        _line_without("notag.csv", ["teg"], number="106", **ok),
        _line("tsep.csv", number="107", date_sozdaniya="2024-03-05T10:11:12", date_zakritiya="", priznak_prosrochki="1", nedel_nazad_zakrito=""),
        _line("feb30.csv", number="108", date_sozdaniya="2024-02-28 10:00:00", date_zakritiya="2024-02-30 10:00:00", priznak_prosrochki="1", nedel_nazad_zakrito="1"),
        _line("seven.csv", number="109", date_sozdaniya="2024-03-05 10:11:12.1234567", date_zakritiya="", priznak_prosrochki="1", nedel_nazad_zakrito=""),
        _line("weeks.csv", number="110", date_sozdaniya="2024-03-05 10:11:12", date_zakritiya="", priznak_prosrochki="1", nedel_nazad_zakrito="abc"),
        _line("error_a.csv", number="x", **ok),
        _line("errors.csv", number="x", **ok),
        _line("a.CSV", number="x", **ok),
        _line("done/a.csv", number="x", **ok),
    ]
    return listing, spark.createDataFrame(lines, RAW_EXPORT_SCHEMA)


def test_verdicts_and_reasons(spark):
    listing, lines = inbox(spark)
    verdicts = ingest.file_verdicts(listing, lines)
    got = {r["file_name"]: (r["reason"], r["bad_rows"], r["first_bad_column"]) for r in verdicts.collect()}
    assert set(got) == {"good.csv", "fraction.csv", "missing.csv", "empty.csv", "dateonly.csv", "notag.csv",
                        "tsep.csv", "feb30.csv", "seven.csv", "weeks.csv"}
    assert got["good.csv"] == (None, 0, None)
    assert got["notag.csv"] == (None, 0, None)
    assert got["fraction.csv"] == ("bad_value", 1, "number")
    assert got["missing.csv"][0] == "missing_column" and got["missing.csv"][2] == "number"
    assert got["empty.csv"] == ("empty", 0, None)
    assert got["dateonly.csv"] == ("bad_value", 1, "date_sozdaniya")
    assert got["tsep.csv"] == ("bad_value", 1, "date_sozdaniya")
    assert got["feb30.csv"] == ("bad_value", 1, "date_zakritiya")
    assert got["seven.csv"] == ("bad_value", 1, "date_sozdaniya")
    assert got["weeks.csv"] == ("bad_value", 1, "nedel_nazad_zakrito")
    rejected = ingest.rejected_files(verdicts).where(F.col("reason") == "missing_column").first()
    assert rejected["bad_rows"] == 0


def test_cleaned_rows(spark):
    listing, lines = inbox(spark)
    fact = ingest.accepted_rows(listing, lines).orderBy("source_file", F.col("number").asc_nulls_last()).collect()
    good = [r for r in fact if r["source_file"] == "good.csv"]
    assert len(good) == 4
    first = good[0]
    assert first["number"] == 101
    assert first["creation_date"] == dt.datetime(2024, 3, 5, 10, 11, 12)
    assert first["closing_date"] == dt.datetime(2024, 3, 5, 1, 2, 3)
    assert first["overdue_indicator"] is True
    assert first["weeks_closed_ago"] == 3
    assert first["tag"] == "VPN, сеть"
    assert good[2]["number"] == 102 and good[2]["responsible"] is None and good[2]["overdue_indicator"] is False
    assert good[3]["number"] is None and good[3]["overdue_indicator"] is True and good[3]["weeks_closed_ago"] is None
    notag = [r for r in fact if r["source_file"] == "notag.csv"]
    assert len(notag) == 1 and notag[0]["tag"] is None and notag[0]["overdue_indicator"] is False


def test_truthy_flag_cells(spark):
    from deskhouse.functions.cleaning import parse_truthy

    values = ["0", "False", "false", "0.0", "-0e3", "0d", "1e-11", "1", None, "Нет", "Да", "True"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["b"] for r in df.select(parse_truthy(F.col("v")).alias("b")).collect()]
    assert got == [False] * 5 + [True] * 7
