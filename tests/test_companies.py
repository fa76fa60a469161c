"""Company names and numbers on small rows, against plain Python."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from deskhouse.operators import companies


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_match_all_pairs(spark):
    rng = random.Random(3)
    names = {"", "A", "AB", "ABC", "ООО СЕВЕР", "ООО СЕВРЕ", "ООО СЕВЕР-1", "ООО СЕ𝔸ЕР"}
    names |= {"".join(rng.choices("AБ ", k=rng.randrange(2, 8))).strip().replace("  ", " ") for _ in range(60)}
    stored = [(n,) for n in names for _ in range(1 + len(n) % 2)] + [(None,), ("«ооо  север»",)]
    df = spark.createDataFrame(stored, "company_name_unified string").withColumn("company_inn", F.lit("1"))
    got = {(r.name_a, r.name_b): (r.distance, r.rows_a, r.rows_b) for r in companies.similar_company_names(df).collect()}
    keys = {r.k: r.n for r in df.dropna().groupBy(companies.company_name_key(F.col("company_name_unified")).alias("k")).agg(F.count("*").alias("n")).collect()}
    pairs = itertools.combinations(sorted(keys), 2)
    assert got == {(a, b): (d, keys[a], keys[b]) for a, b in pairs if (d := edits(a, b)) <= 2}


def test_what_remains_of_names_is_never_broadcast(spark, tmp_path):
    spark.createDataFrame([("1", "ООО СЕВЕР"), ("2", "ООО СЕВЕ")], "company_inn string, company_name_unified string").write.parquet(f"{tmp_path}/names")
    similar = companies.similar_company_names(spark.read.parquet(f"{tmp_path}/names"))
    assert [r.distance for r in similar.collect()] == [1]
    assert "Broadcast" not in similar._jdf.queryExecution().executedPlan().toString()


def test_master_restores_zeros_and_checks_digits(spark):
    rows = [("7707083893", "B"), (" 7707083893", "A"), ("500100732259", None), ("7707083894", "C  D "), ("", "E"), ("x1", "F"), (None, "G"), ("101", None)]
    got = {r.tax_number: tuple(r)[1:] for r in companies.company_master(spark.createDataFrame(rows, "company_inn string, company_name_unified string")).collect()}
    assert got == {
        "7707083893": (True, "A", 2, 2, 2),
        "500100732259": (True, None, 0, 1, 1),
        "7707083894": (False, "C D", 1, 1, 1),
        "": (False, "E", 1, 1, 1),
        "x1": (False, "F", 1, 1, 1),
        "0000000101": (False, None, 0, 1, 1),
    }
