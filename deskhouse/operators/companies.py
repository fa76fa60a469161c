"""Company reference models: distinct pairs, name variants, canonical names, the
company master and names that differ by a slip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskhouse.functions.text import company_name_key


def distinct_companies(reference_inn: DataFrame) -> DataFrame:
    """Distinct (tax number, name) pairs, text as stored, NULLs equal."""
    return reference_inn.select("company_inn", "company_name_unified").distinct()


def _named(reference_inn: DataFrame) -> DataFrame:
    return reference_inn.where(F.col("company_inn").isNotNull() & F.col("company_name_unified").isNotNull())


def name_counts(reference_inn: DataFrame) -> DataFrame:
    """Rows per (tax number, exact name)."""
    return _named(reference_inn).groupBy("company_inn", "company_name_unified").agg(F.count(F.lit(1)).alias("n"))


def company_name_variants(reference_inn: DataFrame) -> DataFrame:
    """Tax numbers with two or more distinct name spellings, the sorted list of
    spellings and the number of rows.  The list is collected per tax number
    from the already distinct (number, name) pairs."""
    per_name = name_counts(reference_inn)
    agg = per_name.groupBy("company_inn").agg(
        F.count(F.lit(1)).alias("name_count"),
        F.array_sort(F.collect_list("company_name_unified")).alias("names"),
        F.sum("n").cast("bigint").alias("rows"),
    )
    return agg.where(F.col("name_count") >= 2)


def canonical_company_names(reference_inn: DataFrame) -> DataFrame:
    """The most frequent spelling per tax number (ties: smallest by code
    point), with the number of spellings and rows."""
    per_name = name_counts(reference_inn)
    best = F.min_by(F.col("company_name_unified"), F.struct((-F.col("n")).alias("neg_n"), F.col("company_name_unified")))
    return per_name.groupBy("company_inn").agg(
        best.alias("canonical_name"),
        F.count(F.lit(1)).alias("variants"),
        F.sum("n").cast("bigint").alias("rows"),
    )


# Weights of the digits before each check digit of a tax number.
CHECK_WEIGHTS = {
    10: ((2, 4, 10, 3, 5, 9, 4, 6, 8),),
    12: ((7, 2, 4, 10, 3, 5, 9, 4, 6, 8), (3, 7, 2, 4, 10, 3, 5, 9, 4, 6, 8)),
}


def restored_tax_number(stored: Column) -> Column:
    """The number without white space and with the leading zeros that a number
    column loses: up to 10 digits for companies, 12 for sole traders."""
    number = F.regexp_replace(stored, r"(?U)\s+", "")
    short = number.rlike("^[0-9]{1,9}$")
    return F.when(short, F.lpad(number, 10, "0")).when(number.rlike("^[0-9]{11}$"), F.concat(F.lit("0"), number)).otherwise(number)


def tax_number_valid(number: Column) -> Column:
    """True for 10 or 12 digits with right check digits."""
    digit = lambda place: F.substring(number, place, 1).try_cast("int")

    def right(weights: tuple[int, ...]) -> Column:
        total = sum((digit(n) * w for n, w in enumerate(weights, 1)), F.lit(0))
        return F.coalesce(total % 11 % 10 == digit(len(weights) + 1), F.lit(False))

    valid = F.lit(False)
    for length, checks in CHECK_WEIGHTS.items():
        matches = number.rlike(f"^[0-9]{{{length}}}$")
        for weights in checks:
            matches = matches & right(weights)
        valid = valid | matches
    return valid


def company_master(reference_inn: DataFrame) -> DataFrame:
    """One row per restored tax number: whether it is valid, its most frequent name
    (ties: smallest by code point), and how many names, stored numbers and rows it has."""
    cells = (
        reference_inn.where(F.col("company_inn").isNotNull())
        .select(
            restored_tax_number(F.col("company_inn")).alias("tax_number"),
            F.trim(F.regexp_replace("company_name_unified", r"(?U)\s+", " ")).alias("name"),
            "company_inn",
        )
        .groupBy("tax_number", "name", "company_inn")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rank = F.struct((-F.sum("n").over(Window.partitionBy("tax_number", "name"))).alias("fewer"), F.col("name"))
    return (
        cells.withColumn("rank", F.when(F.col("name").isNotNull(), rank))
        .groupBy("tax_number")
        .agg(
            F.min("rank")["name"].alias("company_name"),
            F.count_distinct("name").alias("name_variants"),
            F.count_distinct("company_inn").alias("number_variants"),
            F.sum("n").alias("rows"),
        )
        .select("tax_number", tax_number_valid(F.col("tax_number")).alias("valid"), "company_name", "name_variants", "number_variants", "rows")
    )


def _shortened(key: Column) -> Column:
    """Hashes of everything that remains of ``key`` without up to two of its characters."""
    without = lambda text, place: F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))
    places = lambda text: F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    once = F.array_distinct(F.transform(places(key), lambda p: without(key, p)))
    twice = F.flatten(F.transform(once, lambda text: F.transform(places(text), lambda p: F.xxhash64(without(text, p)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(key)), F.transform(once, lambda text: F.xxhash64(text)), twice))


def similar_company_names(reference_inn: DataFrame) -> DataFrame:
    """Pairs of name keys that one or two edits turn into each other.

    Such keys have a text in common that is left when up to two characters are taken
    from either, so only keys that share one are compared, however many names begin
    with the same words.  There are some hundred such texts for each key, which the
    planner's size estimate does not see: so the few keys are spread over all tasks
    first, and the join may not broadcast them."""
    names = reference_inn.where(F.col("company_name_unified").isNotNull())
    keys = names.groupBy(company_name_key(F.col("company_name_unified")).alias("name")).agg(F.count(F.lit(1)).alias("rows"))
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = keys.repartition(parts).select("name", "rows", F.explode(_shortened(F.col("name"))).alias("remains"))
    a = left.select("remains", F.col("name").alias("name_a"), F.col("rows").alias("rows_a"))
    b = left.select("remains", F.col("name").alias("name_b"), F.col("rows").alias("rows_b"))
    pairs = a.join(b.hint("merge"), "remains").where(F.col("name_a") < F.col("name_b")).drop("remains").distinct()
    distance = F.levenshtein("name_a", "name_b", 2)
    return pairs.select("name_a", "name_b", distance.alias("distance"), "rows_a", "rows_b").where(F.col("distance") > 0)
