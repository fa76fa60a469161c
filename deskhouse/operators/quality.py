"""Integrity checks of the warehouse and data-quality reports of the fact.

Parquet tables enforce no keys, so each constraint is a query returning its
violations; a load publishes only when all of them are empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskhouse.functions.text import co_executor_names
from deskhouse.schemas import FACT_COLUMNS, FACT_SCHEMA, WAREHOUSE_FOREIGN_KEYS, WAREHOUSE_KEYS


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_text(cols: list[str]) -> F.Column:
    """Key rendered as text: parts joined by ``|``, NULL parts as ``NULL``."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def check_primary_key(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Key values that occur more than once or have a NULL part.  Keys are shuffled before
    they are counted, since counting first would hold all keys of a file part at once."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    counted = df.select(*keys).repartition(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counted.where((F.col("row_count") > 1) | any_null)
    return bad.select(F.lit(table_name).alias("table_name"), key_text(keys).alias("key_value"), "row_count")


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key violations of all warehouse tables."""
    return _union_all([check_primary_key(tables[t], t, list(keys)) for t, (keys, _) in WAREHOUSE_KEYS.items()])


def check_foreign_key(child: DataFrame, child_table: str, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-NULL child values without a parent row, with their row counts.
    Only values without a parent are counted, so no task holds the distinct values
    of a whole file part."""
    values = child.where(F.col(child_col).isNotNull()).select(child_col)
    parents = parent.select(F.col(parent_col).alias("_parent"))
    lost = values.join(parents, values[child_col] == parents["_parent"], "left_anti")
    orphans = lost.groupBy(child_col).agg(F.count(F.lit(1)).alias("row_count"))
    return orphans.select(
        F.lit(child_table).alias("child_table"),
        F.lit(child_col).alias("child_column"),
        F.col(child_col).cast("bigint").alias("value"),
        "row_count",
    )


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan values of the eleven warehouse references."""
    return _union_all(
        [check_foreign_key(tables[c], c, cc, tables[p], pc) for c, cc, p, pc in WAREHOUSE_FOREIGN_KEYS]
    )


def check_not_null(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    """NULL counts of required columns, only those above zero.  One pass:
    a single aggregation of ``count_if`` per column, then unpivot."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = agg.unpivot([], cols, "column_name", "null_count")
    return long.where(F.col("null_count") > 0).select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("null_count").cast("bigint")
    )


WIDE_REQUIRED = ("request_number", "creation_date", "initiator", "responsible")


def check_not_nulls(tables: dict[str, DataFrame], combined: DataFrame | None = None, wide_name: str = "combined_requests") -> DataFrame:
    """NULL counts in required columns: dimension names, all key columns and,
    for the wide table, its four required columns."""
    frames = []
    for t, (keys, required) in WAREHOUSE_KEYS.items():
        frames.append(check_not_null(tables[t], t, list(keys) + list(required)))
    if combined is not None:
        frames.append(check_not_null(combined, wide_name, list(WIDE_REQUIRED)))
    return _union_all(frames)


def find_duplicate_names(dim: DataFrame, name_col: str) -> DataFrame:
    """Names occurring in more than one row, with their counts; NULL never listed."""
    return (
        dim.where(F.col(name_col).isNotNull())
        .groupBy(name_col)
        .agg(F.count(F.col(name_col)).alias("count"))
        .where(F.col("count") > 1)
    )


def dedupe_keep_max_id(dim: DataFrame, name_col: str, id_col: str) -> tuple[DataFrame, DataFrame]:
    """(kept, removed): for each name keep only the row with the largest id.
    Rows with a NULL name have no duplicates and are kept."""
    best = dim.groupBy(name_col).agg(F.max(id_col).alias("_max_id"))
    joined = dim.join(best, dim[name_col].eqNullSafe(best[name_col]), "left").select(dim["*"], best["_max_id"])
    keep = F.col(id_col) == F.col("_max_id")
    return joined.where(keep).drop("_max_id"), joined.where(~keep).drop("_max_id")


def duplicate_ticket_numbers(rows: DataFrame) -> DataFrame:
    """Numbers with more than one fact row: rows, distinct versions over the
    15 columns (NULLs equal) and distinct source files."""
    keyed = rows.where(F.col("number").isNotNull())
    version = F.struct(*[F.col(c) for c in FACT_COLUMNS])
    per_version = keyed.groupBy("number", version.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    versions = per_version.groupBy("number").agg(
        F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("versions")
    )
    files = keyed.groupBy("number").agg(F.count_distinct("source_file").alias("files"))
    out = versions.where(F.col("row_count") > 1).join(files, "number")
    return out.select("number", "row_count", "versions", "files")


def role_department_conflicts(fact: DataFrame) -> DataFrame:
    """(role, person, creation, closing) with two or more distinct departments
    (NULL counts as a value)."""
    roles = F.array(
        F.struct(
            F.lit("initiator").alias("role"),
            F.col("initiator").alias("person"),
            F.col("initiators_department").alias("department"),
        ),
        F.struct(
            F.lit("responsible").alias("role"),
            F.col("responsible").alias("person"),
            F.col("responsibles_department").alias("department"),
        ),
    )
    r = fact.select("creation_date", "closing_date", F.explode(roles).alias("r")).select(
        "r.role", "r.person", "creation_date", "closing_date", "r.department"
    )
    r = r.where(F.col("person").isNotNull() & F.col("creation_date").isNotNull())
    distinct = r.distinct()
    agg = distinct.groupBy("role", "person", "creation_date", "closing_date").agg(
        F.count(F.lit(1)).alias("departments")
    )
    return agg.where(F.col("departments") >= 2)


def co_executor_name_repeats(fact: DataFrame) -> DataFrame:
    """(number, name) listed two or more times within one fact row, with the
    highest count within a row.  Counting happens inside each row's list, so
    only repeated names leave the row."""
    names = co_executor_names(F.col("co_executors"))
    counted = F.transform(
        F.array_distinct(names),
        lambda n: F.struct(n.alias("name"), F.size(F.filter(names, lambda x: x == n)).alias("n")),
    )
    rows = fact.where(F.col("number").isNotNull()).select("number", F.explode(counted).alias("c"))
    repeats = rows.select("number", "c.name", "c.n").where(F.col("n") >= 2)
    return repeats.groupBy("number", "name").agg(F.max("n").cast("bigint").alias("occurrences"))


def people_department_history(fact: DataFrame) -> DataFrame:
    """(person, department) pairs of both roles with first and last creation
    time and distinct ticket numbers."""
    roles = F.array(
        F.struct(F.col("initiator").alias("person"), F.col("initiators_department").alias("department")),
        F.struct(F.col("responsible").alias("person"), F.col("responsibles_department").alias("department")),
    )
    r = fact.select("number", "creation_date", F.explode(roles).alias("r")).select(
        "r.person", "r.department", "number", "creation_date"
    )
    r = r.where(F.col("person").isNotNull() & F.col("department").isNotNull() & F.col("creation_date").isNotNull())
    return r.groupBy("person", "department").agg(
        F.min("creation_date").alias("first_seen"),
        F.max("creation_date").alias("last_seen"),
        F.count_distinct("number").alias("tickets"),
    )


def _untidy(c: str) -> F.Column:
    """Leading or trailing white space, or two consecutive spaces."""
    return F.col(c).rlike(r"^\s|\s$|  ")


def ticket_field_quality_report(fact: DataFrame) -> DataFrame:
    """Per fact column: rows, NULLs and, for text columns, untidy values and
    values differing only by case from another distinct value.

    NULL and untidy counts come from one aggregation over the fact; case
    variants from per-column distinct values grouped by their upper-case form
    (a hash aggregate on distinct values, never the raw rows)."""
    string_cols = [f.name for f in FACT_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in FACT_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        if c in string_cols:
            aggs.append(F.count_if(_untidy(c)).alias(f"{c}__untidy"))
    stats = fact.agg(*aggs)
    stack = []
    for c in FACT_COLUMNS:
        u = F.col(f"{c}__untidy") if c in string_cols else F.lit(None).cast("bigint")
        stack.append(F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"{c}__nulls").alias("nulls"), u.alias("untrimmed")))
    long = stats.select(F.explode(F.array(*stack)).alias("s")).select("s.*")

    values = fact.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in string_cols])).alias("v")
    ).select("v.column_name", "v.value").where(F.col("value").isNotNull()).distinct()
    per_upper = values.groupBy("column_name", F.upper("value").alias("_u")).agg(F.count(F.lit(1)).alias("_n"))
    variants = per_upper.where(F.col("_n") > 1).groupBy("column_name").agg(F.sum("_n").cast("bigint").alias("case_variants"))
    joined = long.join(variants, "column_name", "left")
    case_variants = F.when(
        F.col("column_name").isin(string_cols), F.coalesce(F.col("case_variants"), F.lit(0)).cast("bigint")
    )
    return joined.select(
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        F.col("untrimmed").cast("bigint"),
        case_variants.alias("case_variants"),
    )


def rows_by_files(rows: DataFrame) -> DataFrame:
    """How many distinct fact rows (``n``) are held by the same ``files``, each file with
    its arrival and its copies of the row, in order of arrival.  Files are mostly sent
    again as a whole, so this is far smaller than the fact."""
    held = F.struct("arrived_at", "source_file", "copies")
    return (
        rows.groupBy(*FACT_COLUMNS, "source_file", "arrived_at")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy(*FACT_COLUMNS)
        .agg(F.array_sort(F.collect_list(held)).alias("files"))
        .groupBy("files")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def resent_rows(by_files: DataFrame) -> DataFrame:
    """One row per pair of files with equal rows, from the result of ``rows_by_files``:
    how much of the earlier file the later one repeats."""
    sizes = by_files.select("n", F.explode("files").alias("f")).groupBy(F.col("f.source_file").alias("source_file")).agg(F.sum("n").alias("distinct_rows"))
    pairs = (
        by_files.where(F.size("files") > 1)
        .select("n", "files", F.posexplode("files").alias("place", "one"))
        .select("n", "one", F.explode(F.slice("files", F.col("place") + 2, F.size("files"))).alias("later"))
        .groupBy(F.col("one.source_file").alias("source_file"), F.col("later.source_file").alias("later_file"))
        .agg(F.sum("n").alias("shared_rows"), F.sum(F.col("n") * F.col("later.copies")).alias("repeated_rows"))
    )
    complete = F.col("shared_rows") == F.col("distinct_rows")
    return pairs.join(sizes, "source_file").select("source_file", "later_file", "distinct_rows", "shared_rows", complete.alias("complete"), "repeated_rows")
