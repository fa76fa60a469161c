"""Shipping export models: row counts, periods, containers and code checks.

``export_nw`` has no key, and one container can carry a tenth of all rows;
every model here is an aggregation whose partial (map-side) step collapses a
hot container to one row per task before the shuffle, so the hot key never
concentrates raw rows in one task.  Only the monthly counts, whose keys hardly
repeat, shuffle first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskhouse.functions.text import WHITE_SPACE, container_check_digit_ok, normalize_container


def count_by_container(export_nw: DataFrame) -> DataFrame:
    """Rows per container number as stored; NULL and '' are groups of their own."""
    return export_nw.groupBy("container_number").agg(F.count(F.lit(1)).alias("count"))


def distinct_export_periods(export_nw: DataFrame) -> DataFrame:
    """Distinct (month, year) pairs, NULLs equal, values as stored."""
    return export_nw.select("month", "year").distinct()


def with_container(export_nw: DataFrame) -> DataFrame:
    """Rows with a normalised container code; rows without one are left out."""
    return export_nw.select(normalize_container(F.col("container_number")).alias("container"), "year", "month").where(
        F.col("container").isNotNull()
    )


def container_monthly_counts(export_nw: DataFrame) -> DataFrame:
    """Rows per normalised container, year and month.

    Nearly every row is a group of its own, so rows are shuffled before they are counted:
    a task then holds the groups of one shuffle partition, not those of a whole file part,
    which compresses to a fraction of them."""
    keys = ("container", "year", "month")
    return with_container(export_nw).repartition(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def container_totals(export_nw: DataFrame) -> DataFrame:
    """Rows per normalised container over the whole table."""
    return with_container(export_nw).groupBy("container").agg(F.count(F.lit(1)).alias("rows"))


def top_containers(export_nw: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` containers with most rows, ranked 1..k (ties by code), with
    their share of all rows that have a code.

    The top-k is taken per partition first and merged on a bounded set
    (at most ``k`` rows per partition), never sorting all containers in one
    task; the ranking window then runs over those ``k`` rows only."""
    totals = container_totals(export_nw)
    grand = totals.agg(F.sum("rows")).scalar()
    best = totals.orderBy(F.col("rows").desc(), F.col("container").asc()).limit(k)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.col("rows").desc(), F.col("container").asc()))
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "container",
        "rows",
        (F.col("rows") / grand).cast("double").alias("share"),
    )


def heavy_hitter_containers(export_nw: DataFrame, support: float = 0.01) -> DataFrame:
    """Containers holding at least ``support`` of all rows with a code, with
    their row counts.

    Counts are exact (partial, then final aggregation), which satisfies any
    error bound; the share threshold needs the grand total, a scalar
    subquery over the per-container counts."""
    totals = container_totals(export_nw)
    grand = totals.agg(F.sum("rows")).scalar()
    return totals.where(F.col("rows") >= F.lit(support) * grand).select(
        "container", F.col("rows").alias("estimated_rows")
    )


def distinct_containers_per_period(export_nw: DataFrame) -> DataFrame:
    """Exact distinct normalised containers per (year, month)."""
    return with_container(export_nw).groupBy("year", "month").agg(F.count_distinct("container").alias("containers"))


def distinct_containers_per_period_approx(export_nw: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct containers per (year, month)."""
    return with_container(export_nw).groupBy("year", "month").agg(
        F.approx_count_distinct("container", relative_sd).alias("containers_estimate")
    )


def container_activity_span(export_nw: DataFrame) -> DataFrame:
    """First and last active month, distinct active months and rows per
    container, over rows with a valid year and month."""
    rows = with_container(export_nw).where(
        F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("month").between(1, 12)
    )
    period = (F.col("year") * 100 + F.col("month")).cast("int")
    return rows.groupBy("container").agg(
        F.min(period).alias("first_period"),
        F.max(period).alias("last_period"),
        F.count_distinct(period).alias("active_months"),
        F.count(F.lit(1)).alias("rows"),
    )


def container_code_check(export_nw: DataFrame) -> DataFrame:
    """Each stored container spelling, its normalised form, ISO 6346 validity
    and row count."""
    counts = export_nw.where(F.col("container_number").isNotNull()).groupBy("container_number").agg(
        F.count(F.lit(1)).alias("rows")
    )
    normalised = F.upper(F.regexp_replace(F.col("container_number"), WHITE_SPACE, ""))
    return counts.select(
        "container_number",
        normalised.alias("normalised"),
        container_check_digit_ok(normalised).alias("valid"),
        "rows",
    )
