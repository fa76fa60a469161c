"""Inbox judgement and conforming of raw export lines into the flat ticket fact.

Input is the raw export in two parts: the lines (every cell as text, with the
file each came from) and the listing (one row per landed file with its
header).  Files are judged whole: one unreadable required cell or a missing
required column rejects the file, and the rest of the inbox still loads.

The per-file verdict is a partial-then-final aggregation keyed by file name,
so at most one small row per file crosses the network; the lines are then
joined to the accepted-file list, which adaptive execution broadcasts when
its measured size allows and sort-merges (with skew splitting) otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskhouse import config
from deskhouse.functions.cleaning import normalize_missing, parse_integer, parse_timestamp, parse_truthy
from deskhouse.schemas import FACT_COLUMNS, FACT_SCHEMA

REASON_EMPTY = "empty"
REASON_MISSING_COLUMN = "missing_column"
REASON_BAD_VALUE = "bad_value"


def is_inbox_name(name: Column) -> Column:
    """A top-level ``*.csv`` file (case-sensitive) whose name does not start
    with ``error``; anything else in the landing area is ignored."""
    return (~name.contains("/")) & name.endswith(".csv") & (~name.startswith("error"))


def inbox_files(listing: DataFrame) -> DataFrame:
    """Listing rows of the files ingestion considers."""
    return listing.where(is_inbox_name(F.col("file_name")))


def _bad_flag_name(header: str) -> str:
    return f"_bad_{header}"


def clean_cells(rows: DataFrame) -> DataFrame:
    """Type the raw cells of export lines.

    Returns ``source_file``, the 15 fact columns, ``overdue_text`` (the exported flag
    as it was written) and one ``_bad_<header>``
    flag per required header that has a type rule.
    """
    header_of = dict((fact, head) for head, fact in config.HEADER_TO_FACT)
    cols = [F.col("source_file")]
    bad = []
    for fact_col in FACT_COLUMNS:
        head = header_of[fact_col]
        raw = normalize_missing(F.col(head))
        if head in config.INTEGER_HEADERS:
            value, flag = parse_integer(raw)
            bad.append(flag.alias(_bad_flag_name(head)))
        elif head in config.TIMESTAMP_HEADERS:
            value, flag = parse_timestamp(raw)
            bad.append(flag.alias(_bad_flag_name(head)))
        elif fact_col == "overdue_indicator":
            value = parse_truthy(raw)
            cols.append(raw.alias("overdue_text"))
        else:
            value = raw
        cols.append(value.cast(FACT_SCHEMA[fact_col].dataType).alias(fact_col))
    return rows.select(*cols, *bad)


def _typed_required() -> list[str]:
    return [h for h in config.REQUIRED_HEADERS if h in config.INTEGER_HEADERS + config.TIMESTAMP_HEADERS]


def inbox_cells(rows: DataFrame) -> DataFrame:
    """Cleaned cells of lines whose file name passes the inbox rule."""
    return clean_cells(rows.where(is_inbox_name(F.col("source_file"))))


def file_verdicts(listing: DataFrame, rows: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """One row per inbox file with its verdict.

    Columns: ``file_name``, ``arrived_at``, ``header``, ``row_count``,
    ``bad_rows``, ``reason`` (NULL when accepted), ``first_bad_column``,
    ``accepted``.  ``cells`` may pass already cleaned lines
    (:func:`inbox_cells`) so that the raw text is parsed only once.
    """
    typed = _typed_required()
    if cells is None:
        cells = inbox_cells(rows)
    any_bad = None
    for h in typed:
        flag = F.col(_bad_flag_name(h))
        any_bad = flag if any_bad is None else (any_bad | flag)
    stats = cells.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(any_bad).alias("bad_rows"),
        *[F.max(F.col(_bad_flag_name(h))).alias(_bad_flag_name(h)) for h in typed],
    )
    files = inbox_files(listing)
    joined = files.join(stats, files["file_name"] == stats["source_file"], "left")

    missing = None
    for h in reversed(config.REQUIRED_HEADERS):
        absent = ~F.array_contains(F.col("header"), h)
        missing = F.when(absent, F.lit(h)) if missing is None else F.when(absent, F.lit(h)).otherwise(missing)
    first_bad = None
    for h in reversed(config.REQUIRED_HEADERS):
        if h not in typed:
            continue
        flag = F.coalesce(F.col(_bad_flag_name(h)), F.lit(False))
        first_bad = F.when(flag, F.lit(h)) if first_bad is None else F.when(flag, F.lit(h)).otherwise(first_bad)

    row_count = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    bad_rows = F.coalesce(F.col("bad_rows"), F.lit(0)).cast("bigint")
    reason = (
        F.when(row_count == 0, F.lit(REASON_EMPTY))
        .when(missing.isNotNull(), F.lit(REASON_MISSING_COLUMN))
        .when(bad_rows > 0, F.lit(REASON_BAD_VALUE))
    )
    out = joined.select(
        "file_name",
        "arrived_at",
        "header",
        row_count.alias("row_count"),
        bad_rows.alias("bad_rows"),
        reason.alias("reason"),
        F.when(reason == REASON_MISSING_COLUMN, missing)
        .when(reason == REASON_BAD_VALUE, first_bad)
        .alias("first_bad_column"),
    )
    return out.withColumn("accepted", F.col("reason").isNull())


def rejected_files(verdicts: DataFrame) -> DataFrame:
    """Rejected inbox files with the first reason that applies."""
    return verdicts.where(~F.col("accepted")).select(
        "file_name",
        "arrived_at",
        "reason",
        F.when(F.col("reason") == REASON_BAD_VALUE, F.col("bad_rows")).otherwise(F.lit(0)).cast("bigint").alias("bad_rows"),
        "first_bad_column",
    )


def accepted_rows(listing: DataFrame, rows: DataFrame, verdicts: DataFrame | None = None, cells: DataFrame | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned lines of accepted files: the 15 fact columns plus
    ``source_file`` and ``arrived_at`` of the file, and the cells named in ``also``.
    Repeats are kept."""
    if cells is None:
        cells = inbox_cells(rows)
    if verdicts is None:
        verdicts = file_verdicts(listing, rows, cells)
    accepted = verdicts.where(F.col("accepted")).select(
        F.col("file_name").alias("_file"), F.col("arrived_at")
    )
    joined = cells.join(accepted, cells["source_file"] == accepted["_file"], "inner")
    return joined.select(*FACT_COLUMNS, "source_file", "arrived_at", *also)


def conform_fact(listing: DataFrame, rows: DataFrame) -> DataFrame:
    """The flat ticket fact: one typed row per line of each accepted file."""
    return accepted_rows(listing, rows).select(*FACT_COLUMNS)
