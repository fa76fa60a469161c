"""Shared inputs of the ticket jobs, derived from the raw export tables.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
Parquet tables ``ticket_export``, ``export_files``, ``tag_catalog``,
``export_nw`` and ``reference_inn``.  The helpers here build the common
intermediate plans lazily; each job adds its own operators on top and
Catalyst prunes whatever it does not use.  Only what a job reads several times
is stored, with the columns that it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskhouse.schemas import FACT_COLUMNS, NAME_DIMENSIONS
from deskhouse.operators import ingest, state, warehouse
from deskhouse.session import run_folder
from deskhouse.sources import tables


def inbox(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(listing, raw lines) of the export inbox."""
    return tables.read_export_listing(spark, tables_dir), tables.read_export_rows(spark, tables_dir)


def materialize(spark: SparkSession, df: DataFrame, job: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet into a fresh run folder and read it back.

    Jobs that use an intermediate several times read it from storage instead of
    re-deriving it, which also cuts the lineage a lost executor would have to
    recompute."""
    path = run_folder(spark, job)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return spark.read.parquet(path)


def file_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per inbox file with its verdict.  It is stored, so that its real
    size decides how the export's lines are joined to it."""
    return materialize(spark, ingest.file_verdicts(*inbox(spark, tables_dir)), "file_verdicts")


def accepted_rows(spark: SparkSession, tables_dir: str, verdicts: DataFrame | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned lines of accepted files with ``source_file`` and ``arrived_at``, as a
    plan that parses only the columns a job uses."""
    listing, rows = inbox(spark, tables_dir)
    return ingest.accepted_rows(listing, rows, file_verdicts(spark, tables_dir) if verdicts is None else verdicts, also=also)


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat ticket fact (15 columns), not stored."""
    return accepted_rows(spark, tables_dir).select(*FACT_COLUMNS)


def stored_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact's columns that the warehouse is built from, stored once."""
    unused = ("overdue_indicator", "weeks_closed_ago")
    return materialize(spark, fact(spark, tables_dir).drop(*unused), "stored_fact")


def staged_warehouse_tables(spark: SparkSession, fact: DataFrame) -> dict[str, DataFrame]:
    """The nine tables with the shared intermediates stored once: the name
    dimensions (one aggregation feeding five tables) and the role tables
    (feeding both their own table and the ticket build)."""
    dims = materialize(spark, warehouse.build_name_dimensions(fact), "staged_dimensions")
    initiators = materialize(spark, warehouse.build_initiators(fact), "staged_initiators")
    responsibles = materialize(spark, warehouse.build_responsibles(fact), "staged_responsibles")
    tables = {name: warehouse.dimension_table(dims, name) for name in NAME_DIMENSIONS}
    tables["initiators"] = initiators
    tables["responsibles"] = responsibles
    tables["requests"] = warehouse.build_requests(fact, initiators, responsibles)
    tables["request_co_executors"] = warehouse.build_co_executor_bridge(fact)
    return tables


def warehouse_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The nine tables, all of them stored, for jobs that read them several times."""
    tables = staged_warehouse_tables(spark, stored_fact(spark, tables_dir))
    for name in ("requests", "request_co_executors"):
        tables[name] = materialize(spark, tables[name], f"staged_{name}")
    return tables


def combined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide 13-column ticket rows."""
    return warehouse.combined_requests(staged_warehouse_tables(spark, stored_fact(spark, tables_dir)))


def stored_combined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide ticket rows, stored for jobs that read them several times."""
    return materialize(spark, combined(spark, tables_dir), "combined_requests")


def combined_for_report(spark: SparkSession, tables_dir: str, as_of, mode: str, fact_df: DataFrame | None = None) -> DataFrame:
    """Wide rows of every ticket a report at ``as_of`` can keep, built from
    the report's creation window only (equal to those rows of the full wide
    table).  Nothing outside the window is stored but the co-executors of its
    tickets.  ``fact_df`` reuses an already stored fact."""
    from deskhouse.operators.reports import report_creation_range

    lo, hi = report_creation_range(as_of, mode)
    f = fact(spark, tables_dir) if fact_df is None else fact_df
    tables = warehouse.build_warehouse_for_creation_window(f, lo, hi, lambda rows, label="report_window": materialize(spark, rows, label))
    return warehouse.combined_requests(tables)


def latest_state(spark: SparkSession, tables_dir: str, also: tuple[str, ...] = ()) -> DataFrame:
    """One current row per ticket number, as a plan that reads only the columns a
    job uses.  ``also`` may name ``overdue_text``, the exported flag as it was written."""
    return state.latest_ticket_state(accepted_rows(spark, tables_dir, also=also), also)


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state.ticket_state_history(accepted_rows(spark, tables_dir))
