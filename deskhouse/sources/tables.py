"""Readers for the Parquet tables the jobs start from.

Each reader selects explicit columns, so Catalyst prunes the Parquet scan to
what a query uses and pushes its filters into the reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of the ticket export files: every cell as text plus ``source_file``."""
    return read_table(spark, tables_dir, "ticket_export")


def read_export_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inbox listing: one row per landed file with its header."""
    df = read_table(spark, tables_dir, "export_files")
    return df.select(
        "file_name",
        "file_id",
        F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"),
        "header",
        "has_bom",
    )


def read_tag_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tag_catalog").select("tag_id", "tag_name")


def read_export_nw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_nw").select("container_number", "month", "year")


def read_reference_inn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reference_inn").select("company_inn", "company_name_unified")
