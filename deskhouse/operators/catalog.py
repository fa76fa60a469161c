"""SQL surface: the department function and the published report views."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhouse import config
from deskhouse.functions.rules import department_rules_sql_case

FUNCTION_NAME = "rename_department"


def register_department_function(spark: SparkSession, rules=config.DEPARTMENT_RULES, name: str = FUNCTION_NAME, database: str | None = None) -> None:
    """Register ``name(text)`` as a SQL function with the folding rules; it is a
    SQL expression, so Catalyst inlines it into every plan (no Python evaluation).
    It ends with the session, unless it is kept in a ``database`` of the catalog.
    Re-registering replaces the definition."""
    body = department_rules_sql_case("dept", rules)
    kind, name = ("TEMPORARY FUNCTION", name) if database is None else ("FUNCTION", f"`{database}`.{name}")
    spark.sql(f"CREATE OR REPLACE {kind} {name}(dept STRING) RETURNS STRING RETURN {body}")


def publish_views(views: dict[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name, replacing
    earlier definitions."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def publish_permanent_views(spark: SparkSession, database: str, views: dict[str, DataFrame], location: str) -> None:
    """Keep each DataFrame's rows in a fresh folder below ``location`` and let a view
    of the catalog's ``database`` show them, to every session.  A view is replaced
    once its new rows are complete; what it showed before stays where it is, for
    queries that still read it."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, df in views.items():
        path = os.path.join(location, name, uuid.uuid4().hex)
        df.write.mode("errorifexists").parquet(path)
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{path}`")


def view_row_counts(spark: SparkSession, names, database: str | None = None) -> DataFrame:
    """(view_name, row_count) from a SQL ``count(*)`` over each published name."""
    place = "" if database is None else f"`{database}`."
    frames = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {place}{n}") for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("view_name", F.col("row_count").cast("bigint"))


WAREHOUSE_DDL = {
    "people": "people_id BIGINT, people_name STRING",
    "department": "department_id BIGINT, department_name STRING",
    "status": "status_id BIGINT, status_name STRING",
    "group": "group_id BIGINT, group_name STRING",
    "tag": "tag_id BIGINT, tag_name STRING",
    "initiators": "initiator_id BIGINT, creation_date TIMESTAMP_NTZ, closing_date TIMESTAMP_NTZ, people_id BIGINT, department_id BIGINT",
    "responsibles": "responsible_id BIGINT, creation_date TIMESTAMP_NTZ, closing_date TIMESTAMP_NTZ, people_id BIGINT, department_id BIGINT",
    "requests": (
        "request_number BIGINT, request_type STRING, automation_project STRING, creation_date TIMESTAMP_NTZ, "
        "closing_date TIMESTAMP_NTZ, status_id BIGINT, group_id BIGINT, tag_id BIGINT, initiator_id BIGINT, responsible_id BIGINT"
    ),
    "request_co_executors": "request_number BIGINT, people_id BIGINT",
}


def create_warehouse_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Create the nine warehouse tables as Parquet tables in ``database``
    (data under ``location``) when they are absent.  Keys are not enforced by
    Parquet tables; the check queries report their violations."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location.rstrip('/')}'")
    names = []
    for name, columns in WAREHOUSE_DDL.items():
        path = f"{location.rstrip('/')}/{name}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet LOCATION '{path}'")
        names.append(f"{database}.{name}")
    return names


def point_tables_to(spark: SparkSession, database: str, folder: str) -> dict[str, DataFrame]:
    """Let the warehouse tables of ``database`` show the copy in ``folder``, and read
    them by name.  What they showed before stays where it is."""
    for name in WAREHOUSE_DDL:
        spark.sql(f"ALTER TABLE `{database}`.`{name}` SET LOCATION '{folder}/{name}'")
        spark.catalog.refreshTable(f"`{database}`.`{name}`")
    return {name: spark.table(f"`{database}`.`{name}`") for name in WAREHOUSE_DDL}
