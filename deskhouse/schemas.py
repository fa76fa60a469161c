"""Column lists and Spark schemas of the flat fact, the warehouse and the wide table."""

from __future__ import annotations

from pyspark.sql import types as T

FACT_SCHEMA = T.StructType(
    [
        T.StructField("number", T.LongType()),
        T.StructField("initiator", T.StringType()),
        T.StructField("responsible", T.StringType()),
        T.StructField("co_executors", T.StringType()),
        T.StructField("creation_date", T.TimestampNTZType()),
        T.StructField("closing_date", T.TimestampNTZType()),
        T.StructField("initiators_department", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("group_", T.StringType()),
        T.StructField("request_type", T.StringType()),
        T.StructField("automation_project", T.StringType()),
        T.StructField("responsibles_department", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("overdue_indicator", T.BooleanType()),
        T.StructField("weeks_closed_ago", T.LongType()),
    ]
)
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

# Raw export rows: every cell is text, plus the file the line came from.
RAW_EXPORT_COLUMNS = (
    "source_file",
    "number",
    "postanovshik",
    "otvetstvennij",
    "soispolniteli",
    "date_sozdaniya",
    "date_zakritiya",
    "podrazdelenie_postanovshika",
    "sostoyanie",
    "gruppa",
    "tip_obrasheniya",
    "proekt_avtomatizacii",
    "podrazdelenie_otvetstvennogo",
    "teg",
    "priznak_prosrochki",
    "nedel_nazad_zakrito",
    "kommentarij",
)
RAW_EXPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_EXPORT_COLUMNS])

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("has_bom", T.BooleanType()),
    ]
)

WIDE_SCHEMA = T.StructType(
    [
        T.StructField("request_number", T.LongType()),
        T.StructField("request_type", T.StringType()),
        T.StructField("automation_project", T.StringType()),
        T.StructField("creation_date", T.TimestampNTZType()),
        T.StructField("closing_date", T.TimestampNTZType()),
        T.StructField("status_name", T.StringType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("tag_name", T.StringType()),
        T.StructField("initiator", T.StringType()),
        T.StructField("initiators_department", T.StringType()),
        T.StructField("responsible", T.StringType()),
        T.StructField("responsibles_department", T.StringType()),
        T.StructField("co_executors", T.StringType()),
    ]
)
WIDE_COLUMNS = tuple(f.name for f in WIDE_SCHEMA.fields)

SUMMARY_EXTRA_COLUMNS = (
    "is_completed",
    "is_overdue",
    "creation_hour",
    "closing_hour",
    "creation_day",
    "closing_day",
    "weeks_since_creation",
    "weeks_since_closing",
    "creation_weekday",
    "creation_week",
    "closing_week",
    "day_name",
    "week_period",
    "is_current_week",
)
SUMMARY_COLUMNS = WIDE_COLUMNS + SUMMARY_EXTRA_COLUMNS

STATE_COLUMNS = FACT_COLUMNS + ("source_file", "arrived_at", "export_count")

# Warehouse tables: name -> (key columns, required non-key columns).
WAREHOUSE_KEYS = {
    "people": (("people_id",), ("people_name",)),
    "department": (("department_id",), ("department_name",)),
    "status": (("status_id",), ("status_name",)),
    "group": (("group_id",), ("group_name",)),
    "tag": (("tag_id",), ("tag_name",)),
    "initiators": (("initiator_id",), ()),
    "responsibles": (("responsible_id",), ()),
    "requests": (("request_number",), ()),
    "request_co_executors": (("request_number", "people_id"), ()),
}
WAREHOUSE_TABLES = tuple(WAREHOUSE_KEYS)

# Foreign keys: (child table, child column, parent table, parent column).
WAREHOUSE_FOREIGN_KEYS = (
    ("initiators", "people_id", "people", "people_id"),
    ("initiators", "department_id", "department", "department_id"),
    ("responsibles", "people_id", "people", "people_id"),
    ("responsibles", "department_id", "department", "department_id"),
    ("requests", "initiator_id", "initiators", "initiator_id"),
    ("requests", "responsible_id", "responsibles", "responsible_id"),
    ("requests", "status_id", "status", "status_id"),
    ("requests", "group_id", "group", "group_id"),
    ("requests", "tag_id", "tag", "tag_id"),
    ("request_co_executors", "request_number", "requests", "request_number"),
    ("request_co_executors", "people_id", "people", "people_id"),
)

# Name dimensions: dimension -> (id column, name column).
NAME_DIMENSIONS = {
    "people": ("people_id", "people_name"),
    "department": ("department_id", "department_name"),
    "status": ("status_id", "status_name"),
    "group": ("group_id", "group_name"),
    "tag": ("tag_id", "tag_name"),
}
