"""The kept wide table follows new role rows and reads what it has stored as seldom as it can."""

import datetime as dt

from pyspark.sql import functions as F

from deskhouse.config import HEADER_TO_FACT
from deskhouse.operators import warehouse
from deskhouse.schemas import LISTING_SCHEMA, RAW_EXPORT_COLUMNS, WIDE_COLUMNS
from deskhouse.streaming.wide_refresh import IncrementalWarehouse

CREATED = "2025-01-03 10:00:00"


def apply(spark, store, batch_id, tickets):
    """One file of made-up tickets: (number, initiator, department)."""
    header_of = {fact: head for head, fact in HEADER_TO_FACT}
    name = f"{batch_id}.csv"
    listing = spark.createDataFrame([(name, batch_id, dt.datetime(2025, 2, 1 + batch_id), [h for h, _ in HEADER_TO_FACT], False)], LISTING_SCHEMA)
    rows = spark.createDataFrame(tickets, "number string, initiator string, initiators_department string")
    given = {"creation_date": F.lit(CREATED), "weeks_closed_ago": F.lit("1"), **{c: F.col(c) for c in rows.columns}}
    cells = {"source_file": F.lit(name), **{header_of[c]: column for c, column in given.items()}}
    lines = rows.select(*[cells.get(c, F.lit("")).alias(c) for c in RAW_EXPORT_COLUMNS])
    store.apply_batch(spark, listing, lines, batch_id)


def rows_of(df):
    return sorted(map(repr, df.select(*WIDE_COLUMNS).collect()))


def test_an_added_role_row_changes_earlier_tickets(spark, scratch):
    store = IncrementalWarehouse(scratch)
    batches = [[("1", "Анна", "A"), ("2", "Борис", "A"), ("", "Анна", "A")], [("3", "Анна", "B"), ("3", "Анна", "B")], [("4", "Борис", "A"), ("", "", "")]]
    for batch_id, tickets in enumerate(batches):
        apply(spark, store, batch_id, tickets)
        fact = store._fact_rows(spark, batch_id)
        assert fact.count() == sum(map(len, batches[: batch_id + 1]))
        assert rows_of(store.wide.read(spark)) == rows_of(warehouse.combined_requests(warehouse.build_warehouse(fact)))
    departments = store.wide.read(spark).where("request_number = 1").select("initiators_department").collect()
    assert sorted(r[0] for r in departments) == ["A", "B"]


def test_named_tickets_need_no_second_look_at_the_roles(spark, scratch):
    store = IncrementalWarehouse(scratch)
    apply(spark, store, 0, [("1", "Анна", "A"), ("2", "", "A")])
    fact, tables = store._fact_rows(spark, 0), store.tables(spark, 0)
    tables["request_co_executors"] = warehouse.build_co_executor_bridge(fact)
    tables["requests"] = warehouse.build_named_requests(fact, tables)
    plan = warehouse.combined_requests(tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [initiator_id") == plan.count("Relation [responsible_id") == 1
