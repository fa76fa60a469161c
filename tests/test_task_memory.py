"""Steps over values that hardly repeat hold them by shuffle partition, never those
of a whole file part, and what a batch reads several times is worked out once."""

import datetime

from pyspark.sql import functions as F

from deskhouse.operators import graph, quality, shipping, state, warehouse
from deskhouse.plans import analytics_jobs, inputs, warehouse_jobs
from deskhouse.schemas import FACT_SCHEMA, WIDE_SCHEMA
from deskhouse.sources import tables
from deskhouse.streaming.inbox_stream import judge_batch
from deskhouse.streaming.wide_refresh import WideTable


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_counts_are_not_taken_before_the_shuffle(spark):
    rows = spark.createDataFrame([("ab 1", 1, 2024), ("AB1", 1, 2024), ("AB1", None, 2024), (" ", 1, 2024)], "container_number string, month int, year int")
    counts = shipping.container_monthly_counts(rows)
    assert "Aggregate" not in plan(counts).rpartition("Exchange")[2]
    assert {tuple(r) for r in counts.collect()} == {("AB1", 2024, 1, 2), ("AB1", 2024, None, 1)}


def test_primary_keys_are_not_counted_before_the_shuffle(spark):
    keys = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id long")
    found = quality.check_primary_key(keys, "t", ["id"])
    assert "Aggregate" not in plan(found).rpartition("Exchange")[2]
    assert {tuple(r) for r in found.collect()} == {("t", "2", 2), ("t", "NULL", 1)}


def test_only_values_without_a_parent_are_counted(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "ref long")
    parent = spark.createDataFrame([(1,), (1,), (3,), (None,)], "id long")
    found = quality.check_foreign_key(child, "c", "ref", parent, "id")
    assert "Aggregate" not in plan(found).partition("LeftAnti")[2]
    assert [tuple(r) for r in found.collect()] == [("c", "ref", 2, 2)]


def test_a_batch_cleans_its_lines_once(spark, sf001):
    listing = tables.read_export_listing(spark, sf001)
    verdicts, rows = judge_batch(listing, tables.read_export_rows(spark, sf001), None)
    assert rows.count() == verdicts.where("accepted").agg(F.sum("row_count")).first()[0]
    assert not [f for f in rows.inputFiles() if "ticket_export" in f]
    verdicts.unpersist()


def test_a_part_of_the_wide_table_is_written_as_one_file(spark, scratch):
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in WIDE_SCHEMA.fields if f.name != "request_number"]
    rows = spark.range(64).repartition(8).select(F.col("id").alias("request_number"), *others)
    table = WideTable(scratch, buckets=1)
    table.update(spark, 0, rows.select(F.col("request_number").alias("number"), "creation_date"), rows)
    stored = table.read(spark)
    assert stored.count() == 64
    assert len(stored.inputFiles()) == 1


def test_the_current_state_shuffles_rows_once(spark):
    day, other = datetime.datetime(2025, 1, 1), datetime.datetime(2025, 1, 2)
    lines = [(1, "new", day, "a.csv"), (1, "new", day, "a.csv"), (1, "done", other, "b.csv"), (2, None, day, "a.csv"), (None, "new", day, "a.csv")]
    rows = spark.createDataFrame(lines, "number long, status string, arrived_at timestamp_ntz, source_file string")
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields if f.name not in rows.columns]
    found = state.latest_ticket_state(rows.select("*", *others))
    assert plan(found).count("Exchange") == 1
    assert {tuple(r) for r in found.select("number", "status", "source_file", "export_count").collect()} == {(1, "done", "b.csv", 2), (2, None, "a.csv", 1)}


def test_wide_rows_get_the_names_of_small_tables_last(spark, sf001):
    fact = inputs.fact(spark, sf001)
    wide = warehouse.combined_requests(warehouse.build_warehouse(fact))
    joins = [line for line in wide._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert [name in join for name, join in zip(("tag_id", "group_id", "status_id"), joins)] == [True] * 3


def test_the_sorted_table_stores_its_rows_once(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(inputs, "stored_combined", None)
    stored = warehouse_jobs.write_sorted_wide_table(spark, sf001, scratch)
    assert stored.count() == inputs.combined(spark, sf001).count()


def test_people_and_links_are_read_from_stored_teams(spark, sf001, monkeypatch):
    taken = []
    find = graph.components_of_groups
    monkeypatch.setattr(graph, "components_of_groups", lambda teams, *names: taken.append(teams) or find(teams, *names))
    assert analytics_jobs.collaboration_components(spark, sf001).count() == taken[0].select("person").distinct().count()
    assert not [f for f in taken[0].inputFiles() if "ticket_export" in f]
