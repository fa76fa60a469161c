"""Current ticket state, history, reopenings and transitions on rows built by
the test (tickets and files are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from deskhouse.operators import state
from deskhouse.operators.upsert import TicketStateTable
from deskhouse.schemas import FACT_SCHEMA

A1 = dt.datetime(2025, 1, 1)
A2 = dt.datetime(2025, 1, 2)
A3 = dt.datetime(2025, 1, 3)
C = dt.datetime(2024, 12, 30, 10, 0)
Z = dt.datetime(2024, 12, 31, 10, 0)


def rows(spark, data):
    schema = T.StructType(list(FACT_SCHEMA.fields) + [T.StructField("source_file", T.StringType()), T.StructField("arrived_at", T.TimestampNTZType())])
    full = [(n, None, resp, None, C, closed, None, status, "g", None, None, None, None, True, None, f, a) for n, resp, closed, status, f, a in data]
    return spark.createDataFrame(full, schema)


DATA = [
    (1, "Борис", None, "Открыта", "f1.csv", A1),
    (1, "Борис", Z, "Завершена", "f2.csv", A2),
    (1, "Борис", None, "Открыта", "f3.csv", A3),
    (1, "Борис", None, "Открыта", "f3.csv", A3),
    (2, "Ева", Z, "Завершена", "f1.csv", A1),
    (2, "Ева", Z, "Завершена", "f0.csv", A1),
    (None, "Ева", Z, "Завершена", "f3.csv", A3),
]


def test_latest_state(spark):
    got = {r["number"]: r for r in state.latest_ticket_state(rows(spark, DATA)).collect()}
    assert set(got) == {1, 2}
    assert got[1]["source_file"] == "f3.csv" and got[1]["export_count"] == 3 and got[1]["closing_date"] is None
    assert got[2]["source_file"] == "f1.csv" and got[2]["export_count"] == 2


def test_current_state_carries_no_second_copy_of_a_row(spark):
    current = state.latest_ticket_state(rows(spark, DATA))
    assert "max_by" not in current._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["number"] for r in current.collect()) == [1, 2]


def test_history_reopen_and_transitions(spark):
    h = state.ticket_state_history(rows(spark, DATA))
    hist = sorted((r["number"], r["valid_from"], r["valid_to"], r["is_current"], r["status"]) for r in h.collect())
    assert hist == [
        (1, A1, A2, False, "Открыта"),
        (1, A2, A3, False, "Завершена"),
        (1, A3, None, True, "Открыта"),
        (2, A1, None, True, "Завершена"),
    ]
    reopened = state.reopened_tickets(h).collect()
    assert [(r["number"], r["first_reopened_at"], r["reopen_count"], r["last_closing_date"]) for r in reopened] == [(1, A3, 1, Z)]
    trans = sorted((r["from_status"], r["to_status"], r["transitions"], r["tickets"]) for r in state.status_transitions(h).collect())
    assert trans == [("Завершена", "Открыта", 1, 1), ("Открыта", "Завершена", 1, 1)]


def test_states_of_one_file_follow_closing_date(spark):
    """Of two states in one file the closed one is the later, whatever the statuses' order."""
    two = rows(spark, [(7, "Ева", None, "Открыта", "f1.csv", A1), (7, "Ева", Z, "Завершена", "f1.csv", A1)])
    history = state.ticket_state_history(two)
    got = sorted((r["position"], r["status"], r["valid_from"], r["valid_to"], r["is_current"]) for r in history.collect())
    assert got == [(1, "Открыта", A1, A1, False), (2, "Завершена", A1, None, True)]
    assert state.latest_ticket_state(two).first()["status"] == "Завершена"
    assert [tuple(r) for r in state.status_transitions(history).collect()] == [("Открыта", "Завершена", 1, 1)]
    assert state.reopened_tickets(history).count() == 0


def test_upsert_in_any_order_equals_full_state(spark, scratch):
    full = {r["number"]: tuple(r) for r in state.latest_ticket_state(rows(spark, DATA)).collect()}
    table = TicketStateTable(scratch)
    for batch in ([DATA[2], DATA[3]], [DATA[0], DATA[4]], [DATA[1], DATA[5], DATA[6]]):
        table.upsert(spark, rows(spark, batch))
    assert table.merged.latest(spark) is not None  # changes were merged on the way
    assert table.upsert(spark, rows(spark, DATA)) is None
    assert table.read(spark, 0).count() == 1
    got = {r["number"]: tuple(r) for r in table.read(spark).collect()}
    assert got == full
