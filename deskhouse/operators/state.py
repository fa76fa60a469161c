"""Ticket state across successive exports: current state and change history.

A ticket is exported many times (open, then closed; late re-exports).  The
current state picks, per number, the row of the most recently arrived file
in a single aggregation keyed by number (partial aggregation first, so a
number repeated in many lines of one task is reduced before the shuffle).
The history walks each ticket's files in arrival order with windows
partitioned by number; both windows share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskhouse.schemas import FACT_COLUMNS, STATE_COLUMNS

#: What makes up a ticket's state, in the order that decides between differing rows of one file.
STATE_FIELDS = ("closing_date", "status", "responsible", "responsibles_department", "group_", "tag")


def arrival_order() -> Column:
    """Orders the rows of a ticket by arrival, then file name, then content, so that
    the greatest row is the same whatever order rows are read in.  It holds all columns
    but the number, so the greatest value is the row itself and no copy is carried along."""
    rest = [c for c in FACT_COLUMNS if c != "number" and c not in STATE_FIELDS]
    return F.struct("arrived_at", "source_file", *STATE_FIELDS, *rest)


def latest_ticket_state(rows: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-NULL number from the file with the latest arrival
    (ties: greatest file name, then greatest content), plus the number of distinct accepted files
    holding the number.

    A ticket's few file names are gathered rather than counted distinct, which would
    shuffle and sort the whole rows a second time.

    ``rows`` are cleaned lines of accepted files with ``source_file`` and
    ``arrived_at``.  Columns named in ``also`` are carried along from the chosen row."""
    keyed = rows.where(F.col("number").isNotNull())
    agg = keyed.groupBy("number").agg(
        F.max(F.struct(arrival_order().alias("row"), *also)).alias("_s"),
        F.size(F.collect_set("source_file")).cast("bigint").alias("export_count"),
    )
    state = [F.col(f"_s.row.{c}").alias(c) for c in STATE_COLUMNS[1:-1]]
    return agg.select("number", *state, *[F.col(f"_s.{c}").alias(c) for c in also], "export_count")


def _same_state(prefix_a: str, prefix_b: str):
    cond = None
    for f in STATE_FIELDS:
        part = F.col(f"{prefix_a}{f}").eqNullSafe(F.col(f"{prefix_b}{f}"))
        cond = part if cond is None else (cond & part)
    return cond


def ticket_state_history(rows: DataFrame) -> DataFrame:
    """One row per run of equal states of a ticket, files ordered by arrival
    then file name, with validity interval by arrival time.  ``position`` numbers
    a ticket's rows, since several states of one file have the same times; the last
    one is the ticket's current state."""
    states = (
        rows.where(F.col("number").isNotNull())
        .select("number", "arrived_at", "source_file", *STATE_FIELDS)
        .distinct()
    )
    order = ("arrived_at", "source_file", *[F.col(f).asc_nulls_first() for f in STATE_FIELDS])
    w = Window.partitionBy("number").orderBy(*order)
    with_prev = states.select(
        "*",
        *[F.lag(F.col(f)).over(w).alias(f"_prev_{f}") for f in STATE_FIELDS],
        F.row_number().over(w).alias("position"),
    )
    starts = with_prev.where((F.col("position") == 1) | ~_same_state("", "_prev_"))
    later = Window.partitionBy("number").orderBy("position")
    return starts.select(
        "number",
        F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(later).alias("valid_to"),
        F.lead("position").over(later).isNull().alias("is_current"),
        "status",
        *[f for f in STATE_FIELDS if f != "status"],
        "position",
    )


def reopened_tickets(history: DataFrame) -> DataFrame:
    """Tickets whose history shows an open row directly after a closed one."""
    w = Window.partitionBy("number").orderBy("position")
    prev_closed = F.lag(F.col("closing_date")).over(w)
    flagged = history.select(
        "number",
        "valid_from",
        "closing_date",
        (F.col("closing_date").isNull() & prev_closed.isNotNull()).alias("_reopen"),
    )
    agg = flagged.groupBy("number").agg(
        F.min(F.when(F.col("_reopen"), F.col("valid_from"))).alias("first_reopened_at"),
        F.count_if(F.col("_reopen")).alias("reopen_count"),
        F.max("closing_date").alias("last_closing_date"),
    )
    return agg.where(F.col("reopen_count") > 0)


def status_transitions(history: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive history rows of a ticket."""
    w = Window.partitionBy("number").orderBy("position")
    pairs = history.select(
        "number",
        F.lag(F.col("status")).over(w).alias("from_status"),
        F.col("status").alias("to_status"),
        F.lag(F.lit(1)).over(w).alias("_has_prev"),
    )
    changed = pairs.where(F.col("_has_prev").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changed.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("number").alias("tickets"),
    )
