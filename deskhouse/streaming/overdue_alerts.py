"""Alerts for overdue tickets, raised while export files stream in.

A ticket is reported once: at the first file, in order of arrival, that shows it
overdue.  What was reported is kept by ticket number, so that later files neither
repeat nor withdraw an alert.  Each batch adds its own alerts and the names of its
files in one commit; nothing written before is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhouse.functions.rules import is_overdue
from deskhouse.sources.versioned import VersionedTable
from deskhouse.streaming.inbox_stream import _run, judge_batch, listing_stream

ALERT_COLUMNS = ("number", "source_file", "arrived_at", "still_open")


def first_overdue(rows: DataFrame) -> DataFrame:
    """For each ticket number with an overdue row, the first file that holds one (by
    arrival, then name), and whether the ticket is still open in an overdue row of it.

    ``rows`` are lines of accepted files with ``source_file`` and ``arrived_at``.  An
    open ticket is judged as of its file's arrival.  Rows without number or creation
    time are left out."""
    overdue = rows.where(F.col("number").isNotNull() & is_overdue(F.col("creation_date"), F.col("closing_date"), F.col("arrived_at")))
    files = overdue.groupBy("number", "arrived_at", "source_file").agg(F.max(F.col("closing_date").isNull()).alias("still_open"))
    first = files.groupBy("number").agg(F.min(F.struct("arrived_at", "source_file", "still_open")).alias("first"))
    return first.select("number", "first.*").select(*ALERT_COLUMNS)


class AlertTable:
    """All alerts so far, and the files that they were looked for in."""

    def __init__(self, root: str):
        self.table = VersionedTable(root)

    def read(self, spark: SparkSession, below: int | None = None) -> DataFrame | None:
        """One row per reported ticket; None before the first batch."""
        last = self.table.latest(spark, below)
        return None if last is None else self.table.read_all(spark, "alerts", last)

    def processed_files(self, spark: SparkSession, below: int) -> DataFrame | None:
        last = self.table.latest(spark, below)
        return None if last is None else self.table.read_all(spark, "files", last)

    def report(self, spark: SparkSession, batch_id: int, rows: DataFrame, files: DataFrame) -> None:
        """Add alerts for the tickets that ``rows`` show overdue and that no earlier
        batch has reported."""
        alerts, reported = first_overdue(rows), self.read(spark, below=batch_id)
        if reported is not None:
            alerts = alerts.join(reported.select("number"), "number", "left_anti")
        self.table.write(spark, batch_id, {"alerts": alerts.select(*ALERT_COLUMNS), "files": files.select("file_name")})


def overdue_alerts_stream(spark: SparkSession, landing_dir: str, lines: DataFrame | None, table: AlertTable, checkpoint: str) -> None:
    """Raise alerts for everything landed so far and stop.

    All that has landed since the last run is one batch, in which the first file by
    arrival counts.  So alerts name the first file of all as long as no file lands
    after a run that took later ones; one that does still reports new tickets."""

    def batch(batch_listing: DataFrame, batch_id: int) -> None:
        s = batch_listing.sparkSession
        verdicts, rows = judge_batch(batch_listing, lines, table.processed_files(s, below=batch_id))
        try:
            if not verdicts.isEmpty():
                table.report(s, batch_id, rows, verdicts)
        finally:
            verdicts.unpersist()

    _run(listing_stream(spark, landing_dir), checkpoint, batch)
