"""A current-state ticket table keyed by number, upserted batch by batch.

Each upsert adds one version that holds only the tickets of its own files, each
with its state as of these files, and the files' names.  Readers merge what all
versions say about a ticket.  Once the changes hold as many rows as the last
merged copy, a new copy is written, so that a table of n rows costs a small
multiple of n in all, and a batch writes in proportion to itself.

Both parts are :class:`~deskhouse.sources.versioned.VersionedTable`: a crash leaves
the last committed version intact, and a replayed batch adds an equal attempt.

Merging keeps, per number, the row with the latest (arrived_at, source_file),
so an older or replayed file never overwrites a newer one, and adds the
per-file export counts; files already processed are dropped first, which
keeps counts exact under replays and reruns.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhouse.operators.state import arrival_order, latest_ticket_state
from deskhouse.schemas import STATE_COLUMNS
from deskhouse.sources.versioned import VersionedTable

#: Versions that readers merge at most, however few rows they hold.
MOST_CHANGES = 100


class TicketStateTable:
    def __init__(self, root: str):
        self.changes = VersionedTable(os.path.join(root, "changes"))
        self.merged = VersionedTable(os.path.join(root, "merged"))

    def latest(self, spark: SparkSession, below: int | None = None) -> int | None:
        """Highest version, or the highest below ``below``."""
        return self.changes.latest(spark, below)

    def read(self, spark: SparkSession, seq: int | None = None, numbers: DataFrame | None = None) -> DataFrame | None:
        """The table as of version ``seq`` (default: the latest), or only its tickets
        with one of ``numbers``; None if there is no version yet."""
        seq = self.latest(spark) if seq is None else seq
        if seq is None:
            return None
        copy = self.merged.latest(spark, below=seq + 1)
        changes = self.changes.paths(spark, "state", seq, -1 if copy is None else copy)
        parts = [spark.read.parquet(*changes)] if changes else []
        if copy is not None:
            parts.append(self.merged.read(spark, "state", copy))
        if numbers is not None:
            parts = [p.join(numbers.select("number"), "number", "left_semi") for p in parts]
        alone = len(changes) + (copy is not None) == 1
        return parts[0].select(*STATE_COLUMNS) if alone else merge_states(*parts)

    def processed_files(self, spark: SparkSession, seq: int) -> DataFrame | None:
        """Names of the files of all versions up to ``seq``."""
        return self.changes.read_all(spark, "files", seq)

    def upsert_rows(self, spark: SparkSession, rows: DataFrame, files: DataFrame, seq: int | None = None) -> int | None:
        """Merge accepted ``rows`` (fact columns + source_file + arrived_at)
        of the judged ``files`` (``file_name`` column) into version ``seq``
        (default: latest + 1), based on the latest version below ``seq``.

        Returns the version written, or None when every file was processed before."""
        if seq is None:
            latest = self.latest(spark)
            seq = 0 if latest is None else latest + 1
        base = self.latest(spark, below=seq)
        new_files = files.select("file_name").distinct()
        if base is not None:
            new_files = new_files.join(self.processed_files(spark, base), "file_name", "left_anti")
        if new_files.isEmpty():
            return None
        fresh = rows.join(new_files.withColumnRenamed("file_name", "source_file"), "source_file", "left_semi")
        self.changes.write(spark, seq, {"state": latest_ticket_state(fresh), "files": new_files})
        self._merge_changes(spark, seq)
        return seq

    def _merge_changes(self, spark: SparkSession, seq: int) -> None:
        copy = self.merged.latest(spark, below=seq + 1)
        since = self.changes.paths(spark, "state", seq, -1 if copy is None else copy)
        if len(since) < 2:
            return
        held = 0 if copy is None else self.merged.read(spark, "state", copy).count()
        if len(since) >= MOST_CHANGES or spark.read.parquet(*since).count() >= held:
            self.merged.write(spark, seq, {"state": self.read(spark, seq)})

    def upsert(self, spark: SparkSession, rows: DataFrame, files: DataFrame | None = None) -> int | None:
        """Upsert accepted rows; ``files`` defaults to the rows' source files."""
        if files is None:
            files = rows.select(F.col("source_file").alias("file_name")).distinct()
        return self.upsert_rows(spark, rows, files)


def merge_states(*parts: DataFrame) -> DataFrame:
    """Per number, the row with the latest (arrived_at, source_file) of all
    parts, with export counts added (the parts stem from different files)."""
    every = reduce(DataFrame.unionByName, [p.select(*STATE_COLUMNS) for p in parts])
    agg = every.groupBy("number").agg(
        F.max(arrival_order()).alias("_s"), F.sum("export_count").cast("bigint").alias("export_count")
    )
    cols = [F.col("number")] + [F.col(f"_s.{c}").alias(c) for c in STATE_COLUMNS[1:-1]] + [F.col("export_count")]
    return agg.select(*cols)
