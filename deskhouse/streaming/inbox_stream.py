"""Incremental ingestion of export files with Structured Streaming.

The stream source is the landing area of the inbox listing: each landed
Parquet file carries listing rows (file_name, file_id, arrived_at, header,
has_bom) of newly arrived export files and ``lines_path``, the folder
holding those files' raw lines.  Each micro-batch reads only the folders its
own files name, so its cost follows the batch, not the history.  (A caller
may instead pass one raw-lines DataFrame for all batches.)

Each micro-batch (``foreachBatch``):

1. drops files whose name an earlier batch already judged (a name seen
   before is never loaded again; a late duplicate file is ignored);
2. judges every new file alone with the batch rules (empty, missing column,
   bad value) and cleans the lines of accepted files;
3. writes the batch to its sinks keyed by ``batch_id``, each attempt to fresh
   folders of which readers use one, so that a replayed batch adds nothing.

The streaming checkpoint records which landed files were consumed, so stops
and restarts resume where they left off, and ``trigger(availableNow=True)``
processes whatever has landed and stops (doing nothing when nothing is new).
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskhouse import config
from deskhouse.operators import analytics, ingest
from deskhouse.operators.loading import stage_and_judge
from deskhouse.operators.upsert import TicketStateTable
from deskhouse.schemas import LISTING_SCHEMA, RAW_EXPORT_SCHEMA
from deskhouse.session import run_folder
from deskhouse.sources.sinks import FactStore
from deskhouse.sources.versioned import VersionedTable


LANDED_LISTING_SCHEMA = T.StructType(list(LISTING_SCHEMA.fields) + [T.StructField("lines_path", T.StringType())])


def listing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of landed listing rows."""
    reader = spark.readStream.schema(LANDED_LISTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def batch_lines(batch_listing: DataFrame) -> DataFrame:
    """Raw lines of the listed files, each file's from the folder that its own row
    names (a handful per batch, so their paths are collected)."""
    spark = batch_listing.sparkSession
    lines = spark.createDataFrame([], RAW_EXPORT_SCHEMA)
    for (path,) in batch_listing.select("lines_path").where("lines_path is not null").distinct().collect():
        names = batch_listing.where(F.col("lines_path") == path).select(F.col("file_name").alias("source_file"))
        folder = spark.read.schema(RAW_EXPORT_SCHEMA).parquet(path)
        lines = lines.unionByName(folder.join(names, "source_file", "left_semi"))
    return lines


def new_files(batch_listing: DataFrame, lines: DataFrame | None, seen_files: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(listing, raw lines) of the batch's files not judged before.  ``lines`` None reads the batch's own landed lines.  Of a file that landed more
    than once in the batch, only the first landing counts."""
    first = F.min_by(F.struct(*batch_listing.columns), F.struct("arrived_at", "file_id", *(c for c in batch_listing.columns if c == "lines_path")))
    landed = batch_listing.groupBy("file_name").agg(first.alias("first")).select("first.*")
    if lines is None:
        lines = batch_lines(landed)
    listing = landed.select(*[f.name for f in LISTING_SCHEMA.fields])
    if seen_files is not None:
        listing = listing.join(seen_files.select("file_name"), "file_name", "left_anti")
    names = listing.select(F.col("file_name").alias("_f"))
    return listing, lines.join(names, lines["source_file"] == names["_f"], "left_semi")


def judge_batch(batch_listing: DataFrame, lines: DataFrame | None, seen_files: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """(verdicts, accepted rows) of the batch's files not judged before.  The batch's lines
    are cleaned and written once; verdicts and rows are read from what was written."""
    spark = batch_listing.sparkSession
    listing, file_lines = new_files(batch_listing, lines, seen_files)
    path = run_folder(spark, "batch_cells")
    ingest.inbox_cells(file_lines).drop("overdue_text").write.mode("errorifexists").parquet(path)
    cells = spark.read.parquet(path)
    verdicts = ingest.file_verdicts(listing, file_lines, cells).persist(StorageLevel.MEMORY_AND_DISK)
    return verdicts, ingest.accepted_rows(listing, file_lines, verdicts, cells)


def _run(query_builder, checkpoint: str, batch_fn) -> None:
    q = query_builder.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch_fn).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def ingest_stream(spark: SparkSession, landing_dir: str, lines: DataFrame | None, store: FactStore, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Run the ingest stream over everything landed so far and stop."""

    def batch(batch_listing: DataFrame, batch_id: int) -> None:
        s, load_id = batch_listing.sparkSession, str(batch_id)
        manifest = store.manifest(s)
        seen = None if manifest is None else manifest.where(F.col("load_id").cast("string") != load_id)
        listing, file_lines = new_files(batch_listing, lines, seen)
        if not ingest.inbox_files(listing).isEmpty():
            attempt, verdicts = stage_and_judge(s, listing, file_lines, store, load_id)
            store.commit(load_id, attempt, verdicts)

    _run(listing_stream(spark, landing_dir, max_files_per_trigger), checkpoint, batch)


def merge_state_stream(spark: SparkSession, landing_dir: str, lines: DataFrame | None, table: TicketStateTable, checkpoint: str, max_files_per_trigger: int | None = None, on_merge=None) -> None:
    """Run the state-merge stream over everything landed so far and stop.

    Each batch's accepted rows are upserted into ``table`` as version
    ``batch_id``; ``on_merge(batch_id, previous, current)`` is called after each
    upsert with the states of the batch's tickets before and after it (for derived
    incremental tables)."""

    def batch(batch_listing: DataFrame, batch_id: int) -> None:
        s = batch_listing.sparkSession
        base = table.latest(s, below=batch_id)
        seen = table.processed_files(s, base) if base is not None else None
        verdicts, rows = judge_batch(batch_listing, lines, seen)
        try:
            seq = table.upsert_rows(s, rows, verdicts.select("file_name"), seq=batch_id)
            if seq is not None and on_merge is not None:
                touched = table.changes.read(s, "state", seq)
                on_merge(batch_id, None if base is None else table.read(s, base, touched), table.read(s, seq, touched))
        finally:
            verdicts.unpersist()

    _run(listing_stream(spark, landing_dir, max_files_per_trigger), checkpoint, batch)


def fan_out_stream(spark: SparkSession, landing_dir: str, lines: DataFrame | None, delivery, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Deliver each micro-batch's accepted rows to both sinks of a
    :class:`~deskhouse.sources.sinks.TwoSinkDelivery`, keyed by
    ``batch_id``; a batch is released (with its file names) only after both
    sinks succeed, a replayed batch adds no duplicates to either, and a file
    name released before is not delivered again."""

    def batch(batch_listing: DataFrame, batch_id: int) -> None:
        s = batch_listing.sparkSession
        if str(batch_id) in delivery.released(s):
            return
        verdicts, rows = judge_batch(batch_listing, lines, delivery.released_files(s, other_than=str(batch_id)))
        try:
            kept = rows.persist(StorageLevel.MEMORY_AND_DISK)
            if not kept.isEmpty():
                delivery.deliver(s, str(batch_id), kept, files=verdicts.select("file_name"))
            kept.unpersist()
        finally:
            verdicts.unpersist()

    _run(listing_stream(spark, landing_dir, max_files_per_trigger), checkpoint, batch)


class WeeklyVolumeTable:
    """Weekly intake counts per unit kept current by per-batch deltas.

    A batch changes the state of some ticket numbers; the counts of those
    tickets' old state rows are subtracted and those of their new rows
    added, so earlier weeks are corrected when a late or updated export
    moves a ticket between weeks or counts."""

    KEYS = ("week_start", "unit")
    MEASURES = ("created", "completed", "overdue", "still_open")

    def __init__(self, root: str, as_of=config.DEFAULT_AS_OF):
        self.table = VersionedTable(root)
        self.as_of = as_of

    def read(self, spark: SparkSession) -> DataFrame | None:
        return self.table.read(spark, "counts")

    def apply(self, spark: SparkSession, batch_id: int, previous: DataFrame | None, current: DataFrame) -> None:
        """``previous`` and ``current`` hold the batch's tickets."""
        parts = [analytics.weekly_ticket_volume_by_unit(current, self.as_of)]
        if previous is not None:
            old_part = analytics.weekly_ticket_volume_by_unit(previous, self.as_of)
            parts.append(old_part.select(*self.KEYS, *[(-F.col(m)).alias(m) for m in self.MEASURES]))
        base = self.table.latest(spark, below=batch_id)
        stored = self.table.read(spark, "counts", base) if base is not None else None
        if stored is not None:
            parts.append(stored)
        delta = parts[0]
        for p in parts[1:]:
            delta = delta.unionByName(p)
        summed = delta.groupBy(*self.KEYS).agg(*[F.sum(m).cast("bigint").alias(m) for m in self.MEASURES])
        self.table.write(spark, batch_id, {"counts": summed.where(F.col("created") != 0)})


def weekly_volume_stream(spark: SparkSession, landing_dir: str, lines: DataFrame | None, root: str, checkpoint: str, as_of=config.DEFAULT_AS_OF, max_files_per_trigger: int | None = None) -> WeeklyVolumeTable:
    """Run the state merge with the weekly counts maintained per batch."""
    state = TicketStateTable(os.path.join(root, "ticket_state"))
    weekly = WeeklyVolumeTable(os.path.join(root, "weekly_volume"), as_of)

    def on_merge(batch_id, previous, current):
        weekly.apply(current.sparkSession, batch_id, previous, current)

    merge_state_stream(spark, landing_dir, lines, state, checkpoint, max_files_per_trigger, on_merge)
    return weekly
