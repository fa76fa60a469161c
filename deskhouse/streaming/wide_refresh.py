"""Incremental refresh of the warehouse and the wide ticket table.

Each batch of newly arrived files:

1. is judged and appended to the fact store as load ``batch_id``;
2. adds only the dimension names and role rows it brings (``batch_id``
   partitions; ids are content-derived, so they equal a full rebuild);
3. finds the affected ticket numbers: its own numbers plus every earlier
   ticket sharing a role key (person, creation, closing) with a role row that
   it adds, since this row can add a match to such a ticket;
4. recomputes the wide rows of the affected numbers only, from their fact
   rows and the full dimension and role tables;
5. rewrites only the parts of the wide table (by creation month and hash of
   the number) that hold rows of affected numbers, recording the current folder
   of each part in a versioned manifest.

Everything a batch writes is keyed by ``batch_id`` and reads only what
earlier batches committed, so a replayed batch reproduces its own output.  It
goes to fresh folders; nothing already written is replaced.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhouse.functions.keys import name_key
from deskhouse.operators import reports, warehouse
from deskhouse.operators.ingest import inbox_files
from deskhouse.operators.loading import stage_and_judge
from deskhouse.operators.warehouse import ROLE_TABLES
from deskhouse.schemas import FACT_COLUMNS, NAME_DIMENSIONS, WIDE_COLUMNS, WIDE_SCHEMA
from deskhouse.session import run_folder
from deskhouse.sources.sinks import FactStore
from deskhouse.sources.versioned import VersionedTable
from deskhouse.streaming.inbox_stream import _run, listing_stream, new_files


class WideTable:
    """Wide ticket rows by creation month, each month in ``buckets`` hash buckets of
    request_number."""

    def __init__(self, root: str, buckets: int = 4):
        self.root = root
        self.buckets = buckets
        self.manifest = VersionedTable(os.path.join(root, "manifest"))

    def part_of(self, number: str) -> F.Column:
        """Name of the part that a row with ``creation_date`` belongs to."""
        month = F.coalesce(F.date_format("creation_date", "yyyy-MM"), F.lit("none"))
        return F.concat_ws("_", month, F.pmod(F.xxhash64(number), F.lit(self.buckets)).cast("string"))

    def _entries(self, spark: SparkSession, seq: int | None) -> list[tuple[str, str]]:
        df = self.manifest.read(spark, "parts", seq)
        return [] if df is None else [(r["part"], r["path"]) for r in df.collect()]

    def read(self, spark: SparkSession, seq: int | None = None, created: tuple[_dt.datetime, _dt.datetime] | None = None) -> DataFrame:
        """The table's rows.  With ``created``, a first time and an end, only the
        months that hold tickets created between them are read."""
        entries = self._entries(spark, seq)
        if created is not None:
            first, last = (f"{t:%Y-%m}" for t in created)
            entries = [(part, p) for part, p in entries if first <= part.rsplit("_", 1)[0] <= last]
        paths = [p for _, p in entries]
        if not paths:
            return spark.createDataFrame([], WIDE_SCHEMA)
        return spark.read.schema(WIDE_SCHEMA).parquet(*paths).select(*WIDE_COLUMNS)

    def update(self, spark: SparkSession, seq: int, affected: DataFrame, rows: DataFrame) -> None:
        """Replace the rows of the ``affected`` numbers by ``rows``, rewriting
        only the parts they fall in (manifest version ``seq``).  ``affected`` has
        the number and creation_date of every ticket row, old and new."""
        base = self.manifest.latest(spark, below=seq)
        entries = dict(self._entries(spark, base)) if base is not None else {}
        touched = sorted(r["part"] for r in affected.select(self.part_of("number").alias("part")).distinct().collect())
        kept_paths = [entries[b] for b in touched if b in entries]
        new_rows = rows.select(*WIDE_COLUMNS)
        if kept_paths:
            old = spark.read.schema(WIDE_SCHEMA).parquet(*kept_paths)
            a = affected.select(F.col("number").alias("_n")).distinct()
            old = old.join(a, old["request_number"].eqNullSafe(a["_n"]), "left_anti")
            new_rows = old.select(*WIDE_COLUMNS).unionByName(new_rows)
        out = os.path.join(self.root, "data", str(seq), uuid.uuid4().hex)
        # a part's rows meet in few tasks, so that a batch writes few files and not one for each task and part
        by_part = new_rows.withColumn("part", self.part_of("request_number")).hint("rebalance", "part")
        by_part.write.mode("errorifexists").partitionBy("part").parquet(out)
        for b in touched:
            entries[b] = os.path.join(out, f"part={b}")
        manifest_df = spark.createDataFrame(sorted(entries.items()), "part string, path string")
        self.manifest.write(spark, seq, {"parts": manifest_df})


class IncrementalWarehouse:
    """Fact store, name dimensions, role tables and wide table kept current
    batch by batch."""

    def __init__(self, root: str, buckets: int = 4):
        self.root = root
        self.fact = FactStore(os.path.join(root, "fact"))
        self.dims = VersionedTable(os.path.join(root, "dimensions"))
        self.roles = {name: VersionedTable(os.path.join(root, name)) for name in ROLE_TABLES}
        self.wide = WideTable(os.path.join(root, "wide"), buckets)

    def _fact_rows(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Committed fact rows of loads up to ``batch_id``."""
        return self.fact.read_rows(spark, up_to=batch_id).select(*FACT_COLUMNS)

    def apply_batch(self, spark: SparkSession, batch_listing: DataFrame, lines: DataFrame | None, batch_id: int) -> None:
        manifest = self.fact.manifest(spark)
        seen = None if manifest is None else manifest.where(F.col("load_id").cast("int") < batch_id)
        listing, file_lines = new_files(batch_listing, lines, seen)
        if inbox_files(listing).isEmpty():
            return
        attempt, verdicts = stage_and_judge(spark, listing, file_lines, self.fact, str(batch_id))
        verdicts.persist(StorageLevel.MEMORY_AND_DISK)  # a row per file, written as rejects and as manifest
        try:
            self.fact.commit(str(batch_id), attempt, verdicts)
        finally:
            verdicts.unpersist()
        new = self.fact.read_rows(spark, only=batch_id).select(*FACT_COLUMNS)
        old = self._fact_rows(spark, batch_id - 1)
        self._append_dimensions(spark, new, batch_id)
        self._append_roles(spark, new, batch_id)
        affected = self._affected_numbers(spark, old, new, batch_id)
        self._refresh_wide(spark, old, new, affected, batch_id)

    def _append_dimensions(self, spark: SparkSession, new: DataFrame, batch_id: int) -> None:
        names = warehouse.build_name_dimensions(new)
        old = self.dims.read_all(spark, "rows", batch_id - 1)
        if old is not None:
            names = names.join(old.select("dimension", "name"), ["dimension", "name"], "left_anti")
        self.dims.write(spark, batch_id, {"rows": names})

    def _append_roles(self, spark: SparkSession, new: DataFrame, batch_id: int) -> None:
        for name, (person, dept, id_col) in ROLE_TABLES.items():
            rows = warehouse.build_role_table(new, person, dept, id_col)
            old = self.roles[name].read_all(spark, "rows", batch_id - 1)
            if old is not None:
                rows = rows.join(old.select(id_col), id_col, "left_anti")
            self.roles[name].write(spark, batch_id, {"rows": rows})

    def _affected_numbers(self, spark: SparkSession, old: DataFrame, new: DataFrame, batch_id: int) -> DataFrame:
        """The batch's own numbers and those of ``old`` rows that one of its new role
        rows matches.  Both roles are looked up in one pass over the old rows."""
        # roles match on equal creation times, so older files outside the batch's range are skipped
        first, last = new.agg(F.min("creation_date"), F.max("creation_date")).first()
        if first is not None:
            created = F.col("creation_date")
            old = old.where((created >= F.lit(first).cast("timestamp_ntz")) & (created <= F.lit(last).cast("timestamp_ntz")))
        people = [F.struct(F.lit(name).alias("role"), name_key(F.col(person)).alias("person")) for name, (person, _, _) in ROLE_TABLES.items()]
        cand = old.select("number", "creation_date", "closing_date", F.inline(F.array(*people)))
        added = None
        for name, table in self.roles.items():
            rows = table.read_all(spark, "rows", batch_id, after=batch_id - 1).select(
                F.lit(name).alias("_role"), F.col("people_id").alias("_p"), F.col("creation_date").alias("_c"), F.col("closing_date").alias("_z")
            )
            added = rows if added is None else added.unionByName(rows)
        hit = cand.join(
            added,
            (cand["role"] == added["_role"]) & (cand["person"] == added["_p"])
            & (cand["creation_date"] == added["_c"]) & cand["closing_date"].eqNullSafe(added["_z"]),
            "left_semi",
        )
        return new.select("number").unionByName(hit.select("number")).distinct()

    def tables(self, spark: SparkSession, batch_id: int) -> dict[str, DataFrame]:
        dims = self.dims.read_all(spark, "rows", batch_id)
        t = {name: warehouse.dimension_table(dims, name) for name in NAME_DIMENSIONS}
        for name in ROLE_TABLES:
            t[name] = self.roles[name].read_all(spark, "rows", batch_id)
        return t

    def _refresh_wide(self, spark: SparkSession, old: DataFrame, new: DataFrame, affected: DataFrame, batch_id: int) -> None:
        a = affected.select(F.col("number").alias("_n"))
        # stored, since the tickets, the bridge and the table's parts are all derived from these rows
        path = run_folder(spark, "affected_rows")
        earlier = old.join(a, old["number"].eqNullSafe(a["_n"]), "left_semi")
        new.unionByName(earlier).write.mode("errorifexists").parquet(path)
        fact_a = spark.read.parquet(path)
        t = self.tables(spark, batch_id)
        t["requests"] = warehouse.build_named_requests(fact_a, t)
        t["request_co_executors"] = warehouse.build_co_executor_bridge(fact_a)
        self.wide.update(spark, batch_id, fact_a.select("number", "creation_date"), warehouse.combined_requests(t))


def report_from_wide_table(spark: SparkSession, store: IncrementalWarehouse, as_of: _dt.datetime, mode: str = "calendar") -> DataFrame:
    """The weekly report at ``as_of`` from the kept wide table, of which it reads
    only the months that the report can show."""
    first, end = reports.report_creation_times(as_of, mode)
    wide = store.wide.read(spark, created=(first, max(first, end - _dt.timedelta(microseconds=1))))
    return reports.request_summary(wide, as_of, mode)


def refresh_stream(spark: SparkSession, landing_dir: str, lines: DataFrame | None, store: IncrementalWarehouse, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Run the incremental refresh over everything landed so far and stop."""

    def batch(batch_listing: DataFrame, batch_id: int) -> None:
        store.apply_batch(batch_listing.sparkSession, batch_listing, lines, batch_id)

    _run(listing_stream(spark, landing_dir, max_files_per_trigger), checkpoint, batch)
