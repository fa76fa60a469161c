"""Warehouse jobs: dimensions, role tables, tickets, bridge, checks, snapshot."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhouse.operators import catalog, quality, warehouse
from deskhouse.plans import inputs
from deskhouse.schemas import WAREHOUSE_KEYS, WAREHOUSE_TABLES, WIDE_COLUMNS
from deskhouse.session import run_folder
from deskhouse.sources import tables as table_io
from deskhouse.sources.sinks import read_sorted_table, write_sorted_table
from deskhouse.sources.versioned import VersionedTable


def build_name_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(dimension, name, id) for the five name dimensions; each dimension is
    also written as its own table in a run folder."""
    dims = warehouse.build_name_dimensions(inputs.fact(spark, tables_dir))
    root = run_folder(spark, "build_name_dimensions")
    dims.write.mode("errorifexists").partitionBy("dimension").parquet(root)
    return spark.read.parquet(root).select("dimension", "name", "id")


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(people_name, people_id) for every distinct person name of the fact."""
    people = warehouse.name_rows(inputs.fact(spark, tables_dir)).where(F.col("dimension") == "people")
    distinct = people.select(F.col("name").alias("people_name")).distinct()
    return warehouse.settle_equal_ids(warehouse.assign_surrogate_keys(distinct, ["people_name"], "people_id"), ["people_name"], "people_id")


def _written(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    path = run_folder(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def build_initiators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The initiator role table, written and read back."""
    return _written(spark, "build_initiators", warehouse.build_settled_roles(inputs.fact(spark, tables_dir))[0])


def build_responsibles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The responsible role table, written and read back."""
    return _written(spark, "build_responsibles", warehouse.build_settled_roles(inputs.fact(spark, tables_dir))[1])


def build_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ticket table, written and read back."""
    t = inputs.staged_warehouse_tables(spark, inputs.stored_fact(spark, tables_dir))
    return _written(spark, "build_requests", t["requests"])


def build_co_executor_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ticket-to-co-executor bridge, written and read back."""
    return _written(spark, "build_co_executor_bridge", warehouse.build_co_executor_bridge(inputs.fact(spark, tables_dir)))


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_primary_keys(inputs.warehouse_tables(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_foreign_keys(inputs.warehouse_tables(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = inputs.warehouse_tables(spark, tables_dir)
    return quality.check_not_nulls(t, warehouse.combined_requests(t))


def publish_snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the nine tables as a new snapshot under ``root``, check the
    written copy and mark it current only when every check is empty.

    Layout: ``root/snapshots/<id>/<table>`` and ``root/current``, a versioned
    one-row table naming the published snapshot; a new version is committed
    only on success, so a failed or interrupted run leaves the previous
    snapshot current.  Returns one row per table: table_name, row_count,
    violations, published.
    """
    snap_id = uuid.uuid4().hex
    snap = os.path.join(root, "snapshots", snap_id)
    for name in WAREHOUSE_TABLES:
        tables[name].write.mode("errorifexists").parquet(os.path.join(snap, name))
    written = {name: spark.read.parquet(os.path.join(snap, name)) for name in WAREHOUSE_TABLES}
    pk = quality.check_primary_keys(written).groupBy("table_name").agg(F.count(F.lit(1)).alias("v"))
    fk = quality.check_foreign_keys(written).groupBy(F.col("child_table").alias("table_name")).agg(F.count(F.lit(1)).alias("v"))
    per_table = None
    for name, (keys, required) in WAREHOUSE_KEYS.items():
        cols = list(keys) + list(required)
        stats = written[name].agg(
            F.count(F.lit(1)).alias("row_count"),
            sum((F.count_if(F.col(c).isNull()) > 0).cast("bigint") for c in cols).alias("v"),
        ).select(F.lit(name).alias("table_name"), "row_count", "v")
        per_table = stats if per_table is None else per_table.unionByName(stats)
    counts = per_table.select("table_name", "row_count")
    nn = per_table.select("table_name", "v")
    violations = pk.unionByName(fk).unionByName(nn).groupBy("table_name").agg(F.sum("v").alias("violations"))
    report = counts.join(violations, "table_name", "left").select(
        "table_name", "row_count", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")
    )
    report.write.mode("errorifexists").parquet(os.path.join(root, "reports", snap_id))
    report = spark.read.parquet(os.path.join(root, "reports", snap_id))
    clean = report.agg(F.max("violations").alias("m")).first()["m"] == 0
    if clean:
        pointer = VersionedTable(os.path.join(root, "current"))
        latest = pointer.latest(spark)
        seq = 0 if latest is None else latest + 1
        pointer.write(spark, seq, {"snapshot": spark.createDataFrame([(snap_id,)], "snapshot string")})
    return report.withColumn("published", F.lit(bool(clean)))


def current_snapshot_folder(spark: SparkSession, root: str) -> str | None:
    """Where the published snapshot under ``root`` is, or None."""
    pointer = VersionedTable(os.path.join(root, "current")).read(spark, "snapshot")
    return None if pointer is None else os.path.join(root, "snapshots", pointer.first()["snapshot"])


def current_snapshot(spark: SparkSession, root: str) -> dict[str, DataFrame] | None:
    """The tables of the published snapshot under ``root``, or None."""
    snap = current_snapshot_folder(spark, root)
    if snap is None:
        return None
    return {name: spark.read.parquet(os.path.join(snap, name)) for name in WAREHOUSE_TABLES}


def build_ticket_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the warehouse from the fact as one snapshot, check it and
    publish it only when the checks pass.  In a kept ``root``, the earlier snapshot
    stays current otherwise."""
    root = root or run_folder(spark, "build_ticket_warehouse")
    return publish_snapshot(spark, inputs.staged_warehouse_tables(spark, inputs.stored_fact(spark, tables_dir)), root)


def load_current_warehouse(spark: SparkSession, tables_dir: str, database: str = "current_tickets", root: str | None = None) -> DataFrame:
    """Fill the named tables of ``database`` with the current state of each ticket and
    the ids of the repaired tag table, and return them joined, with ``tag_id``.

    The tables show a new snapshot once it has passed all key checks; a failed check
    is an error and leaves them as they were."""
    root = root or run_folder(spark, "load_current_warehouse")
    state = inputs.materialize(spark, inputs.latest_state(spark, tables_dir), "current_state")
    report = publish_snapshot(spark, warehouse.build_current_warehouse(state, repaired_tags(spark, tables_dir)[0]), root)
    if not report.first()["published"]:
        raise ValueError(f"key rules broken in: {[r.table_name for r in report.where('violations > 0').collect()]}")
    catalog.create_warehouse_tables(spark, database, os.path.join(root, "empty"))
    named = catalog.point_tables_to(spark, database, current_snapshot_folder(spark, root))
    return warehouse.combined_requests(named, keep=("tag_id",))


def write_sorted_wide_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The wide rows stored range-partitioned and sorted by initiator; a kept ``root``
    gets a new version."""
    root = root or os.path.join(run_folder(spark, "write_sorted_wide_table"), "combined_requests")
    write_sorted_table(inputs.combined(spark, tables_dir), root, "initiator", then_by=("request_number",))
    return read_sorted_table(spark, root).select(*WIDE_COLUMNS)


def find_duplicate_tag_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.find_duplicate_names(table_io.read_tag_catalog(spark, tables_dir), "tag_name")


def repaired_tags(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return quality.dedupe_keep_max_id(table_io.read_tag_catalog(spark, tables_dir), "tag_name", "tag_id")


def repair_duplicate_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repaired tag dimension (written as a new snapshot with the removed
    rows beside it) read back."""
    kept, removed = repaired_tags(spark, tables_dir)
    root = run_folder(spark, "repair_duplicate_tags")
    kept.write.mode("errorifexists").parquet(os.path.join(root, "tag"))
    removed.write.mode("errorifexists").parquet(os.path.join(root, "tag_removed"))
    return spark.read.parquet(os.path.join(root, "tag")).select("tag_id", "tag_name")
