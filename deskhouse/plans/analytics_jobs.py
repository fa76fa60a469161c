"""Analytics jobs over ticket state, the fact, shipping and company tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhouse import config
from deskhouse.functions import dates as D
from deskhouse.operators import analytics, catalog, companies, graph, ingest, ml, quality, shipping, state
from deskhouse.plans import inputs
from deskhouse.plans.warehouse_jobs import repaired_tags
from deskhouse.schemas import STATE_COLUMNS
from deskhouse.session import run_folder
from deskhouse.sources import tables as table_io


def latest_ticket_state(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Current state per ticket, upserted into a ticket table keyed by number
    and read back.  A table kept in ``root`` takes only files that it has not seen."""
    from deskhouse.operators.upsert import TicketStateTable

    table = TicketStateTable(root or os.path.join(run_folder(spark, "latest_ticket_state"), "ticket_state"))
    verdicts = inputs.file_verdicts(spark, tables_dir)
    table.upsert(spark, inputs.accepted_rows(spark, tables_dir, verdicts), verdicts.where("accepted").select("file_name"))
    return table.read(spark).select(*STATE_COLUMNS)


def ticket_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.history(spark, tables_dir).drop("position")


def reopened_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state.reopened_tickets(inputs.history(spark, tables_dir))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state.status_transitions(inputs.history(spark, tables_dir))


def status_distribution_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.status_distribution_by_group(inputs.latest_state(spark, tables_dir))


def weekly_ticket_volume_by_unit(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    return analytics.weekly_ticket_volume_by_unit(inputs.latest_state(spark, tables_dir), as_of)


def overdue_rate_rolling_4w(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    return analytics.overdue_rate_rolling_4w(weekly_ticket_volume_by_unit(spark, tables_dir, as_of))


def open_backlog_as_of(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    return analytics.open_backlog_as_of(inputs.latest_state(spark, tables_dir), as_of)


def resolution_time_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.resolution_time_by_type(
        inputs.materialize(spark, analytics.resolution_times(inputs.latest_state(spark, tables_dir)), "resolution_times")
    )


def resolution_time_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.resolution_time_percentiles_approx(inputs.latest_state(spark, tables_dir))


def responsible_workload(spark: SparkSession, tables_dir: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    return analytics.responsible_workload(inputs.latest_state(spark, tables_dir), as_of)


def peak_open_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each assignee's highest number of tickets open at once, for capacity planning."""
    return analytics.peak_open_tickets(inputs.latest_state(spark, tables_dir))


def department_handoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.department_handoffs(inputs.latest_state(spark, tables_dir))


def hourly_creation_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hourly_creation_heatmap(inputs.latest_state(spark, tables_dir))


def exported_vs_computed_overdue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.exported_vs_computed_overdue(inputs.latest_state(spark, tables_dir))


def people_activity_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.people_activity_monthly(inputs.latest_state(spark, tables_dir))


def tag_usage_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept, _ = repaired_tags(spark, tables_dir)
    return analytics.tag_usage_by_month(inputs.latest_state(spark, tables_dir), kept)


def distinct_people_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.distinct_people_approx(inputs.fact(spark, tables_dir))


def predict_exported_overdue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit model of the exported overdue flag; tickets whose number is
    divisible by 5 are held out and scored."""
    current = inputs.latest_state(spark, tables_dir, also=("overdue_text",))
    return ml.predict_exported_overdue(inputs.materialize(spark, current, "overdue_model"), (F.col("number") % 5) == 0)


def co_executor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets shared by each unordered pair of people in one team."""
    return analytics.co_executor_pairs(inputs.latest_state(spark, tables_dir))


def collaboration_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected clusters of people linked through shared ticket teams, which are stored
    since both the people and their links are taken from them."""
    teams = inputs.materialize(spark, analytics.ticket_teams(inputs.latest_state(spark, tables_dir)), "ticket_teams")
    comps = graph.components_of_groups(teams, "person", "number")
    return comps.select(F.col("node").alias("person"), F.col("component").alias("component_id"), "component_size")


def duplicate_ticket_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_ticket_numbers(inputs.accepted_rows(spark, tables_dir))


def role_department_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.role_department_conflicts(inputs.fact(spark, tables_dir))


def co_executor_name_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.co_executor_name_repeats(inputs.fact(spark, tables_dir))


def people_department_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.people_department_history(inputs.fact(spark, tables_dir))


def ticket_field_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.ticket_field_quality_report(inputs.materialize(spark, inputs.fact(spark, tables_dir), "field_quality"))


def late_arriving_rows(spark: SparkSession, tables_dir: str, min_days: int = 30) -> DataFrame:
    """Accepted rows that arrived at least ``min_days`` whole days after the
    ticket's creation, with the ticket's first arrival in any file."""
    rows = inputs.accepted_rows(spark, tables_dir).where(F.col("number").isNotNull())
    rows = inputs.materialize(spark, rows.select("number", "source_file", "creation_date", "arrived_at"), "late_arriving_rows")
    first = rows.groupBy("number").agg(F.min("arrived_at").alias("first_arrival"))
    lag = D.whole_days_between(F.col("creation_date"), F.col("arrived_at"))
    late = (
        rows.where(F.col("creation_date").isNotNull())
        .select("number", "source_file", "creation_date", "arrived_at", lag.alias("lag_days"))
        .where(F.col("lag_days") >= min_days)
        .distinct()
    )
    return late.join(first, "number").select("number", "source_file", "creation_date", "arrived_at", "lag_days", "first_arrival")


def ticket_export_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per inbox file: lines, distinct readable numbers, acceptance and the
    creation-time range it carries."""
    from deskhouse.operators import ingest

    listing, rows = inputs.inbox(spark, tables_dir)
    verdicts = ingest.file_verdicts(listing, rows)
    cells = ingest.clean_cells(rows.where(ingest.is_inbox_name(F.col("source_file"))))
    stats = cells.groupBy("source_file").agg(
        F.count_distinct("number").alias("distinct_numbers"),
        F.min("creation_date").alias("earliest_creation"),
        F.max("creation_date").alias("latest_creation"),
    )
    j = verdicts.join(stats, verdicts["file_name"] == stats["source_file"], "left")
    return j.select(
        "file_name",
        "arrived_at",
        F.col("row_count").cast("bigint"),
        F.coalesce(F.col("distinct_numbers"), F.lit(0)).cast("bigint").alias("distinct_numbers"),
        "accepted",
        "earliest_creation",
        "latest_creation",
        D.whole_days_between(F.col("latest_creation"), F.col("arrived_at")).alias("lag_days"),
    )


def resent_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of accepted files of which the later repeats rows of the earlier."""
    rows = inputs.accepted_rows(spark, tables_dir)
    return quality.resent_rows(inputs.materialize(spark, quality.rows_by_files(rows), "resent_export_rows"))


# Shipping and company models.


def count_by_container(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per container, also published as a SQL view of this name."""
    counts = shipping.count_by_container(table_io.read_export_nw(spark, tables_dir))
    catalog.publish_views({"count_by_container": counts})
    return counts


def distinct_export_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month and year pairs, also published as a SQL view of this name."""
    periods = shipping.distinct_export_periods(table_io.read_export_nw(spark, tables_dir))
    catalog.publish_views({"distinct_export_periods": periods})
    return periods


def container_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipping.container_monthly_counts(table_io.read_export_nw(spark, tables_dir))


def top_containers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipping.top_containers(table_io.read_export_nw(spark, tables_dir), 100)


def heavy_hitter_containers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipping.heavy_hitter_containers(table_io.read_export_nw(spark, tables_dir), 0.01)


def distinct_containers_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipping.distinct_containers_per_period(table_io.read_export_nw(spark, tables_dir))


def distinct_containers_per_period_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipping.distinct_containers_per_period_approx(table_io.read_export_nw(spark, tables_dir))


def container_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipping.container_activity_span(table_io.read_export_nw(spark, tables_dir))


def container_code_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipping.container_code_check(table_io.read_export_nw(spark, tables_dir))


def distinct_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct companies, also published as a SQL view of this name."""
    found = companies.distinct_companies(table_io.read_reference_inn(spark, tables_dir))
    catalog.publish_views({"distinct_companies": found})
    return found


def company_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.company_name_variants(table_io.read_reference_inn(spark, tables_dir))


def canonical_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.canonical_company_names(table_io.read_reference_inn(spark, tables_dir))


def company_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax numbers clustered through shared normalised company names."""
    from deskhouse.functions.text import company_name_key

    ref = table_io.read_reference_inn(spark, tables_dir).where(
        F.col("company_inn").isNotNull() & F.col("company_name_unified").isNotNull()
    )
    members = ref.select("company_inn", company_name_key(F.col("company_name_unified")).alias("key"))
    comps = graph.components_of_groups(members, "company_inn", "key")
    return comps.select(F.col("node").alias("company_inn"), F.col("component").alias("cluster_id"), F.col("component_size").alias("cluster_size"))


def build_company_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per real tax number, written as a table and read back."""
    return inputs.materialize(spark, companies.company_master(table_io.read_reference_inn(spark, tables_dir)), "company_master")


def similar_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company names one or two edits apart, as candidates for unifying them."""
    return companies.similar_company_names(table_io.read_reference_inn(spark, tables_dir))
