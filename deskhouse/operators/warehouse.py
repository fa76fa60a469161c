"""Normalised ticket warehouse: name dimensions, role tables, tickets, bridge,
and the wide join back into one row per ticket row.

Ids are content hashes (``functions.keys``), so every fact row can compute the
id of each of its names locally.  Building the warehouse from the fact
therefore needs no name-to-id lookup joins: a lookup of a name that the
dimension was built from is the hash of the name.  The general lookup
(:func:`lookup_dimension_id`) stays available for supplied dimensions such as
a repaired tag catalogue.  The only joins of the build are the two role
matches, which are sort-merge joins on high-cardinality keys; rows whose key
can never match skip the join, so NULL keys cannot pile up in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskhouse.functions.keys import KEY_BITS, name_key, role_key, surrogate_key
from deskhouse.functions.text import co_executor_names
from deskhouse.schemas import NAME_DIMENSIONS, WIDE_COLUMNS

DIMENSION_SOURCES = {
    "people": ("initiator", "responsible"),
    "department": ("initiators_department", "responsibles_department"),
    "status": ("status",),
    "group": ("group_",),
    "tag": ("tag",),
}

#: The person, department and id columns of each role table.
ROLE_TABLES = {
    "initiators": ("initiator", "initiators_department", "initiator_id"),
    "responsibles": ("responsible", "responsibles_department", "responsible_id"),
}

#: What tells role rows apart.
ROLE_VALUES = ["creation_date", "closing_date", "people_id", "department_id"]


def assign_surrogate_keys(df: DataFrame, natural_key: list[str], id_col: str) -> DataFrame:
    """Add ``id_col``, a reproducible 64-bit id of the natural key columns
    (NULL parts allowed and distinguished by position)."""
    types = tuple(df.schema[c].dataType for c in natural_key)
    return df.withColumn(id_col, surrogate_key(*[F.col(c) for c in natural_key], types=types))


def settle_equal_ids(keys: DataFrame, natural_key: list[str], id_col: str, bits: int = KEY_BITS) -> DataFrame:
    """``keys``, one row for each natural key, with distinct ids.

    Where different keys have the same id of ``bits`` bits, all but the first of them
    in the order of their values get further digits above those bits.  So the same
    keys get the same ids in every run, and an id that no other key shares never
    changes.  Raises when 64 bits can't hold the further digits."""
    place = F.row_number().over(Window.partitionBy(id_col).orderBy(*natural_key)) - 1
    return keys.withColumn(id_col, F.col(id_col) + place.cast("bigint") * F.lit(1 << bits).cast("bigint"))


def name_rows(fact: DataFrame) -> DataFrame:
    """(dimension, name) for every name occurrence of the fact, NULLs dropped.
    People also take every co-executor name."""
    named = lambda dim, name: F.struct(F.lit(dim).alias("dimension"), name.alias("name"))
    singles = F.array(*[named(dim, F.col(c)) for dim, cols in DIMENSION_SOURCES.items() for c in cols])
    co = F.transform(co_executor_names(F.col("co_executors")), lambda name: named("people", name))
    return fact.select(F.explode(F.concat(singles, co)).alias("n")).select("n.dimension", "n.name").where(F.col("name").isNotNull())


def build_name_dimensions(fact: DataFrame) -> DataFrame:
    """One row per (dimension, distinct name) with its stable id.

    The distinct is a hash aggregate with map-side combining, so a name that
    occurs on a third of all rows is reduced to one row per task before the
    shuffle."""
    names = name_rows(fact).distinct()
    return names.select("dimension", "name", name_key(F.col("name")).alias("id"))


def dimension_table(dims: DataFrame, dimension: str) -> DataFrame:
    """One name dimension in its table layout, e.g. ``people_id, people_name``."""
    id_col, name_col = NAME_DIMENSIONS[dimension]
    return dims.where(F.col("dimension") == dimension).select(
        F.col("id").alias(id_col), F.col("name").alias(name_col)
    )


def lookup_dimension_id(df: DataFrame, dim: DataFrame, name_col: str, dim_name_col: str, dim_id_col: str, out_col: str) -> DataFrame:
    """Left lookup of a supplied dimension by exact name.  Unknown or NULL
    names give NULL; a name repeated in the dimension multiplies rows."""
    d = dim.select(F.col(dim_name_col).alias("_lookup_name"), F.col(dim_id_col).alias(out_col))
    return df.join(d, df[name_col] == d["_lookup_name"], "left").drop("_lookup_name")


def _role_rows(fact: DataFrame, person_col: str, dept_col: str) -> DataFrame:
    return fact.select(
        "creation_date",
        "closing_date",
        name_key(F.col(person_col)).alias("people_id"),
        name_key(F.col(dept_col)).alias("department_id"),
    )


def build_role_table(fact: DataFrame, person_col: str, dept_col: str, id_col: str) -> DataFrame:
    """Distinct (creation_date, closing_date, people_id, department_id) of one
    role, NULLs equal, each with an id derived from the four values."""
    roles = _role_rows(fact, person_col, dept_col).distinct()
    rid = role_key(F.col("creation_date"), F.col("closing_date"), F.col("people_id"), F.col("department_id"))
    return roles.select(rid.alias(id_col), "creation_date", "closing_date", "people_id", "department_id")


def build_settled_roles(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Initiators and responsibles of a whole history, billions of rows, with ids that
    no two of them share.  Tickets must look these ids up (:func:`match_role`)."""
    return (
        settle_equal_ids(build_initiators(fact), ROLE_VALUES, "initiator_id"),
        settle_equal_ids(build_responsibles(fact), ROLE_VALUES, "responsible_id"),
    )


def build_initiators(fact: DataFrame) -> DataFrame:
    return build_role_table(fact, "initiator", "initiators_department", "initiator_id")


def build_responsibles(fact: DataFrame) -> DataFrame:
    return build_role_table(fact, "responsible", "responsibles_department", "responsible_id")


def never_matching_key(key: Column, usable: Column, spread_by: tuple[str, ...]) -> Column:
    """``key`` where ``usable`` holds, else a number derived from the columns in
    ``spread_by``: such rows spread over all shuffle partitions instead of
    gathering under one NULL key, and the plan is computed once (no
    split-and-union).  The join's condition must ask for ``usable`` too."""
    salt = F.lit(-1) - F.pmod(F.xxhash64(*spread_by), F.lit(1 << 30))
    return F.when(usable, key).otherwise(salt)


def match_role(df: DataFrame, person_id: Column, role: DataFrame, role_id_col: str, also: tuple[str, ...] = ()) -> DataFrame:
    """Left match of each row to every role row with the same person id and
    creation time, closing time compared NULL-safely; the department is not
    compared.  Rows whose person id or creation time is NULL can never match
    and get a NULL role id; their join key is salted (see
    :func:`never_matching_key`).  ``also`` names further columns of the role."""
    usable = person_id.isNotNull() & F.col("creation_date").isNotNull()
    keyed = df.withColumn("_pid", never_matching_key(person_id, usable, ("request_number", "creation_date", "closing_date"))).withColumn("_usable", usable)
    r = role.where(F.col("people_id").isNotNull() & F.col("creation_date").isNotNull()).select(
        F.col("people_id").alias("_r_pid"),
        F.col("creation_date").alias("_r_created"),
        F.col("closing_date").alias("_r_closed"),
        F.col(role_id_col),
        *also,
    )
    cond = (
        (keyed["_pid"] == r["_r_pid"])
        & keyed["_usable"]
        & (keyed["creation_date"] == r["_r_created"])
        & keyed["closing_date"].eqNullSafe(r["_r_closed"])
    )
    return keyed.join(r, cond, "left").drop("_r_pid", "_r_created", "_r_closed", "_pid", "_usable")


def build_requests(fact: DataFrame, initiators: DataFrame, responsibles: DataFrame, named: bool = False) -> DataFrame:
    """One row per fact row and matching role combination, no de-duplication.
    ``overdue_indicator`` and ``weeks_closed_ago`` are not carried.  ``named`` adds the
    names of the roles' people and departments (see :func:`build_named_requests`)."""
    initiator, responsible = (ROLE_TABLES[role][:2] if named else () for role in ("initiators", "responsibles"))
    base = fact.select(
        F.col("number").alias("request_number"),
        "request_type",
        "automation_project",
        "creation_date",
        "closing_date",
        name_key(F.col("status")).alias("status_id"),
        name_key(F.col("group_")).alias("group_id"),
        name_key(F.col("tag")).alias("tag_id"),
        name_key(F.col("initiator")).alias("_initiator"),
        name_key(F.col("responsible")).alias("_responsible"),
    )
    with_init = match_role(base, F.col("_initiator"), initiators, "initiator_id", initiator)
    with_resp = match_role(with_init, F.col("_responsible"), responsibles, "responsible_id", responsible)
    return with_resp.select(
        "request_number",
        "request_type",
        "automation_project",
        "creation_date",
        "closing_date",
        "status_id",
        "group_id",
        "tag_id",
        "initiator_id",
        "responsible_id",
        *initiator,
        *responsible,
    )


def build_named_requests(fact: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The tickets of ``fact`` with the names of their roles, for wide rows alone.

    The role tables of ``tables`` get their names before they are matched, so
    :func:`combined_requests` needn't shuffle tickets and roles again to find the roles
    by their ids."""
    initiators, responsibles = (_named_role(tables, role, ("creation_date", "closing_date", "people_id")) for role in ROLE_TABLES)
    return build_requests(fact, initiators, responsibles, named=True)


def explode_co_executors(fact: DataFrame) -> DataFrame:
    """(number, name) for each co-executor piece of each fact row."""
    return fact.select("number", F.explode(co_executor_names(F.col("co_executors"))).alias("name"))


def build_co_executor_bridge(fact: DataFrame) -> DataFrame:
    """(request_number, people_id) per co-executor piece of each fact row with
    a ticket number; repeats are kept.  Every fact row with a number has a
    requests row and every piece is a people name, both built from this same
    fact, so the membership tests reduce to ``number IS NOT NULL``."""
    pieces = explode_co_executors(fact.where(F.col("number").isNotNull()))
    return pieces.select(F.col("number").alias("request_number"), name_key(F.col("name")).alias("people_id"))


def build_warehouse(fact: DataFrame) -> dict[str, DataFrame]:
    """All nine warehouse tables as DataFrames over ``fact``."""
    dims = build_name_dimensions(fact)
    initiators, responsibles = build_settled_roles(fact)
    tables = {name: dimension_table(dims, name) for name in NAME_DIMENSIONS}
    tables["initiators"] = initiators
    tables["responsibles"] = responsibles
    tables["requests"] = build_requests(fact, initiators, responsibles)
    tables["request_co_executors"] = build_co_executor_bridge(fact)
    return tables


def build_current_warehouse(state: DataFrame, tags: DataFrame) -> dict[str, DataFrame]:
    """All nine tables with one row per ticket of ``state`` and the ids of a supplied
    tag table.  A ticket's role rows follow from its own values, so they need no
    match; a role without a person or creation time is left out."""
    tags = tags.where("tag_id is not null and tag_name is not null").distinct()
    role = lambda person, unit: F.when(
        F.col(f"_{person}").isNotNull() & F.col("creation_date").isNotNull(),
        role_key(F.col("creation_date"), F.col("closing_date"), F.col(f"_{person}"), F.col(f"_{unit}")),
    )
    dims = build_name_dimensions(state)
    tables = {name: dimension_table(dims, name) for name in NAME_DIMENSIONS if name != "tag"}
    tables["tag"] = tags
    known = state.where(F.col("creation_date").isNotNull())
    tables["initiators"] = build_initiators(known.where(F.col("initiator").isNotNull()))
    tables["responsibles"] = build_responsibles(known.where(F.col("responsible").isNotNull()))
    # a role's id reads these ids several times
    named = state.withColumns({f"_{c}": name_key(F.col(c)) for c in (*DIMENSION_SOURCES["people"], *DIMENSION_SOURCES["department"])})
    tables["requests"] = lookup_dimension_id(named, tags, "tag", "tag_name", "tag_id", "tag_id").select(
        F.col("number").alias("request_number"),
        "request_type",
        "automation_project",
        "creation_date",
        "closing_date",
        name_key(F.col("status")).alias("status_id"),
        name_key(F.col("group_")).alias("group_id"),
        "tag_id",
        role("initiator", "initiators_department").alias("initiator_id"),
        role("responsible", "responsibles_department").alias("responsible_id"),
    )
    tables["request_co_executors"] = build_co_executor_bridge(state).distinct()
    return tables


def build_warehouse_for_creation_window(fact: DataFrame, lo: Column, hi: Column, store: Callable[..., DataFrame] = lambda rows, label="": rows) -> dict[str, DataFrame]:
    """The warehouse tables a wide join needs for fact rows created in
    ``[lo, hi)``, exactly as the full build gives them for those rows.

    A role row matches a ticket row only with the same creation time, so
    roles and tickets come from the window's rows alone; the co-executor
    list of a ticket number spans all of its rows, so the bridge takes every
    fact row of the window's numbers (a semi-join, any creation time).  The
    report's cost then follows the window, not the history.  ``store`` may keep
    both sets of rows and, labelled ``report_names``, their names, which are read several
    times.  The tickets have the names of their roles (:func:`build_named_requests`)."""
    created = F.col("creation_date")
    in_window = store(fact.where((created >= lo) & (created < hi)))
    numbers = in_window.where(F.col("number").isNotNull()).select("number").distinct()
    of_numbers = store(fact.select("number", "co_executors").join(numbers, "number", "left_semi"))
    dims = store(build_name_dimensions(in_window.unionByName(of_numbers, allowMissingColumns=True)), "report_names")
    tables = {name: dimension_table(dims, name) for name in NAME_DIMENSIONS}
    tables["initiators"] = build_initiators(in_window)
    tables["responsibles"] = build_responsibles(in_window)
    tables["requests"] = build_named_requests(in_window, tables)
    tables["request_co_executors"] = build_co_executor_bridge(of_numbers)
    return tables


def aggregate_co_executors(bridge: DataFrame, people: DataFrame) -> DataFrame:
    """Co-executor names per ticket number joined by ``', '``, ascending by
    code point, repeats kept, NULL names skipped; NULL when none remain."""
    named = bridge.join(people, "people_id", "left")
    grouped = named.groupBy("request_number").agg(F.collect_list("people_name").alias("_names"))
    return grouped.select(
        "request_number",
        F.when(F.size("_names") > 0, F.array_join(F.array_sort("_names"), ", ")).alias("co_executors"),
    )


def left_join_on_key(df: DataFrame, other: DataFrame, key: str, spread_by: tuple[str, ...]) -> DataFrame:
    """``df`` left-joined to ``other`` on ``key``; rows whose key is NULL match
    nothing and are spread over the shuffle partitions by the columns in
    ``spread_by``, so they do not gather in one."""
    salted = never_matching_key(F.col(key), F.col(key).isNotNull(), spread_by)
    left = df.withColumn("_jk", salted)
    right = other.withColumnRenamed(key, "_rk")
    return left.join(right, (left["_jk"] == right["_rk"]) & left[key].isNotNull(), "left").drop("_jk", "_rk")


def _named_role(tables: dict[str, DataFrame], role: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Id and names of each row of a role table, and the columns in ``keep``."""
    person_out, dept_out, id_col = ROLE_TABLES[role]
    r = tables[role].select(id_col, *dict.fromkeys(("people_id", "department_id", *keep)))
    p = tables["people"].select("people_id", F.col("people_name").alias(person_out))
    d = tables["department"].select("department_id", F.col("department_name").alias(dept_out))
    r = left_join_on_key(r, p, "people_id", (id_col,))
    r = left_join_on_key(r, d, "department_id", (id_col,))
    return r.select(id_col, *keep, person_out, dept_out)


def combined_requests(tables: dict[str, DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
    """One wide 13-column row per requests row; any missing link gives NULL.
    ``keep`` adds columns of the tickets.  Tickets of :func:`build_named_requests` have
    the names of their roles already.

    The joins that shuffle all tickets come first, those that add the longest names
    last among them.  The names of the few statuses, groups and tags come after
    them, so no shuffle carries these."""
    req = tables["requests"]
    status = tables["status"]
    group = tables["group"]
    tag = tables["tag"]
    co = aggregate_co_executors(tables["request_co_executors"], tables["people"])
    named = "initiator" in req.columns
    out = req if named else left_join_on_key(req, _named_role(tables, "responsibles"), "responsible_id", ("request_number", "creation_date"))
    out = left_join_on_key(out, co, "request_number", ("creation_date", "closing_date", "initiator_id"))
    if not named:
        out = left_join_on_key(out, _named_role(tables, "initiators"), "initiator_id", ("request_number", "creation_date"))
    out = out.join(status, "status_id", "left").join(group, "group_id", "left").join(tag, "tag_id", "left")
    return out.select(*WIDE_COLUMNS, *keep)
