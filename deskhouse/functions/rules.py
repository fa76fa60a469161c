"""Ticket rules: department folding, completion and overdue flags.

The department rules are one ordered list (``config.DEPARTMENT_RULES``); the
column expression, the ISO-report assignee variant and the SQL function are
all generated from it, so they cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskhouse import config
from deskhouse.functions.dates import as_of_column


def _rule_condition(c: Column, names, prefix) -> Column:
    cond = c.isin(list(names))
    if prefix is not None:
        cond = cond | c.startswith(prefix)
    return cond


def rename_department(c: Column, rules=config.DEPARTMENT_RULES) -> Column:
    """Fold a department name into its unit: first matching rule wins, exact
    and case-sensitive; other names and NULL pass through."""
    expr = None
    for unit, names, prefix in rules:
        cond = _rule_condition(c, names, prefix)
        expr = F.when(cond, F.lit(unit)) if expr is None else expr.when(cond, F.lit(unit))
    return c if expr is None else expr.otherwise(c)


def rename_responsible_department_iso(
    responsible_dept: Column,
    initiator_dept: Column,
    rules=config.DEPARTMENT_RULES,
    extra_network_names=config.ISO_EXTRA_NETWORK_NAMES,
    assignee_units=config.ISO_ASSIGNEE_TESTED_UNITS,
) -> Column:
    """Assignee unit as the ISO-week report computes it.

    The rules for the units in ``assignee_units`` test the assignee's raw
    department (the network unit also knows ``extra_network_names``); the
    remaining rules test the initiator's raw department.  With no match the
    raw assignee department is returned.
    """
    expr = None
    for unit, names, prefix in rules:
        if unit in assignee_units:
            tested = responsible_dept
            if unit == config.UNIT_NETWORK:
                names = tuple(names) + tuple(extra_network_names)
        else:
            tested = initiator_dept
        cond = _rule_condition(tested, names, prefix)
        expr = F.when(cond, F.lit(unit)) if expr is None else expr.when(cond, F.lit(unit))
    return responsible_dept if expr is None else expr.otherwise(responsible_dept)


def department_rules_sql_case(arg: str, rules=config.DEPARTMENT_RULES) -> str:
    """The department rules as a SQL ``CASE`` over the expression ``arg``."""

    def q(s: str) -> str:
        return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"

    parts = ["CASE"]
    for unit, names, prefix in rules:
        cond = f"{arg} IN ({', '.join(q(n) for n in names)})"
        if prefix is not None:
            cond = f"({cond} OR startswith({arg}, {q(prefix)}))"
        parts.append(f"WHEN {cond} THEN {q(unit)}")
    parts.append(f"ELSE {arg} END")
    return " ".join(parts)


def is_completed(status: Column, statuses=config.COMPLETED_STATUSES) -> Column:
    """True for the completed statuses, false otherwise, NULL included."""
    return F.coalesce(status.isin(list(statuses)), F.lit(False))


def is_overdue(created: Column, closed: Column, as_of) -> Column:
    """More than one midnight between creation and closing (or ``as_of`` while
    the ticket is open).  NULL when the creation time is NULL."""
    end = F.coalesce(closed, as_of_column(as_of))
    return F.datediff(F.to_date(end), F.to_date(created)) > F.lit(1)


def contains_none(c: Column, fragments) -> Column:
    """``c`` contains none of ``fragments`` (case-sensitive); NULL for NULL."""
    cond = None
    for frag in fragments:
        part = ~c.contains(frag)
        cond = part if cond is None else (cond & part)
    return F.lit(True) if cond is None else cond
