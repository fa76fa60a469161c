"""Reference SQL (DuckDB dialect) stating what several jobs return.

The ``.sql`` files beside this module are independent formulations of the
jobs over the same tables, registered as views under their names.  A file may
include another with ``{{name}}`` and use three cell macros:
``{{missing:col}}`` (missing-value tokens to NULL), ``{{integer:x}}`` (whole
number text to BIGINT), ``{{timestamp:x}}`` (strict export time format to
TIMESTAMP) and ``{{unit:x}}`` (department folding rules).  Tests run them with DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

import os
import re

from deskhouse import config

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_MACRO = re.compile(r"\{\{(\w+)(?::([\w.]+))?\}\}")


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _missing(col: str) -> str:
    tokens = ", ".join(_quote(t) for t in config.MISSING_TOKENS)
    return f"(CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END)"


def _integer(x: str) -> str:
    d = f"try_cast({x} AS DECIMAL(38,10))"
    return f"(CASE WHEN {d} = floor({d}) THEN try_cast({d} AS BIGINT) END)"


def _timestamp(x: str) -> str:
    pattern = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,6})?$"
    return (
        f"(CASE WHEN regexp_matches({x}, {_quote(pattern)}) "
        f"THEN try_strptime(regexp_replace({x}, '\\.[0-9]+$', ''), '%Y-%m-%d %H:%M:%S') END)"
    )


def _unit(x: str) -> str:
    """The department folding rules as a CASE over ``x``."""
    parts = ["(CASE"]
    for unit, names, prefix in config.DEPARTMENT_RULES:
        cond = f"{x} IN ({', '.join(_quote(n) for n in names)})"
        if prefix is not None:
            cond = f"({cond} OR starts_with({x}, {_quote(prefix)}))"
        parts.append(f"WHEN {cond} THEN {_quote(unit)}")
    parts.append(f"ELSE {x} END)")
    return " ".join(parts)


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def load_sql(name: str, _depth: int = 0) -> str:
    """The expanded SQL text of ``name``.sql."""
    if _depth > 20:
        raise RecursionError(name)
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))

    def expand(m: re.Match) -> str:
        head, arg = m.group(1), m.group(2)
        if arg is None:
            return load_sql(head, _depth + 1)
        if head == "missing":
            return _missing(arg)
        if head == "integer":
            return _integer(arg)
        if head == "timestamp":
            return _timestamp(arg)
        if head == "unit":
            return _unit(arg)
        raise KeyError(head)

    return _MACRO.sub(expand, text).strip().rstrip(";")
