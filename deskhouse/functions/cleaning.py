"""Cell cleaning for raw export text: missing tokens, integers, times, flags.

Each parser returns a pair of columns: the typed value and a "bad" flag that
is true when the raw text is present but does not satisfy the type rule.  A
file is rejected whole when any of its required cells is bad.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskhouse import config

# yyyy-M-d H:m:s with an optional 1-6 digit fraction.
TIMESTAMP_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,6})?$"

# Zero in any notation: 0, -0.0, .00, 0e5.
ZERO_PATTERN = r"^\s*[+-]?(0+\.?0*|\.0+)([eE][+-]?\d+)?\s*$"


def translate_columns(df, mapping=config.HEADER_TO_FACT):
    """Rename export headers to fact column names; other columns pass
    through and absent headers are ignored."""
    present = {old: new for old, new in mapping if old in df.columns}
    return df.withColumnsRenamed(present)


def normalize_missing(c: Column, tokens=config.MISSING_TOKENS) -> Column:
    """NULL for an empty cell or a missing-value token (exact match)."""
    return F.when(~c.isin(list(tokens)), c)


def parse_integer(c: Column) -> tuple[Column, Column]:
    """Whole number text (``3`` or ``3.0``) to ``bigint``; ``3.5`` or text is bad."""
    dec = c.try_cast("decimal(38,10)")
    # the decimal keeps ten digits of a fraction: of smaller numbers nothing is left, and
    # later digits are looked for in the text
    kept = c.try_cast("double") == dec.cast("double")
    whole = dec.isNotNull() & (dec == F.floor(dec)) & kept & ~c.rlike(r"\.\d*[1-9]\d*\s*$")
    value = F.when(whole, dec.try_cast("bigint"))
    bad = c.isNotNull() & value.isNull()
    return value, bad


def parse_timestamp(c: Column) -> tuple[Column, Column]:
    """``yyyy-M-d H:m:s[.f]`` on a real date to ``timestamp_ntz``, fraction dropped."""
    shaped = c.rlike(TIMESTAMP_PATTERN)
    whole_seconds = F.regexp_replace(c, r"\.\d+$", "")
    value = F.when(shaped, whole_seconds.try_cast("timestamp_ntz"))
    bad = c.isNotNull() & value.isNull()
    return value, bad


def parse_truthy(c: Column) -> Column:
    """Overdue flag: false only for a numeric zero or ``false`` in any case;
    any other text, and a missing cell, is true."""
    return (
        F.when(F.lower(c) == F.lit("false"), F.lit(False))
        .when(c.rlike(ZERO_PATTERN), F.lit(False))
        .otherwise(F.lit(True))
    )
