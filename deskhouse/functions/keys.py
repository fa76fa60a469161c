"""Content-derived 64-bit surrogate keys.

A key is 60 bits of the MD5 digest of an unambiguous text encoding of its
parts: each part is either a NULL marker or ``V<length>:<text>``, so
``(a, NULL)`` and ``(NULL, a)`` differ and no two part lists share an
encoding.  The id depends only on the values, never on partitioning, row
order or run, so a rebuild and an incremental load agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "␞"
SEPARATOR = "␟"
KEY_BITS = 60


def _part_text(c: Column, dtype: T.DataType | None) -> Column:
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    else:
        text = c.cast("string")
    return F.when(c.isNull(), F.lit(NULL_MARKER)).otherwise(
        F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text)
    )


def surrogate_key(*parts: Column, types: tuple | None = None) -> Column:
    """Non-NULL 60-bit id of the tuple ``parts``.

    ``types`` may give the Spark type of each part so that timestamps are
    rendered with a fixed format; other parts are cast to text.
    """
    if types is None:
        types = (None,) * len(parts)
    encoded = F.concat_ws(SEPARATOR, *[_part_text(c, t) for c, t in zip(parts, types)])
    digest = F.md5(encoded)
    return F.conv(F.substring(digest, 1, KEY_BITS // 4), 16, 10).cast("bigint")


def name_key(c: Column) -> Column:
    """Surrogate id of a single name; NULL stays NULL (a lookup of no name)."""
    return F.when(c.isNotNull(), surrogate_key(c))


def role_key(created: Column, closed: Column, people_id: Column, department_id: Column) -> Column:
    """Surrogate id of a role row: ticket times, person id and department id."""
    ts = T.TimestampNTZType()
    return surrogate_key(created, closed, people_id, department_id, types=(ts, ts, None, None))
