"""CSV export files kept as bytes, one row per landing.

Each file is read by one task and leaves it as rows in bounded batches, so a long
file is never held as a table.  Beside its records, every file gives one row with
its header and what is wrong with it as a whole.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from deskhouse.schemas import RAW_EXPORT_COLUMNS

#: Headers that the files spell differently from the export's columns.
OTHER_HEADERS = {"Недель назад закрыто": "nedel_nazad_zakrito"}
CELLS = RAW_EXPORT_COLUMNS[1:]
OUT_ROWS = 10_000

NOT_UTF8, OPEN_QUOTE, EXTRA_CELL = "not_utf8", "open_quote", "extra_cell"
_FIELDS = [pa.field("landing_id", pa.int64()), *(pa.field(c, pa.string()) for c in CELLS), pa.field("header", pa.list_(pa.string())), pa.field("error", pa.string())]
_SCHEMA = f"landing_id bigint, {', '.join(f'{c} string' for c in CELLS)}, header array<string>, error string"


def _file_rows(landing_id: int, content: bytes) -> Iterator[list[tuple]]:
    """Records of one file in batches; the last row has its header and error."""
    header, places, rows, error = [], [], [], None
    csv.field_size_limit(1 << 31 - 1)
    try:
        for cells in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True):
            if not cells:
                continue  # an empty line
            if not header:
                header = [OTHER_HEADERS.get(c, c) for c in cells]
                places = [header.index(c) if c in header else len(header) for c in CELLS]
                continue
            if len(cells) > len(header):
                error = EXTRA_CELL
                break
            cells += [None] * (len(header) + 1 - len(cells))
            rows.append((landing_id, *(cells[p] for p in places), None, None))
            if len(rows) == OUT_ROWS:
                yield rows
                rows = []
    except UnicodeDecodeError:
        error = NOT_UTF8
    except csv.Error:
        error = OPEN_QUOTE
    yield [*rows, (landing_id, *[None] * len(CELLS), header, error)]


def parse_landings(landings: DataFrame) -> DataFrame:
    """The records of CSV files in ``content``, as raw text cells under the export's
    column names, with ``landing_id``.  Cells left out at a record's end are NULL, as
    are columns that the file lacks; other columns of the file are ignored.

    Each file also has one row with its ``header``, which is NULL in all others, and
    an ``error`` if it isn't UTF-8, ends inside a quote or has a record longer than
    the header.  A NULL or empty file has an empty header."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for landing_id, content in zip(batch["landing_id"], batch["content"], strict=True):
                for rows in _file_rows(landing_id.as_py(), content.as_py() or b""):
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _FIELDS, strict=True)], schema=pa.schema(_FIELDS))

    return landings.select("landing_id", "content").mapInArrow(parse, _SCHEMA)
