"""Helpers for writing small input tables in tests."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from priceloom.sources.tables import SCHEMAS

DIVISIONS = [
    ("overall", "All items"),
    ("01", 'Food, "fresh"'),
    ("02", "Cafés' drinks"),
    ("07", "Transport"),
]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


FETCHED_AT = parse_utc("2026-03-01")


def month_starts(first_year: int, count: int) -> list[str]:
    """Return the ISO start dates of `count` consecutive months, beginning in January of `first_year`."""
    return [
        f"{first_year + offset // 12}-{offset % 12 + 1:02d}-01"
        for offset in range(count)
    ]


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table from tuples using the schema of the named input table."""
    schema = pa.schema(
        (column.split()[0], _ARROW_TYPES[column.split()[1]])
        for column in SCHEMAS[name].split(",")
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **rows) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except `divisions`, which defaults to `DIVISIONS`."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        table = make_arrow_table(
            name, rows.get(name, DIVISIONS if name == "divisions" else [])
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def tuples(rows, *columns) -> list[tuple]:
    """Collect a DataFrame, or the selected columns, as sorted tuples with nulls first."""
    rows = rows.select(*columns) if columns else rows
    return [tuple(row) for row in rows.orderBy(*rows.columns).collect()]
