"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("bucket_objects", "file_registry", "staged_sheets", "user_exports")


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bytes | bytearray):
        return bytes(value)
    return value


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return con.execute(sql).fetchall()


def _shape(row: tuple) -> tuple:
    return tuple(None if isinstance(v, float) else v for v in row)


def _floats(row: tuple) -> tuple:
    return tuple(v for v in row if isinstance(v, float))


def _close(a: tuple, b: tuple) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def assert_same(spark_rows, duck_rows, show: int = 5) -> None:
    """Equal as multisets; floats compare with a relative tolerance of 1e-9."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    groups: dict[tuple, list[list[tuple]]] = {}
    for side, rows in ((0, left), (1, right)):
        for row in rows:
            groups.setdefault(_shape(row), [[], []])[side].append(_floats(row))
    bad = []
    for shape, (a, b) in groups.items():
        a.sort(), b.sort()
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            bad.append((shape, a[:3], b[:3]))
    if bad:
        raise AssertionError(
            f"{len(left)} spark rows vs {len(right)} duckdb rows; {len(bad)} groups differ, "
            f"first: {bad[:show]}"
        )
