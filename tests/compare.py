"""Comparing a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

TABLES = ("practice_traces", "trace_messages", "object_listing", "review_requests")


def _connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _flat(row):
    for v in row:
        if isinstance(v, tuple):
            yield from _flat(v)
        else:
            yield v


def _sorted_rows(rows: list[tuple]) -> list[tuple]:
    def key(row):
        return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)

    return sorted((tuple(_plain(v) for v in row) for row in rows), key=key)


def _plain(value):
    """Both engines' values in one form; null and NaN stay different."""
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    if isinstance(value, dict):
        return tuple(_plain(v) for v in value.values())
    if isinstance(value, Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _equal(u, v, rel: float) -> bool:
    if isinstance(u, float) and isinstance(v, float):
        return math.isclose(u, v, rel_tol=rel, abs_tol=1e-12) or (math.isnan(u) and math.isnan(v))
    return u == v


def assert_same(spark_df, data_dir: str, sql: str, rel: float = 1e-9) -> None:
    table = _connect(data_dir).execute(sql).to_arrow_table()
    assert spark_df.columns == table.column_names, (spark_df.columns, table.column_names)
    actual = _sorted_rows([tuple(r) for r in spark_df.collect()])
    expected = _sorted_rows([*zip(*(c.to_pylist() for c in table.columns), strict=True)])
    assert len(actual) == len(expected), (len(actual), len(expected))
    for x, y in zip(actual, expected, strict=True):
        assert len([*_flat(x)]) == len([*_flat(y)]), (x, y)
        assert all(_equal(u, v, rel) for u, v in zip(_flat(x), _flat(y), strict=True)), (x, y)
