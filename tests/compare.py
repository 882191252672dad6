"""Compare a Spark result with its plain-SQL statement run on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from spendflow.plans import reference_sql
from spendflow.sources.tables import TABLES, table_path


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = table_path(base_dir, name)
        if not os.path.exists(path):
            continue
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, round(x, 4) if isinstance(x, float) else x) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def rows_of_sql(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    rel = duck(base_dir).sql(sql)
    return rel.columns, [tuple(norm(v) for v in r) for r in rel.fetchall()]


def assert_matches_sql(df, base_dir: str, name: str, rel: float = 1e-9) -> None:
    """Same columns and the same multiset of rows as ``plans/sql/<name>.sql``."""
    columns, expected = rows_of_sql(base_dir, reference_sql(name))
    assert df.columns == columns, (df.columns, columns)
    got = rows_of_spark(df)
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=lambda r: repr(_key(r)))
    expected.sort(key=lambda r: repr(_key(r)))
    for g, e in zip(got, expected):
        assert _close(g, e, rel), (g, e)
