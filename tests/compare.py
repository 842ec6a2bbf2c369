"""Order-insensitive comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from decklens.plans.sql import reference_sql

TABLES = (
    "deck_records", "deck_pages", "decks", "maindecks", "sideboards", "people",
    "archetypes", "archetype_tree", "season_codes",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, sort_lists: bool):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, sort_lists)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, sort_lists)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        items = [_norm(x, sort_lists) for x in v]
        return tuple(sorted(items, key=repr)) if sort_lists else tuple(items)
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df, sort_lists=False):
    cols = df.columns
    return sorted((tuple(_norm(r[c], sort_lists) for c in cols) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, columns, sort_lists=False):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c], sort_lists) for c in columns))
    return sorted(out, key=repr)


def assert_matches_sql(df, tables_dir: str, name: str, sort_lists: bool = False):
    """The Spark result ``df`` equals the reference SQL of ``name`` as a multiset of rows."""
    con = duck(tables_dir)
    expected = rows_of_duck(con, reference_sql(name), df.columns, sort_lists)
    got = rows_of_spark(df, sort_lists)
    assert len(got) == len(expected), f"{name}: {len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert g == e, f"{name}: first difference\n got      {g}\n expected {e}"
