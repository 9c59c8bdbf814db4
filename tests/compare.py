"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "artist", "l_artist_artist", "tag", "artist_tag", "annotation", "artist_annotation",
    "artist_credit", "artist_credit_name", "releases", "release_status", "languages",
    "r_track_artist",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def diff(spark_df, con, sql: str, ordered: bool = False) -> str | None:
    """None when equal, else a short description of the difference."""
    got_rows = spark_df.collect()
    want_rows = con.execute(sql).fetchall()
    if ordered:
        g = [tuple(_norm(x) for x in r) for r in got_rows]
        w = [tuple(_norm(x) for x in r) for r in want_rows]
        return None if g == w else f"order/rows differ: {g[:3]} vs {w[:3]}"
    got, want = rows_of(got_rows), rows_of(want_rows)
    if got == want:
        return None
    extra = list((got - want).elements())[:3]
    missing = list((want - got).elements())[:3]
    return f"{len(got_rows)} vs {len(want_rows)} rows; extra {extra}; missing {missing}"
