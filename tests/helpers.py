"""Comparison of Spark results with DuckDB reference SQL, and small-frame builders."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from innkeep.sources.schemas import INVENTORY_TABLES, SOURCE_SCHEMAS, SOURCE_TABLES
from innkeep.sources.tables import Sources


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in (*SOURCE_TABLES, *INVENTORY_TABLES, "arrival"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:030.8f}" if isinstance(v, (int, float)) else str(v))
                 for v in row)


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def rows_of(df, cols=None):
    cols = cols or df.columns
    return [tuple(norm(r[c]) for c in cols) for r in df.collect()]


def assert_matches_sql(df, con, sql: str) -> None:
    """Same multiset of rows (floats within 1e-9 relative) on the Spark frame's columns."""
    cols = df.columns
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert set(cols) <= set(names), f"reference columns {names} lack some of {cols}"
    idx = [names.index(c) for c in cols]
    want = sorted((tuple(norm(r[i]) for i in idx) for r in res.fetchall()), key=_sort_key)
    got = sorted(rows_of(df, cols), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(close(x, y) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def sources_of(spark, **tables) -> Sources:
    """Sources built from small Python rows; absent tables are empty."""
    frames = {name: spark.createDataFrame(rows, SOURCE_SCHEMAS[name]) for name, rows in tables.items()}
    return Sources.frames(spark, frames)
