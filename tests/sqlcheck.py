"""Helpers that run a query's SQL statement in DuckDB and compare it with the query."""

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ["documents", "click_events", "search_requests", "shoppers", "visitor_features", "reviews", "review_inbox", "site_pages", "event_kinds"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_rows(sql: str, base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        return v.item()
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_frame_matches_sql(df, sql: str, base_dir: str, rel=1e-9, ordered=False):
    cols, expected = duck_rows(sql, base_dir)
    got_rows = df.collect()
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = [tuple(_norm(v) for v in r) for r in got_rows]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"{len(got)} rows != {len(exp)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        exp = sorted(exp, key=_sort_key)
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), f"{g} != {e}"
