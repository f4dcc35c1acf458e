"""Result comparison between a Spark DataFrame and rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("observations", "snapshots", "commands", "bus_messages", "road_maps", "runs")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        else:
            out.append((1, repr(v) if not isinstance(v, (int, str)) else v))
    return [(a, b if isinstance(b, (int, float)) else str(b)) for a, b in out]


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, duck_rows, duck_cols, rel=1e-9, abs_=1e-9, columns=None):
    cols = columns or list(spark_df.columns)
    missing = [c for c in cols if c not in duck_cols]
    assert not missing, f"reference lacks columns {missing}"
    srows = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    idx = [duck_cols.index(c) for c in cols]
    drows = [tuple(_norm(r[i]) for i in idx) for r in duck_rows]
    assert len(srows) == len(drows), f"row count spark={len(srows)} reference={len(drows)}"
    srows.sort(key=_sort_key)
    drows.sort(key=_sort_key)
    for s, d in zip(srows, drows):
        assert _close(s, d, rel, abs_), f"row differs:\n spark={s}\n  ref ={d}"


def compare_with_sql(spark_df, data_dir, sql, **kw):
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    assert_same(spark_df, rows, cols, **kw)
