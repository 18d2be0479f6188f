"""Comparing a Spark result with a DuckDB reference query over the same tables."""

import math
import os

import duckdb

TABLES = ["position_events", "collision_events", "position_records", "collision_records", "ball_states"]


def duckdb_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row, cols):
    return tuple((0, "") if row[c] is None else (1, _norm(row[c])) for c in cols)


def _same(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, tables_dir, sql, float_tol=1e-6):
    """Multiset equality: same columns, same rows, floats within tolerance."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got = [r.asDict(recursive=True) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=lambda r: _key(r, cols))
    expected.sort(key=lambda r: _key(r, cols))
    bad = []
    for g, e in zip(got, expected):
        if not all(_same(g[c], e[c], float_tol) for c in cols):
            bad.append((g, e))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
