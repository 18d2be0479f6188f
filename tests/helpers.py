"""Small builders for hand-made test events."""

import math

from kinemetrics.schemas import COLLISION_EVENT, POSITION_EVENT


def positions_df(spark, rows):
    """rows: (seq, session, ball, ts, x, y, vx, vy)."""
    return spark.createDataFrame(
        [(s, se, b, t, x, y, vx, vy) for (s, se, b, t, x, y, vx, vy) in rows], POSITION_EVENT
    )


def collisions_df(spark, rows):
    """rows: (seq, session, ballA, ballB, ts); contact point and speed are set to 99."""
    return spark.createDataFrame(
        [(s, se, a, b, t, 99.0, 99.0, 99.0) for (s, se, a, b, t) in rows], COLLISION_EVENT
    )


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def rows_by(df, keys):
    out = {}
    for r in df.collect():
        d = r.asDict()
        out.setdefault(tuple(d[k] for k in keys), []).append(d)
    return out
