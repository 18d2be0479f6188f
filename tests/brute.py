"""Brute-force statements of the analytics rules, written directly from their definitions."""

from collections import defaultdict


def _balls(updates):
    by_ball = defaultdict(list)
    for u in updates:
        by_ball[(u["sessionId"], u["ballId"])].append(u)
    return by_ball


def event_time(updates, ws=10000, wc=30000):
    """updates: dicts with sessionId, ballId, timestampMs, speed, x, y, collision, seq, side.

    Returns {(seq, side): sorted list of (latestX, latestY, currentSpeed, avg, count)} --
    copies of one update share a key, so each key maps to the multiset of their rows.
    """
    out = defaultdict(list)
    for rows in _balls(updates).values():
        order = sorted(range(len(rows)), key=lambda i: (rows[i]["timestampMs"], rows[i]["seq"], rows[i]["side"], i))
        for pos, i in enumerate(order):
            seen = [rows[j] for j in order[: pos + 1]]
            t = rows[i]["timestampMs"]
            positions = [r for r in seen if not r["collision"]]
            last = positions[-1] if positions else None
            speeds = [r["speed"] for r in positions if r["timestampMs"] >= t - ws]
            count = sum(1 for r in seen if r["collision"] and r["timestampMs"] >= t - wc)
            out[(rows[i]["seq"], rows[i]["side"])].append(
                (
                    last["x"] if last else 0.0,
                    last["y"] if last else 0.0,
                    last["speed"] if last else 0.0,
                    sum(speeds) / len(speeds) if speeds else 0.0,
                    count,
                )
            )
    return {k: sorted(v) for k, v in out.items()}


def arrival(updates, ws=10000, wc=30000, seeds=None):
    """The queue rule applied in (seq, side) order; ``seeds`` maps a ball to
    (x, y, speed, [(ts, speed)], [ts]). Same return shape as :func:`event_time`."""
    out = defaultdict(list)
    seeds = seeds or {}
    for ball, rows in _balls(updates).items():
        rows = sorted(rows, key=lambda r: (r["seq"], r["side"]))
        x, y, sp, sq, cq = seeds.get(ball, (0.0, 0.0, 0.0, [], []))
        sq, cq = list(sq), list(cq)
        for r in rows:
            t = r["timestampMs"]
            if r["collision"]:
                cq.append(t)
            else:
                x, y, sp = r["x"], r["y"], r["speed"]
                sq.append((t, r["speed"]))
            while sq and sq[0][0] < t - ws:
                sq.pop(0)
            while cq and cq[0] < t - wc:
                cq.pop(0)
            avg = sum(s for _, s in sq) / len(sq) if sq else 0.0
            out[(r["seq"], r["side"])].append((x, y, sp, avg, len(cq)))
    return {k: sorted(v) for k, v in out.items()}


def spark_rows(df):
    out = defaultdict(list)
    for r in df.collect():
        out[(r["seq"], r["side"])].append(
            (r["latestX"], r["latestY"], r["currentSpeed"], r["avgSpeed10s"], r["collisionsCount30s"])
        )
    return {k: sorted(v) for k, v in out.items()}


def same(a, b, tol=1e-9):
    if a.keys() != b.keys():
        return False
    for k in a:
        if len(a[k]) != len(b[k]):
            return False
        for ra, rb in zip(a[k], b[k]):
            for va, vb in zip(ra, rb):
                if abs(va - vb) > tol * max(1.0, abs(va), abs(vb)):
                    return False
    return True
