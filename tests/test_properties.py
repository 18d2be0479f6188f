"""Both analytics orders against brute-force definitions on generated inputs.

Generated balls include null ids, repeated rows (same seq), self-collisions, wall hits,
timestamp ties and late events, and are spread over several time buckets.
"""

import random

import pytest

from kinemetrics.operators.arrival import arrival_analytics
from kinemetrics.operators.reports import idle_gaps, window_occupancy
from kinemetrics.operators.updates import merge_updates
from kinemetrics.operators.windows import event_time_analytics
from kinemetrics.schemas import COLLISION_EVENT, POSITION_EVENT
from tests import brute


def generate(seed, n=160, late=True, span=400_000):
    rnd = random.Random(seed)
    sessions = ["s1", "s2", None]
    balls = ["a", "b", "A", None]
    pos, col = [], []
    seq = 0
    t = 1_700_000_000_000
    for _ in range(n):
        seq += rnd.randint(1, 3)
        step = rnd.choice([0, 0, 1, 100, 2500, 9999, 10000, 10001, 29999, 30000, 30001])
        t += step if span else 0
        ts = t - (rnd.choice([0, 0, 0, 5000, 15000, 60000]) if late else 0)
        s = rnd.choice(sessions)
        if rnd.random() < 0.7:
            row = (seq, s, rnd.choice(balls), ts, rnd.uniform(0, 40), rnd.uniform(0, 20),
                   rnd.uniform(-5, 5), rnd.uniform(-5, 5))
            pos.append(row)
            if rnd.random() < 0.1:
                pos.append(row)  # a repeated delivery: same seq, same content
        else:
            a = rnd.choice(balls)
            b = rnd.choice(balls + [a])
            row = (seq, s, a, b, ts, 1.0, 1.0, 2.0)
            col.append(row)
            if rnd.random() < 0.1:
                col.append(row)
    return pos, col


def updates_of(spark, pos, col):
    return merge_updates(
        spark.createDataFrame(pos, POSITION_EVENT), spark.createDataFrame(col, COLLISION_EVENT)
    )


def as_dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("seed", range(6))
def test_event_time_matches_definition(spark, seed):
    u = updates_of(spark, *generate(seed))
    rows = as_dicts(u)
    for bucket in (None, 30_000, 50_000):
        got = brute.spark_rows(event_time_analytics(u, bucket_ms=bucket))
        assert brute.same(got, brute.event_time(rows)), (seed, bucket)


@pytest.mark.parametrize("ws,wc", [(5000, 60000), (0, 0), (10000, 30000), (1, 100000)])
def test_custom_windows_match_definition(spark, ws, wc):
    u = updates_of(spark, *generate(11))
    got = brute.spark_rows(event_time_analytics(u, ws, wc))
    assert brute.same(got, brute.event_time(as_dicts(u), ws, wc))


@pytest.mark.parametrize("seed", range(6))
def test_arrival_matches_definition(spark, seed):
    u = updates_of(spark, *generate(seed))
    got = brute.spark_rows(arrival_analytics(u))
    assert brute.same(got, brute.arrival(as_dicts(u)))


def test_orders_agree_when_time_never_falls(spark):
    u = updates_of(spark, *generate(3, late=False))
    assert brute.same(
        brute.spark_rows(event_time_analytics(u)), brute.spark_rows(arrival_analytics(u))
    )


def test_repartitioning_changes_nothing(spark):
    u = updates_of(spark, *generate(4))
    a = brute.spark_rows(arrival_analytics(u.repartition(7)))
    b = brute.spark_rows(arrival_analytics(u.coalesce(1)))
    e1 = brute.spark_rows(event_time_analytics(u.repartition(5)))
    e2 = brute.spark_rows(event_time_analytics(u.coalesce(1)))
    assert brute.same(a, b) and brute.same(e1, e2)


def test_shifting_time_changes_only_timestamps(spark):
    pos, col = generate(5)
    shift = 123_456_789
    pos2 = [(s, se, b, t + shift, x, y, vx, vy) for (s, se, b, t, x, y, vx, vy) in pos]
    col2 = [(s, se, a, b, t + shift, x, y, r) for (s, se, a, b, t, x, y, r) in col]
    for job in (event_time_analytics, arrival_analytics):
        a = brute.spark_rows(job(updates_of(spark, pos, col)))
        b = brute.spark_rows(job(updates_of(spark, pos2, col2)))
        assert brute.same(a, b)


def test_sessions_are_independent(spark):
    pos, col = generate(6)
    extra = [(10_000 + i, "s9", "a", 1_700_000_000_000 + i * 10, 1.0, 1.0, 1.0, 1.0) for i in range(50)]
    for job in (event_time_analytics, arrival_analytics):
        a = brute.spark_rows(job(updates_of(spark, pos, col)))
        b = brute.spark_rows(job(updates_of(spark, pos + extra, col)))
        assert brute.same(a, {k: v for k, v in b.items() if k[0] < 10_000})


def test_exact_sums_do_not_cancel(spark):
    # A huge speed followed, after it expires, by a small one: the mean must be exact.
    pos = [
        (1, "s", "a", 0, 0.0, 0.0, 1e14, 0.0),
        (2, "s", "a", 20_000, 0.0, 0.0, 0.1, 0.0),
    ]
    for job in (event_time_analytics, arrival_analytics):
        rows = {r["seq"]: r for r in job(updates_of(spark, pos, [])).collect()}
        assert rows[2]["avgSpeed10s"] == pytest.approx(0.1, rel=1e-12)


def _idle_gaps_by_definition(rows):
    by_ball, session_last = {}, {}
    for r in rows:
        by_ball.setdefault((r["sessionId"], r["ballId"]), []).append(r["timestampMs"])
        s = r["sessionId"]
        session_last[s] = max(session_last.get(s, r["timestampMs"]), r["timestampMs"])
    out = {}
    for (s, b), ts in by_ball.items():
        ts.sort()
        gaps = [(ts[i] - ts[i - 1], ts[i - 1]) for i in range(1, len(ts))]
        longest = max((g for g, _ in gaps), default=None)
        start = min((st for g, st in gaps if g == longest), default=None)
        out[(s, b)] = (len(ts), ts[0], ts[-1], longest, start, session_last[s] - ts[-1])
    return out


@pytest.mark.parametrize("seed", range(4))
def test_idle_gaps_match_definition(spark, seed):
    u = updates_of(spark, *generate(seed))
    want = _idle_gaps_by_definition(as_dicts(u))
    for bucket in (3_600_000, 20_000):
        got = {
            (r["sessionId"], r["ballId"]): (
                r["updates"], r["first_ms"], r["last_ms"], r["longest_gap_ms"],
                r["gap_start_ms"], r["silent_tail_ms"],
            )
            for r in idle_gaps(u, bucket_ms=bucket).collect()
        }
        assert got == want, (seed, bucket)


def test_idle_gaps_single_update_has_no_gap(spark):
    pos = [(1, "s", "a", 5_000, 0.0, 0.0, 1.0, 0.0), (2, "s", "b", 9_000, 0.0, 0.0, 1.0, 0.0)]
    rows = {r["ballId"]: r for r in idle_gaps(updates_of(spark, pos, [])).collect()}
    assert rows["a"]["longest_gap_ms"] is None and rows["a"]["silent_tail_ms"] == 4_000
    assert rows["b"]["silent_tail_ms"] == 0


@pytest.mark.parametrize("seed", range(3))
def test_window_occupancy_matches_definition(spark, seed):
    u = updates_of(spark, *generate(seed))
    rows = as_dicts(u)
    want = {}
    by_ball = {}
    for r in rows:
        by_ball.setdefault((r["sessionId"], r["ballId"]), []).append(r)
    for key, rs in by_ball.items():
        rs.sort(key=lambda r: (r["timestampMs"], r["seq"], r["side"]))
        best = None
        max_coll = 0
        for i, r in enumerate(rs):
            t = r["timestampMs"]
            seen = rs[: i + 1]
            n = sum(1 for q in seen if not q["collision"] and q["timestampMs"] >= t - 10_000)
            c = sum(1 for q in seen if q["collision"] and q["timestampMs"] >= t - 30_000)
            max_coll = max(max_coll, c)
            if best is None or n > best[0]:
                best = (n, t, r["seq"], r["side"])
        want[key] = (len(rs), *best, max_coll)
    occ = window_occupancy(event_time_analytics(u, bucket_ms=40_000, samples=True))
    got = {
        (r["sessionId"], r["ballId"]): (
            r["updates"], r["max_speed_samples"], r["peak_timestampMs"], r["peak_seq"],
            r["peak_side"], r["max_collisions"],
        )
        for r in occ.collect()
    }
    assert got == want, seed
