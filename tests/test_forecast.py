"""Collision forecasts against plain Python. All events are made up for these tests."""

import math
import random

from kinemetrics.operators import forecast
from kinemetrics.operators.updates import merge_updates
from tests.helpers import close, collisions_df, positions_df


def events(spark, seed=3, n=250):
    """Positions and collisions of two sessions, one of them without an id, with ties and copies."""
    rng = random.Random(seed)
    positions, collisions = [], []
    for seq in range(n):
        session, t = rng.choice(["s", "s", None]), rng.randrange(-40_000, 60_000, 500)
        if rng.random() < 0.7:
            positions.append((seq, session, rng.choice(["a", "b", None]), t, 1.0, 1.0, rng.uniform(0, 3), 0.0))
        else:
            collisions.append((seq, session, rng.choice(["a", "b"]), rng.choice(["a", "b", None]), t))
    return positions + positions[:20], collisions + collisions[:10]


def updates(spark, positions, collisions):
    return merge_updates(positions_df(spark, positions), collisions_df(spark, collisions))


def test_outcomes_across_buckets(spark):
    positions, collisions = events(spark)
    want = {}
    for seq, session, ball, t, *_ in positions:
        times = [r[3] for r in positions if r[1] == session] + [r[4] for r in collisions if r[1] == session]
        hits = [c[4] for c in collisions if c[1] == session and ball in c[2:4]]
        hit = any(t < h <= t + 5_000 for h in hits)
        middle = (min(times) + max(times)) / 2
        collided = True if hit else None if max(times) < t + 5_000 else False
        want[seq] = (session, ball, t, collided, t + 5_000 < middle, t >= middle)
    rows = forecast.reports_with_outcome(updates(spark, positions, collisions), bucket_ms=7_000)
    found = rows.select("seq", "sessionId", "ballId", "timestampMs", "collided", "early", "late").collect()
    assert len(found) == len(want)
    assert {r[0]: tuple(r[1:]) for r in found} == want


def test_measures_see_nothing_later(spark):
    positions, collisions = events(spark, seed=4)
    cut = 10_000

    def measures(p, c):
        rows = forecast.reports_with_outcome(updates(spark, p, c)).where(f"timestampMs <= {cut}")
        return {r[0]: tuple(r[1:]) for r in rows.select("seq", *forecast.MEASURES).collect()}

    known = measures([r for r in positions if r[3] <= cut], [r for r in collisions if r[4] <= cut])
    assert known and known == measures(positions, collisions)


def test_forecast_beats_the_share_of_collisions(spark):
    # One ball collides every two seconds, the other one never.
    positions = [(i, "s", "ab"[i % 2], i * 250, 0.0, 0.0, 1.0, 0.0) for i in range(2_000)]
    collisions = [(10_000 + i, "s", "a", None, i * 2_000) for i in range(250)]
    found = forecast.collision_forecast(updates(spark, positions, collisions)).collect()
    assert {r["seq"] for r in found} == set(range(1_000, 2_000))
    assert all(0 <= r["probability"] <= 1 for r in found)
    known = [r for r in found if r["collided"] is not None]
    loss = -sum(math.log(r["probability"] if r["collided"] else 1 - r["probability"]) for r in known) / len(known)
    assert loss < 0.3 * math.log(2)


def test_one_outcome_or_no_events(spark):
    positions = [(i, "s", "a", i * 1_000, 0.0, 0.0, 1.0, 0.0) for i in range(40)]
    found = forecast.collision_forecast(updates(spark, positions, [])).collect()
    # Fifteen reports are known to have had no collision before the middle.
    assert len(found) == 20
    assert all(close(r["probability"], 1 / 17) for r in found)
    assert forecast.collision_forecast(updates(spark, [], [])).count() == 0
