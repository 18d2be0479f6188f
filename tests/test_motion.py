"""Motion jobs with short time buckets, so that tracks, stops and chains cross their borders,
against plain Python. All events are made up for these tests."""

import math
import os
import random
from collections import defaultdict

import pytest

from kinemetrics.operators import chains, motion
from kinemetrics.operators.updates import position_updates
from kinemetrics.plans import inputs
from tests.helpers import close, collisions_df, positions_df


def busy_ball(seed, n=400):
    """One ball of a session reports nearly everything, with pauses, resends and copies."""
    rng = random.Random(seed)
    rows, t = [], -3_000
    for seq in range(n):
        t += rng.choice([0, 40, 250, 250, 900, 4_000, 6_000])
        ball = "b1" if rng.random() < 0.9 else rng.choice(["b2", None])
        speed = rng.choice([0.1, 0.2, 0.4, 0.5, 3.0]) if rng.random() < 0.6 else 0.3
        rows.append((rng.randrange(10**6) * 1000 + seq, "s", ball, t, rng.uniform(0, 3), rng.uniform(0, 3), speed, 0.0))
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    return rows


def latest_positions(rows):
    balls = defaultdict(dict)
    for seq, s, b, t, x, y, vx, vy in sorted(set(rows), key=lambda r: r[0]):
        balls[s, b][t] = (x, y, math.hypot(vx, vy))
    return balls


def test_tracks_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(motion, "BUCKET_MS", 5_000)
    rows = busy_ball(1)
    want = {}
    for (s, b), seen in latest_positions(rows).items():
        times = sorted(seen)
        for t, later in zip(times, [*times[1:], None]):
            end = later if later is not None and later - t <= 5_000 else t + 1
            for tick in range(-(-t // 1_000) * 1_000, end, 1_000):
                part = (tick - t) / (later - t) if tick > t else 0
                to = seen[later] if tick > t else seen[t]
                want[s, b, tick] = tuple(a + (c - a) * part for a, c in zip(seen[t][:2], to))
    found = {(r[0], r[1], r[2]): (r[3], r[4]) for r in motion.ball_tracks(position_updates(positions_df(spark, rows))).collect()}
    assert found.keys() == want.keys()
    assert all(close(a, b) for k in want for a, b in zip(found[k], want[k]))


def test_stop_over_many_buckets_is_one_row(spark):
    rows = busy_ball(2) + [(10**10 + i, "s", "still", i * 700, 1.0, 2.0, 0.1, 0.0) for i in range(100)]
    want = set()
    balls = defaultdict(list)
    for seq, s, b, t, x, y, vx, vy in set(rows):
        balls[s, b].append((t, seq, x, y, abs(vx)))
    for (s, b), seen in balls.items():
        run = []
        for row in [*sorted(seen), (0, 0, 0, 0, 9.0)]:
            if row[4] < 0.5:
                run.append(row)
                continue
            if run and run[-1][0] - run[0][0] >= 1_000:
                want.add((s, b, run[0][0], run[-1][0], run[0][2], run[0][3]))
            run = []
    found = motion.ball_stops(position_updates(positions_df(spark, rows)), bucket_ms=2_000).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want
    assert ("s", "still", 0, 69_300, 1.0, 2.0) in want


def test_speed_change_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(motion, "BUCKET_MS", 5_000)
    rows = busy_ball(3)
    seen = latest_positions(rows)
    times = sorted(seen["s", "b1"])
    hits = [(i, "s", "b1", rng_ball, t + d) for i, (t, d, rng_ball) in enumerate(zip(times, [0, 1, -1, 5_000] * 200, ["b2", None, "b1"] * 200))]
    found = motion.collision_speed_change(position_updates(positions_df(spark, rows)), collisions_df(spark, hits + hits[:9]))
    want = {}
    for seq, s, a, b, t in hits:
        for ball in {a, b} - {None}:
            own = seen[s, ball]
            before = [x for x in own if t - 5_000 <= x < t]
            after = [x for x in own if t < x <= t + 5_000]
            want[seq, ball] = (own[max(before)][2] if before else None, own[min(after)][2] if after else None)
    rows = found.collect()
    assert len(rows) == len(want)
    assert {(r["seq"], r["ballId"]): (r["speed_before"], r["speed_after"]) for r in rows} == want


def plain_chains(hits, link_ms=100):
    """hits: (seq, session, ballA, ballB, time)."""
    single = {}
    for seq, s, a, b, t in hits:
        key = (s, t, tuple(sorted((a, b), key=lambda x: (x is None, x or ""))))
        single[key] = min(seq, single.get(key, seq))
    parent = {k: k for k in single}

    def top(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    balls = defaultdict(list)
    for key in single:
        for ball in {*key[2]} - {None}:
            balls[key[0], ball].append(key)
    for own in balls.values():
        own.sort(key=lambda k: k[1])
        for a, b in zip(own, own[1:]):
            if b[1] - a[1] <= link_ms:
                parent[top(a)] = top(b)
    groups = defaultdict(list)
    for key in single:
        groups[top(key)].append(key)
    return {
        (min(single[k] for k in g), g[0][0], min(k[1] for k in g), max(k[1] for k in g), len(g), len({b for k in g for b in k[2]} - {None}))
        for g in groups.values() if len(g) > 1
    }


def test_long_chain_in_a_busy_session(spark):
    rng = random.Random(4)
    hits, t = [], -500
    for seq in range(600):
        t += rng.choice([10, 60, 99, 100, 100, 101, 130])
        a, b = rng.choice(["b1", "b2", "b3", None]), rng.choice(["b1", "b4", None])
        hits.append((10_000 - seq, rng.choice(["s", "s", None]), a, b, t))
    # Each ball hits the next one: a chain as long as the row of balls.
    hits += [(20_000 + i, "row", f"r{i}", f"r{i + 1}", i * 90) for i in range(200)]
    hits += [(30_000 + i, s, b, a, t) for i, (_, s, a, b, t) in enumerate(hits[::7])]
    found = chains.collision_chains(collisions_df(spark, hits), bucket_ms=1_000).collect()
    want = plain_chains(hits)
    assert len(found) == len(want) and set(map(tuple, found)) == want
    assert (20_000, "row", 0, 199 * 90, 200, 201) in want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_chains_of_stored_collisions(spark, data_root, folder):
    rows = inputs.collisions(spark, os.path.join(data_root, folder))
    valid = rows.where("timestampMs IS NOT NULL AND abs(x) < 1e300 AND abs(y) < 1e300 AND abs(relativeSpeed) < 1e300")
    hits = [tuple(r) for r in valid.select("seq", "sessionId", "ballAId", "ballBId", "timestampMs").collect()]
    found = chains.collision_chains(rows).collect()
    assert found and set(map(tuple, found)) == plain_chains(hits) and len(found) == len(plain_chains(hits))


def test_balls_that_pass_closely(spark):
    # Two pairs at the same moment: one reported as a collision within the margin, one not.
    rows = [(i, "s", b, 1_000, x, y, 1.0, 0.0) for i, (b, x, y) in enumerate(
        [("a", 0.0, 0.0), ("b", 0.19, 0.0), ("c", 5.0, 5.0), ("d", 4.9, 5.1), ("e", 0.2, 0.0), ("a ", 1e300, 0.0), (None, 0.0, 0.0)]
    )]
    tracks = motion.ball_tracks(position_updates(positions_df(spark, rows)), step_ms=100)
    hits = collisions_df(spark, [(100, "s", "d", "c", 2_000), (101, "s", "a", "b", 2_001), (102, None, "a", "b", 1_000)])
    found = {(r["ball_lo"], r["ball_hi"], r["tick_ms"]) for r in motion.near_misses(tracks, hits).collect()}
    assert found == {("a", "b", 1_000), ("b", "e", 1_000)}
