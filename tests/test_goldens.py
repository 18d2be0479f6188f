"""Hand-derived goldens for both processing orders."""

import pytest

from kinemetrics.operators.arrival import arrival_analytics
from kinemetrics.operators.updates import merge_updates
from kinemetrics.operators.windows import event_time_analytics
from tests.helpers import close, collisions_df, positions_df

# In-order events: P = position, C = collision (contact point and speed are 99, never output).
G1_POSITIONS = [
    (2, "s1", "a", 2000, 1.0, 2.0, 3.0, 4.0),
    (3, "s1", "a", 2000, 2.0, 3.0, 6.0, 8.0),
    (4, "s1", "a", 12000, 3.0, 4.0, 0.0, -3.0),
    (5, "s1", "a", 12001, 4.0, 5.0, 5.0, 12.0),
    (7, "s1", "a", 31001, 5.0, 6.0, 0.0, 2.0),
    (9, "s2", "a", 32000, 9.0, 9.0, 8.0, 15.0),
]
G1_COLLISIONS = [
    (1, "s1", "a", "b", 1000),
    (6, "s1", "a", "b", 31000),
    (8, "s1", "a", "a", 32000),
    (10, "s2", "a", "b", 33000),
    (11, "s2", "a", "b", 33000),
]
# (seq, side, session, ball, ts, latestX, latestY, currentSpeed, avg10s, count30s)
G1_EXPECTED = [
    (1, 0, "s1", "a", 1000, 0, 0, 0, 0, 1),
    (1, 1, "s1", "b", 1000, 0, 0, 0, 0, 1),
    (2, 0, "s1", "a", 2000, 1, 2, 5, 5, 1),
    (3, 0, "s1", "a", 2000, 2, 3, 10, 7.5, 1),
    (4, 0, "s1", "a", 12000, 3, 4, 3, 6, 1),
    (5, 0, "s1", "a", 12001, 4, 5, 13, 8, 1),
    (6, 0, "s1", "a", 31000, 4, 5, 13, 0, 2),
    (6, 1, "s1", "b", 31000, 0, 0, 0, 0, 2),
    (7, 0, "s1", "a", 31001, 5, 6, 2, 2, 1),
    (8, 0, "s1", "a", 32000, 5, 6, 2, 2, 2),
    (8, 1, "s1", "a", 32000, 5, 6, 2, 2, 3),
    (9, 0, "s2", "a", 32000, 9, 9, 17, 17, 0),
    (10, 0, "s2", "a", 33000, 9, 9, 17, 17, 1),
    (10, 1, "s2", "b", 33000, 0, 0, 0, 0, 1),
    (11, 0, "s2", "a", 33000, 9, 9, 17, 17, 2),
    (11, 1, "s2", "b", 33000, 0, 0, 0, 0, 2),
]

# Out-of-order events for ball a of s1: (seq, kind, ts, speed).
G2_EVENTS = [
    (1, "P", 20000, 10.0),
    (2, "P", 5000, 2.0),
    (3, "P", 25000, 6.0),
    (4, "P", 30001, 4.0),
    (5, "C", 60000, None),
    (6, "P", 1000, 8.0),
    (7, "P", 12000, 2.0),
]
# (seq, currentSpeed, arrival mean, arrival count, event-time mean, event-time count)
G2_EXPECTED = [
    (1, 10, 10, 0, 6, 0),
    (2, 2, 6, 0, 5, 0),
    (3, 6, 6, 0, 8, 0),
    (4, 4, 5, 0, 5, 0),
    (5, 4, 0, 1, 0, 1),
    (6, 8, 8, 1, 8, 0),
    (7, 2, 2, 1, 2, 0),
]


def _g1_updates(spark):
    return merge_updates(positions_df(spark, G1_POSITIONS), collisions_df(spark, G1_COLLISIONS))


def _check_g1(rows):
    got = {(r["seq"], r["side"]): r for r in rows}
    assert len(rows) == len(G1_EXPECTED)
    for seq, side, sess, ball, ts, lx, ly, cs, avg, cnt in G1_EXPECTED:
        r = got[(seq, side)]
        assert (r["sessionId"], r["ballId"], r["timestampMs"]) == (sess, ball, ts)
        assert close(r["latestX"], float(lx)) and close(r["latestY"], float(ly))
        assert close(r["currentSpeed"], float(cs)), (seq, side, r)
        assert close(r["avgSpeed10s"], float(avg)), (seq, side, r)
        assert r["collisionsCount30s"] == cnt, (seq, side, r)


@pytest.mark.parametrize("bucket_ms", [None, 30000, 45000, 1000000])
def test_g1_event_time(spark, bucket_ms):
    _check_g1(event_time_analytics(_g1_updates(spark), bucket_ms=bucket_ms).collect())


def test_g1_arrival(spark):
    _check_g1(arrival_analytics(_g1_updates(spark)).collect())


def _g2_updates(spark):
    pos = [(s, "s1", "a", t, 0.0, 0.0, v, 0.0) for s, k, t, v in G2_EVENTS if k == "P"]
    col = [(s, "s1", "a", "b", t) for s, k, t, v in G2_EVENTS if k == "C"]
    return merge_updates(positions_df(spark, pos), collisions_df(spark, col))


def test_g2_arrival(spark):
    rows = [r for r in arrival_analytics(_g2_updates(spark)).collect() if r["ballId"] == "a"]
    got = {r["seq"]: r for r in rows}
    for seq, cs, avg, cnt, _, _ in G2_EXPECTED:
        r = got[seq]
        assert close(r["currentSpeed"], float(cs))
        assert close(r["avgSpeed10s"], float(avg)), (seq, r)
        assert r["collisionsCount30s"] == cnt, (seq, r)


def test_g2_event_time(spark):
    rows = [r for r in event_time_analytics(_g2_updates(spark)).collect() if r["ballId"] == "a"]
    got = {r["seq"]: r for r in rows}
    for seq, _, _, _, avg, cnt in G2_EXPECTED:
        r = got[seq]
        assert close(r["avgSpeed10s"], float(avg)), (seq, r)
        assert r["collisionsCount30s"] == cnt, (seq, r)
