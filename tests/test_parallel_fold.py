"""The arrival-order fold equals the definition however its balls are split: where groups can
begin often (in-order balls) and where they can't (late events, sparse balls)."""

import pytest
from pyspark.sql import functions as F

from kinemetrics.operators.arrival import arrival_analytics, rebuild_states, run_fold
from tests import brute
from tests.helpers import close
from tests.test_properties import as_dicts, generate, updates_of
from tests.test_state_jobs import seeds, states_df


@pytest.mark.parametrize("seed,late,rows_per_group", [(1, False, 20), (2, True, 20), (3, True, 7), (4, False, 3)])
def test_chunked_rows_match_definition(spark, seed, late, rows_per_group):
    u = updates_of(spark, *generate(seed, n=300, late=late))
    got = brute.spark_rows(arrival_analytics(u, rows_per_group=rows_per_group))
    assert brute.same(got, brute.arrival(as_dicts(u)))


def test_chunked_with_seed_states(spark):
    u = updates_of(spark, *generate(21, n=300))
    got = brute.spark_rows(arrival_analytics(u, states_df(spark), rows_per_group=15))
    assert brute.same(got, brute.arrival(as_dicts(u), seeds=seeds()))


@pytest.mark.parametrize("with_states", [False, True])
def test_chunked_states_equal_sequential(spark, with_states):
    u = updates_of(spark, *generate(22, n=300))
    st = states_df(spark) if with_states else None

    def key(df):
        out = {}
        for r in df.collect():
            d = r.asDict(recursive=True)
            d["speedSamples"] = [(s["timestampMs"], s["speed"]) for s in d["speedSamples"]]
            out[(d["sessionId"], d["ballId"])] = d
        return out

    a = key(rebuild_states(u, st, rows_per_group=12))
    b = key(run_fold(u, st, emit="state"))
    assert a.keys() == b.keys()
    for k in a:
        for c in ("key", "latestTimestampMs", "latestX", "latestY", "currentSpeed", "speedSamples", "collisionTimestamps"):
            assert a[k][c] == b[k][c], (k, c)
        assert a[k]["speedSum10s"] == pytest.approx(b[k]["speedSum10s"], rel=1e-12, abs=1e-12)


def test_ordinal_orders_copies(spark):
    u = updates_of(spark, *generate(23, n=300))
    rows = arrival_analytics(u, ordinal=True, rows_per_group=10)
    dup = rows.groupBy("seq", "side").agg(F.count("*").alias("n"), F.countDistinct("_k").alias("k"))
    assert dup.where("n != k").count() == 0


def test_busy_ball_is_split_and_replays_little(spark):
    from kinemetrics.operators.arrival import _chunk_groups, _fold_input

    # One busy ball reporting every 100 ms, in order: chunks span more than the longest window.
    pos = [(10 * i, "s", "a", 1_000_000 + 100 * i, 1.0, 1.0, 1.0, float(i % 7)) for i in range(4000)]
    u = updates_of(spark, pos, [])
    groups = _chunk_groups(_fold_input(u, None, 5000), 30000, 1000).collect()
    assert len(groups) == 8 and {r["group"] for r in groups} == {0, 1, 2, 3}
    assert sorted(r["index"] - r["replay_from"] for r in groups if r["replay_from"]) == [1, 1, 1]
    assert brute.same(
        brute.spark_rows(arrival_analytics(u, rows_per_group=1000)), brute.spark_rows(arrival_analytics(u))
    )


def test_busy_ball_is_split_at_high_event_rates(spark):
    from kinemetrics.operators.arrival import _chunk_groups, _fold_input

    # Forty updates a second: a replay has to reach back over several chunks of 250 updates.
    pos = [(i, "s", "a", 1_000_000 + 25 * i - (i % 97 == 0) * 900, 1.0 * i, 1.0, 1.0, float(i % 7)) for i in range(20_000)]
    hits = [(20_000 + i, "s", "a", "b", 1_500_000 + 25 * i, 1.0, 1.0, 1.0) for i in range(4_000)]
    u = updates_of(spark, pos, hits)
    groups = [r for r in _chunk_groups(_fold_input(u, None, 250), 30_000, 1_000).collect() if r["ballId"] == "a"]
    begins = [r["index"] - r["replay_from"] for r in groups if r["replay_from"]]
    assert len(begins) >= 6 and 4 <= min(begins) and sum(begins) <= 1.2 * len(groups)
    assert brute.same(
        brute.spark_rows(arrival_analytics(u, rows_per_group=1_000)), brute.spark_rows(arrival_analytics(u))
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chunked_equals_sequential_on_tables(spark, data_root, folder):
    import os

    from kinemetrics.plans import inputs

    u = inputs.updates(spark, os.path.join(data_root, folder))
    chunked = brute.spark_rows(arrival_analytics(u, rows_per_group=300))
    whole = brute.spark_rows(arrival_analytics(u, rows_per_group=10**9))
    assert brute.same(chunked, whole)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_of_chunked_rows_equals_sequential(spark, data_root, folder):
    import os

    from kinemetrics.operators.windows import latest_snapshot_by
    from kinemetrics.plans import inputs

    u = inputs.updates(spark, os.path.join(data_root, folder))

    def snap(rows_per_group):
        rows = arrival_analytics(u, ordinal=True, rows_per_group=rows_per_group)
        return {
            (r["sessionId"], r["ballId"]): tuple(r)[2:]
            for r in latest_snapshot_by(rows, ["seq", "side"]).collect()
        }

    chunked, whole = snap(300), snap(10**9)
    assert chunked.keys() == whole.keys()
    for k in whole:
        assert all(close(a, b) for a, b in zip(chunked[k], whole[k])), k
