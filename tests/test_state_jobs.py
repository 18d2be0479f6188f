"""Stored-state jobs: resuming, rebuilding, merging and incremental runs."""

import math
import os

from pyspark.sql import functions as F

from kinemetrics.operators.arrival import arrival_analytics, rebuild_states
from kinemetrics.operators.state import state_drift, state_expired_samples, state_to_analytics
from kinemetrics.operators.updates import merge_updates
from kinemetrics.plans import state_jobs
from kinemetrics.schemas import BALL_STATE, COLLISION_EVENT, POSITION_EVENT
from tests import brute
from tests.test_properties import as_dicts, generate, updates_of

# A made-up stored state: ball a of s1 holds a stale sample behind a live head.
STATE_ROWS = [
    (
        "s1|a", "s1", "a", 1_700_000_050_000, 3.0, 4.0, 5.0,
        [(1_700_000_045_000, 5.0), (1_700_000_001_000, 1.0)],
        [1_700_000_030_000],
        6.5,
    ),
    ("null|b", None, "b", 1_700_000_000_000, 0.0, 0.0, 0.0, [], [], 0.0),
    ("s9|z", "s9", "z", 5, 1.0, 1.0, 1.0, [(5, 1.0)], [], 1.0),
]


def states_df(spark):
    return spark.createDataFrame(STATE_ROWS, BALL_STATE)


def seeds():
    return {
        (r[1], r[2]): (r[4], r[5], r[6], list(r[7]), list(r[8]))
        for r in STATE_ROWS
    }


def test_resume_from_state_matches_definition(spark):
    u = updates_of(spark, *generate(21))
    got = brute.spark_rows(arrival_analytics(u, states_df(spark)))
    assert brute.same(got, brute.arrival(as_dicts(u), seeds=seeds()))


def test_rebuild_then_resume_equals_one_run(spark):
    u = updates_of(spark, *generate(22))
    cut = sorted(r["seq"] for r in u.collect())[len(as_dicts(u)) // 2]
    first = rebuild_states(u.where(F.col("seq") <= cut))
    second = arrival_analytics(u.where(F.col("seq") > cut), first)
    whole = arrival_analytics(u).where(F.col("seq") > cut)
    assert brute.same(brute.spark_rows(second), brute.spark_rows(whole))


def test_rebuilt_state_holds_the_final_queues(spark):
    pos = [
        (1, "s", "a", 20_000, 0.0, 0.0, 10.0, 0.0),
        (2, "s", "a", 5_000, 1.0, 1.0, 2.0, 0.0),
        (3, "s", "a", 25_000, 2.0, 2.0, 6.0, 0.0),
    ]
    u = merge_updates(spark.createDataFrame(pos, POSITION_EVENT), spark.createDataFrame([], COLLISION_EVENT))
    st = rebuild_states(u).collect()
    assert len(st) == 1
    s = st[0]
    assert s["key"] == "s|a" and s["latestTimestampMs"] == 25_000
    assert [(x["timestampMs"], x["speed"]) for x in s["speedSamples"]] == [(20_000, 10.0), (5_000, 2.0), (25_000, 6.0)]
    assert s["speedSum10s"] == 18.0 and (s["latestX"], s["currentSpeed"]) == (2.0, 6.0)


def test_merge_keeps_idle_balls_with_exact_sum(spark):
    u = updates_of(spark, *generate(23))
    merged = {(r["sessionId"], r["ballId"]): r for r in rebuild_states(u, states_df(spark)).collect()}
    idle = merged[("s9", "z")]
    assert idle["latestTimestampMs"] == 5 and idle["speedSum10s"] == 1.0
    balls = {(r["sessionId"], r["ballId"]) for r in u.collect()}
    assert set(merged) == balls | {(r[1], r[2]) for r in STATE_ROWS}


def test_state_checks(spark):
    df = states_df(spark)
    drift = {r["key"]: r for r in state_drift(df).collect()}
    assert set(drift) == {"s1|a"} and math.isclose(drift["s1|a"]["drift"], 0.5)
    stale = {r["key"]: r for r in state_expired_samples(df).collect()}
    assert stale["s1|a"]["stale_speeds"] == 1 and stale["s1|a"]["stale_collisions"] == 0
    snap = {r["ballId"]: r for r in state_to_analytics(df).collect()}
    assert snap["a"]["avgSpeed10s"] == 3.0 and snap["a"]["collisionsCount30s"] == 1
    assert snap["b"]["avgSpeed10s"] == 0.0 and snap["b"]["seq"] is None


def test_incremental_second_run_is_the_tail(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.01")
    u = state_jobs.inputs.updates(spark, tables)
    seqs = sorted(r["seq"] for r in u.select("seq").collect())
    cut = seqs[len(seqs) // 3]
    second = state_jobs.ball_analytics_incremental(spark, tables, cut=cut, out_dir=scratch_dir)
    whole = arrival_analytics(u).where(F.col("seq") > cut)
    assert second.count() == whole.count()
    assert brute.same(brute.spark_rows(second), brute.spark_rows(whole))
    appended = spark.read.parquet(os.path.join(scratch_dir, "analytics"))
    assert appended.count() == u.count()


def test_repeating_an_incremental_run_adds_no_row_twice(spark, scratch_dir):
    from kinemetrics.plans.state_jobs import incremental_run

    u = updates_of(spark, *generate(31, n=60))
    for _ in range(2):
        incremental_run(spark, u, None, f"{scratch_dir}/rows", f"{scratch_dir}/run1")
    assert spark.read.parquet(f"{scratch_dir}/rows").count() == u.count()


def test_extreme_timestamps_do_not_stop_the_event_time_job(spark):
    from kinemetrics.operators.windows import event_time_analytics

    times = [-(2**63), -(2**63) + 5, 0, 2**63 - 1]
    pos = [(i, "s", "a", t, 1.0, 1.0, 3.0, 4.0) for i, t in enumerate(times)]
    u = updates_of(spark, pos, [])
    for job in (event_time_analytics, arrival_analytics):
        assert sorted(r["timestampMs"] for r in job(u).collect()) == times
