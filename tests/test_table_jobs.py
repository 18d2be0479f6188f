"""Jobs that write tables, run over the stored tables and checked against the jobs they
must agree with: rebuilt state against the arrival-order snapshot, merged state against
stored state, resumed analytics against a fresh run, landed records against their input,
written keyed output against the encoded analytics."""

import json
import os

import pytest
from pyspark.sql import functions as F

from kinemetrics.operators.state import state_to_analytics
from kinemetrics.plans import analytics, ingest, inputs, state_jobs
from tests.helpers import close

BALL = ["sessionId", "ballId"]
METRICS = ["latestX", "latestY", "currentSpeed", "avgSpeed10s", "collisionsCount30s"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _by_ball(df, cols):
    return {(r["sessionId"], r["ballId"]): tuple(r[c] for c in cols) for r in df.collect()}


def _same(a, b):
    assert a.keys() == b.keys()
    for k in a:
        assert all(close(x, y) for x, y in zip(a[k], b[k])), (k, a[k], b[k])


def test_rebuilt_state_is_the_arrival_snapshot(spark, tables, scratch_dir):
    states = state_jobs.ball_state_rebuild(spark, tables, out_dir=scratch_dir)
    snapshot = analytics.ball_snapshot(spark, tables)
    _same(
        _by_ball(state_to_analytics(states), ["timestampMs", *METRICS]),
        _by_ball(snapshot, ["timestampMs", *METRICS]),
    )


def test_snapshot_upsert_replaces_updated_balls_and_keeps_the_rest(spark, tables, scratch_dir):
    merged = state_jobs.snapshot_upsert(spark, tables, out_dir=scratch_dir)
    updated = _by_ball(inputs.updates(spark, tables).select(*BALL).distinct(), [])
    stored = _by_ball(state_to_analytics(inputs.states(spark, tables)), ["timestampMs", *METRICS])
    got = _by_ball(state_to_analytics(merged), ["timestampMs", *METRICS])
    assert merged.count() == len(got)
    assert got.keys() == updated.keys() | stored.keys()
    kept = {k: v for k, v in got.items() if k not in updated}
    _same(kept, {k: stored[k] for k in kept})
    resumed = analytics_by_last_update(state_jobs.ball_analytics_resume_state(spark, tables))
    _same({k: got[k] for k in updated}, resumed)


def analytics_by_last_update(rows):
    last = rows.groupBy(*BALL).agg(
        F.max_by(F.struct("timestampMs", *METRICS), F.struct("seq", "side")).alias("r")
    )
    return _by_ball(last.select(*BALL, "r.*"), ["timestampMs", *METRICS])


def test_resume_rows_match_a_fresh_run_for_balls_without_state(spark, tables):
    resumed = state_jobs.ball_analytics_resume_state(spark, tables)
    fresh = analytics.ball_analytics_arrival(spark, tables)
    assert resumed.count() == fresh.count()
    stored = inputs.states(spark, tables).select(*BALL).distinct()
    cols = [*BALL, "seq", "side", "timestampMs", *METRICS]

    def rows(df):
        return sorted(
            (tuple(r) for r in df.join(stored, on=_null_safe(df, stored), how="left_anti").select(*cols).collect()),
            key=repr,
        )

    a, b = rows(resumed), rows(fresh)
    assert len(a) == len(b)
    assert all(all(close(x, y) for x, y in zip(p, q)) for p, q in zip(a, b))


def _null_safe(left, right):
    return [left[c].eqNullSafe(right[c]) for c in BALL]


def test_collision_ingest_lands_every_record_once(spark, tables, scratch_dir):
    typed = ingest.collision_ingest(spark, tables, out_dir=scratch_dir)
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    total = spark.read.parquet(os.path.join(tables, "collision_records.parquet")).count()
    assert typed.count() + quarantine.count() == total
    assert typed.count() == ingest.decode_collisions(spark, tables).count()
    assert set(quarantine.select("source").distinct().toPandas()["source"]) <= {"collision"}


def test_written_output_is_the_encoded_arrival_analytics(spark, tables, scratch_dir):
    written = analytics.analytics_records_output(spark, tables, out_dir=scratch_dir)
    encoded = analytics.encode_records(analytics.ball_analytics_arrival(spark, tables))

    def records(df):
        return sorted(
            (r["seq"], r["side"], r["key"], json.dumps(json.loads(r["value"]), sort_keys=True))
            for r in df.collect()
        )

    assert records(written) == records(encoded)
