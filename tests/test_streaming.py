"""The streaming analytics job over files, stopped and restarted, equals the batch fold."""

import os

import pytest

from kinemetrics.operators.arrival import arrival_analytics
from kinemetrics.schemas import COLLISION_EVENT, POSITION_EVENT
from kinemetrics.streaming import jobs, sources
from tests import brute
from tests.test_properties import generate, updates_of


def test_stream_restarts_equal_batch(spark, scratch_dir):
    pos, col = generate(31, n=240)
    seqs = sorted({r[0] for r in pos} | {r[0] for r in col})
    cuts = [seqs[len(seqs) // 3], seqs[2 * len(seqs) // 3], seqs[-1]]
    pin, cin = os.path.join(scratch_dir, "pos"), os.path.join(scratch_dir, "col")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    lo = -1
    for hi in cuts:
        spark.createDataFrame([r for r in pos if lo < r[0] <= hi], POSITION_EVENT).coalesce(1).write.mode("append").parquet(pin)
        spark.createDataFrame([r for r in col if lo < r[0] <= hi], COLLISION_EVENT).coalesce(1).write.mode("append").parquet(cin)
        lo = hi
        updates = jobs.typed_updates_stream(
            sources.position_event_stream(spark, pin), sources.collision_event_stream(spark, cin)
        )
        q = jobs.start_analytics(updates, out, ckpt, available_now=False, interval="100 milliseconds")
        q.processAllAvailable()
        q.stop()
    streamed = spark.read.parquet(out)
    batch = arrival_analytics(updates_of(spark, pos, col))
    assert streamed.count() == batch.count()
    assert brute.same(brute.spark_rows(streamed), brute.spark_rows(batch))


def test_bucketed_upsert_rewrites_only_touched_buckets(spark, scratch_dir):
    from pyspark.sql import functions as F

    from kinemetrics.streaming.tables import read_latest_bucketed, upsert_version

    root = os.path.join(scratch_dir, "minute-counts")
    keys = ["sessionId", "minute_ms"]
    combine = jobs._add_minute_counts(keys)
    hour = F.floor(F.col("minute_ms") / F.lit(3_600_000))
    schema = "sessionId string, minute_ms long, positions long, collisions long"
    batches = [
        [("s", 0, 2, 0), ("s", 3_600_000, 1, 1), (None, 60_000, 5, 0)],
        [("s", 3_600_000, 4, 0)],
        [("s", 7_200_000, 1, 0), (None, 60_000, 1, 2)],
    ]
    written = []

    def run(b):
        rows = spark.createDataFrame(batches[b], schema)
        upsert_version(spark, root, b, rows, keys, combine, hour, written=written)

    run(0)
    run(1)
    # Replaying a batch rewrites its own version and changes nothing.
    run(1)
    run(2)

    def buckets(v):
        folder = os.path.join(root, f"version={v}")
        return sorted(d for d in os.listdir(folder) if d.startswith("bucket="))

    assert buckets(1) == ["bucket=1"]
    # Hour 1 of version 0 was superseded by version 1 before batch 2 ran.
    assert buckets(0) == ["bucket=0"]
    assert buckets(2) == ["bucket=0", "bucket=2"]
    got = {(r[0], r[1]): (r[2], r[3]) for r in read_latest_bucketed(spark, root).select(*keys, "positions", "collisions").collect()}
    assert got == {
        ("s", 0): (2, 0),
        ("s", 3_600_000): (5, 1),
        (None, 60_000): (6, 2),
        ("s", 7_200_000): (1, 0),
    }


def test_snapshot_versions_are_replaced_and_pruned(spark, scratch_dir):
    from kinemetrics.streaming.tables import read_latest_version, replace_by_key, upsert_version

    root = os.path.join(scratch_dir, "snapshot")
    keys = ["sessionId", "ballId"]
    schema = "sessionId string, ballId string, speed double"
    batches = [
        [("s", "a", 1.0), ("s", None, 2.0)],
        [("s", "a", 3.0)],
        [("s", None, 4.0), ("t", "a", 5.0)],
    ]
    written = []
    for b, rows in enumerate(batches):
        upsert_version(
            spark, root, b, spark.createDataFrame(rows, schema), keys, replace_by_key(keys),
            written=written,
        )
    assert sorted(d for d in os.listdir(root) if d.startswith("version=")) == [
        "version=1", "version=2"
    ]
    got = {(r[0], r[1]): r[2] for r in read_latest_version(spark, root).collect()}
    assert got == {("s", "a"): 3.0, ("s", None): 4.0, ("t", "a"): 5.0}


def test_a_failed_listing_stops_the_batch_and_keeps_the_rows(spark, scratch_dir, monkeypatch):
    from kinemetrics.streaming import tables

    root = f"{scratch_dir}/snapshot"
    combine = tables.replace_by_key(["k"])
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    tables.upsert_version(spark, root, 0, rows, ["k"], combine)

    def fail(*args):
        raise OSError("the store did not answer")

    with monkeypatch.context() as broken:
        broken.setattr(tables, "_files", fail)
        with pytest.raises(OSError):
            tables.upsert_version(spark, root, 1, rows.where("k = 2"), ["k"], combine)
    tables.upsert_version(spark, root, 1, spark.createDataFrame([(2, "c")], "k int, v string"), ["k"], combine)
    assert {tuple(r) for r in tables.read_latest_version(spark, root).collect()} == {(1, "a"), (2, "c")}


def test_messages_keep_each_balls_order(spark, scratch_dir):
    """Published after restarts; every file of a batch holds a task's messages as it sent them."""
    import json

    from pyspark.sql import functions as F

    from kinemetrics.schemas import RAW_RECORD

    pos, _ = generate(33, n=240)
    pos = [r for r in pos if all(v is not None and v == v and abs(v) < 1e15 for v in r[3:])]
    fields = [f.name for f in POSITION_EVENT][1:]
    rows = [(r[0], "motion", 0, i, None, None, json.dumps(dict(zip(fields, r[1:])))) for i, r in enumerate(sorted(pos))]
    folder, hits = f"{scratch_dir}/records", f"{scratch_dir}/hits"
    spark.createDataFrame([], RAW_RECORD).write.parquet(hits)
    for part in (rows[:90], rows[90:91], rows[91:]):
        spark.createDataFrame(part, RAW_RECORD).write.mode("append").parquet(folder)
        jobs.start_live_publish(
            sources.record_file_stream(spark, folder), sources.record_file_stream(spark, hits),
            f"{scratch_dir}/ckpt", folder=f"{scratch_dir}/topic", available_now=True,
        ).awaitTermination()
    place = ["batch_id", F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    sent = spark.read.parquet(f"{scratch_dir}/topic").select("*", *[F.col(p).alias(f"p{i}") if isinstance(p, str) else p.alias(f"p{i}") for i, p in enumerate(place)])
    got, want = {}, {}
    for r in sent.orderBy("p0", "p1", "p2").collect():
        got.setdefault(r["key"], []).append(json.loads(r["value"])["timestampMs"])
    for r in sorted(pos):
        want.setdefault("|".join("null" if v is None else v for v in r[1:3]), []).append(r[3])
    assert got == want


def test_a_busy_ball_takes_little_memory(monkeypatch):
    import random
    import tracemalloc

    import pandas as pd

    from kinemetrics.streaming import analytics

    class State:
        exists = False

        def update(self, values):
            self.exists, self.get = True, values

    def chunks(n, rng):
        for at in range(0, n, 5_000):
            seq = range(n - at, n - at - 5_000, -1)
            hit = [rng.random() < 0.1 for _ in seq]
            yield pd.DataFrame(
                {"seq": seq, "side": 0, "timestampMs": [s * 100 for s in seq], "collision": hit,
                 "x": [float(s) for s in seq], "y": 0.0, "speed": [rng.random() for _ in seq]}
            )

    def folded(n, pieces):
        monkeypatch.setattr(analytics, "ROWS_AT_ONCE", pieces)
        state = State()
        fold = analytics._stateful_fold(10_000, 30_000)
        return fold(("s", "b"), chunks(n, random.Random(5)), state), state

    whole, one = folded(20_000, 20_000)
    cut, other = folded(20_000, 777)
    pd.testing.assert_frame_equal(pd.concat(cut, ignore_index=True), pd.concat(whole, ignore_index=True))
    assert one.get == other.get

    tracemalloc.start()
    try:
        rows = sum(len(part) for part in folded(200_000, 5_000)[0])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 200_000 and peak < 100 * rows


def test_a_busy_balls_updates_are_held_once():
    """In a process of its own, since memory that was touched once stays with a process."""
    import subprocess
    import sys
    import textwrap

    script = """
        import resource
        import numpy as np, pandas as pd
        from kinemetrics.streaming import analytics

        class State:
            exists = False
            def update(self, values): pass

        def chunks(n):
            for at in range(0, n, 10_000):
                seq = np.arange(at, at + 10_000)
                yield pd.DataFrame({"seq": seq[::-1], "side": 0, "timestampMs": seq * 2_000, "collision": seq % 7 == 0,
                                    "x": seq * 1.0, "y": 0.0, "speed": 1.0})

        def peak(n):
            rows = sum(map(len, analytics._stateful_fold(10_000, 30_000)(("s", "b"), chunks(n), State())))
            assert rows == n
            return resource.getrusage(resource.RUSAGE_SELF).ru_maxrss * 1024

        print((-peak(20_000) + peak(1_500_000)) / 1_500_000)
    """
    found = subprocess.run(
        [sys.executable, "-c", textwrap.dedent(script)], capture_output=True, text=True, check=True,
        cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
    )
    assert float(found.stdout) < 70
