"""Corrected analytics against two full runs, before and after the late events."""

import os
import random

import pytest

from kinemetrics.operators.corrections import nth_smallest
from kinemetrics.operators.windows import event_time_analytics
from kinemetrics.plans import analytics, inputs
from kinemetrics.streaming.tables import read_buckets


def last_copies(rows):
    found = {}
    for r in sorted(rows.collect(), key=lambda r: r["_k"]):
        found[r["seq"], r["side"]] = r
    return found


def values(r):
    return [r[c] for c in ("latestX", "latestY", "currentSpeed", "avgSpeed10s", "collisionsCount30s")]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_corrections_equal_a_full_run(spark, data_root, scratch_dir, folder):
    tables = os.path.join(data_root, folder)
    seqs = sorted(r[0] for t in (inputs.positions, inputs.collisions) for r in t(spark, tables).select("seq").collect())
    cut = seqs[-(-len(seqs) // 2) - 1]
    updates = inputs.updates(spark, tables)
    old = last_copies(event_time_analytics(updates.where(f"seq <= {cut}"), ordinal=True))
    new = last_copies(event_time_analytics(updates, ordinal=True))
    want = {
        k for k in old
        if any(abs(a - b) > 1e-9 * max(abs(a), abs(b)) for a, b in zip(values(old[k]), values(new[k])))
    }
    found = analytics.late_event_corrections(spark, tables, out_dir=f"{scratch_dir}/published").collect()
    assert want and len(found) == len(want) and {(r["seq"], r["side"]) for r in found} == want
    assert all(values(r) == pytest.approx(values(new[r["seq"], r["side"]])) for r in found)
    table = read_buckets(spark, f"{scratch_dir}/published").collect()
    assert len(table) == len(new)
    assert all(values(r) == pytest.approx(values(new[r["seq"], r["side"]])) for r in table)


def test_nth_smallest(spark):
    rng = random.Random(8)
    numbers = [rng.choice([-(2**63), 2**63 - 1, 0, rng.randrange(-(10**12), 10**12)]) for _ in range(200)]
    rows = spark.createDataFrame([(x,) for x in numbers], "seq long")
    assert [nth_smallest(rows, "seq", n) for n in (1, 77, 200)] == [sorted(numbers)[n - 1] for n in (1, 77, 200)]
