"""Reports without reference SQL: approximate answers within their bounds, JSON output
records, peaks and disagreement rows against exact recomputation."""

import json
import math
import os
from collections import Counter, defaultdict

import pytest

from kinemetrics.operators.arrival import arrival_analytics
from kinemetrics.operators.reports import with_delay
from kinemetrics.operators.windows import event_time_analytics
from kinemetrics.plans import analytics, ingest, inputs, reports
from kinemetrics.plans.inputs import classified_records
from kinemetrics.schemas import OUTPUT_FIELDS


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def _rank_ok(values, p, q, slack):
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(vals) if v == p]
    assert ranks, "returned value does not occur in the data"
    assert min(abs(r - target) for r in ranks) <= max(slack * n, 1), (p, q, n)


def test_speed_quantiles_within_rank_bound(spark, tables):
    speeds = defaultdict(list)
    for r in analytics.position_updates(spark, tables).select("sessionId", "speed").collect():
        speeds[r["sessionId"]].append(r["speed"])
    rows = reports.speed_quantiles_approx(spark, tables).collect()
    assert {r["sessionId"] for r in rows} == set(speeds)
    for r in rows:
        assert r["samples"] == len(speeds[r["sessionId"]])
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            _rank_ok(speeds[r["sessionId"]], r[col], q, 0.01)


def test_arrival_delay_quantiles_within_rank_bound(spark, tables):
    delays = defaultdict(list)
    for r in with_delay(classified_records(spark, tables)).collect():
        delays[r["source"]].append(r["delay_ms"])
    for r in ingest.arrival_delay_quantiles_approx(spark, tables).collect():
        assert r["records"] == len(delays[r["source"]])
        for col, q in (("p50_ms", 0.5), ("p99_ms", 0.99), ("p999_ms", 0.999)):
            _rank_ok(delays[r["source"]], r[col], q, 0.001)
    stats = {r["source"]: r for r in ingest.arrival_delay_stats(spark, tables).collect()}
    for src, d in delays.items():
        s = stats[src]
        assert (s["records"], s["min_delay_ms"], s["max_delay_ms"]) == (len(d), min(d), max(d))
        assert s["mean_delay_ms"] == pytest.approx(sum(d) / len(d))
        assert s["late_records"] == sum(1 for x in d if x > 1000)


def test_active_balls_within_error_bound(spark, tables):
    exact = defaultdict(set)
    for r in inputs.updates(spark, tables).select("sessionId", "ballId", "timestampMs").collect():
        key = (r["sessionId"], r["timestampMs"] - r["timestampMs"] % 3_600_000)
        exact[key]
        if r["ballId"] is not None:
            exact[key].add(r["ballId"])
    rows = reports.active_balls_approx(spark, tables).collect()
    assert len(rows) == len(exact)
    close = 0
    for r in rows:
        n = len(exact[(r["sessionId"], r["hour_ms"])])
        err = abs(r["balls_approx"] - n) / max(n, 1)
        assert err <= 0.10
        close += err <= 0.05
    assert close >= 0.95 * len(rows)


def test_encoded_records(spark, tables):
    rows = analytics.ball_analytics_batch(spark, tables).collect()
    want = Counter((r["seq"], r["side"], *[r[f] for f in OUTPUT_FIELDS]) for r in rows)
    found = Counter()
    for r in analytics.encode_analytics(spark, tables).collect():
        v = json.loads(r["value"])
        assert sorted(v) == sorted(OUTPUT_FIELDS)
        assert r["key"] == "|".join("null" if v[c] is None else v[c] for c in ("sessionId", "ballId"))
        found[r["seq"], r["side"], *[v[f] for f in OUTPUT_FIELDS]] += 1
    assert found == want


def test_rejected_per_source_reason_and_hour(spark, tables):
    want = Counter(
        (r["source"], r["reason"], r["record_time"].replace(minute=0, second=0, microsecond=0))
        for r in classified_records(spark, tables).where("reason IS NOT NULL").collect()
    )
    rows = ingest.reject_reasons_hourly(spark, tables).collect()
    assert len(rows) == len(want)
    assert {(r["source"], r["reason"], r["hour"]): r["rejected"] for r in rows} == want


def test_peak_avg_speed_is_first_reaching(spark, tables):
    rows = defaultdict(list)
    for r in analytics.ball_analytics_batch(spark, tables).collect():
        rows[(r["sessionId"], r["ballId"])].append(r)
    peaks = {(r["sessionId"], r["ballId"]): r for r in analytics.peak_avg_speed_10s(spark, tables).collect()}
    assert set(peaks) == set(rows)
    for ball, rs in rows.items():
        best = max(r["avgSpeed10s"] for r in rs)
        reach = [r for r in rs if r["avgSpeed10s"] >= best - 1e-9 * max(abs(best), 1e-300)]
        first = min(reach, key=lambda r: (r["timestampMs"], r["seq"], r["side"]))
        p = peaks[ball]
        assert p["peak"] == best
        assert (p["peak_timestampMs"], p["peak_seq"], p["peak_side"]) == (first["timestampMs"], first["seq"], first["side"])


def test_order_disagreement_lists_exactly_the_differences(spark, tables):
    def by_update(df):
        out = defaultdict(list)
        for r in df.collect():
            out[(r["seq"], r["side"])].append(
                (r["_k"], r["collisionsCount30s"], r["avgSpeed10s"], r["currentSpeed"])
            )
        return {k: [x[1:] for x in sorted(v)] for k, v in out.items()}

    updates = inputs.updates(spark, tables)
    b = by_update(event_time_analytics(updates, ordinal=True))
    a = by_update(arrival_analytics(updates, ordinal=True))

    def differ(x, y):
        return any(
            abs(u - v) > 1e-9 * max(abs(u), abs(v)) for u, v in zip(x, y)
        )

    expected = {k for k in b if any(differ(x, y) for x, y in zip(b[k], a[k]))}
    got = {(r["seq"], r["side"]) for r in analytics.order_disagreement(spark, tables).collect()}
    assert got == expected
