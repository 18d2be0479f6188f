"""The event history, and the replay order of topic records. Events are made up for these tests."""

import os
import random
from datetime import datetime, timedelta

import pytest

from kinemetrics.operators import history
from kinemetrics.operators.replay_order import replay_order
from kinemetrics.plans import ingest, inputs
from kinemetrics.streaming.sources import number_arrivals
from tests.helpers import collisions_df, positions_df

DAY = history.DAY_MS


def files(folder):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet"))


def test_merging_again_changes_nothing(spark, scratch_dir):
    table = f"{scratch_dir}/history"
    first = [(5, "s", "a", 10, 0.0, 1.0, 1.0, 1.0), (3, "s", "a", 10, -0.0, 1.0, 1.0, 1.0), (7, None, None, -1, 1.0, 1.0, 1.0, 1.0)]
    hits = [(9, "s", "a", None, DAY), (8, "s", "a", None, DAY), (4, "s", None, "a", DAY)]
    events = history.as_events(positions_df(spark, first), collisions_df(spark, hits))
    assert history.merge_into_history(spark, events, table) == 3
    before = files(table)
    assert history.merge_into_history(spark, events, table) == 0 and files(table) == before
    # A resend with another velocity is new; an earlier copy of a known event replaces its seq.
    more = [(20, "s", "a", 10, 0.0, 1.0, 2.0, 1.0), (1, "s", "a", 10, 0.0, 1.0, 1.0, 1.0)]
    later = history.as_events(positions_df(spark, more), collisions_df(spark, hits[:1]))
    assert history.merge_into_history(spark, later, table) == 1
    assert {f.split("bucket=")[1].split("/")[0] for f in set(files(table)) - set(before)} == {"0"}
    found = sorted((r["event_day"], r["kind"], r["seq"]) for r in history.read_history(spark, table).collect())
    assert found == [(-1, "position", 7), (0, "position", 1), (0, "position", 20), (1, "collision", 4), (1, "collision", 8)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_history_of_stored_events(spark, data_root, scratch_dir, folder):
    tables = os.path.join(data_root, folder)
    want = {}
    sources = [
        ("position", inputs.positions(spark, tables).where("timestampMs IS NOT NULL AND hypot(vx, vy) < 1e15 AND abs(x) < 1e300 AND abs(y) < 1e300")),
        ("collision", inputs.collisions(spark, tables).where("timestampMs IS NOT NULL AND abs(x) < 1e300 AND abs(y) < 1e300 AND abs(relativeSpeed) < 1e300")),
        ("position", ingest.decode_positions(spark, tables)),
        ("collision", ingest.decode_collisions(spark, tables)),
    ]
    for kind, rows in sources:
        for r in map(lambda r: r.asDict(), rows.collect()):
            ball = r.get("ballId") if kind == "position" else r["ballAId"]
            rest = [r.get(c) for c in ("sessionId", "ballBId", "timestampMs", "x", "y", "vx", "vy", "relativeSpeed")]
            key = (kind, r["timestampMs"] // DAY, ball, *rest)
            want[key] = min(r["seq"], want.get(key, r["seq"]))
    found = ingest.event_history(spark, tables, scratch_dir).collect()
    order = ("kind", "event_day", "ballAId", "sessionId", "ballBId", "timestampMs", "x", "y", "vx", "vy", "relativeSpeed")
    assert len(found) == len(want) and {tuple(r[c] for c in order): r["seq"] for r in found} == want
    rejected = spark.read.parquet(f"{scratch_dir}/rejected")
    assert rejected.count() == ingest.rejected_records(spark, tables).count()


def test_replay_order_keeps_offsets(spark):
    rng = random.Random(6)
    start, rows = datetime(2026, 3, 2), []
    for source in ("position", "collision"):
        for partition in range(2):
            for offset in range(120):
                # A clock that stands still for several records and at times steps back.
                moment = start + timedelta(milliseconds=offset // 5 * 10 - (80 if rng.random() < 0.1 else 0))
                rows.append((source, partition, offset, moment))
    given = rows + rows[::9]
    rng.shuffle(given)
    schema = "source string, topic_partition int, topic_offset long, record_time timestamp"
    found = replay_order(spark.createDataFrame(given, schema), offsets_per_part=7).collect()
    latest, want = {}, []
    for source, partition, offset, moment in sorted(rows):
        latest[source, partition] = max(moment, latest.get((source, partition), moment))
        want.append((latest[source, partition], source, partition, offset))
    got = [(r["arrived_at"], r["source"], r["topic_partition"], r["topic_offset"]) for r in sorted(found, key=lambda r: r["order_no"])]
    assert got == sorted(want) and len({r["order_no"] for r in found}) == len(rows)


def test_arrival_numbers_of_live_records(spark):
    """Several records in one millisecond, and a clock that steps back."""
    start = datetime(2026, 3, 2)
    times = [0, 0, 0, 5, 5, 2, 2, 7]
    schema = "topic_partition int, topic_offset long, record_time timestamp, value string"
    rows = [(p, o, start + timedelta(milliseconds=t), "v") for p in (0, 1) for o, t in enumerate(times)]
    records = spark.createDataFrame(rows, schema).coalesce(1)
    seen = {}
    for place in (0, 1):
        for r in number_arrivals(records, place).collect():
            seen[place, r["topic_partition"], r["topic_offset"]] = r["seq"]
    assert len(set(seen.values())) == 4 * len(times)
    for place in (0, 1):
        for p in (0, 1):
            own = [seen[place, p, o] for o in range(len(times))]
            assert own == sorted(own)
    # Records of later milliseconds come later, whatever their topic.
    assert max(seen[1, p, 2] for p in (0, 1)) < min(seen[0, p, 3] for p in (0, 1))


def test_odd_order_tables(spark, data_root):
    tables = os.path.join(data_root, "odd")
    found = ingest.topic_record_order(spark, tables)
    single = inputs.raw_records(spark, tables).select("source", "topic_partition", "topic_offset").distinct()
    assert found.count() == single.count() == found.select("order_no").distinct().count()
