"""Decoding raw payloads: every outcome of the acceptance rules, and the ingest laws."""

import os

import pytest
from pyspark.sql import functions as F

from kinemetrics.operators.decode import classify, decoded, rejected
from kinemetrics.plans import ingest
from kinemetrics.schemas import RAW_RECORD

POSITION = '{"sessionId":"s1","ballId":"a","timestampMs":1000,"x":1.0,"y":2.0,"vx":3.0,"vy":4.0}'
COLLISION = '{"sessionId":"s1","ballAId":"a","ballBId":"b","timestampMs":1000,"x":1.0,"y":2.0,"relativeSpeed":3.0}'


def sub(base, old, new):
    assert old in base
    return base.replace(old, new)


# (payload, expected reason or None for kept); payloads are made up for the test.
POSITION_CASES = [
    (POSITION, None),
    (POSITION[:-1] + ',"z":1}', None),
    (POSITION[:-1] + ',"note":"héllo ✓"}', None),
    (sub(POSITION, '"vx":3.0', '"vx":"3.0"'), None),
    (sub(POSITION, '"timestampMs":1000', '"timestampMs":"1000"'), None),
    (sub(POSITION, '"timestampMs":1000', '"timestampMs":1000.7'), None),
    (sub(POSITION, '"timestampMs":1000', '"timestampMs":1.0E3'), None),
    (POSITION[:-1] + ',"x":9.0}', None),
    (sub(POSITION, '"ballId":"a"', '"ballId":7'), None),
    (sub(POSITION, '"sessionId":"s1",', ""), None),
    (POSITION.replace(",", ",\n  "), None),
    (POSITION[:-1], "malformed_json"),
    ("not json", "malformed_json"),
    ("", "malformed_json"),
    (None, "malformed_json"),
    ("null", "malformed_json"),
    ("[" + POSITION + "]", "malformed_json"),
    (POSITION.replace('"', "'"), "malformed_json"),
    (sub(POSITION, '"vx":3.0', '"vx":NaN'), "malformed_json"),
    (POSITION + " x", "malformed_json"),
    (POSITION + POSITION, "malformed_json"),
    (POSITION + "]", "malformed_json"),
    (POSITION + "]}", "malformed_json"),
    (POSITION + "}", "malformed_json"),
    (POSITION + "] {}", "malformed_json"),
    (POSITION + "],[{}", "malformed_json"),
    (POSITION + ',"w":{}', "malformed_json"),
    (sub(POSITION, '"vx":3.0', '"vx":"3.0d"'), "invalid_number"),
    (sub(POSITION, '"vx":3.0', '"vx":"3f"'), "invalid_number"),
    (sub(POSITION, '"vx":3.0', '"vx":"0x1p3"'), "invalid_number"),
    (sub(POSITION, '"vx":3.0', '"vx":"1e999"'), "invalid_number"),
    (sub(POSITION, '"vx":3.0', '"vx":"inf"'), "invalid_number"),
    (sub(POSITION, '"timestampMs":1000', '"timestampMs":"NaN"'), "out_of_range"),
    (sub(POSITION, '"timestampMs":1000', '"timestampMs":"99999999999999999999"'), "invalid_number"),
    (sub(POSITION, '"vx":3.0', '"vx":"fast"'), "invalid_number"),
    (sub(POSITION, '"vx":3.0', '"vx":true'), "invalid_number"),
    (sub(POSITION, '"vx":3.0', '"vx":1e999'), "invalid_number"),
    (sub(POSITION, '"vy":4.0', '"vy":null'), "invalid_number"),
    (sub(POSITION, ',"vy":4.0', ""), "invalid_number"),
    (sub(POSITION, '"timestampMs":1000', '"timestampMs":"soon"'), "invalid_number"),
    (sub(POSITION, '"vx":3.0', '"vx":"NaN"'), "out_of_range"),
    (sub(POSITION, '"vx":3.0', '"vx":"Infinity"'), "out_of_range"),
    (sub(POSITION, '"vx":3.0', '"vx":1e15'), "out_of_range"),
]

COLLISION_CASES = [
    (COLLISION, None),
    (sub(COLLISION, '"ballBId":"b"', '"ballBId":null'), None),
    (sub(COLLISION, '"ballAId":"a"', '"ballAId":{"id": 1}'), None),
    (sub(COLLISION, '"relativeSpeed":3.0', '"relativeSpeed":"x"'), "invalid_number"),
    (sub(COLLISION, ',"relativeSpeed":3.0', ""), "invalid_number"),
    (sub(COLLISION, '"relativeSpeed":3.0', '"relativeSpeed":"NaN"'), "out_of_range"),
    (sub(COLLISION, '"x":1.0', '"x":"-Infinity"'), "out_of_range"),
    (COLLISION + "\n{}", "malformed_json"),
]


def records(spark, payloads):
    return spark.createDataFrame(
        [(i, "t", 0, i, None, None, v) for i, v in enumerate(payloads)], RAW_RECORD
    )


@pytest.mark.parametrize("source,cases", [("position", POSITION_CASES), ("collision", COLLISION_CASES)])
def test_outcomes(spark, source, cases):
    got = {r["seq"]: r for r in classify(records(spark, [c[0] for c in cases]), source).collect()}
    for i, (payload, reason) in enumerate(cases):
        assert got[i]["reason"] == reason, (payload, got[i]["reason"])


def test_decoded_values(spark):
    cases = [c[0] for c in POSITION_CASES[:11]]
    rows = {r["seq"]: r for r in decoded(classify(records(spark, cases), "position"), "position").collect()}
    assert len(rows) == 11
    for i in (0, 3, 4, 5):
        assert (rows[i]["timestampMs"], rows[i]["x"], rows[i]["vx"]) == (1000, 1.0, 3.0)
    assert rows[7]["x"] == 9.0
    assert rows[8]["ballId"] == "7"
    assert rows[9]["sessionId"] is None
    neg = decoded(
        classify(records(spark, [sub(POSITION, '"timestampMs":1000', '"timestampMs":-1000.7')]), "position"),
        "position",
    ).first()
    assert neg["timestampMs"] == -1000


def test_object_id_is_compact_json(spark):
    r = decoded(classify(records(spark, [COLLISION_CASES[2][0]]), "collision"), "collision").first()
    assert r["ballAId"] == '{"id":1}'


def test_rejected_value_kept_exactly(spark):
    payloads = [None, "", "not json", POSITION[:-1]]
    got = sorted(rejected(classify(records(spark, payloads), "position")).collect(), key=lambda r: r["seq"])
    assert [r["value"] for r in got] == payloads


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kept_plus_rejected_is_everything(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    outcomes = ingest.record_outcomes(spark, tables)
    total = spark.read.parquet(os.path.join(tables, "position_records.parquet")).count() + spark.read.parquet(
        os.path.join(tables, "collision_records.parquet")
    ).count()
    kept = ingest.decode_positions(spark, tables).count() + ingest.decode_collisions(spark, tables).count()
    assert outcomes.count() == total
    assert kept + ingest.rejected_records(spark, tables).count() == total
    assert outcomes.where(F.col("outcome") == "ok").count() == kept


def test_ingest_writes_typed_and_quarantine(spark, data_root, scratch_dir):
    tables = os.path.join(data_root, "sf0.01")
    typed = ingest.position_ingest(spark, tables, out_dir=scratch_dir)
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    total = spark.read.parquet(os.path.join(tables, "position_records.parquet")).count()
    assert typed.count() + quarantine.count() == total
    assert typed.columns == ["seq", "sessionId", "ballId", "timestampMs", "x", "y", "vx", "vy"]


@pytest.mark.parametrize(
    "text,want",
    [("1772446800000.9999999999999", 1772446800000), ("-1.9", -1), (".5", 0), ("-.5", 0), ("12e2", 1200), ("7.", 7)],
)
def test_timestamps_are_cut_not_rounded(spark, text, want):
    payload = sub(POSITION, '"timestampMs":1000', f'"timestampMs":"{text}"')
    rows = decoded(classify(records(spark, [payload]), "position"), "position").collect()
    assert [r["timestampMs"] for r in rows] == [want]


def test_numbers_keep_their_text(spark):
    """Bare numbers as ids and times come out as written; the payloads are made up for the test."""
    late = "1772446800000.9999999999999"
    cases = [
        (sub(POSITION, '"a"', "1.50"), "1.50", 1000),
        (sub(POSITION, '"a"', " 1e3 "), "1e3", 1000),
        (sub(POSITION, '"a"', "123456789012345678901234567890"), "123456789012345678901234567890", 1000),
        (sub(POSITION, "1000", late), "a", 1772446800000),
        (sub(POSITION, "1000", "-0.9"), "a", 0),
        (sub(POSITION, '"a"', '"\\"ballId\\": 5, "'), '"ballId": 5, ', 1000),
        (POSITION[:-1] + ',"more":{"ballId":2.50}}', "a", 1000),
        (sub(POSITION, '"a"', '{"ballId": 2}'), '{"ballId":2}', 1000),
    ]
    rows = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "seq long, value string")
    found = decoded(classify(rows, "position"), "position").orderBy("seq").collect()
    assert [(r["ballId"], r["timestampMs"]) for r in found] == [c[1:] for c in cases]
