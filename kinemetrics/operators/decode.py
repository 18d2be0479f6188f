"""Decoding raw topic records into typed events, with a quarantine for the rest.

Each payload is parsed once (``from_json`` with every field as text); the typed columns
and the rejection reason are both derived from that one parsed struct, so the JSON is not
parsed again per output column. The record key is ignored: the payload is authoritative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinemetrics.functions.json_codec import (
    COLLISION_IDS,
    COLLISION_NUMBERS,
    POSITION_IDS,
    POSITION_NUMBERS,
    parse_text,
    reason_for,
    typed_fields,
)

_KINDS = {
    "position": (POSITION_IDS, POSITION_NUMBERS, ("vx", "vy")),
    "collision": (COLLISION_IDS, COLLISION_NUMBERS, None),
}

TYPED_COLUMNS = {
    "position": ["seq", "sessionId", "ballId", "timestampMs", "x", "y", "vx", "vy"],
    "collision": ["seq", "sessionId", "ballAId", "ballBId", "timestampMs", "x", "y", "relativeSpeed"],
}


def classify(records: DataFrame, source: str) -> DataFrame:
    """Every raw delivery with its typed fields and ``reason`` (null when it decodes).

    Keeps the delivery columns (seq, topic, topic_partition, topic_offset, record_time,
    value) and adds ``source``.
    """
    ids, numbers, speed_pair = _KINDS[source]
    delivery = [c for c in ["seq", "topic", "topic_partition", "topic_offset", "record_time", "value"] if c in records.columns]
    parsed = records.select(*delivery, parse_text(F.col("value"), ids, numbers).alias("_p"))
    return parsed.select(
        F.lit(source).alias("source"),
        *delivery,
        *typed_fields("_p", ids, numbers),
        reason_for("_p", F.col("value"), numbers, speed_pair).alias("reason"),
    )


def decoded(classified: DataFrame, source: str) -> DataFrame:
    """The valid deliveries as typed events (repeated deliveries kept)."""
    return classified.where(F.col("reason").isNull()).select(*TYPED_COLUMNS[source])


def rejected(classified: DataFrame) -> DataFrame:
    """The rejected deliveries: source, seq, value exactly as received, reason."""
    return classified.where(F.col("reason").isNotNull()).select("source", "seq", "value", "reason")


def outcomes(classified: DataFrame) -> DataFrame:
    """One row per delivery: 'ok' or its rejection reason."""
    return classified.select(
        "source",
        "seq",
        "topic_partition",
        "topic_offset",
        F.coalesce(F.col("reason"), F.lit("ok")).alias("outcome"),
    )


def decode_positions(records: DataFrame) -> DataFrame:
    return decoded(classify(records, "position"), "position")


def decode_collisions(records: DataFrame) -> DataFrame:
    return decoded(classify(records, "collision"), "collision")
