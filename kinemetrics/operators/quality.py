"""Data-quality checks on typed events, updates and raw records.

Each check returns the offending rows (or groups) so that they can be inspected or
quarantined; none of them changes what the analytics compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinemetrics.functions.columns import ball_key, is_finite, speed_magnitude, MAX_SPEED, valid_collision, valid_position
from kinemetrics.operators.ordered import part_of, previous_value, seq_chunk_width

BALL = ["sessionId", "ballId"]


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]):
    """Join condition where a null key equals a null key."""
    return [left[c].eqNullSafe(right[c]) for c in cols]


def late_arrivals(updates: DataFrame, rows_per_chunk: int = 2_000_000) -> DataFrame:
    """Updates whose timestamp is below the greatest timestamp of an earlier (seq, side)
    update of the same ball, with the lag in milliseconds."""
    width = seq_chunk_width(updates, rows_per_chunk=rows_per_chunk)
    chunked = updates.select(*BALL, "seq", "side", "timestampMs").withColumn(
        "_part", part_of("seq", width)
    )
    with_prev = previous_value(
        chunked, BALL, "_part", ["seq", "side"], F.col("timestampMs"), how="max", out="_prev_max"
    )
    return with_prev.where(F.col("timestampMs") < F.col("_prev_max")).select(
        *BALL,
        "seq",
        "side",
        "timestampMs",
        (F.col("_prev_max") - F.col("timestampMs")).alias("lag_ms"),
    )


def clock_regressions(updates: DataFrame, rows_per_chunk: int = 2_000_000) -> DataFrame:
    """Per ball: how often its clock moves back in arrival order, and the largest drop."""
    width = seq_chunk_width(updates, rows_per_chunk=rows_per_chunk)
    chunked = updates.select(*BALL, "seq", "side", "timestampMs").withColumn(
        "_part", part_of("seq", width)
    )
    with_prev = previous_value(
        chunked, BALL, "_part", ["seq", "side"], F.col("timestampMs"), how="last", out="_prev"
    )
    drops = with_prev.where(F.col("timestampMs") < F.col("_prev")).select(
        *BALL, (F.col("_prev") - F.col("timestampMs")).alias("back")
    )
    return drops.groupBy(*BALL).agg(
        F.count(F.lit(1)).alias("regressions"), F.max("back").alias("max_back_ms")
    )


def repeated_payloads(records: DataFrame) -> DataFrame:
    """Payload texts (per source) delivered under more than one distinct seq."""
    return (
        records.where(F.col("value").isNotNull())
        .groupBy("source", "value")
        .agg(F.count_distinct("seq").alias("seqs"), F.min("seq").alias("first_seq"))
        .where(F.col("seqs") > 1)
    )


def pair_columns(a: str, b: str):
    """The two ids in binary order; a null id goes to the high side."""
    lo = F.least(F.col(a), F.col(b))
    hi = F.when(F.col(a).isNull() | F.col(b).isNull(), F.lit(None).cast("string")).otherwise(
        F.greatest(F.col(a), F.col(b))
    )
    return lo, hi


def repeated_collisions(collisions: DataFrame) -> DataFrame:
    """Collisions reported under more than one seq: same session, pair and time."""
    lo, hi = pair_columns("ballAId", "ballBId")
    return (
        collisions.where(valid_collision())
        .select("sessionId", lo.alias("ball_lo"), hi.alias("ball_hi"), "timestampMs", "seq")
        .groupBy("sessionId", "ball_lo", "ball_hi", "timestampMs")
        .agg(F.count_distinct("seq").alias("reports"))
        .where(F.col("reports") > 1)
    )


def self_collisions(collisions: DataFrame) -> DataFrame:
    """Valid collisions naming the same (non-null) ball twice."""
    return collisions.where(valid_collision() & (F.col("ballAId") == F.col("ballBId"))).select(
        "seq", "sessionId", F.col("ballAId").alias("ballId"), "timestampMs"
    )


def resent_positions(positions: DataFrame) -> DataFrame:
    """Ball and timestamp pairs reported with more than one distinct velocity."""
    return (
        positions.where(valid_position())
        .groupBy(*BALL, "timestampMs")
        .agg(
            F.count_distinct("seq").alias("reports"),
            F.count_distinct("vx", "vy").alias("velocities"),
        )
        .where(F.col("velocities") > 1)
    )


def duplicate_events(events: DataFrame, source: str) -> DataFrame:
    """Typed rows landed more than once under the same seq, valid or not."""
    return (
        events.groupBy("seq")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(source).alias("source"), "seq", "copies")
    )


def key_text_clashes(updates: DataFrame) -> DataFrame:
    """Distinct balls whose key text equals that of another distinct ball."""
    pairs = updates.select(*BALL).dropDuplicates().withColumn("key", ball_key())
    per_key = Window.partitionBy("key")
    return (
        pairs.withColumn("_n", F.count(F.lit(1)).over(per_key))
        .where(F.col("_n") > 1)
        .select("key", *BALL)
    )


def null_id_updates(updates: DataFrame) -> DataFrame:
    return updates.where(F.col("sessionId").isNull() | F.col("ballId").isNull()).select(
        "seq", "side", *BALL, "collision"
    )


def normal_id(col: str = "ballId"):
    """Id with white space removed at both ends and lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def id_variants(updates: DataFrame) -> DataFrame:
    """Ids in one session that differ only by case or surrounding white space."""
    return (
        updates.where(F.col("ballId").isNotNull())
        .select("sessionId", "ballId", normal_id().alias("normal_id"))
        .groupBy("sessionId", "normal_id")
        .agg(F.count_distinct("ballId").alias("variants"), F.count(F.lit(1)).alias("updates"))
        .where(F.col("variants") > 1)
    )


def unknown_collision_balls(updates: DataFrame) -> DataFrame:
    """Collision updates for balls with no position update anywhere.

    An anti-join against the distinct balls with positions; Spark broadcasts that side
    only when its measured size is under the broadcast threshold, and otherwise runs a
    sort-merge anti-join whose skewed partitions adaptive execution splits.
    """
    known = updates.where(~F.col("collision")).select(*BALL).dropDuplicates()
    coll = updates.where(F.col("collision"))
    return coll.join(known, null_safe_on(coll, known, BALL), "left_anti").select(
        "seq", "side", *BALL
    )


def invalid_typed_events(positions: DataFrame, collisions: DataFrame) -> DataFrame:
    """Typed rows the analytics leave out, with reason null_value or out_of_range."""

    def reason(numbers, extra_range=None):
        any_null = F.lit(False)
        for n in numbers:
            any_null = any_null | F.col(n).isNull()
        bad = F.lit(False)
        for n in numbers:
            if n != "timestampMs":
                bad = bad | ~is_finite(n)
        if extra_range is not None:
            bad = bad | extra_range
        return F.when(any_null, F.lit("null_value")).when(bad, F.lit("out_of_range"))

    pos_reason = reason(
        ["timestampMs", "x", "y", "vx", "vy"],
        ~F.coalesce(speed_magnitude() < F.lit(MAX_SPEED), F.lit(False)),
    )
    col_reason = reason(["timestampMs", "x", "y", "relativeSpeed"])
    p = positions.select(F.lit("position").alias("source"), "seq", pos_reason.alias("reason"))
    c = collisions.select(F.lit("collision").alias("source"), "seq", col_reason.alias("reason"))
    return p.unionByName(c).where(F.col("reason").isNotNull())


def redelivered_records(records: DataFrame) -> DataFrame:
    """(source, partition, offset) delivered in more than one row."""
    return (
        records.groupBy("source", "topic_partition", "topic_offset")
        .agg(F.min("seq").alias("seq"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("source", "topic_partition", "topic_offset", "seq", "copies")
    )


def order_disagreement(batch: DataFrame, arrival: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Updates whose analytics differ between event-time and arrival-order processing.

    Copies of one update (same seq and side) are paired in the order they were applied, which
    ``_k`` gives on both sides. Values differ by more than ``rel_tol`` of the larger one.
    """
    nth = F.row_number().over(Window.partitionBy("seq", "side").orderBy("_k")).alias("_n")

    def side(rows: DataFrame, name: str, *more: str) -> DataFrame:
        return rows.select(
            "seq", "side", *more,
            F.col("currentSpeed").alias(f"{name}_speed"),
            F.col("avgSpeed10s").alias(f"{name}_avg"),
            F.col("collisionsCount30s").alias(f"{name}_count"),
            nth,
        )

    b, a = side(batch, "batch", *BALL), side(arrival, "arrival")
    j = b.join(a, ["seq", "side", "_n"], "inner")

    def differs(x, y):
        return F.abs(F.col(x) - F.col(y)) > F.lit(rel_tol) * F.greatest(F.abs(F.col(x)), F.abs(F.col(y)))

    diff = (
        differs("batch_speed", "arrival_speed")
        | differs("batch_avg", "arrival_avg")
        | (F.col("batch_count") != F.col("arrival_count"))
    )
    first = Window.partitionBy("seq", "side").orderBy("_n")
    return (
        j.where(diff)
        .withColumn("_first", F.row_number().over(first))
        .where(F.col("_first") == 1)
        .select(
            "seq", "side", *BALL,
            "batch_speed", "arrival_speed", "batch_avg", "arrival_avg", "batch_count", "arrival_count",
        )
    )
