"""Summaries over updates, typed events and raw records.

All are grouped aggregations with partial (map-side) aggregation, so a busy session or
ball contributes one partial row per task rather than all its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinemetrics.functions.columns import valid_collision
from kinemetrics.operators.ordered import part_of, previous_value
from kinemetrics.operators.quality import pair_columns

BALL = ["sessionId", "ballId"]


def session_summary(updates: DataFrame) -> DataFrame:
    return (
        updates.groupBy("sessionId")
        .agg(
            F.count_distinct("ballId").alias("balls"),
            F.count_if(~F.col("collision")).alias("positions"),
            F.count_if(F.col("collision") & (F.col("side") == 0)).alias("collisions"),
            F.min("timestampMs").alias("first_ms"),
            F.max("timestampMs").alias("last_ms"),
        )
        .withColumn("span_ms", F.col("last_ms") - F.col("first_ms"))
    )


def ball_speed_stats(position_updates: DataFrame) -> DataFrame:
    return position_updates.groupBy(*BALL).agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
        F.avg("speed").alias("mean_speed"),
        F.stddev_samp("speed").alias("stddev_speed"),
    )


def top_colliding_balls(collision_updates: DataFrame, k: int = 10) -> DataFrame:
    """The k balls with most collision updates, ranked 1..k.

    The grouped counts go through a top-k (each task keeps its best k), so only k rows
    per task reach the final ordering.
    """
    counts = collision_updates.groupBy(*BALL).agg(F.count(F.lit(1)).alias("collisions"))
    order = [
        F.col("collisions").desc(),
        F.col("sessionId").asc_nulls_last(),
        F.col("ballId").asc_nulls_last(),
    ]
    top = counts.orderBy(*order).limit(int(k))
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *BALL,
        "collisions",
    )


def collision_partners(collisions: DataFrame) -> DataFrame:
    lo, hi = pair_columns("ballAId", "ballBId")
    return (
        collisions.where(
            valid_collision()
            & F.col("ballAId").isNotNull()
            & F.col("ballBId").isNotNull()
            & (F.col("ballAId") != F.col("ballBId"))
        )
        .select("sessionId", lo.alias("ball_lo"), hi.alias("ball_hi"), "timestampMs")
        .groupBy("sessionId", "ball_lo", "ball_hi")
        .agg(
            F.count(F.lit(1)).alias("collisions"),
            F.min("timestampMs").alias("first_ms"),
            F.max("timestampMs").alias("last_ms"),
        )
    )


def distance_travelled(position_updates: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Path length through each ball's positions in (timestampMs, seq) order.

    Copies of one event (same seq) count once. Consecutive points are paired inside
    hourly buckets, and the last point of earlier buckets is carried in, so a busy ball
    is spread over many tasks.
    """
    if not 0 < bucket_ms < 2**31:
        raise ValueError("bucket_ms must be between 1 and 2^31 - 1")
    # Within a bucket, (offset in bucket, seq) orders points as (timestampMs, seq) does,
    # and fits one exact packed key.
    pts = (
        position_updates.select(*BALL, "seq", "timestampMs", "x", "y")
        .withColumn("_part", part_of("timestampMs", bucket_ms))
        .withColumn("_off", F.pmod(F.col("timestampMs"), F.lit(bucket_ms)).cast("int"))
    )
    with_prev = previous_value(
        pts, BALL, "_part", ["_off", "seq"], F.struct("x", "y", "seq"), how="last", out="_prev"
    )
    # Copies follow each other and add no distance; only the first one is counted.
    copy = F.coalesce(F.col("_prev.seq") == F.col("seq"), F.lit(False))
    step = F.coalesce(
        F.hypot(F.col("x") - F.col("_prev.x"), F.col("y") - F.col("_prev.y")), F.lit(0.0)
    )
    return with_prev.groupBy(*BALL).agg(
        F.count_if(~copy).alias("positions"),
        F.sum(step).alias("distance"),
        F.min("timestampMs").alias("first_ms"),
        F.max("timestampMs").alias("last_ms"),
    )


def idle_gaps(updates: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Per ball: the longest stretch of event time between two consecutive updates, and how
    long the ball has been silent while its session kept reporting.

    ``longest_gap_ms`` is null for a ball with a single update; ``gap_start_ms`` is where
    the earliest longest gap starts. ``silent_tail_ms`` is the session's last update time
    minus the ball's. Consecutive updates are paired inside hourly buckets with the latest
    time of earlier buckets carried in, so a busy ball is spread over many tasks; the
    session figure is a per-session aggregate joined to the per-ball one.
    """
    times = (
        updates.select(*BALL, "timestampMs")
        .where(F.col("timestampMs").isNotNull())
        .withColumn("_part", part_of("timestampMs", bucket_ms))
    )
    with_prev = previous_value(
        times, BALL, "_part", ["timestampMs"], F.col("timestampMs"), how="max", out="_prev"
    )
    gap = F.col("timestampMs") - F.col("_prev")
    # The longest gap, the earliest one among equals: order by (gap, -end).
    per_ball = with_prev.groupBy(*BALL).agg(
        F.count(F.lit(1)).alias("updates"),
        F.min("timestampMs").alias("first_ms"),
        F.max("timestampMs").alias("last_ms"),
        F.max_by(
            F.struct(gap.alias("gap"), F.col("_prev").alias("start")),
            F.when(gap.isNotNull(), F.struct(gap, -F.col("timestampMs"))),
        ).alias("_g"),
    )
    sessions = times.groupBy(F.col("sessionId").alias("_s")).agg(
        F.max("timestampMs").alias("_session_last")
    )
    joined = per_ball.join(sessions, per_ball["sessionId"].eqNullSafe(sessions["_s"]), "left")
    return joined.select(
        *BALL,
        "updates",
        "first_ms",
        "last_ms",
        F.col("_g.gap").alias("longest_gap_ms"),
        F.col("_g.start").alias("gap_start_ms"),
        (F.col("_session_last") - F.col("last_ms")).alias("silent_tail_ms"),
    )


def window_occupancy(analytics: DataFrame) -> DataFrame:
    """Per ball: the most speed samples and collisions its trailing windows ever hold,
    and the first update at which the speed samples peak -- the size of state a ball needs.

    ``analytics`` is the event-time job's output with ``speedSamples``. One grouped
    aggregation: the first peak is the row with the greatest (samples, ~time, ~seq, ~side).
    """
    first_at = F.struct(
        F.col("speedSamples"),
        F.bitwise_not("timestampMs"),
        F.bitwise_not("seq"),
        F.bitwise_not("side"),
    )
    per_ball = analytics.groupBy(*BALL).agg(
        F.count(F.lit(1)).alias("updates"),
        F.max("speedSamples").alias("max_speed_samples"),
        F.max("collisionsCount30s").alias("max_collisions"),
        F.max_by(F.struct("timestampMs", "seq", "side"), first_at).alias("_at"),
    )
    return per_ball.select(
        *BALL,
        "updates",
        "max_speed_samples",
        F.col("_at.timestampMs").alias("peak_timestampMs"),
        F.col("_at.seq").alias("peak_seq"),
        F.col("_at.side").alias("peak_side"),
        "max_collisions",
    )


def minute_of(col: str = "timestampMs", width: int = 60_000):
    return F.col(col) - F.pmod(F.col(col), F.lit(width))


def session_minute_activity(updates: DataFrame) -> DataFrame:
    return (
        updates.withColumn("minute_ms", minute_of())
        .groupBy("sessionId", "minute_ms")
        .agg(
            F.count_if(~F.col("collision")).alias("positions"),
            F.count_if(F.col("collision") & (F.col("side") == 0)).alias("collisions"),
            F.count_distinct("ballId").alias("balls"),
        )
    )


def utc_hour(ts_col: str):
    """Timestamp truncated to the hour in UTC, whatever the session time zone."""
    secs = F.unix_seconds(F.col(ts_col))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def reject_reasons_hourly(classified: DataFrame) -> DataFrame:
    return (
        classified.where(F.col("reason").isNotNull())
        .groupBy("source", "reason", utc_hour("record_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("rejected"))
    )


def with_delay(classified: DataFrame) -> DataFrame:
    """Valid deliveries with delay_ms = broker arrival - event time (milliseconds)."""
    return classified.where(F.col("reason").isNull()).select(
        "source", (F.unix_millis(F.col("record_time")) - F.col("timestampMs")).alias("delay_ms")
    )


def arrival_delay_stats(classified: DataFrame, late_ms: int = 1000) -> DataFrame:
    return (
        with_delay(classified)
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("delay_ms").alias("min_delay_ms"),
            F.max("delay_ms").alias("max_delay_ms"),
            F.avg("delay_ms").alias("mean_delay_ms"),
            F.count_if(F.col("delay_ms") > late_ms).alias("late_records"),
        )
    )


def arrival_delay_quantiles(classified: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Median, 99th and 99.9th percentile delay per source from a mergeable sketch."""
    q = F.percentile_approx("delay_ms", [0.5, 0.99, 0.999], accuracy)
    return (
        with_delay(classified)
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
        .select(
            "source",
            "records",
            F.col("q")[0].alias("p50_ms"),
            F.col("q")[1].alias("p99_ms"),
            F.col("q")[2].alias("p999_ms"),
        )
    )


def speed_quantiles(position_updates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy)
    return (
        position_updates.groupBy("sessionId")
        .agg(F.count(F.lit(1)).alias("samples"), q.alias("q"))
        .select(
            "sessionId",
            "samples",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def active_balls(updates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct balls per session and event-time hour (HyperLogLog++)."""
    return (
        updates.withColumn("hour_ms", minute_of(width=3_600_000))
        .groupBy("sessionId", "hour_ms")
        .agg(F.approx_count_distinct("ballId", rsd).alias("balls_approx"))
    )


def collision_impact_stats(collisions: DataFrame) -> DataFrame:
    return (
        collisions.where(valid_collision())
        .groupBy("sessionId")
        .agg(
            F.count(F.lit(1)).alias("collisions"),
            F.count_if(F.col("ballBId").isNull()).alias("wall_hits"),
            F.avg("relativeSpeed").alias("mean_relative_speed"),
            F.max("relativeSpeed").alias("max_relative_speed"),
        )
    )
