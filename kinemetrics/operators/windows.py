"""Per-update ball analytics in event-time order, with window functions only.

Within a ball, updates are ordered by (timestampMs, seq, side). An update sees itself and
every update before it in that order, never a later one, even one with the same timestamp.
After each update the job reports:

* latestX, latestY, currentSpeed -- of the last position it sees (0.0 if none);
* avgSpeed10s -- plain mean of the speeds it sees with timestampMs >= t - speed_window_ms;
* collisionsCount30s -- number of collision updates it sees with timestampMs >= t - collision_window_ms.

Both window bounds are closed. A trailing sum is computed as a prefix difference: the sum
over a growing ROWS frame (which breaks timestamp ties by seq and side) minus the sum over
a RANGE frame that ends just before the window starts. Speeds are summed as DECIMAL(27,12)
so that the subtraction is exact.

Scaling. Partitioning a window by ball alone would put a whole ball, possibly a third of
all rows, into one task. Instead each ball's timeline is cut into buckets of ``bucket_ms``
(at least the longest window), and the window runs per (ball, bucket):

* a row is copied into the next bucket only when it may still lie inside the trailing
  window of a row there (its offset in the bucket is at least bucket_ms - window);
* the last position before a bucket is carried into it as one extra row, found from a
  small per-(ball, bucket) aggregate and a window over buckets.

So one task holds at most one bucket of one ball, plus the copied tail of the bucket before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinemetrics.operators.ordered import part_of
from kinemetrics.schemas import (
    ANALYTICS_COLUMNS,
    COLLISION_WINDOW_MS,
    SPEED_WINDOW_MS,
)
from kinemetrics.sources.tables import shared_dir

BALL = ["sessionId", "ballId"]
SPEED_DECIMAL = "decimal(27,12)"


def default_bucket_ms(speed_window_ms: int, collision_window_ms: int) -> int:
    """Bucket length: four times the longest window, at least one minute.

    Longer buckets copy fewer rows (a fraction window / bucket of them); shorter ones
    split a busy ball over more tasks.
    """
    return max(4 * max(speed_window_ms, collision_window_ms), 60_000)


def event_time_analytics(
    updates: DataFrame,
    speed_window_ms: int = SPEED_WINDOW_MS,
    collision_window_ms: int = COLLISION_WINDOW_MS,
    bucket_ms: int | None = None,
    ordinal: bool = False,
    samples: bool = False,
    kinds: bool = False,
) -> DataFrame:
    """Analytics row for every update (see the module docstring).

    ``updates`` has the columns of :data:`kinemetrics.schemas.UPDATE`. Returns the
    columns of :data:`kinemetrics.schemas.ANALYTICS`, one row per input row. With
    ``ordinal``, adds ``_k``, which orders copies of one update (equal timestampMs, seq
    and side) the way they were applied. With ``samples``, adds ``speedSamples``: the
    number of speed samples the mean speed is taken over. With ``kinds``, adds ``collision``:
    whether the update is one.
    """
    ws, wc = int(speed_window_ms), int(collision_window_ms)
    if ws < 0 or wc < 0:
        raise ValueError("window lengths must be non-negative")
    b = int(bucket_ms) if bucket_ms else default_bucket_ms(ws, wc)
    if b < max(ws, wc, 1):
        raise ValueError("bucket_ms must be at least the longest window")
    if b > 5 * 10**18:
        raise ValueError("bucket_ms must be at most 5e18")

    is_pos = ~F.col("collision")
    offset = F.pmod(F.col("timestampMs"), F.lit(b))
    tagged = updates.select(
        *BALL,
        "timestampMs",
        "seq",
        "side",
        "collision",
        "x",
        "y",
        "speed",
        part_of("timestampMs", b).alias("bucket"),
        offset.alias("offset"),
    )

    # The last position in each (ball, bucket), then the last one strictly before each
    # bucket: a window over buckets, whose size is the number of buckets a ball spans.
    # Positions all have side 0, so (offset in bucket, seq) orders them; packed into one
    # exact DECIMAL(38,0) key (offset * 2^64 + seq + 2^63), the aggregate keeps primitive
    # buffers and runs as a hash aggregate. max_by keeps the first row among equal keys
    # in every step, so x, y and speed come from the same row.
    last_key = F.when(
        is_pos,
        F.expr(
            "CAST(offset AS DECIMAL(38,0)) * CAST(18446744073709551616 AS DECIMAL(38,0))"
            " + CAST(seq AS DECIMAL(38,0)) + CAST(9223372036854775808 AS DECIMAL(38,0))"
        ),
    )
    pos_struct = F.struct(
        F.col("x").alias("x"), F.col("y").alias("y"), F.col("speed").alias("speed")
    )
    per_bucket = tagged.groupBy(*BALL, "bucket").agg(
        F.max(last_key).alias("_last_key"),
        F.max_by("x", last_key).alias("_lx"),
        F.max_by("y", last_key).alias("_ly"),
        F.max_by("speed", last_key).alias("_ls"),
    ).select(
        *BALL,
        "bucket",
        F.when(
            F.col("_last_key").isNotNull(),
            F.struct(F.col("_lx").alias("x"), F.col("_ly").alias("y"), F.col("_ls").alias("speed")),
        ).alias("last_pos"),
    )
    before = Window.partitionBy(*BALL).orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = (
        per_bucket.select(
            *BALL,
            "bucket",
            F.last("last_pos", ignorenulls=True).over(before).alias("pos"),
        )
        .where(F.col("pos").isNotNull())
        .select(
            *BALL,
            F.col("bucket").alias("part"),
            F.lit(-b - 1).cast("bigint").alias("rel"),
            F.lit(None).cast("bigint").alias("seq"),
            F.lit(None).cast("int").alias("side"),
            F.lit(None).cast("bigint").alias("timestampMs"),
            F.lit(False).alias("own"),
            "pos",
            F.lit(None).cast(SPEED_DECIMAL).alias("spd"),
            F.lit(0).alias("is_pos"),
            F.lit(0).alias("is_coll"),
        )
    )

    # Each update as its own row, plus a copy into the next bucket when it may still be
    # inside the trailing window of a row there. rel is the time offset from the start
    # of the bucket being computed (negative for copies).
    spd = F.when(is_pos, F.col("speed").cast(SPEED_DECIMAL))
    pos_flag = F.when(is_pos, 1).otherwise(0)
    coll_flag = F.when(is_pos, 0).otherwise(1)
    own = F.struct(
        F.col("bucket").alias("part"),
        offset.alias("rel"),
        F.lit(True).alias("own"),
        F.when(is_pos, pos_struct).alias("pos"),
        spd.alias("spd"),
        pos_flag.alias("is_pos"),
        coll_flag.alias("is_coll"),
    )
    needs_copy = F.when(is_pos, offset >= F.lit(b - ws)).otherwise(offset >= F.lit(b - wc))
    copy = F.when(
        needs_copy,
        F.struct(
            (F.col("bucket") + 1).alias("part"),
            (offset - F.lit(b)).alias("rel"),
            F.lit(False).alias("own"),
            F.lit(None).cast("struct<x:double,y:double,speed:double>").alias("pos"),
            spd.alias("spd"),
            pos_flag.alias("is_pos"),
            coll_flag.alias("is_coll"),
        ),
    )
    expanded = tagged.select(
        *BALL, "seq", "side", "timestampMs", F.inline(F.array_compact(F.array(own, copy)))
    ).select(
        *BALL, "part", "rel", "seq", "side", "timestampMs", "own", "pos", "spd", "is_pos", "is_coll"
    )

    rows = expanded.unionByName(carried)
    part = Window.partitionBy(*BALL, "part")
    upto = part.orderBy("rel", "seq", "side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    speed_gone = part.orderBy("rel").rangeBetween(Window.unboundedPreceding, -(ws + 1))
    coll_gone = part.orderBy("rel").rangeBetween(Window.unboundedPreceding, -(wc + 1))

    zero = F.lit(0).cast(SPEED_DECIMAL)
    n_speed = F.sum("is_pos").over(upto) - F.coalesce(F.sum("is_pos").over(speed_gone), F.lit(0))
    sum_speed = F.coalesce(F.sum("spd").over(upto), zero) - F.coalesce(
        F.sum("spd").over(speed_gone), zero
    )
    n_coll = F.sum("is_coll").over(upto) - F.coalesce(F.sum("is_coll").over(coll_gone), F.lit(0))
    latest = F.last("pos", ignorenulls=True).over(upto)

    result = rows.select(
        *BALL,
        "timestampMs",
        "seq",
        "side",
        "own",
        latest.alias("latest"),
        n_speed.alias("n_speed"),
        sum_speed.alias("sum_speed"),
        n_coll.alias("n_coll"),
        "is_coll",
        F.count(F.lit(1)).over(upto).alias("_k"),
    ).where(F.col("own"))

    return result.select(
        *BALL,
        "timestampMs",
        F.coalesce(F.col("latest.x"), F.lit(0.0)).alias("latestX"),
        F.coalesce(F.col("latest.y"), F.lit(0.0)).alias("latestY"),
        F.coalesce(F.col("latest.speed"), F.lit(0.0)).alias("currentSpeed"),
        F.when(
            F.col("n_speed") > 0,
            F.col("sum_speed").cast("double") / F.col("n_speed"),
        )
        .otherwise(F.lit(0.0))
        .alias("avgSpeed10s"),
        F.col("n_coll").cast("bigint").alias("collisionsCount30s"),
        "seq",
        "side",
        "_k",
        F.col("n_speed").cast("bigint").alias("speedSamples"),
        (F.col("is_coll") == 1).alias("collision"),
    ).select(
        *ANALYTICS_COLUMNS,
        *(["_k"] if ordinal else []),
        *(["speedSamples"] if samples else []),
        *(["collision"] if kinds else []),
    )


def latest_snapshot_by(analytics: DataFrame, order_cols: list[str]) -> DataFrame:
    """One row per ball: its analytics row with the greatest ``order_cols``.

    A partial-then-final ``max_by`` aggregation, so a busy ball costs one small partial
    per task and no task ever holds a ball's rows together.
    """
    metrics = [c for c in ANALYTICS_COLUMNS if c not in BALL]
    if list(order_cols) == ["seq", "side"] and "_k" in analytics.columns:
        # Arrival order: (seq, side, _k) packed into one exact DECIMAL(38,0) key,
        # ((seq + 2^63) * 2 + side) * 2^61 + _k (_k counts a ball's rows, far below 2^61).
        # Primitive buffers let Spark use a hash aggregate instead of sorting every row;
        # max_by keeps the first row among equal keys, so all metrics come from one row.
        key = F.expr(
            "((CAST(seq AS DECIMAL(38,0)) + CAST(9223372036854775808 AS DECIMAL(38,0)))"
            " * CAST(2 AS DECIMAL(38,0)) + CAST(side AS DECIMAL(38,0)))"
            " * CAST(2305843009213693952 AS DECIMAL(38,0)) + CAST(_k AS DECIMAL(38,0))"
        )
        picked = analytics.groupBy(*BALL).agg(*[F.max_by(c, key).alias(c) for c in metrics])
        return picked.select(*BALL, *metrics)
    # Copies of one update tie on the order columns; _k (when present) picks the copy
    # applied last.
    order = list(order_cols) + (["_k"] if "_k" in analytics.columns else [])
    picked = analytics.groupBy(*BALL).agg(
        F.max_by(F.struct(*metrics), F.struct(*order)).alias("r")
    )
    return picked.select(*BALL, *[F.col(f"r.{c}").alias(c) for c in metrics])


def first_peak(
    analytics: DataFrame, metric: str, rel_tol: float = 0.0
) -> DataFrame:
    """Per ball: the greatest value of ``metric`` and the first row reaching it.

    "First" is in (timestampMs, seq, side) order. With ``rel_tol`` > 0, values within that
    relative distance of the peak count as reaching it. The first such row exceeds all earlier
    values, so only rows that do within their hour are kept, written to the shared folder and
    compared with the peak. An exact peak takes one aggregation. Neither holds a whole ball in
    one window.
    """
    if rel_tol <= 0:
        # Exact peak: one aggregation picks the first row reaching it, ordering by
        # (value, then the position reversed); bitwise_not reverses without overflow.
        first_key = F.struct(
            F.col(metric),
            F.bitwise_not("timestampMs"),
            F.bitwise_not("seq"),
            F.bitwise_not("side"),
        )
        picked = analytics.where(F.col(metric).isNotNull()).groupBy(*BALL).agg(
            F.max(metric).alias("peak"),
            F.max_by(F.struct("timestampMs", "seq", "side"), first_key).alias("at"),
        )
        return picked.select(
            *BALL,
            "peak",
            F.col("at.timestampMs").alias("peak_timestampMs"),
            F.col("at.seq").alias("peak_seq"),
            F.col("at.side").alias("peak_side"),
        )
    shared_dir(analytics.sparkSession)
    hour = Window.partitionBy(*BALL, "_hour").orderBy("timestampMs", "seq", "side")
    earlier = F.max(metric).over(hour.rowsBetween(Window.unboundedPreceding, -1))
    rising = (
        analytics.select(*BALL, metric, "timestampMs", "seq", "side", part_of("timestampMs", 3_600_000).alias("_hour"))
        .withColumn("_earlier", earlier)
        .where(F.col("_earlier").isNull() | (F.col(metric) > F.col("_earlier")))
    )
    analytics = rising.checkpoint()
    peaks = analytics.groupBy(*BALL).agg(F.max(metric).alias("peak")).select(
        *[F.col(c).alias(f"_p_{c}") for c in BALL], "peak"
    )
    # Null-safe join: null ids are a ball of their own.
    cond = [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in BALL]
    joined = analytics.select(
        *BALL, F.col(metric).alias("value"), "timestampMs", "seq", "side"
    ).join(peaks, cond, "inner")
    if rel_tol > 0:
        reach = F.col("value") >= F.col("peak") - F.lit(rel_tol) * F.greatest(
            F.abs(F.col("peak")), F.lit(1e-300)
        )
    else:
        reach = F.col("value") == F.col("peak")
    first = joined.where(reach).groupBy(*BALL).agg(
        F.first("peak").alias("peak"),
        F.min_by(
            F.struct("timestampMs", "seq", "side"), F.struct("timestampMs", "seq", "side")
        ).alias("at"),
    )
    return first.select(
        *BALL,
        "peak",
        F.col("at.timestampMs").alias("peak_timestampMs"),
        F.col("at.seq").alias("peak_seq"),
        F.col("at.side").alias("peak_side"),
    )
