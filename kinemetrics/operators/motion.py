"""How balls move between their reports: paths on a common clock, near misses, stops, and the
speed around collisions.

A ball's positions are worked on in time buckets, so a busy ball is spread over many tasks.
Where a row matters to its neighbours in time, it is also given to the buckets that it reaches
into; a window over (ball, bucket) then sees all it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinemetrics.functions.columns import valid_collision
from kinemetrics.operators.ordered import packed_order, part_of, previous_value

BALL = ["sessionId", "ballId"]
BUCKET_MS = 600_000


def reached_buckets(shifts: list[int], bucket_ms: int) -> Column:
    """The buckets that hold timestampMs moved by each of the shifts."""
    moved = [F.expr(f"floor((timestampMs + {int(s)}L) / {int(bucket_ms)}BD)") for s in shifts]
    return F.explode(F.array_distinct(F.array(*[m.cast("bigint") for m in moved]))).alias("_bucket")


def ball_tracks(position_updates: DataFrame, step_ms: int = 1_000, longest_gap_ms: int = 5_000) -> DataFrame:
    """Every ball's place at the multiples of ``step_ms``: ``tick_ms``, ``x``, ``y``.

    A tick has a row if a position was reported then, or if it lies between two consecutive
    positions at most ``longest_gap_ms`` apart; the place is on the straight line between them.
    Of positions with equal ball and time the one with the greatest ``seq`` counts.
    """
    bucket_ms = max(BUCKET_MS, longest_gap_ms)
    rows = position_updates.select(*BALL, "timestampMs", "seq", "x", "y", reached_buckets([0, -longest_gap_ms], bucket_ms))
    order = Window.partitionBy(*BALL, "_bucket").orderBy("timestampMs", "seq")
    later = F.lead("timestampMs").over(order)
    latest = rows.withColumn("_later", later).where("_later IS NULL OR _later <> timestampMs").drop("_later")
    legs = latest.select(
        "*", *[F.lead(c).over(order).alias(f"_next_{c}") for c in ("timestampMs", "x", "y")]
    ).where(F.col("_bucket") == part_of("timestampMs", bucket_ms))

    start, end = F.col("timestampMs"), F.col("_next_timestampMs")
    joined = F.coalesce(end - start <= longest_gap_ms, F.lit(False))
    first = start + F.pmod(F.lit(step_ms) - F.pmod(start, F.lit(step_ms)), F.lit(step_ms))
    last = F.when(joined, end - 1).otherwise(start)
    ticks = F.when(first <= last, F.sequence(first, last, F.lit(step_ms).cast("bigint")))
    legs = legs.withColumn("tick_ms", F.explode(ticks))
    part = (F.col("tick_ms") - start) / (end - start)

    def place(c: str) -> Column:
        between = F.col(c) * (1 - part) + F.col(f"_next_{c}") * part
        return F.when(F.col("tick_ms") == start, F.col(c)).otherwise(between).alias(c)

    return legs.select(*BALL, "tick_ms", place("x"), place("y"))


def near_misses(
    tracks: DataFrame, collisions: DataFrame, reach: float = 0.2, margin_ms: int = 1_000
) -> DataFrame:
    """Ticks at which two balls of a session are less than ``reach`` apart, unless a collision of
    the two is reported within ``margin_ms`` of the tick.

    Balls are put into grid cells a little wider than the reach, and only balls of the same or
    neighbouring cells are compared. Tracks with a null id are left out.
    """
    width = reach * 1.000001
    balls = tracks.where("sessionId IS NOT NULL AND ballId IS NOT NULL").select(
        "sessionId",
        "tick_ms",
        F.col("ballId").alias("ball"),
        "x",
        "y",
        F.rint(F.col("x") / width).alias("cell_x"),
        F.rint(F.col("y") / width).alias("cell_y"),
    )
    # Half of the neighbours are enough: the other half finds the same pairs from the other side.
    around = F.array(
        *[F.struct(F.lit(float(i)).alias("i"), F.lit(float(j)).alias("j")) for i, j in ((0, 0), (1, 0), (-1, 1), (0, 1), (1, 1))]
    )
    others = balls.select("*", F.explode(around).alias("_to")).select(
        "sessionId",
        "tick_ms",
        F.col("ball").alias("other"),
        F.col("x").alias("other_x"),
        F.col("y").alias("other_y"),
        (F.col("cell_x") + F.col("_to.i")).alias("cell_x"),
        (F.col("cell_y") + F.col("_to.j")).alias("cell_y"),
        (F.col("_to") == F.struct(F.lit(0.0).alias("i"), F.lit(0.0).alias("j"))).alias("same_cell"),
    )
    distance = F.hypot(F.col("x") - F.col("other_x"), F.col("y") - F.col("other_y"))
    close = (
        balls.join(others, ["sessionId", "tick_ms", "cell_x", "cell_y"])
        .where((F.col("ball") != F.col("other")) & (~F.col("same_cell") | (F.col("ball") < F.col("other"))))
        .where(distance < reach)
        .select(
            "sessionId",
            F.least("ball", "other").alias("ball_lo"),
            F.greatest("ball", "other").alias("ball_hi"),
            "tick_ms",
            distance.alias("distance"),
        )
    )
    # Times are cut into stretches as long as the margin, so that a pair that collides all the
    # time isn't compared with all its collisions.
    length = max(1, margin_ms)
    known = collisions.where(valid_collision()).select(
        "sessionId",
        F.least("ballAId", "ballBId").alias("ball_lo"),
        F.greatest("ballAId", "ballBId").alias("ball_hi"),
        F.col("timestampMs").alias("hit_ms"),
        reached_buckets([-margin_ms, 0, margin_ms], length),
    )
    pair = ["sessionId", "ball_lo", "ball_hi", "_bucket"]
    missed = close.withColumn("_bucket", part_of("tick_ms", length)).alias("m")
    same = [F.col(f"m.{c}") == F.col(f"k.{c}") for c in pair]
    near = F.abs(F.col("m.tick_ms") - F.col("k.hit_ms")) <= margin_ms
    return missed.join(known.alias("k"), [*same, near], "left_anti").drop("_bucket")


def collision_speed_change(
    position_updates: DataFrame, collisions: DataFrame, limit_ms: int = 5_000
) -> DataFrame:
    """Per collision and ball: the ball's speed at its last position before the collision and at
    its first one after it, each at most ``limit_ms`` away, else null.

    Positions at the collision's own time are neither. Of positions with equal ball and time the
    one with the greatest ``seq`` counts. Copies of a collision count once, and a ball that is
    named twice gives one row.
    """
    bucket_ms = max(BUCKET_MS, limit_ms)
    nothing = F.lit(None).cast("double")
    positions = position_updates.select(
        *BALL, "timestampMs", "seq", "speed", nothing.alias("relativeSpeed"), F.lit(False).alias("hit"),
        reached_buckets([-limit_ms, 0, limit_ms], bucket_ms),
    )
    hits = (
        collisions.where(valid_collision())
        .select("*", F.explode(F.array("ballAId", "ballBId")).alias("ballId"))
        .where(F.col("ballId").isNotNull())
        .select(
            *BALL, "timestampMs", "seq", nothing.alias("speed"), "relativeSpeed", F.lit(True).alias("hit"),
            part_of("timestampMs", bucket_ms).alias("_bucket"),
        )
    )
    ball = Window.partitionBy(*BALL, "_bucket")
    # The latest time first, then the greatest seq: as a maximum going forward, and as a minimum
    # with seq turned round going back.
    forward = ball.orderBy("timestampMs").rangeBetween(Window.unboundedPreceding, -1)
    back = ball.orderBy(F.desc("timestampMs")).rangeBetween(Window.unboundedPreceding, -1)
    before = F.max(F.when(~F.col("hit"), F.struct("timestampMs", "seq", "speed"))).over(forward)
    turned = F.struct("timestampMs", F.bitwise_not("seq").alias("seq"), "speed")
    after = F.min(F.when(~F.col("hit"), turned)).over(back)
    found = positions.unionByName(hits).select("*", before.alias("_before"), after.alias("_after")).where("hit")
    away = [F.col("timestampMs") - F.col("_before.timestampMs"), F.col("_after.timestampMs") - F.col("timestampMs")]
    return found.dropDuplicates([*BALL, "_bucket", "seq"]).select(
        "seq",
        "ballId",
        "sessionId",
        "timestampMs",
        "relativeSpeed",
        F.when(away[0] <= limit_ms, F.col("_before.speed")).alias("speed_before"),
        F.when(away[1] <= limit_ms, F.col("_after.speed")).alias("speed_after"),
    )


def ball_stops(
    position_updates: DataFrame, threshold: float = 0.5, shortest_ms: int = 1_000, bucket_ms: int = 3_600_000
) -> DataFrame:
    """Longest runs of a ball's consecutive positions that are all slower than ``threshold``, if
    they last ``shortest_ms``: ``start_ms``, ``end_ms`` and the place of the first position.

    Positions are in order of (timestampMs, seq). Whether a slow position begins a run is seen
    from the one before it; the latest beginning so far then names the run, across buckets.
    """
    rows = position_updates.select(
        *BALL,
        "timestampMs",
        "seq",
        "x",
        "y",
        (F.col("speed") < threshold).alias("slow"),
        part_of("timestampMs", bucket_ms).alias("_part"),
        F.pmod("timestampMs", F.lit(bucket_ms)).cast("int").alias("_off"),
    )
    order = ["_off", "seq"]
    slow = previous_value(rows, BALL, "_part", order, F.col("slow"), out="_slow_before").where("slow")
    begin = F.when(~F.coalesce("_slow_before", F.lit(False)), F.struct("timestampMs", "seq", "x", "y"))
    runs = previous_value(slow.withColumn("_begin", begin), BALL, "_part", order, F.col("_begin"), how="max", out="_run")
    return (
        runs.groupBy(*BALL, F.coalesce("_begin", "_run").alias("run"))
        .agg(F.max("timestampMs").alias("end_ms"))
        .where(F.col("end_ms") - F.col("run.timestampMs") >= shortest_ms)
        .select(*BALL, F.col("run.timestampMs").alias("start_ms"), "end_ms", "run.x", "run.y")
    )


def position_grid(position_updates: DataFrame, cell: float = 1.0) -> DataFrame:
    """Position updates and distinct balls per session and square of ``cell`` metres."""
    cells = [F.floor(F.col(c) / cell).alias(f"cell_{c}") for c in ("x", "y")]
    return position_updates.groupBy("sessionId", *cells).agg(
        F.count(F.lit(1)).alias("positions"), F.count_distinct("ballId").alias("balls")
    )


#: Stretches of up to 2^32 seconds are cut into blocks.
_LEVELS = 32


def motion_timeline(position_updates: DataFrame) -> DataFrame:
    """Per session and ``second`` with a position: how many ``balls`` have reported so far, and
    the mean and greatest of their latest speeds. A silent ball keeps its last speed.

    The mean comes from running sums of what changes. For the greatest speed, the time a ball
    keeps a speed is cut into blocks whose length and place are powers and multiples of two. A
    few blocks cover any stretch, and a second looks up the one of each length that holds it,
    so silent balls cost nothing.
    """
    rows = position_updates.select(
        *BALL, "seq", "speed", part_of("timestampMs", 1_000).alias("second"),
        F.pmod("timestampMs", F.lit(1_000)).cast("int").alias("_off"),
    )
    latest = rows.groupBy(*BALL, "second").agg(F.max_by("speed", packed_order(rows, ["_off", "seq"])).alias("speed"))
    latest = latest.withColumn("_part", part_of("second", 86_400))
    changes = previous_value(latest, BALL, "_part", ["second"], F.struct("second", "speed"), out="_last")

    exact = F.col("speed").cast("decimal(27,12)")
    change = exact - F.coalesce(F.col("_last.speed"), F.lit(0.0)).cast("decimal(27,12)")
    seconds = changes.groupBy("sessionId", "second").agg(
        F.count_if(F.col("_last").isNull()).alias("new"), F.sum(change).alias("change")
    )
    so_far = Window.partitionBy("sessionId").orderBy("second")
    seconds = seconds.select(
        "sessionId", "second", F.sum("new").over(so_far).alias("balls"), F.sum("change").over(so_far).alias("total")
    )

    # Speeds held until the next change, and each ball's last one from then on.
    held = changes.where(F.col("_last").isNotNull()).select(
        "sessionId", F.col("_last.second").alias("start"), F.col("second").alias("end"), F.col("_last.speed").alias("speed")
    )
    last = changes.groupBy(*BALL).agg(F.max(F.struct("second", "speed")).alias("at"))
    ends = seconds.groupBy(F.col("sessionId").alias("_session")).agg((F.max("second") + 1).alias("end"))
    last = last.join(ends, F.col("sessionId").eqNullSafe(F.col("_session"))).select(
        "sessionId", F.col("at.second").alias("start"), "end", F.col("at.speed").alias("speed")
    )
    # On each level, a stretch from block a up to block b has at most one block at either end
    # that no longer block covers: an odd a, and the one before an odd b.
    level = F.explode(F.sequence(F.lit(0), F.lit(_LEVELS))).alias("level")
    cut = held.unionByName(last).select("*", level).selectExpr(
        "sessionId", "speed", "level", "-shiftright(-start, level) AS a", "shiftright(end, level) AS b"
    )
    sides = F.array(F.when(F.col("a") % 2 != 0, F.col("a")), F.when(F.col("b") % 2 != 0, F.col("b") - 1))
    blocks = cut.where("a < b").select("sessionId", "speed", "level", F.explode(sides).alias("block"))
    blocks = blocks.where("block IS NOT NULL").groupBy(F.col("sessionId").alias("_session"), "level", "block").agg(
        F.max("speed").alias("speed")
    )
    looked = seconds.select("*", level).selectExpr("*", "shiftright(second, level) AS block")
    same = F.col("sessionId").eqNullSafe(F.col("_session"))
    found = looked.alias("s").join(
        blocks.alias("b"), [same, F.col("s.level") == F.col("b.level"), F.col("s.block") == F.col("b.block")]
    )
    return found.groupBy("sessionId", "second", "balls", "total").agg(F.max("speed").alias("max_speed")).select(
        "sessionId", "second", "balls", (F.col("total").cast("double") / F.col("balls")).alias("mean_speed"), "max_speed"
    )
