"""Stored per-ball state: projection to the output record and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinemetrics.schemas import COLLISION_WINDOW_MS, SPEED_WINDOW_MS

BALL = ["sessionId", "ballId"]
# Room for 18 integer digits; adding two of these fits without losing scale.
_EXACT = "decimal(30,12)"


def state_to_analytics(states: DataFrame) -> DataFrame:
    """Each stored state as an analytics row: mean of held speeds, count of held collisions."""
    n = F.size("speedSamples")
    total = F.aggregate("speedSamples", F.lit(0.0), lambda acc, s: acc + s["speed"])
    return states.select(
        *BALL,
        F.col("latestTimestampMs").alias("timestampMs"),
        "latestX",
        "latestY",
        "currentSpeed",
        F.when(n > 0, total / n).otherwise(F.lit(0.0)).alias("avgSpeed10s"),
        F.size("collisionTimestamps").cast("bigint").alias("collisionsCount30s"),
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(0).cast("int").alias("side"),
    )


def exact_speed_sum(samples: str = "speedSamples"):
    """Sum of held speeds, exact in DECIMAL(30,12); the plain double sum when a speed is
    not finite or out of the decimal's range (it is then NaN, infinite or huge anyway)."""
    dec = F.aggregate(
        samples,
        F.lit(0).cast(_EXACT),
        lambda acc, s: (acc + s["speed"].try_cast(_EXACT)).try_cast(_EXACT),
    )
    dbl = F.aggregate(samples, F.lit(0.0), lambda acc, s: acc + s["speed"])
    return F.coalesce(dec.cast("double"), dbl)


def state_drift(states: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """States whose running sum differs from the exact sum of their held speeds."""
    s = states.select("key", *BALL, "speedSum10s", exact_speed_sum().alias("exact_sum"))
    drifted = (
        F.abs(F.col("speedSum10s") - F.col("exact_sum"))
        > F.lit(rel_tol) * F.greatest(F.lit(1.0), F.abs(F.col("exact_sum")))
    ) | F.isnan("speedSum10s") | F.isnan("exact_sum")
    return s.where(F.coalesce(drifted, F.lit(False))).select(
        "key", *BALL, "speedSum10s", "exact_sum",
        (F.col("speedSum10s") - F.col("exact_sum")).alias("drift"),
    )


def state_expired_samples(
    states: DataFrame,
    speed_window_ms: int = SPEED_WINDOW_MS,
    collision_window_ms: int = COLLISION_WINDOW_MS,
) -> DataFrame:
    """States still holding entries older than their window (left behind a live head)."""
    clock = F.col("latestTimestampMs")
    stale_s = F.size(
        F.filter("speedSamples", lambda s: s["timestampMs"] < clock - F.lit(speed_window_ms))
    )
    stale_c = F.size(F.filter("collisionTimestamps", lambda t: t < clock - F.lit(collision_window_ms)))
    return (
        states.select(
            "key", *BALL,
            stale_s.cast("bigint").alias("stale_speeds"),
            stale_c.cast("bigint").alias("stale_collisions"),
        )
        .where((F.col("stale_speeds") > 0) | (F.col("stale_collisions") > 0))
    )


def idle_balls(states: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored balls with no new update: they keep their metrics unchanged."""
    seen = updates.select(*BALL).dropDuplicates()
    cond = [states[c].eqNullSafe(seen[c]) for c in BALL]
    return states.join(seen, cond, "left_anti").select("key", *BALL, "latestTimestampMs")
