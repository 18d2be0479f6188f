"""Turning typed events into ball updates.

A ball is the pair (sessionId, ballId), compared as exact text with a null equal only to
another null. Every valid position becomes one update carrying position and speed; every
valid collision becomes two updates without measures, ball A (side 0) then ball B (side 1).
Updates keep ``seq`` (arrival order) and ``side`` so that every later step can order them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinemetrics.functions.columns import (
    ball_key,
    speed_magnitude,
    valid_collision,
    valid_position,
)
from kinemetrics.schemas import UPDATE_COLUMNS

BALL = ["sessionId", "ballId"]


def position_updates(positions: DataFrame) -> DataFrame:
    """One update per valid position (repeats kept): speed = |(vx, vy)|, collision false."""
    return positions.where(valid_position()).select(
        "sessionId",
        "ballId",
        "timestampMs",
        "x",
        "y",
        speed_magnitude().alias("speed"),
        F.lit(False).alias("collision"),
        F.col("seq").cast("bigint").alias("seq"),
        F.lit(0).cast("int").alias("side"),
    )


def collision_fanout(collisions: DataFrame) -> DataFrame:
    """Two updates per valid collision: ball A with side 0, ball B with side 1.

    Null ids (a wall hit has no ball B) still give their row; a self-collision gives two
    rows for the same ball. Measures are null and collision is true.
    """
    sides = F.array(
        F.struct(F.col("ballAId").alias("ballId"), F.lit(0).alias("side")),
        F.struct(F.col("ballBId").alias("ballId"), F.lit(1).alias("side")),
    )
    return (
        collisions.where(valid_collision())
        .select("sessionId", "timestampMs", "seq", F.inline(sides))
        .select(
            "sessionId",
            "ballId",
            "timestampMs",
            F.lit(None).cast("double").alias("x"),
            F.lit(None).cast("double").alias("y"),
            F.lit(None).cast("double").alias("speed"),
            F.lit(True).alias("collision"),
            F.col("seq").cast("bigint").alias("seq"),
            F.col("side").cast("int").alias("side"),
        )
    )


def merge_updates(positions: DataFrame, collisions: DataFrame) -> DataFrame:
    """All updates of both inputs as one table (UNION ALL; nothing merged or removed)."""
    return position_updates(positions).unionByName(collision_fanout(collisions)).select(
        *UPDATE_COLUMNS
    )


def speed_of_positions(positions: DataFrame) -> DataFrame:
    """Speed of every typed position, unfiltered: (seq, speed)."""
    return positions.select("seq", speed_magnitude().alias("speed"))


def update_keys(updates: DataFrame) -> DataFrame:
    """Output key text of each update: (seq, side, key)."""
    return updates.select("seq", "side", ball_key().alias("key"))


def updates_per_ball(updates: DataFrame) -> DataFrame:
    """Positions, collisions and all updates per ball; null ids form their own groups."""
    return updates.groupBy(*BALL).agg(
        F.count_if(~F.col("collision")).alias("positions"),
        F.count_if(F.col("collision")).alias("collisions"),
        F.count(F.lit(1)).alias("updates"),
    )
