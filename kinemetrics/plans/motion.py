"""Jobs about how balls move between their reports and what their collisions do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinemetrics.operators import chains, forecast, motion
from kinemetrics.operators.updates import position_updates
from kinemetrics.plans import inputs


def _updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return position_updates(inputs.positions(spark, tables_dir))


def ball_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ball's place each second, to replay a session or compare its balls."""
    return motion.ball_tracks(_updates(spark, tables_dir))


def near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments, to a tenth of a second, when two balls came very close without colliding."""
    tracks = motion.ball_tracks(_updates(spark, tables_dir), step_ms=100)
    return motion.near_misses(tracks, inputs.collisions(spark, tables_dir))


def collision_speed_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast each ball of a collision moved just before and just after it."""
    return motion.collision_speed_change(_updates(spark, tables_dir), inputs.collisions(spark, tables_dir))


def collision_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain reactions with their length, duration and number of balls."""
    return chains.collision_chains(inputs.collisions(spark, tables_dir))


def ball_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of a second or more in which a ball hardly moves."""
    return motion.ball_stops(_updates(spark, tables_dir))


def session_position_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position updates and balls per square metre of each session's surface, for heat maps."""
    return motion.position_grid(_updates(spark, tables_dir))


def session_motion_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast a session's balls move, second by second, to see it speed up, calm down or stall."""
    return motion.motion_timeline(_updates(spark, tables_dir))


def collision_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a ball is to collide within five seconds of each of its reports in the second
    half of a session, learned from the first halves."""
    return forecast.collision_forecast(inputs.updates(spark, tables_dir))
