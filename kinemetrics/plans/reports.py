"""Summary reports over the typed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinemetrics.operators import reports
from kinemetrics.operators.updates import collision_fanout, position_updates
from kinemetrics.plans import inputs


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: balls, positions, collisions and event-time span."""
    return reports.session_summary(inputs.updates(spark, tables_dir))


def ball_speed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ball: count, min, max, mean and sample standard deviation of speed."""
    return reports.ball_speed_stats(position_updates(inputs.positions(spark, tables_dir)))


def top_colliding_balls(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k balls with the most collision updates."""
    return reports.top_colliding_balls(collision_fanout(inputs.collisions(spark, tables_dir)), k)


def collision_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session and pair of distinct balls: collisions, first and last time."""
    return reports.collision_partners(inputs.collisions(spark, tables_dir))


def ball_distance_travelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ball: path length through its positions in event-time order."""
    return reports.distance_travelled(position_updates(inputs.positions(spark, tables_dir)))


def session_minute_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session and event-time minute: positions, collisions and active balls."""
    return reports.session_minute_activity(inputs.updates(spark, tables_dir))


def collision_impact_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: collisions, wall hits, mean and largest closing speed."""
    return reports.collision_impact_stats(inputs.collisions(spark, tables_dir))


def speed_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: approximate median, 90th and 99th percentile speed."""
    return reports.speed_quantiles(position_updates(inputs.positions(spark, tables_dir)))


def active_balls_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session and event-time hour: approximate number of distinct balls."""
    return reports.active_balls(inputs.updates(spark, tables_dir))


def ball_idle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ball: longest event-time gap between updates and time silent at the end of its
    session, to find balls that stopped reporting."""
    return reports.idle_gaps(inputs.updates(spark, tables_dir))
