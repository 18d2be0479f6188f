"""Data-quality reports over the typed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinemetrics.operators import quality
from kinemetrics.plans import inputs


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates arriving after a later-timestamped update of the same ball."""
    return quality.late_arrivals(inputs.updates(spark, tables_dir))


def ball_clock_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ball: how often its clock moves back in arrival order."""
    return quality.clock_regressions(inputs.updates(spark, tables_dir))


def repeated_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collisions reported more than once: same session, pair and time."""
    return quality.repeated_collisions(inputs.collisions(spark, tables_dir))


def self_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collisions naming one ball twice, which count double for it."""
    return quality.self_collisions(inputs.collisions(spark, tables_dir))


def resent_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balls reporting more than one velocity for the same timestamp."""
    return quality.resent_positions(inputs.positions(spark, tables_dir))


def duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows landed more than once under the same seq."""
    return quality.duplicate_events(inputs.positions(spark, tables_dir), "position").unionByName(
        quality.duplicate_events(inputs.collisions(spark, tables_dir), "collision")
    )


def key_text_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct balls sharing one output key text."""
    return quality.key_text_clashes(inputs.updates(spark, tables_dir))


def null_id_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates with a null session or ball id, which the job keeps."""
    return quality.null_id_updates(inputs.updates(spark, tables_dir))


def id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ball ids in one session differing only by case or surrounding white space."""
    return quality.id_variants(inputs.updates(spark, tables_dir))


def unknown_collision_balls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collision updates for balls that never report a position."""
    return quality.unknown_collision_balls(inputs.updates(spark, tables_dir))


def invalid_typed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows the analytics leave out, with the reason."""
    return quality.invalid_typed_events(
        inputs.positions(spark, tables_dir), inputs.collisions(spark, tables_dir)
    )
