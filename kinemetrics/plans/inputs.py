"""Reading the stored inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinemetrics.operators.decode import classify
from kinemetrics.operators.updates import merge_updates
from kinemetrics.sources.tables import read_table


def positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "position_events")


def collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "collision_events")


def updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ball updates from the typed tables."""
    return merge_updates(positions(spark, tables_dir), collisions(spark, tables_dir))


def states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ball_states")


def classified_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw delivery of both topics with its decode outcome."""
    p = classify(read_table(spark, tables_dir, "position_records"), "position")
    c = classify(read_table(spark, tables_dir, "collision_records"), "collision")
    common = [x for x in p.columns if x in c.columns]
    return p.select(*common).unionByName(c.select(*common))


def raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = read_table(spark, tables_dir, "position_records").withColumn("source", F.lit("position"))
    c = read_table(spark, tables_dir, "collision_records").withColumn("source", F.lit("collision"))
    return p.unionByName(c)
