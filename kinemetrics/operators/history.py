"""A lasting history that holds every event once, however often it is delivered or landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinemetrics.operators.ordered import part_of
from kinemetrics.sources.sinks import write_and_read
from kinemetrics.sources.tables import new_work_dir
from kinemetrics.streaming.tables import newest_version, read_buckets, upsert_version

DAY_MS = 86_400_000
EVENT_COLUMNS = [
    "kind", "event_day", "seq", "sessionId", "ballAId", "ballBId", "timestampMs", "x", "y", "vx", "vy", "relativeSpeed",
]
#: Rows that agree in all of these are one event.
SAME_EVENT = [c for c in EVENT_COLUMNS if c != "seq"]


def as_events(positions: DataFrame, collisions: DataFrame) -> DataFrame:
    """Typed positions and collisions in one layout; columns that a kind lacks are null."""
    place = positions.withColumnRenamed("ballId", "ballAId").withColumn("kind", F.lit("position"))
    both = place.unionByName(collisions.withColumn("kind", F.lit("collision")), allowMissingColumns=True)
    return both.withColumn("event_day", part_of("timestampMs", DAY_MS)).select(*EVENT_COLUMNS)


def single_events(events: DataFrame) -> DataFrame:
    """Each event once, under its smallest ``seq``. Null equals null, and -0.0 equals 0.0."""
    return events.groupBy(*SAME_EVENT).agg(F.min("seq").alias("seq")).select(*EVENT_COLUMNS)


def merge_into_history(spark: SparkSession, events: DataFrame, table_dir: str) -> int:
    """Add events to the history in ``table_dir``; returns how many days it had to rewrite.

    The history is divided by ``event_day``. Only days with an event that is new to it, or that
    now has a smaller ``seq``, get a new version; the same input again changes no file.
    """
    work = new_work_dir(spark, "history")
    incoming = write_and_read(spark, single_events(events), f"{work}/incoming")
    days = [r[0] for r in incoming.select("event_day").distinct().collect()]
    known = read_buckets(spark, table_dir, days)
    if known is not None:
        # Both sides meet in one aggregation, which takes nulls as equal.
        old = known.select(*SAME_EVENT, F.col("seq").alias("old"), F.lit(None).cast("bigint").alias("seq"))
        new = incoming.select(*SAME_EVENT, F.lit(None).cast("bigint").alias("old"), "seq")
        met = old.unionByName(new).groupBy(*SAME_EVENT).agg(F.min("old").alias("old"), F.min("seq").alias("seq"))
        changed = met.where("seq IS NOT NULL AND (old IS NULL OR seq < old)").select(*EVENT_COLUMNS)
        incoming = write_and_read(spark, changed, f"{work}/changed")
    touched = incoming.select("event_day").distinct().count()
    if touched:

        def together(previous: DataFrame | None, rows: DataFrame) -> DataFrame:
            return rows if previous is None else single_events(previous.select(*EVENT_COLUMNS).unionByName(rows))

        version = newest_version(spark, table_dir) + 1
        upsert_version(spark, table_dir, version, incoming, SAME_EVENT, together, bucket=F.col("event_day"))
    return touched


def read_history(spark: SparkSession, table_dir: str, days: list[int] | None = None) -> DataFrame | None:
    """The events of all or the given days; None where there are none."""
    rows = read_buckets(spark, table_dir, days)
    return None if rows is None else rows.select(*EVENT_COLUMNS)
