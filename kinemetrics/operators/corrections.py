"""Keeping published event-time analytics right when late events land.

A late event changes the rows after it in event time, published ones among them. Only balls
with new updates are computed again, and only days with a changed row are rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinemetrics.operators.ordered import part_of
from kinemetrics.operators.windows import event_time_analytics
from kinemetrics.schemas import ANALYTICS_COLUMNS
from kinemetrics.sources.sinks import write_and_read
from kinemetrics.sources.tables import new_work_dir
from kinemetrics.streaming.tables import newest_version, read_buckets, replace_by_key, upsert_version

BALL = ["sessionId", "ballId"]
UPDATE = ["seq", "side"]
METRICS = ["latestX", "latestY", "currentSpeed", "avgSpeed10s", "collisionsCount30s"]
DAY_MS = 86_400_000


def nth_smallest(rows: DataFrame, column: str, n: int) -> int:
    """The ``n``-th smallest value (from 1) of an integral column, by counting ever finer parts."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = -(-(high - low + 1) // 5_000)
        inside = rows.where(F.col(column).between(low, high))
        for part, size in sorted(map(tuple, inside.groupBy(part_of(column, width)).count().collect())):
            if n <= size:
                break
            n -= size
        low, high = max(low, part * width), min(high, part * width + width - 1)
    return low


def single_rows(updates: DataFrame) -> DataFrame:
    """Event-time analytics with one row per update: that of its last copy."""
    rows = event_time_analytics(updates, ordinal=True)
    rest = [c for c in ANALYTICS_COLUMNS if c not in UPDATE]
    picked = rows.groupBy(*UPDATE).agg(F.max_by(F.struct(*rest), "_k").alias("r"))
    return picked.select("r.*", *UPDATE).select(*ANALYTICS_COLUMNS)


def publish(spark: SparkSession, rows: DataFrame, table_dir: str) -> None:
    """Add rows to the published table, or put them in the place of those of the same updates."""
    version = newest_version(spark, table_dir) + 1
    day = part_of("timestampMs", DAY_MS)
    upsert_version(spark, table_dir, version, rows, UPDATE, replace_by_key(UPDATE), bucket=day)


def _differs(metric: str) -> Column:
    new, old = F.col(f"n.{metric}"), F.col(f"o.{metric}")
    return F.abs(new - old) > 1e-9 * F.greatest(F.abs(new), F.abs(old))


def correct_published(spark: SparkSession, updates: DataFrame, published_to: int, table_dir: str) -> DataFrame:
    """Bring the published table up to date with all ``updates``, of which it holds those with a
    ``seq`` up to ``published_to``; returns the corrected rows.

    A published row is corrected where a metric has changed by more than 1e-9 of its size. Rows
    of new updates are added.
    """
    work = new_work_dir(spark, "corrections")
    active = updates.where(F.col("seq") > published_to).select(*[F.col(c).alias(f"_{c}") for c in BALL]).distinct()
    of_active = updates.join(active, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in BALL], "left_semi")
    current = write_and_read(spark, single_rows(of_active), f"{work}/current")
    published = read_buckets(spark, table_dir)
    published = (current.limit(0) if published is None else published).select(*ANALYTICS_COLUMNS)
    changed = F.lit(False)
    for metric in METRICS:
        changed = changed | _differs(metric)
    same = [F.col(f"n.{c}") == F.col(f"o.{c}") for c in UPDATE]
    corrected = current.alias("n").join(published.alias("o"), same).where(changed).select("n.*")
    corrected = write_and_read(spark, corrected, f"{work}/corrected")
    publish(spark, corrected.unionByName(current.where(F.col("seq") > published_to)), table_dir)
    return corrected
