"""One replay order for the records of several topics that carry no arrival number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinemetrics.operators.ordered import part_of, previous_value

RECORD = ["source", "topic_partition", "topic_offset"]


def replay_order(records: DataFrame, offsets_per_part: int = 1_000_000) -> DataFrame:
    """Every record once, with ``arrived_at`` and ``order_no``.

    ``arrived_at`` is the latest ``record_time`` up to the record's offset in its partition, so a
    clock that steps back never puts a record before an earlier offset. ``order_no`` rises, with
    gaps, by arrived_at, source, partition and offset. Partitions are worked on in stretches of
    offsets, and the final sort spreads over all tasks.
    """
    single = records.groupBy(*RECORD).agg(F.min("record_time").alias("record_time"))
    parts = single.withColumn("_part", part_of("topic_offset", offsets_per_part))
    seen = previous_value(
        parts, RECORD[:2], "_part", ["topic_offset"], F.col("record_time"), how="max", out="_latest"
    )
    placed = seen.select(*RECORD, F.greatest("record_time", "_latest").alias("arrived_at"))
    return placed.orderBy("arrived_at", *RECORD).withColumn("order_no", F.monotonically_increasing_id())
