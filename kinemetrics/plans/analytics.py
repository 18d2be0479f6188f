"""The analytics jobs over typed events: event-time (batch) and arrival-order forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinemetrics.functions.columns import ball_key
from kinemetrics.functions.json_codec import encode_output
from kinemetrics.operators import corrections, reports
from kinemetrics.operators import updates as upd
from kinemetrics.operators.arrival import arrival_analytics
from kinemetrics.operators.quality import order_disagreement as disagreement
from kinemetrics.operators.windows import event_time_analytics, first_peak, latest_snapshot_by
from kinemetrics.plans import inputs
from kinemetrics.schemas import ANALYTICS_COLUMNS, OUTPUT_FIELDS
from kinemetrics.sources.sinks import write_and_read
from kinemetrics.sources.tables import new_work_dir

ORDER = ["sessionId", "ballId", "timestampMs", "seq", "side"]


def position_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid typed position as one ball update with its speed."""
    return upd.position_updates(inputs.positions(spark, tables_dir))


def collision_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid typed collision as two ball updates, ball A then ball B."""
    return upd.collision_fanout(inputs.collisions(spark, tables_dir))


def merge_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ball updates of both typed inputs, duplicates kept."""
    return inputs.updates(spark, tables_dir)


def speed_magnitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed of every typed position, unfiltered."""
    return upd.speed_of_positions(inputs.positions(spark, tables_dir))


def ball_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The output key text of every update."""
    return upd.update_keys(inputs.updates(spark, tables_dir))


def updates_per_ball(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position and collision updates counted per ball."""
    return upd.updates_per_ball(inputs.updates(spark, tables_dir))


def ball_analytics_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-update analytics in event-time order: the batch job."""
    return event_time_analytics(inputs.updates(spark, tables_dir))


def ball_analytics_custom_windows(
    spark: SparkSession,
    tables_dir: str,
    speed_window_ms: int = 5_000,
    collision_window_ms: int = 60_000,
) -> DataFrame:
    """The batch job with the two trailing window lengths as parameters."""
    return event_time_analytics(
        inputs.updates(spark, tables_dir), speed_window_ms, collision_window_ms
    )


def latest_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last position and speed after every update, in event-time order."""
    return ball_analytics_batch(spark, tables_dir).select(
        *ORDER, "latestX", "latestY", "currentSpeed"
    )


def avg_speed_10s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing ten-second mean speed after every update, in event-time order."""
    return ball_analytics_batch(spark, tables_dir).select(*ORDER, "avgSpeed10s")


def collisions_30s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing thirty-second collision count after every update, in event-time order."""
    return ball_analytics_batch(spark, tables_dir).select(*ORDER, "collisionsCount30s")


def ball_snapshot_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ball's analytics row for its latest update in event time."""
    rows = event_time_analytics(inputs.updates(spark, tables_dir), ordinal=True)
    return latest_snapshot_by(rows, ["timestampMs", "seq", "side"]).select(*ANALYTICS_COLUMNS)


def ball_analytics_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-update analytics applying each ball's updates in arrival order."""
    return arrival_analytics(inputs.updates(spark, tables_dir))


def latest_position_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ball_analytics_arrival(spark, tables_dir).select(
        *ORDER, "latestX", "latestY", "currentSpeed"
    )


def avg_speed_10s_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ball_analytics_arrival(spark, tables_dir).select(*ORDER, "avgSpeed10s")


def collisions_30s_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ball_analytics_arrival(spark, tables_dir).select(*ORDER, "collisionsCount30s")


def ball_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current analytics of every ball: its row after its last update in arrival order."""
    rows = arrival_analytics(inputs.updates(spark, tables_dir), ordinal=True)
    return latest_snapshot_by(rows, ["seq", "side"]).select(*ANALYTICS_COLUMNS)


def peak_collisions_30s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ball: the highest thirty-second collision count and the first update reaching it."""
    return first_peak(ball_analytics_batch(spark, tables_dir), "collisionsCount30s")


def peak_avg_speed_10s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ball: the highest ten-second mean speed and the first update reaching it."""
    return first_peak(ball_analytics_batch(spark, tables_dir), "avgSpeed10s", rel_tol=1e-9)


def window_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ball: the most speed samples and collisions held in its trailing windows, and
    the first update at which the samples peak, to size per-ball state."""
    rows = event_time_analytics(inputs.updates(spark, tables_dir), samples=True)
    return reports.window_occupancy(rows)


def order_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates whose analytics differ between event-time and arrival-order processing."""
    u = inputs.updates(spark, tables_dir)
    return disagreement(event_time_analytics(u, ordinal=True), arrival_analytics(u, ordinal=True))


def encode_records(analytics: DataFrame) -> DataFrame:
    """(seq, side, key, value): the keyed JSON output record of every analytics row."""
    return analytics.select("seq", "side", ball_key().alias("key"), encode_output(OUTPUT_FIELDS).alias("value"))


def encode_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event-time analytics row as a ball key and a JSON value."""
    return encode_records(ball_analytics_batch(spark, tables_dir))


def analytics_records_output(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keyed JSON records of the arrival-order job, written to a folder and read back."""
    out_dir = out_dir or new_work_dir(spark, "analytics-records")
    return write_and_read(spark, encode_records(ball_analytics_arrival(spark, tables_dir)), out_dir)


def late_event_corrections(
    spark: SparkSession, tables_dir: str, published_to: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Publish the analytics of the updates with a ``seq`` up to ``published_to`` (by default half
    of all landed rows), then bring the table up to date with the rest; returns the rows that
    late events corrected. The table is in ``out_dir``."""
    table = out_dir or new_work_dir(spark, "published-analytics")
    if published_to is None:
        landed = inputs.positions(spark, tables_dir).select("seq").unionAll(inputs.collisions(spark, tables_dir).select("seq"))
        published_to = corrections.nth_smallest(landed, "seq", -(-landed.count() // 2))
    updates = inputs.updates(spark, tables_dir)
    corrections.publish(spark, corrections.single_rows(updates.where(F.col("seq") <= published_to)), table)
    return corrections.correct_published(spark, updates, published_to, table)
