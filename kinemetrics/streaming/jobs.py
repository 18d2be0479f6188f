"""The streaming jobs.

Each ``start_*`` function starts a query and returns the ``StreamingQuery``; outputs go
to folders given by the caller, progress and state to the checkpoint folder. Stopping a
query and starting it again with the same checkpoint resumes exactly where it stopped:
no update lost, none emitted twice, windows and last positions carried across.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinemetrics.functions.columns import ball_key
from kinemetrics.functions.json_codec import encode_output
from kinemetrics.operators import decode as dec
from kinemetrics.operators.reports import minute_of
from kinemetrics.operators.updates import collision_fanout, position_updates
from kinemetrics.operators.windows import latest_snapshot_by
from kinemetrics.schemas import ANALYTICS, ANALYTICS_COLUMNS, OUTPUT_FIELDS
from kinemetrics.sources.sinks import publish_to_topic
from kinemetrics.streaming.analytics import stream_ball_analytics
from kinemetrics.streaming.sources import kafka_record_stream
from kinemetrics.streaming.tables import (
    read_batches,
    read_latest_bucketed,
    read_latest_version,
    replace_by_key,
    upsert_version,
    write_batch,
)

BALL = ["sessionId", "ballId"]


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def typed_updates_stream(positions: DataFrame, collisions: DataFrame) -> DataFrame:
    """Both typed event streams as one stream of ball updates."""
    return position_updates(positions).unionByName(collision_fanout(collisions))


def records_updates_stream(position_records: DataFrame, collision_records: DataFrame) -> DataFrame:
    """Both raw record streams decoded into one stream of updates (seq from the record)."""
    pos = dec.decoded(dec.classify(position_records, "position"), "position")
    col = dec.decoded(dec.classify(collision_records, "collision"), "collision")
    return typed_updates_stream(pos, col)


def start_analytics(
    updates: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str | None = None,
    query_name: str | None = None,
):
    """Per-update arrival-order analytics appended to a Parquet folder (exactly once)."""
    rows = stream_ball_analytics(updates).select(*ANALYTICS_COLUMNS)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, interval).start()


def start_analytics_with_output(
    spark: SparkSession,
    updates: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str | None = None,
):
    """Analytics rows plus the keyed JSON output records, written per micro-batch.

    ``out_dir/analytics`` holds the rows, ``out_dir/output`` the (seq, side, key, value)
    records. Each batch writes its own folder, so a replayed batch does not duplicate.
    """
    rows = stream_ball_analytics(updates).select(*ANALYTICS_COLUMNS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/analytics", batch_id)
        written = spark.read.parquet(f"{out_dir}/analytics/batch_id={int(batch_id)}")
        records = written.select(
            "seq", "side", ball_key().alias("key"), encode_output(OUTPUT_FIELDS).alias("value")
        )
        write_batch(records, f"{out_dir}/output", batch_id)

    writer = rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


#: An alert: the update that raised it and the ball's metrics at that moment.
ALERT_COLUMNS = [
    "seq", "side", "sessionId", "ballId", "timestampMs", "latestX", "latestY", "currentSpeed", "avgSpeed10s",
]


def start_collision_alerts(
    updates: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    limit: int = 30,
    available_now: bool = True,
    interval: str | None = None,
):
    """Append an alert whenever a ball's thirty-second collision count climbs to ``limit``.

    A ball that stays there raises no further alert until it has been below. The count before
    an update comes from the ball's stored state, so batch borders and restarts change nothing.
    """
    climbs = (F.col("collisionsCount30s") >= limit) & (F.col("_before") < limit)
    writer = (
        stream_ball_analytics(updates)
        .where(climbs)
        .select(*ALERT_COLUMNS)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    fields = [f for c in ALERT_COLUMNS for f in ANALYTICS.fields if f.name == c]
    return spark.read.schema(T.StructType(fields)).parquet(out_dir)


def start_quarantine(
    position_records: DataFrame,
    collision_records: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str | None = None,
):
    """Rejected raw records (source, seq, value, reason) appended to a folder (exactly once)."""
    rejected = dec.rejected(dec.classify(position_records, "position")).unionByName(
        dec.rejected(dec.classify(collision_records, "collision"))
    )
    writer = (
        rejected.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def start_records_ingest(
    spark: SparkSession,
    position_records: DataFrame,
    collision_records: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str | None = None,
):
    """Land both raw topics continuously.

    Per micro-batch, writes ``typed_positions``, ``typed_collisions``, ``quarantine`` and
    ``outcomes`` under ``out_dir``. The batch is parsed once and staged, then split.
    """
    pc = dec.classify(position_records, "position")
    cc = dec.classify(collision_records, "collision")
    both = pc.unionByName(cc, allowMissingColumns=True)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/_classified", batch_id)
        staged = spark.read.parquet(f"{out_dir}/_classified/batch_id={int(batch_id)}")
        write_batch(
            dec.decoded(staged.where(F.col("source") == "position"), "position"),
            f"{out_dir}/typed_positions",
            batch_id,
        )
        write_batch(
            dec.decoded(staged.where(F.col("source") == "collision"), "collision"),
            f"{out_dir}/typed_collisions",
            batch_id,
        )
        write_batch(dec.rejected(staged), f"{out_dir}/quarantine", batch_id)
        write_batch(dec.outcomes(staged), f"{out_dir}/outcomes", batch_id)

    writer = both.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def start_ball_snapshot(
    spark: SparkSession,
    updates: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str | None = None,
):
    """A current-analytics table, one row per ball, upserted every micro-batch.

    Versions this query wrote are removed once superseded by a committed one, so the
    table folder holds about two versions per run.
    """
    rows = stream_ball_analytics(updates)
    written: list = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The upsert reads these rows twice; stored, the fold before them runs once.
        latest = latest_snapshot_by(batch, ["seq", "side"]).persist()
        try:
            upsert_version(
                spark, table_dir, batch_id, latest, BALL, replace_by_key(BALL), written=written
            )
        finally:
            latest.unpersist()

    writer = rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def _add_minute_counts(keys):
    def combine(previous: DataFrame | None, rows: DataFrame) -> DataFrame:
        if previous is None:
            return rows
        p = previous.alias("p")
        b = rows.alias("b")
        cond = [F.col(f"p.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
        j = p.join(b, cond, "full_outer")
        return j.select(
            *[F.coalesce(F.col(f"p.{k}"), F.col(f"b.{k}")).alias(k) for k in keys],
            (F.coalesce(F.col("p.positions"), F.lit(0)) + F.coalesce(F.col("b.positions"), F.lit(0))).alias("positions"),
            (F.coalesce(F.col("p.collisions"), F.lit(0)) + F.coalesce(F.col("b.collisions"), F.lit(0))).alias("collisions"),
        )

    return combine


MINUTE_MEMBERS = T.StructType(
    [
        T.StructField("sessionId", T.StringType()),
        T.StructField("minute_ms", T.LongType()),
        T.StructField("ballId", T.StringType()),
    ]
)


def start_minute_activity(
    spark: SparkSession,
    updates: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str | None = None,
):
    """Per-session, per-minute activity kept current every micro-batch, with no watermark.

    Two tables under ``table_dir``: ``counts``, one row per (session, minute) upserted with
    the batch's position and collision counts in hourly buckets (a batch rewrites only the
    hours it touches), and ``members``, the distinct (session,
    minute, ball) rows of each batch in that batch's folder. Active balls are counted from
    ``members`` when read, so late events update old minutes exactly and no row ever holds
    the balls of a busy session together.
    """
    keys = ["sessionId", "minute_ms"]
    written: list = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("minute_ms", minute_of()).persist()
        try:
            counts = stamped.groupBy(*keys).agg(
                F.count_if(~F.col("collision")).alias("positions"),
                F.count_if(F.col("collision") & (F.col("side") == 0)).alias("collisions"),
            )
            upsert_version(
                spark,
                f"{table_dir}/counts",
                batch_id,
                counts,
                keys,
                _add_minute_counts(keys),
                bucket=F.floor(F.col("minute_ms") / F.lit(3_600_000)),
                written=written,
            )
            members = (
                stamped.where(F.col("ballId").isNotNull())
                .select(*MINUTE_MEMBERS.fieldNames())
                .distinct()
            )
            write_batch(members, f"{table_dir}/members", batch_id)
        finally:
            stamped.unpersist()

    writer = updates.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def read_minute_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """The minute activity table: counts joined with the distinct active balls."""
    keys = ["sessionId", "minute_ms"]
    counts = read_latest_bucketed(spark, f"{table_dir}/counts")
    balls = (
        spark.read.schema(MINUTE_MEMBERS)
        .parquet(f"{table_dir}/members")
        .select(*MINUTE_MEMBERS.fieldNames())
        .groupBy(*keys)
        .agg(F.count_distinct("ballId").alias("balls"))
        .select(F.col("sessionId").alias("_s"), F.col("minute_ms").alias("_m"), "balls")
    )
    cond = [counts["sessionId"].eqNullSafe(balls["_s"]), counts["minute_ms"] == balls["_m"]]
    return counts.join(balls, cond, "left").select(
        *keys,
        "positions",
        "collisions",
        F.coalesce(F.col("balls"), F.lit(0)).cast("bigint").alias("balls"),
    )


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_latest_version(spark, table_dir).select(*ANALYTICS_COLUMNS)


def read_appended(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of a folder written per micro-batch or by a file sink."""
    return read_batches(spark, folder)


def start_publish(
    records: DataFrame,
    checkpoint_dir: str,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
    folder: str | None = None,
    available_now: bool = False,
    interval: str | None = None,
):
    """Publish (key, value) records to a Kafka topic at least once, or, with ``folder``,
    to a Parquet folder standing in for the topic (exactly once)."""
    kv = records.select("key", "value")
    if folder is not None:
        writer = kv.writeStream.format("parquet").option("path", folder)
    else:
        writer = (
            kv.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
        )
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def start_live_job(
    spark: SparkSession,
    position_records: DataFrame,
    collision_records: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    interval: str | None = None,
):
    """The whole job over live raw record streams (Kafka topics in production).

    Starts the quarantine query and the analytics query (rows plus keyed JSON output),
    each with its own checkpoint folder, and returns both queries.
    """
    quarantine = start_quarantine(
        position_records, collision_records, f"{out_dir}/quarantine",
        f"{checkpoint_dir}/quarantine", available_now, interval,
    )
    analytics = start_analytics_with_output(
        spark, records_updates_stream(position_records, collision_records), out_dir,
        f"{checkpoint_dir}/analytics", available_now, interval,
    )
    return quarantine, analytics


def start_live_publish(
    position_records: DataFrame,
    collision_records: DataFrame,
    checkpoint_dir: str,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
    folder: str | None = None,
    available_now: bool = False,
    interval: str | None = None,
):
    """From both record streams to the output topic in one query: a message per update, its key
    the ball and its value the eight output fields as JSON.

    Each ball's messages are sent by one task in the order of its updates, and batches follow
    each other, so the topic keeps that order. A batch that fails is sent again as a whole:
    messages may repeat after a restart, but none is missing. With ``folder``, messages go to
    one folder per batch instead of a topic, and a repeated batch replaces its folder.
    """
    rows = stream_ball_analytics(records_updates_stream(position_records, collision_records))
    messages = rows.select(ball_key().alias("key"), encode_output(OUTPUT_FIELDS).alias("value"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        if folder is not None:
            write_batch(batch, folder, batch_id)
        else:
            publish_to_topic(batch, bootstrap_servers, topic)

    writer = messages.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now, interval).start()


def publish_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    position_topic: str,
    collision_topic: str,
    output_topic: str,
    checkpoint_dir: str,
    starting_offsets: str = "latest",
    interval: str | None = None,
):
    """:func:`start_live_publish` between Kafka topics. ``starting_offsets`` counts on the first
    start only; later ones go on where the checkpoint ends."""
    inputs = [
        kafka_record_stream(spark, bootstrap_servers, name, starting_offsets, place=i)
        for i, name in enumerate([position_topic, collision_topic])
    ]
    return start_live_publish(*inputs, checkpoint_dir, bootstrap_servers, output_topic, interval=interval)


def read_messages(messages: DataFrame) -> DataFrame:
    """Published messages as their ``key`` and the eight fields of their value."""
    fields = T.StructType([f for f in ANALYTICS.fields if f.name in OUTPUT_FIELDS])
    return messages.select("key", F.from_json("value", fields).alias("v")).select("key", "v.*")
