"""Jobs over raw topic records: decoding, quarantine, landing and delivery reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinemetrics.operators import decode as dec
from kinemetrics.functions.columns import valid_collision, valid_position
from kinemetrics.operators import history, quality, reports
from kinemetrics.operators.arrival import arrival_analytics
from kinemetrics.operators.replay_order import replay_order
from kinemetrics.operators.updates import merge_updates
from kinemetrics.plans import inputs
from kinemetrics.plans.analytics import encode_records
from kinemetrics.sources.sinks import write_and_read, write_table
from kinemetrics.sources.tables import new_work_dir, read_table

_RAW = {"position": "position_records", "collision": "collision_records"}


def _classified(spark, tables_dir, source):
    return dec.classify(read_table(spark, tables_dir, _RAW[source]), source)


def decode_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw position payloads decoded into typed positions; only valid ones kept."""
    return dec.decoded(_classified(spark, tables_dir, "position"), "position")


def decode_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw collision payloads decoded into typed collisions; only valid ones kept."""
    return dec.decoded(_classified(spark, tables_dir, "collision"), "collision")


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: every raw delivery that fails to decode, with payload and reason."""
    return dec.rejected(inputs.classified_records(spark, tables_dir))


def record_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'ok' or the rejection reason of every raw delivery."""
    return dec.outcomes(inputs.classified_records(spark, tables_dir))


def land_records(
    spark: SparkSession, classified: DataFrame, source: str, typed_dir: str, quarantine_dir: str
) -> DataFrame:
    """Write the typed table and the quarantine of one topic from a single pass over it.

    The classified deliveries are written once to a staging table beside the typed one,
    so the payloads are parsed once; the typed and quarantine tables are then split from
    that staging table. Returns the typed table.
    """
    staging = typed_dir.rstrip("/") + "-classified"
    write_table(classified, staging)
    staged = spark.read.parquet(staging)
    write_table(dec.rejected(staged), quarantine_dir)
    return write_and_read(spark, dec.decoded(staged, source), typed_dir)


def position_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land raw position records as a typed table plus a quarantine table."""
    out = out_dir or new_work_dir(spark, "position-ingest")
    return land_records(
        spark, _classified(spark, tables_dir, "position"), "position",
        f"{out}/position_events", f"{out}/quarantine",
    )


def collision_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land raw collision records as a typed table plus a quarantine table."""
    out = out_dir or new_work_dir(spark, "collision-ingest")
    return land_records(
        spark, _classified(spark, tables_dir, "collision"), "collision",
        f"{out}/collision_events", f"{out}/quarantine",
    )


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries received more than once at the same partition and offset."""
    return quality.redelivered_records(inputs.raw_records(spark, tables_dir))


def repeated_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload texts delivered under more than one seq, such as producer retries."""
    return quality.repeated_payloads(inputs.raw_records(spark, tables_dir))


def reject_reasons_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected deliveries per topic, reason and UTC arrival hour."""
    return reports.reject_reasons_hourly(inputs.classified_records(spark, tables_dir))


def arrival_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: delay between event time and broker arrival of decoded records."""
    return reports.arrival_delay_stats(inputs.classified_records(spark, tables_dir))


def arrival_delay_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: approximate median, 99th and 99.9th percentile arrival delay."""
    return reports.arrival_delay_quantiles(inputs.classified_records(spark, tables_dir))


def records_job(
    spark: SparkSession, position_records: DataFrame, collision_records: DataFrame, out_dir: str
) -> DataFrame:
    """The whole raw-records job in one batch run.

    Decode both topics, write the quarantine, apply the updates in arrival order (seq
    from the record), write the keyed JSON output, and return the analytics rows.
    """
    write_table(dec.classify(position_records, "position"), f"{out_dir}/classified_positions")
    write_table(dec.classify(collision_records, "collision"), f"{out_dir}/classified_collisions")
    pc = spark.read.parquet(f"{out_dir}/classified_positions")
    cc = spark.read.parquet(f"{out_dir}/classified_collisions")
    write_table(dec.rejected(pc).unionByName(dec.rejected(cc)), f"{out_dir}/quarantine")
    pos = dec.decoded(pc, "position")
    col = dec.decoded(cc, "collision")
    rows = write_and_read(spark, arrival_analytics(merge_updates(pos, col)), f"{out_dir}/analytics")
    write_table(encode_records(rows), f"{out_dir}/output")
    return rows


def ball_analytics_records_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The raw-records job replayed as one batch run."""
    out = out_dir or new_work_dir(spark, "records-batch")
    return records_job(
        spark,
        read_table(spark, tables_dir, "position_records"),
        read_table(spark, tables_dir, "collision_records"),
        out,
    )


def topic_record_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One order in which to replay the records of both topics, from offsets and broker times."""
    return replay_order(inputs.raw_records(spark, tables_dir))


def event_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge landed typed events and newly decoded records into the history in
    ``out_dir/history``; payloads that fail to decode go to a quarantine beside it."""
    out = out_dir or new_work_dir(spark, "event-history")
    landed = new_work_dir(spark, "event-history-input")
    decoded = [
        land_records(spark, _classified(spark, tables_dir, s), s, f"{landed}/{s}", f"{out}/rejected/source={s}")
        for s in ("position", "collision")
    ]
    typed = [
        inputs.positions(spark, tables_dir).where(valid_position()),
        inputs.collisions(spark, tables_dir).where(valid_collision()),
    ]
    events = history.as_events(*typed).unionByName(history.as_events(*decoded))
    history.merge_into_history(spark, events, f"{out}/history")
    found = history.read_history(spark, f"{out}/history")
    return history.single_events(events) if found is None else found
