"""Streaming inputs: typed events or raw records landing as files, or Kafka topics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinemetrics.schemas import COLLISION_EVENT, POSITION_EVENT, RAW_RECORD
from kinemetrics.workers import ship_by_value

#: What one micro-batch takes at most, since a worker holds a ball's rows of a batch together.
MAX_BATCH_BYTES = 1 << 30
MAX_BATCH_RECORDS = 5_000_000
#: Partitions that a topic may have for its records' ``seq`` to be unique.
MAX_PARTITIONS = 2_048


def file_stream(
    spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of Parquet files read as a stream; each file is read once, in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    return reader.parquet(folder)


def position_event_stream(spark, folder, max_files_per_trigger=None) -> DataFrame:
    return file_stream(spark, folder, POSITION_EVENT, max_files_per_trigger)


def collision_event_stream(spark, folder, max_files_per_trigger=None) -> DataFrame:
    return file_stream(spark, folder, COLLISION_EVENT, max_files_per_trigger)


def record_file_stream(spark, folder, max_files_per_trigger=None) -> DataFrame:
    """Raw topic deliveries (seq, topic, partition, offset, record_time, key, value) as files."""
    return file_stream(spark, folder, RAW_RECORD, max_files_per_trigger)


def number_arrivals(records: DataFrame, place: int = 0) -> DataFrame:
    """Add ``seq``, an arrival number, to the records of one of two topics (``place`` 0 or 1).

    It is the broker's time in microseconds, pushed on where needed so that it rises with every
    offset of a partition, also among records of one millisecond and when the clock steps
    back; then the topic's place and the partition, which keep equal times apart. Works on
    streams and tables whose tasks hold a partition's records by rising offset, as Kafka's do.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: dict[int, int] = {}
        for batch in batches:
            partitions = batch.column("topic_partition").to_numpy()
            times = batch.column("record_time").cast(pa.int64()).to_numpy()
            seq = np.empty(len(times), np.int64)
            for p in np.unique(partitions).tolist():
                rows = np.flatnonzero(partitions == p)
                steps = np.arange(len(rows))
                free = times[rows] - steps
                free[0] = max(free[0], last.get(p, free[0] - 1) + 1)
                clock = np.maximum.accumulate(free) + steps
                last[p] = int(clock[-1])
                seq[rows] = (clock * 2 + place) * MAX_PARTITIONS + p % MAX_PARTITIONS
            yield pa.RecordBatch.from_arrays([pa.array(seq), *batch.columns], ["seq", *batch.schema.names])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in records.schema)
    return records.mapInArrow(number, f"seq bigint, {columns}")


def kafka_record_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    options: dict | None = None,
    place: int = 0,
) -> DataFrame:
    """A Kafka topic as raw deliveries with the same columns as the record files.

    Starts at the latest offset on first start; a restarted query resumes from its
    checkpoint. ``seq`` comes from :func:`number_arrivals`; give two topics of one job
    different places. Needs the Spark Kafka connector.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("maxOffsetsPerTrigger", MAX_BATCH_RECORDS)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load().select(
        F.col("topic"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("record_time"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )
    return number_arrivals(raw, place)


# Tasks run this module's functions without importing the package.
ship_by_value(__name__)
