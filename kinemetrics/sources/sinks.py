"""Writers for the tables a job lands: typed events, quarantine, state, keyed output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet table at ``path``."""
    df.write.mode(mode).parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` and return the written table, which also cuts the plan's lineage."""
    write_table(df, path, mode)
    return spark.read.parquet(path)


def publish_to_topic(records: DataFrame, bootstrap_servers: str, topic: str, options: dict | None = None) -> None:
    """Send ``key``/``value`` rows to a Kafka topic (at-least-once).

    Needs the Spark Kafka connector on the classpath.
    """
    writer = (
        records.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
