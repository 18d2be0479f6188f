"""Readers and writers: stored tables, raw topic records, file streams and Kafka."""

from kinemetrics.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
