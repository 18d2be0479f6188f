"""Tables maintained by streaming jobs through ``foreachBatch``.

Every micro-batch writes into a folder named after its batch id with mode overwrite, so a
batch that is replayed after a failure rewrites the same folder instead of adding rows
twice. Readers see the folders of all committed batches.

Upserted tables (one row per key) are kept as versions: batch ``b`` writes version ``b``,
merged from the newest earlier version and the batch's rows. A table can be split into
buckets by a column of its key (e.g. the hour of a minute); then a batch writes new
versions only of the buckets its rows fall in, and a reader takes the newest version of
every bucket. A table that grows with time but is updated near its end (per-minute
activity) so costs each batch the recent buckets, not the whole table.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"
VERSION_COL = "version"
BUCKET_COL = "bucket"
NULL_BUCKET = -(2**63)
_VERSION_DIR = re.compile(rf"/{VERSION_COL}=(\d+)/")
_BUCKET_DIR = re.compile(rf"/{VERSION_COL}=(\d+)/{BUCKET_COL}=(-?\d+)/")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the folder of that batch (idempotent on replay)."""
    df.write.mode("overwrite").parquet(f"{root}/{BATCH_COL}={int(batch_id)}")


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All rows written by :func:`write_batch` (without the batch id column)."""
    reader = spark.read
    df = reader.parquet(root)
    return df.drop(BATCH_COL)


def _files(spark: SparkSession, root: str) -> list[str]:
    """The table's files; none before its first version. Any other failure to list them has to
    stop the batch: taken for an empty table, it would lose every earlier row."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return []
    # Read as text, a format whose columns don't depend on there being a file.
    listing = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return list(listing.text(root).inputFiles())


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Versions of an upserted table (without buckets), from the file listing alone."""
    found = {int(m.group(1)) for m in map(_VERSION_DIR.search, _files(spark, root)) if m}
    return sorted(found)


def _remove(spark: SparkSession, paths: list[str]) -> None:
    """Remove folders this run wrote, on whatever file system holds them."""
    if not paths:
        return
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        path.getFileSystem(conf).delete(path, True)


def upsert_version(
    spark: SparkSession,
    root: str,
    batch_id: int,
    batch_rows: DataFrame,
    keys: list[str],
    combine: Callable[[DataFrame | None, DataFrame], DataFrame],
    bucket: Column | None = None,
    written: list | None = None,
) -> None:
    """Write version ``batch_id`` of an upserted table.

    ``combine(previous, batch_rows)`` returns the new rows from the newest version written
    by an earlier batch (None for the first) and this batch's rows. With ``bucket`` (a
    long-valued expression over the key columns), only the buckets the batch touches are
    read and written.

    ``written`` is the caller's record of the versions it wrote in this run. When given,
    a version it wrote is removed once a newer one of the same bucket is older than this
    batch: all earlier batches have committed then, and a replay of this batch reads only
    the newest version before it.
    """
    if bucket is None:
        earlier = [v for v in _versions(spark, root) if v < batch_id]
        previous = None
        if earlier:
            previous = spark.read.parquet(f"{root}/{VERSION_COL}={int(earlier[-1])}")
        table = combine(previous, batch_rows)
        table.write.mode("overwrite").parquet(f"{root}/{VERSION_COL}={int(batch_id)}")
        if written is not None:
            stale = [v for v in written if earlier and v < earlier[-1]]
            _remove(spark, [f"{root}/{VERSION_COL}={int(v)}" for v in stale])
            written[:] = [v for v in written if v not in stale] + [int(batch_id)]
        return

    # A null bucket value goes to a bucket of its own.
    bucket = F.coalesce(bucket.cast("bigint"), F.lit(NULL_BUCKET).cast("bigint"))
    # The distinct buckets of one micro-batch: a few values read back by the driver.
    touched = {r[0] for r in batch_rows.select(bucket).distinct().collect()}
    newest = _newest_bucket_versions(spark, root, before=batch_id)
    paths = [_bucket_path(root, newest[b], b) for b in sorted(touched) if b in newest]
    previous = spark.read.parquet(*paths) if paths else None
    table = combine(previous, batch_rows).withColumn(BUCKET_COL, bucket)
    table.write.partitionBy(BUCKET_COL).mode("overwrite").parquet(
        f"{root}/{VERSION_COL}={int(batch_id)}"
    )
    if written is not None:
        stale = [(v, b) for (v, b) in written if v < newest.get(b, -1)]
        _remove(spark, [_bucket_path(root, v, b) for (v, b) in stale])
        written[:] = [w for w in written if w not in stale] + [
            (int(batch_id), b) for b in sorted(touched)
        ]


def _bucket_path(root: str, version: int, bucket: int) -> str:
    return f"{root}/{VERSION_COL}={int(version)}/{BUCKET_COL}={int(bucket)}"


def _newest_bucket_versions(spark: SparkSession, root: str, before: int | None = None) -> dict:
    """Bucket -> its newest version (below ``before``), from the file listing alone."""
    newest: dict[int, int] = {}
    for f in _files(spark, root):
        m = _BUCKET_DIR.search(f)
        if not m:
            continue
        v, b = int(m.group(1)), int(m.group(2))
        if (before is None or v < before) and v > newest.get(b, -1):
            newest[b] = v
    return newest


def read_latest_bucketed(spark: SparkSession, root: str) -> DataFrame:
    """A bucketed upserted table: the newest version of every bucket."""
    newest = _newest_bucket_versions(spark, root)
    return spark.read.parquet(*[_bucket_path(root, v, b) for b, v in sorted(newest.items())])


def newest_version(spark: SparkSession, root: str) -> int:
    """The newest version of any bucket; -1 before the first."""
    return max(_newest_bucket_versions(spark, root).values(), default=-1)


def read_buckets(spark: SparkSession, root: str, buckets: list[int] | None = None) -> DataFrame | None:
    """The newest version of all or the given buckets; None where none of them exists."""
    newest = _newest_bucket_versions(spark, root)
    chosen = sorted(newest if buckets is None else newest.keys() & set(buckets))
    return spark.read.parquet(*[_bucket_path(root, newest[b], b) for b in chosen]) if chosen else None


def read_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of an upserted table (without buckets)."""
    versions = _versions(spark, root)
    if not versions:
        return spark.read.parquet(root).drop(VERSION_COL)
    return spark.read.parquet(f"{root}/{VERSION_COL}={int(versions[-1])}")


def replace_by_key(keys: list[str]):
    """Combine for a snapshot: rows of the batch replace the previous rows of their key."""

    def combine(previous: DataFrame | None, rows: DataFrame) -> DataFrame:
        if previous is None:
            return rows
        cond = [previous[k].eqNullSafe(rows[k]) for k in keys]
        kept = previous.join(rows.select(*keys), cond, "left_anti")
        return kept.unionByName(rows)

    return combine
