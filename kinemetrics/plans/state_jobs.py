"""Jobs over the stored per-ball state table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinemetrics.operators import state as st
from kinemetrics.operators.arrival import arrival_analytics, rebuild_states, run_fold
from kinemetrics.plans import inputs
from kinemetrics.schemas import ANALYTICS_COLUMNS, BALL_STATE_COLUMNS
from kinemetrics.sources.sinks import write_and_read, write_table
from kinemetrics.sources.tables import new_work_dir


def state_store_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored states projected to the analytics output record."""
    return st.state_to_analytics(inputs.states(spark, tables_dir))


def state_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored states whose running sum drifted from the exact sum of held speeds."""
    return st.state_drift(inputs.states(spark, tables_dir))


def state_expired_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored states holding entries older than their windows."""
    return st.state_expired_samples(inputs.states(spark, tables_dir))


def idle_balls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored balls receiving no new update."""
    return st.idle_balls(inputs.states(spark, tables_dir), inputs.updates(spark, tables_dir))


def ball_state_rebuild(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the state table from scratch from all typed updates; writes it."""
    out = out_dir or new_work_dir(spark, "ball-states")
    return write_and_read(spark, rebuild_states(inputs.updates(spark, tables_dir)), out)


def snapshot_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge new typed events into the stored state table; writes the merged table.

    Balls with updates are replaced by their state after the updates; the others are
    kept with their running sum recomputed exactly.
    """
    out = out_dir or new_work_dir(spark, "ball-states-merged")
    merged = rebuild_states(inputs.updates(spark, tables_dir), inputs.states(spark, tables_dir))
    return write_and_read(spark, merged, out)


def ball_analytics_resume_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-update analytics continuing from the stored per-ball state."""
    return arrival_analytics(inputs.updates(spark, tables_dir), inputs.states(spark, tables_dir))


def incremental_run(
    spark: SparkSession, updates: DataFrame, state_dir: str | None, out_dir: str, run_dir: str
) -> tuple[DataFrame, str]:
    """One incremental run: continue from the state at ``state_dir`` (None: empty),
    add the new analytics rows to ``out_dir`` and write the new state to ``run_dir``.

    The rows go to a folder of the run's own, which a repeated run writes anew: no row is
    there twice after a run that broke off between its writes.

    One pass of the fold produces both rows and states; it is staged once and split.
    Returns (new rows, new state folder).
    """
    prior = spark.read.parquet(state_dir) if state_dir else None
    staged = write_and_read(spark, run_fold(updates, prior, emit="both"), f"{run_dir}/fold")
    new_rows = staged.where(F.col("record") == "row").select(*ANALYTICS_COLUMNS)
    write_table(new_rows, f"{out_dir}/run={os.path.basename(run_dir)}")
    state_path = f"{run_dir}/state"
    write_table(staged.where(F.col("record") == "state").select(*BALL_STATE_COLUMNS), state_path)
    return new_rows, state_path


def ball_analytics_incremental(
    spark: SparkSession, tables_dir: str, cut: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Two incremental runs split at seq ``cut``; returns the rows of the second run.

    Without ``cut`` the approximate median seq of the updates is used.
    """
    u = inputs.updates(spark, tables_dir)
    if cut is None:
        cut = u.agg(F.percentile_approx("seq", 0.5, 10_000)).first()[0]
    base = out_dir or new_work_dir(spark, "incremental")
    out = f"{base}/analytics"
    _, state1 = incremental_run(spark, u.where(F.col("seq") <= cut), None, out, f"{base}/run1")
    new_rows, _ = incremental_run(spark, u.where(F.col("seq") > cut), state1, out, f"{base}/run2")
    return new_rows
