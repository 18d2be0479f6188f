"""Per-update ball analytics in arrival order, the way the streaming job applies them.

Each ball's updates are applied in (seq, side) order by :class:`BallFold`; late events
are applied when they arrive, moving the ball's clock back. Because the queue rule
depends on the exact arrival sequence, the fold is sequential per ball.

How it runs on Spark: a ball's updates are cut into groups of consecutive ``seq``, and each
group is folded on its own. Rows are partitioned by ball and group, sorted -- an external
sort that spills -- and streamed through ``mapInPandas`` in Arrow batches. A worker only
holds one batch plus the state of the ball it is on (two short queues).

A group starts from the exact state its predecessor ends in, without waiting for it. A ball's
greatest timestamp never falls. Once it is later by more than the longest window than it was
before some chunk, both queues have lost everything from before that chunk. So replaying from
there, from empty queues and the last position before it, gives the true state, and a new group
may begin. At high event rates a replay spans several chunks; groups are then made longer, so
that a ball's replays stay shorter than the work they spread.

Optionally each ball starts from a stored state row (``ball_states`` layout), which counts as
a chunk before all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinemetrics.operators.ball_fold import BallFold
from kinemetrics.operators.ordered import packed_order, part_of, seq_chunk_width
from kinemetrics.schemas import (
    ANALYTICS,
    ANALYTICS_COLUMNS,
    BALL_STATE,
    BALL_STATE_COLUMNS,
    COLLISION_WINDOW_MS,
    SPEED_WINDOW_MS,
)
from kinemetrics.workers import ship_by_value

BALL = ["sessionId", "ballId"]

#: Updates of one ball that are folded in one go, where a new group can begin by then.
ROWS_PER_GROUP = 250_000

#: Rows fed to the fold, in this order within a group: a stored state, the position carried
#: in, updates replayed to reach the state at the group's start, and its own updates.
STORED, CARRIED, REPLAYED, OWN = range(4)

_STATE_ONLY = ["key", "latestTimestampMs", "speedSamples", "collisionTimestamps", "speedSum10s"]

BOTH = T.StructType(
    list(ANALYTICS.fields)
    + [f for f in BALL_STATE.fields if f.name in _STATE_ONLY]
    + [T.StructField("record", T.StringType())]
)


_STORED_COLUMNS = {
    "s_clock": "bigint",
    "s_sample_times": "array<bigint>",
    "s_sample_speeds": "array<double>",
    "s_collision_times": "array<bigint>",
}


def _fold_input(updates: DataFrame, states: DataFrame | None, width: int) -> DataFrame:
    """Updates with their chunk, and stored states in a chunk (null) before all others.

    Columns of stored states are only carried when there are any: all-null array columns
    would still cost Arrow conversion on every row."""
    rows = updates.select(
        *BALL,
        part_of("seq", width).alias("chunk"),
        F.lit(OWN).alias("kind"),
        "seq",
        "side",
        "timestampMs",
        "x",
        "y",
        "speed",
        "collision",
    )
    if states is None:
        return rows
    times = F.transform("speedSamples", lambda s: s["timestampMs"])
    # Update columns hold placeholders rather than nulls, because a null would turn the whole
    # column into floating point on its way to pandas, and seq values do not fit a double
    # exactly. The timestamp is the greatest that the state holds.
    stored = states.select(
        *BALL,
        F.lit(None).cast("bigint").alias("chunk"),
        F.lit(STORED).alias("kind"),
        F.lit(-(2**63)).cast("bigint").alias("seq"),
        F.lit(0).cast("int").alias("side"),
        F.greatest("latestTimestampMs", F.array_max(times), F.array_max("collisionTimestamps")).alias("timestampMs"),
        F.col("latestX").alias("x"),
        F.col("latestY").alias("y"),
        F.col("currentSpeed").alias("speed"),
        F.lit(False).alias("collision"),
        F.col("latestTimestampMs").alias("s_clock"),
        times.alias("s_sample_times"),
        F.transform("speedSamples", lambda s: s["speed"]).alias("s_sample_speeds"),
        F.col("collisionTimestamps").alias("s_collision_times"),
    )
    return _with_stored_columns(rows).unionByName(stored)


def _with_stored_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *[F.lit(None).cast(t).alias(c) for c, t in _STORED_COLUMNS.items()])


#: Timestamps beyond these are taken as these, which only makes replays longer.
_FIRST, _LAST = -(2**62), 2**62


def _chunk_groups(rows: DataFrame, longest_ms: int, rows_per_group: int) -> DataFrame:
    """One row per chunk of every ball that needs several groups: the chunk's number ``index`` in
    its ball, its ``group``, the ball's ``last_group``, the last position before the chunk, and
    where it ``begins`` a group, the number ``replay_from`` of the chunk to replay from."""
    position = F.when(~F.col("collision"), packed_order(rows, ["seq", "side"]))
    chunks = rows.groupBy(*BALL, "chunk").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("timestampMs").alias("top"),
        *[F.max_by(c, position).alias(c) for c in ("x", "y", "speed")],
    )
    ball = Window.partitionBy(*BALL)
    order = ball.orderBy("chunk")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    top = F.least(F.greatest(F.max("top").over(before), F.lit(_FIRST)), F.lit(_LAST))
    chunks = chunks.select(
        *BALL,
        "chunk",
        F.row_number().over(order).alias("index"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("done"),
        # Nothing comes before a ball's first chunk, so a replay can always begin there.
        F.when(F.row_number().over(order) == 1, F.lit(_FIRST * 3 // 2)).otherwise(top).alias("clock"),
        *[F.last(c, ignorenulls=True).over(before).alias(c) for c in ("x", "y", "speed")],
    )
    expired = ball.orderBy("clock").rangeBetween(Window.unboundedPreceding, -(longest_ms + 1))
    chunks = chunks.withColumn("_from", F.max(F.struct("index", "done")).over(expired))
    replayed = F.coalesce(F.col("done") - F.col("_from.done"), F.lit(0))
    size = F.greatest(F.lit(float(rows_per_group)), 2 * F.avg(replayed).over(ball))
    chunks = chunks.select("*", replayed.alias("replayed"), size.alias("size"))
    full = F.floor(F.col("done") / F.col("size"))
    chunks = chunks.withColumn("full", full)
    begins = (F.col("full") > F.lag("full").over(order)) & (F.col("replayed") <= 2 * F.col("size"))
    chunks = chunks.withColumn("begins", F.coalesce(begins, F.lit(False)))
    chunks = chunks.withColumn("group", F.sum(F.col("begins").cast("int")).over(order))
    return chunks.select(
        *BALL, "chunk", "index", "group", F.max("group").over(ball).alias("last_group"), "x", "y", "speed",
        F.when(F.col("begins"), F.col("_from.index")).alias("replay_from"),
    ).where("last_group > 0")


def _grouped(rows: DataFrame, chunks: DataFrame) -> DataFrame:
    """Every row under its group, and once more under each later group that replays it. Balls
    without chunks here are one group."""
    numbers = F.explode(F.sequence("replay_from", F.col("index") - 1))
    replays = chunks.where("replay_from IS NOT NULL").select(
        *[F.col(c).alias(f"_{c}") for c in BALL], F.col("group").alias("later"), F.col("replay_from").alias("_first"), numbers.alias("_index")
    )
    again = chunks.join(
        replays, [F.col("index") == F.col("_index"), *[F.col(c).eqNullSafe(F.col(f"_{c}")) for c in BALL]]
    )
    columns = [*BALL, "chunk", "group", "last_group"]
    places = chunks.select(*columns, F.lit(False).alias("again")).unionByName(
        again.select(*BALL, "chunk", F.col("later").alias("group"), "last_group", F.lit(True).alias("again"))
    )
    places = places.select(*[F.col(c).alias(f"_{c}") for c in [*BALL, "chunk"]], "group", "last_group", "again")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*BALL, "chunk"]]
    values = [c for c in rows.columns if c not in (*BALL, "chunk", "kind")]
    placed = rows.join(places, same, "left").select(
        *BALL,
        F.coalesce("group", F.lit(0)).alias("group"),
        F.when(F.col("again"), F.least("kind", F.lit(REPLAYED))).otherwise(F.col("kind")).alias("kind"),
        *values,
        F.coalesce("last_group", F.lit(0)).alias("last_group"),
    )
    carried = again.where((F.col("index") == F.col("_first")) & F.col("x").isNotNull())
    return placed.unionByName(_carried(carried, "s_clock" in values))


def _carried(starts: DataFrame, with_stored: bool) -> DataFrame:
    """The last position before each replay."""
    rows = starts.select(
        *BALL,
        F.col("later").alias("group"),
        F.lit(CARRIED).alias("kind"),
        F.lit(-(2**63)).cast("bigint").alias("seq"),
        F.lit(0).cast("int").alias("side"),
        F.lit(0).cast("bigint").alias("timestampMs"),
        "x",
        "y",
        "speed",
        F.lit(False).alias("collision"),
        "last_group",
    )
    return _with_stored_columns(rows) if with_stored else rows


def _state_record(fold: BallFold, session, ball) -> dict:
    return {
        "key": f"{'null' if session is None else session}|{'null' if ball is None else ball}",
        "sessionId": session,
        "ballId": ball,
        "latestTimestampMs": fold.clock,
        "latestX": fold.x,
        "latestY": fold.y,
        "currentSpeed": fold.speed,
        "speedSamples": [
            {"timestampMs": t, "speed": s} for t, s in zip(fold.sample_times(), fold.sample_speeds())
        ],
        "collisionTimestamps": fold.collision_times(),
        "speedSum10s": fold.exact_sum(),
    }


def _frame(records: dict | list, out_cols: list[str]) -> pd.DataFrame:
    """A batch with exactly ``out_cols``; absent columns are all null (not NaN)."""
    frame = pd.DataFrame(records)
    n = len(frame)
    for c in out_cols:
        if c not in frame.columns:
            frame[c] = pd.Series([None] * n, dtype=object)
    return frame[out_cols]


def _segments(sessions, balls, groups):
    """Start offsets of the runs of equal ball and group in a sorted batch (null = null)."""
    def changed(col):
        prev = col.shift()
        return col.ne(prev) & ~(col.isna() & prev.isna())

    flags = (changed(sessions) | changed(balls) | changed(groups)).to_numpy()
    flags[0] = True
    return np.flatnonzero(flags).tolist() + [len(flags)]


def _check_order(seq, side):
    """Rows of one ball must arrive in (seq, side) order."""
    if len(seq) > 1:
        ds = np.diff(seq)
        if (ds < 0).any() or ((ds == 0) & (np.diff(side) < 0)).any():
            raise RuntimeError("ball updates reached the fold out of (seq, side) order")


def _make_folder(speed_window_ms: int, collision_window_ms: int, emit: str, ordinal: bool = False):
    """Build the mapInPandas function; ``emit`` is 'rows', 'state' or 'both'."""
    want_rows = emit in ("rows", "both")
    want_state = emit in ("state", "both")
    row_cols = ANALYTICS_COLUMNS + (["_k"] if ordinal else [])
    if emit == "rows":
        out_cols = row_cols
    elif emit == "state":
        out_cols = BALL_STATE_COLUMNS
    else:
        out_cols = [f.name for f in BOTH.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None  # (sessionId, ballId, group) being folded, carried across batches
        is_last = False
        fold = None
        applied = 0
        last_order = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            sess = pdf["sessionId"]
            balls = pdf["ballId"]
            sess_v = sess.to_numpy(dtype=object)
            ball_v = balls.to_numpy(dtype=object)
            groups = pdf["group"].to_numpy()
            last_groups = pdf["last_group"].to_numpy()
            kinds = pdf["kind"].to_numpy()
            seqs = pdf["seq"].to_numpy()
            sides = pdf["side"].to_numpy()
            times = pdf["timestampMs"].tolist()
            cols = pdf["collision"].tolist()
            xs = pdf["x"].tolist()
            ys = pdf["y"].tolist()
            sps = pdf["speed"].tolist()
            take, avg_all, cnt_all, x_all, y_all, s_all, k_all = [], [], [], [], [], [], []
            states = []
            bounds = _segments(sess, balls, pdf["group"])
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                key = (sess_v[lo], ball_v[lo], groups[lo])
                if key != current:
                    if want_state and is_last and fold.clock is not None:
                        states.append(_state_record(fold, current[0], current[1]))
                    current = key
                    is_last = groups[lo] == last_groups[lo]
                    fold = BallFold(speed_window_ms, collision_window_ms)
                    applied = 0
                    last_order = None
                start = lo
                while start < hi and kinds[start] <= CARRIED:
                    if kinds[start] == STORED:
                        r = pdf.iloc[start]
                        fold.load(
                            r["s_clock"], xs[start], ys[start], sps[start],
                            list(r["s_sample_times"]), list(r["s_sample_speeds"]),
                            list(r["s_collision_times"]),
                        )
                    else:
                        fold.x, fold.y, fold.speed = xs[start], ys[start], sps[start]
                    start += 1
                if start >= hi:
                    continue
                seg_seq = seqs[start:hi].astype(np.int64)
                seg_side = sides[start:hi].astype(np.int64)
                _check_order(seg_seq, seg_side)
                first = (int(seg_seq[0]), int(seg_side[0]))
                if last_order is not None and first < last_order:
                    raise RuntimeError("ball updates reached the fold out of (seq, side) order")
                last_order = (int(seg_seq[-1]), int(seg_side[-1]))
                own = start + int(np.searchsorted(kinds[start:hi], OWN))
                if own > start:
                    fold.apply_many(
                        times[start:own], cols[start:own], xs[start:own], ys[start:own], sps[start:own]
                    )
                    start = own
                if start >= hi:
                    continue
                avg, cnt, lx, ly, ls = fold.apply_many(
                    times[start:hi], cols[start:hi], xs[start:hi], ys[start:hi], sps[start:hi]
                )
                if want_rows:
                    take.append(np.arange(start, hi))
                    avg_all += avg
                    cnt_all += cnt
                    x_all += lx
                    y_all += ly
                    s_all += ls
                    if ordinal:
                        k_all.append(np.arange(applied + 1, applied + 1 + hi - start))
                applied += hi - start
            if want_rows and take:
                idx = np.concatenate(take)
                out = {
                    "sessionId": sess_v[idx],
                    "ballId": ball_v[idx],
                    "timestampMs": pdf["timestampMs"].to_numpy()[idx].astype(np.int64),
                    "latestX": np.asarray(x_all, dtype=np.float64),
                    "latestY": np.asarray(y_all, dtype=np.float64),
                    "currentSpeed": np.asarray(s_all, dtype=np.float64),
                    "avgSpeed10s": np.asarray(avg_all, dtype=np.float64),
                    "collisionsCount30s": np.asarray(cnt_all, dtype=np.int64),
                    "seq": seqs[idx].astype(np.int64),
                    "side": sides[idx].astype(np.int32),
                }
                if ordinal:
                    out["_k"] = np.concatenate(k_all).astype(np.int64)
                if emit == "both":
                    out["record"] = np.full(len(idx), "row", dtype=object)
                yield _frame(out, out_cols)
            if states:
                if emit == "both":
                    for rec in states:
                        rec["record"] = "state"
                yield _frame(states, out_cols)
        if want_state and is_last and fold.clock is not None:
            rec = _state_record(fold, current[0], current[1])
            if emit == "both":
                rec["record"] = "state"
            yield _frame([rec], out_cols)

    return run


def run_fold(
    updates: DataFrame,
    states: DataFrame | None = None,
    speed_window_ms: int = SPEED_WINDOW_MS,
    collision_window_ms: int = COLLISION_WINDOW_MS,
    emit: str = "rows",
    ordinal: bool = False,
    rows_per_group: int = ROWS_PER_GROUP,
) -> DataFrame:
    """Apply every ball's updates in arrival order; see the module docstring.

    ``emit='rows'`` gives one analytics row per update, ``'state'`` one state row per ball
    (every ball with updates or a stored state), ``'both'`` the two kinds in one table
    told apart by ``record``. ``rows_per_group`` changes how the work is split, never the result.
    """
    schema = {"rows": ANALYTICS, "state": BALL_STATE, "both": BOTH}[emit]
    if ordinal and emit == "rows":
        schema = T.StructType(list(ANALYTICS.fields) + [T.StructField("_k", T.LongType())])
    # Chunks are a quarter of a group, so that replaying one costs little.
    width, chunks = seq_chunk_width(updates, rows_per_chunk=max(1, rows_per_group // 4), with_count=True)
    rows = _fold_input(updates, states, width)
    if chunks <= 4:
        # So few rows can't fill a group: every ball is one.
        feed = rows.drop("chunk").select("*", F.lit(0).alias("group"), F.lit(0).alias("last_group"))
    else:
        longest = max(int(speed_window_ms), int(collision_window_ms))
        feed = _grouped(rows, _chunk_groups(rows, longest, rows_per_group))
    if emit == "state":
        feed = feed.where(F.col("group") == F.col("last_group"))
    feed = feed.repartition(*BALL, "group").sortWithinPartitions(*BALL, "group", "kind", "seq", "side")
    return feed.mapInPandas(
        _make_folder(int(speed_window_ms), int(collision_window_ms), emit, ordinal), schema
    )


def arrival_analytics(
    updates: DataFrame,
    states: DataFrame | None = None,
    speed_window_ms: int = SPEED_WINDOW_MS,
    collision_window_ms: int = COLLISION_WINDOW_MS,
    ordinal: bool = False,
    rows_per_group: int = ROWS_PER_GROUP,
) -> DataFrame:
    """One analytics row per update, applying each ball's updates in arrival order.

    With ``ordinal``, adds ``_k``, which orders copies of one update (same seq and side)
    the way they were applied."""
    return run_fold(
        updates, states, speed_window_ms, collision_window_ms, "rows", ordinal, rows_per_group
    )


def rebuild_states(
    updates: DataFrame,
    states: DataFrame | None = None,
    speed_window_ms: int = SPEED_WINDOW_MS,
    collision_window_ms: int = COLLISION_WINDOW_MS,
    rows_per_group: int = ROWS_PER_GROUP,
) -> DataFrame:
    """The per-ball state after applying all updates (on top of ``states`` if given)."""
    return run_fold(
        updates, states, speed_window_ms, collision_window_ms, "state", rows_per_group=rows_per_group
    )


# Tasks run this module's functions without importing the package.
ship_by_value(__name__)
