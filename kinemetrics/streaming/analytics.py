"""The arrival-order fold as a streaming stateful operator.

Updates are grouped by ball; for each ball and micro-batch the rows (bounded by the
micro-batch size) are sorted by (seq, side) and applied to the ball's state with
:class:`~kinemetrics.operators.ball_fold.BallFold`. The state (last position, the two
queues and the number of updates applied) lives in the state store and is checkpointed,
so a restarted query continues with its windows intact.

There is no watermark and no timeout: late events are applied when they arrive and a
ball's state is never dropped, as the arrival-order semantics require.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from kinemetrics.operators.ball_fold import BallFold
from kinemetrics.schemas import ANALYTICS, ANALYTICS_COLUMNS, COLLISION_WINDOW_MS, SPEED_WINDOW_MS
from kinemetrics.workers import ship_by_value


STATE = T.StructType(
    [
        T.StructField("clock", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("sample_times", T.ArrayType(T.LongType())),
        T.StructField("sample_speeds", T.ArrayType(T.DoubleType())),
        T.StructField("collision_times", T.ArrayType(T.LongType())),
        T.StructField("applied", T.LongType()),
    ]
)

OUTPUT = T.StructType(
    list(ANALYTICS.fields) + [T.StructField("_k", T.LongType()), T.StructField("_before", T.LongType())]
)


#: What the fold needs of an update. A micro-batch may hold millions of updates of one ball, so
#: they wait as plain numbers, which take about 50 bytes each.
_NUMBERS = {
    "seq": "int64", "side": "int32", "timestampMs": "int64", "collision": "bool",
    "x": "float64", "y": "float64", "speed": "float64",
}
#: Updates of one ball that are applied and passed on at a time.
ROWS_AT_ONCE = 10_000


def _stateful_fold(speed_window_ms: int, collision_window_ms: int):
    def fold_group(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        # Buffers that grow in place hold every number once; lists of arrays would be copied to join them.
        held = {name: bytearray() for name in _NUMBERS}
        for batch in batches:
            for name, kind in _NUMBERS.items():
                held[name] += batch[name].to_numpy().astype(kind).tobytes()
        rows = {name: np.frombuffer(held[name], kind) for name, kind in _NUMBERS.items()}
        order = np.lexsort((rows["side"], rows["seq"]))
        fold = BallFold(speed_window_ms, collision_window_ms)
        applied = 0
        if state.exists:
            clock, x, y, speed, st, ss, ct, applied = state.get
            fold.load(clock, x, y, speed, list(st), list(ss), list(ct))
        session, ball = key
        for at in range(0, len(order), ROWS_AT_ONCE):
            part = {name: values[order[at : at + ROWS_AT_ONCE]] for name, values in rows.items()}
            # The queue still holds what the last update left in it; -1 says that there was none.
            before = len(fold.collisions) if applied else -1
            avg, cnt, lx, ly, ls = fold.apply_many(
                part["timestampMs"].tolist(),
                part["collision"].tolist(),
                part["x"].tolist(),
                part["y"].tolist(),
                part["speed"].tolist(),
            )
            m = len(cnt)
            yield pd.DataFrame(
                {
                    "sessionId": [session] * m,
                    "ballId": [ball] * m,
                    "timestampMs": part["timestampMs"],
                    "latestX": lx,
                    "latestY": ly,
                    "currentSpeed": ls,
                    "avgSpeed10s": avg,
                    "collisionsCount30s": cnt,
                    "seq": part["seq"],
                    "side": part["side"],
                    "_k": list(range(applied + 1, applied + m + 1)),
                    "_before": [before, *cnt[:-1]],
                }
            )
            applied += m
        state.update(
            (
                fold.clock,
                fold.x,
                fold.y,
                fold.speed,
                fold.sample_times(),
                fold.sample_speeds(),
                fold.collision_times(),
                applied,
            )
        )

    return fold_group


def stream_ball_analytics(
    updates: DataFrame,
    speed_window_ms: int = SPEED_WINDOW_MS,
    collision_window_ms: int = COLLISION_WINDOW_MS,
) -> DataFrame:
    """One analytics row per update of a streaming update DataFrame, appended.

    The result has the analytics columns plus ``_k``, the update's position in its
    ball's arrival order (used to pick a ball's latest row among copies of one update), and
    ``_before``, the ball's collision count after the update before it (-1 for the first).
    A ball's rows come out in arrival order.
    """
    return updates.groupBy("sessionId", "ballId").applyInPandasWithState(
        _stateful_fold(int(speed_window_ms), int(collision_window_ms)),
        OUTPUT,
        STATE,
        "append",
        GroupStateTimeout.NoTimeout,
    )


# Tasks run this module's functions without importing the package.
ship_by_value(__name__)
