"""The per-ball state machine of the arrival-order job, in plain Python.

Updates of one ball are applied one at a time in arrival order (seq, side). The state is
the last position and speed, a queue of speed samples and a queue of collision times,
both in arrival order. Applying an update at time t appends its sample (or collision
time), then trims each queue from its head while the head is older than t - window,
stopping at the first head that is not. Removed entries never come back; an old entry
behind a live head, or an entry newer than t, still counts.

The mean speed is kept exactly: each speed is held as an integer number of 1e-12 units
and the running total is an integer, so it never drifts however long the ball lives.

This class is shared by the batch fold (``operators.arrival``) and the streaming job
(``streaming.analytics``); both feed it rows already in arrival order.
"""

from __future__ import annotations

import math
from collections import deque
from kinemetrics.workers import ship_by_value

SCALE = 10**12



def to_units(speed: float) -> int:
    return int(round(speed * SCALE))


class BallFold:
    __slots__ = (
        "speed_window",
        "collision_window",
        "clock",
        "x",
        "y",
        "speed",
        "speeds",
        "collisions",
        "units",
    )

    def __init__(self, speed_window_ms: int, collision_window_ms: int):
        self.speed_window = int(speed_window_ms)
        self.collision_window = int(collision_window_ms)
        self.clock = None
        self.x = 0.0
        self.y = 0.0
        self.speed = 0.0
        self.speeds: deque = deque()  # (timestampMs, speed, units)
        self.collisions: deque = deque()  # timestampMs
        self.units = 0

    def load(self, clock, x, y, speed, sample_times, sample_speeds, collision_times):
        """Start from a stored state; the queues keep their stored order."""
        self.clock = None if clock is None else int(clock)
        self.x = float(x)
        self.y = float(y)
        self.speed = float(speed)
        self.speeds = deque()
        self.units = 0
        for t, s in zip(sample_times, sample_speeds):
            u = to_units(float(s))
            self.speeds.append((int(t), float(s), u))
            self.units += u
        self.collisions = deque(int(t) for t in collision_times)

    def apply(self, t: int, collision: bool, x=None, y=None, speed=None):
        """Apply one update and return (avg speed, collision count) after it."""
        avg, count, _, _, _ = self.apply_many([t], [collision], [x], [y], [speed])
        return avg[0], count[0]

    def apply_many(self, times, collisions, xs, ys, speeds):
        """Apply a run of updates in order.

        Returns five lists, one entry per update: mean speed, collision count, latest x,
        latest y and current speed after it.
        """
        queue = self.speeds
        hits = self.collisions
        speed_window = self.speed_window
        collision_window = self.collision_window
        units = self.units
        x, y, speed = self.x, self.y, self.speed
        clock = self.clock
        avg_out, count_out, x_out, y_out, speed_out = [], [], [], [], []
        for t, is_collision, xv, yv, sv in zip(times, collisions, xs, ys, speeds):
            t = int(t)
            if is_collision:
                hits.append(t)
            else:
                x, y, speed = float(xv), float(yv), float(sv)
                u = int(round(speed * SCALE))
                queue.append((t, speed, u))
                units += u
            limit = t - speed_window
            while queue and queue[0][0] < limit:
                units -= queue.popleft()[2]
            limit = t - collision_window
            while hits and hits[0] < limit:
                hits.popleft()
            n = len(queue)
            avg_out.append(units / (n * SCALE) if n else 0.0)
            count_out.append(len(hits))
            x_out.append(x)
            y_out.append(y)
            speed_out.append(speed)
            clock = t
        self.units = units
        self.x, self.y, self.speed = x, y, speed
        self.clock = clock
        return avg_out, count_out, x_out, y_out, speed_out

    def sample_times(self):
        return [s[0] for s in self.speeds]

    def sample_speeds(self):
        return [s[1] for s in self.speeds]

    def collision_times(self):
        return list(self.collisions)

    def exact_sum(self) -> float:
        return math.fsum(s[1] for s in self.speeds)


# Tasks run this module's functions without importing the package.
ship_by_value(__name__)
