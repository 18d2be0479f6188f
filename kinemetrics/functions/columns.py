"""Scalar column expressions: speed, validity and the ball key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A speed at or above this is treated as out of range; it keeps exact fixed-point sums
# (DECIMAL(27,12)) inside their range.
MAX_SPEED = 1e15

_INF = float("inf")


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def speed_magnitude(vx="vx", vy="vy") -> Column:
    """Length of the velocity vector.

    ``hypot`` gives null for a null input, +infinity when either side is infinite and NaN
    when either side is NaN and neither is infinite, without overflowing on large inputs.
    """
    return F.hypot(_col(vx), _col(vy))


def is_finite(c) -> Column:
    """True when the value is non-null, not NaN and not infinite (never null)."""
    c = _col(c)
    # Spark orders NaN above +infinity, so abs(NaN) < inf is false.
    return F.coalesce(F.abs(c) < F.lit(_INF), F.lit(False))


def valid_position(ts="timestampMs", x="x", y="y", vx="vx", vy="vy") -> Column:
    """A typed position the analytics can use: all numbers present and finite, speed in range."""
    return (
        _col(ts).isNotNull()
        & is_finite(x)
        & is_finite(y)
        & is_finite(vx)
        & is_finite(vy)
        & F.coalesce(speed_magnitude(vx, vy) < F.lit(MAX_SPEED), F.lit(False))
    )


def valid_collision(ts="timestampMs", x="x", y="y", rs="relativeSpeed") -> Column:
    """A typed collision the analytics can use: time present, contact point and speed finite."""
    return _col(ts).isNotNull() & is_finite(x) & is_finite(y) & is_finite(rs)


def ball_key(session="sessionId", ball="ballId") -> Column:
    """Output key text ``sessionId|ballId``; a null id is written as the text ``null``."""
    return F.concat(
        F.coalesce(_col(session), F.lit("null")),
        F.lit("|"),
        F.coalesce(_col(ball), F.lit("null")),
    )
