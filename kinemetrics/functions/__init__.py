"""Column expressions shared by batch and streaming jobs."""

from kinemetrics.functions.columns import (
    ball_key,
    is_finite,
    speed_magnitude,
    valid_collision,
    valid_position,
)

__all__ = ["ball_key", "is_finite", "speed_magnitude", "valid_collision", "valid_position"]
