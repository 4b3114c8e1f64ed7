"""Column expressions: clock parsing, day blocks, flags and keyed random draws."""

from sendwise.functions.clock import (
    clock_field,
    clock_hour,
    clock_minutes,
    day_block,
    level_flag,
    response_delay,
)
from sendwise.functions.keyed_random import keyed_normal, keyed_poisson, keyed_uniform

__all__ = [
    "clock_field",
    "clock_hour",
    "clock_minutes",
    "day_block",
    "level_flag",
    "response_delay",
    "keyed_normal",
    "keyed_poisson",
    "keyed_uniform",
]
