"""Clock-of-day expressions.

A clock is text such as ``09:05``: characters 1-2 are the hour field and
characters 4-5 the minute field, each read as a signed integer after trimming
white space. The minute of day is ``60 * hour + minute``; text that does not read
gives null rather than an error, so malformed exports never stop a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440

# Day-block edges in hours: block 1 is [7, 13), block 2 is [13, 24), else 0.
BLOCK_EDGES = (7, 13, 24)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_field(clock: Column | str, start: int) -> Column:
    """Two characters from 1-based ``start`` as a signed int, ignoring white space around it; null if unreadable."""
    return F.substring(_col(clock), start, 2).try_cast("int")


def clock_hour(clock: Column | str) -> Column:
    """Signed hour field of a clock; null when either field is unreadable."""
    hour = clock_field(clock, 1)
    minute = clock_field(clock, 4)
    return F.when(minute.isNotNull(), hour)


def clock_minutes(clock: Column | str) -> Column:
    """Minute of day ``60 * hour + minute``; null when a field is unreadable."""
    return clock_field(clock, 1) * 60 + clock_field(clock, 4)


def response_delay(sent: Column | str, opened: Column | str, period: int = MINUTES_PER_DAY) -> Column:
    """``opened - sent``, plus one period once if negative (an open on the next day)."""
    d = _col(opened) - _col(sent)
    return F.when(d < 0, d + period).otherwise(d)


def day_block(hour: Column | str, edges: Sequence[int] = BLOCK_EDGES) -> Column:
    """Block 1 for hours in [edges[0], edges[1]), 2 for [edges[1], edges[2]), else 0."""
    h = _col(hour)
    return (
        F.when((h >= edges[0]) & (h < edges[1]), F.lit(1))
        .when((h >= edges[1]) & (h < edges[2]), F.lit(2))
        .otherwise(F.lit(0))
    )


def level_flag(category: Column | str, levels: Sequence[int] = (0, 3)) -> Column:
    """1 if the category is one of ``levels``, else 0 (null and unseen levels give 0)."""
    return F.when(_col(category).isin(*levels), F.lit(1)).otherwise(F.lit(0))
