"""The two-peak random baseline.

Each message gets a send minute drawn from a mixture: with probability
``morning_share`` from N(540, 120), else from N(1200, 180), i.e. peaks at
09:00 (sd 2 h) and 20:00 (sd 3 h). Draws are truncated to whole minutes and
draws outside [0, 1440) become 0. Draws are keyed on the row, so they do not
depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendwise.functions.keyed_random import keyed_normal, keyed_uniform

MORNING_PEAK = (540.0, 120.0)
EVENING_PEAK = (1200.0, 180.0)


def clip_draw(raw: Column) -> Column:
    """Truncate to a whole minute; draws outside [0, 1440) become 0."""
    return F.when((raw < 0) | (raw >= 1440), F.lit(0.0)).otherwise(F.floor(raw).cast("double"))


def mixture_send_time(
    df: DataFrame,
    morning_share: float,
    keys: Sequence[str] = ("client_id", "slot"),
    morning: tuple[float, float] = MORNING_PEAK,
    evening: tuple[float, float] = EVENING_PEAK,
    seed: int = 33,
    pred_col: str = "pred",
) -> DataFrame:
    """Add ``pred``: one mixture draw per row, keyed on ``keys``."""
    pick = keyed_uniform(seed, "peak", *keys) < F.lit(float(morning_share))
    z = keyed_normal(seed, "minute", *keys)
    raw = F.when(pick, F.lit(morning[0]) + F.lit(morning[1]) * z).otherwise(F.lit(evening[0]) + F.lit(evening[1]) * z)
    return df.withColumn(pred_col, clip_draw(raw))
