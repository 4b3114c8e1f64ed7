"""Kernel densities of continuous columns by linear binning.

Each value is shared between the two nearest points of a fine grid, by its distance to them, so a curve
costs as much as its grid has occupied cells, whatever the number of different values. With
``CELLS`` cells a bandwidth, a curve differs from the exact one by at most 1 / (8 * CELLS**2) of a kernel's peak.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 16
REACH = 8.0  # bandwidths from which on a kernel adds nothing that a double can hold beside its peak


def grouped_densities(df: DataFrame, features: Sequence[str], by: str, points: int = 100) -> DataFrame:
    """Gaussian density of each feature within each level of ``by``, at ``points`` even steps over the feature's whole range.

    ``by`` is a category, whose levels every task holds. Columns: feature, ``by``, point (from 0), x and density. The bandwidth is ``s * n**-0.2`` with the sample
    standard deviation; a level without one, or with equal values only, has null densities. Rows without a level
    are left out.
    """
    named = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features))
    values = df.where(F.col(by).isNotNull()).select(by, F.inline(named))
    levels = values.groupBy("feature", by).agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("low"), F.max("v").alias("high"))
    ranges = levels.groupBy("feature").agg(F.min("low").alias("a"), F.max("high").alias("b"))
    h = F.col("s") * F.pow("n", F.lit(-0.2))
    levels = levels.join(ranges, "feature").select("feature", by, "n", "a", ((F.col("b") - F.col("a")) / (points - 1)).alias("step"), F.when(h > 0, h).alias("h")).checkpoint()

    place = (F.col("v") - F.col("a")) / F.col("h") * CELLS
    cell, part = F.floor(place), place - F.floor(place)
    shares = F.array(F.struct(cell.alias("cell"), (1 - part).alias("w")), F.struct((cell + 1).alias("cell"), part.alias("w")))
    cells = values.where("v is not null").join(F.broadcast(levels.where("h is not null")), ["feature", by]).select("feature", by, F.inline(shares))
    cells = cells.groupBy("feature", by, "cell").agg(F.sum("w").alias("w")).join(F.broadcast(levels), ["feature", by])

    at = F.col("cell") * F.col("h") / CELLS  # from the start of the range
    first = F.greatest(F.lit(0), F.ceil((at - REACH * F.col("h")) / F.col("step")))
    last = F.least(F.lit(points - 1), F.floor((at + REACH * F.col("h")) / F.col("step")))
    near = cells.where(first <= last).select("feature", by, "n", "h", "w", "step", at.alias("at"), F.explode(F.sequence(first, last)).alias("point"))
    away = (F.col("point") * F.col("step") - F.col("at")) / F.col("h")
    kernel = F.col("w") * F.exp(-away * away / 2) / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))
    sums = near.groupBy("feature", by, F.col("point").cast("int").alias("point")).agg(F.sum(kernel).alias("sum"))

    grid = levels.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")).join(sums, ["feature", by, "point"], "left")
    density = F.when(F.col("h").isNotNull(), F.coalesce("sum", F.lit(0.0)))
    return grid.select("feature", by, "point", (F.col("a") + F.col("point") * F.col("step")).alias("x"), density.alias("density"))
