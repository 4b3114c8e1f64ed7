"""Feature values in bins: trees only compare values with a few thresholds, so rows that fall between the same ones are counted together."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendwise.functions.keyed_random import keyed_uniform


def split_points(rows: DataFrame, features: Sequence[str], label: str, max_bins: int, seed: int) -> list[list[float]]:
    """Ascending thresholds of each feature that cut ``rows`` into at most ``max_bins`` bins of about equal size.

    Midpoints between neighbouring values if there are few; else quantiles of about ``max_bins ** 2`` rows (at
    least 10,000), drawn by content, so that they do not depend on how the table is stored.
    """
    share = max(max_bins**2, 10_000) / max(1, rows.count())
    # As floats, so that the last digits of a computed feature do not change the draw.
    draw = keyed_uniform(seed, "split points", *(F.col(f).cast("float") for f in features), F.col(label))
    drawn = rows.where(draw < share).groupBy(*features).agg(F.count(F.lit(1)).alias("_n")).toPandas()
    points = []
    for f in features:
        counts = drawn.dropna(subset=[f]).groupby(f)["_n"].sum().sort_index()
        values, below = counts.index.to_numpy(float), counts.to_numpy().cumsum()
        last = np.arange(len(values) - 1)
        if len(values) > max_bins:
            last = np.unique(np.searchsorted(below, below[-1] * np.arange(1, max_bins) / max_bins))
            last = last[last < len(values) - 1]
        points.append(np.unique((values[last] + values[last + 1]) / 2).tolist() if len(last) else [])
    return points


def bin_names(features: Sequence[str]) -> list[str]:
    return [f"_bin_{f}" for f in features]


def add_bins(rows: DataFrame, features: Sequence[str], points: list[list[float]]) -> DataFrame:
    """Add the bin of each feature: how many thresholds are at most its value. Missing values count as above all."""
    for f, name, cuts in zip(features, bin_names(features), points, strict=True):
        if not cuts:
            rows = rows.withColumn(name, F.lit(0))
            continue
        value = rows.withColumn("_value", F.coalesce(F.col(f).cast("double"), F.lit(float("nan"))))
        splits = [float("-inf"), *cuts, float("inf")]
        binned = Bucketizer(splits=splits, inputCol="_value", outputCol="_bucket", handleInvalid="keep").transform(value)
        rows = binned.withColumn(name, F.col("_bucket").cast("int")).drop("_value", "_bucket")
    return rows
