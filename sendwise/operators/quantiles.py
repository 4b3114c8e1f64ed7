"""Exact and approximate quantiles, and quantile bins.

Exact quantiles interpolate linearly between order statistics at position
``q * (n - 1)``, counted from 0. They are computed from a value histogram
(one row per distinct value, built with partial aggregation), whose running
counts come from ``ordered_positions``; so only distinct values move, and
no group's values are ever buffered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendwise.operators.ranking import ordered_positions


def value_histogram(df: DataFrame, value: str, by: Sequence[str] = (), count_col: str = "_n") -> DataFrame:
    """Count of rows per (group, non-null value)."""
    return df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias(count_col))


def exact_quantiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float],
    by: Sequence[str] = (),
    q_col: str = "q",
    value_col: str = "value",
) -> DataFrame:
    """One row per (group, q) with the linearly interpolated quantile."""
    hist = value_histogram(df, value, by)
    positioned = ordered_positions(hist, [value], by=by, weight="_n")
    if by:
        sizes = positioned.groupBy(*by).agg(F.sum("_n").alias("_size"))
        with_size = positioned.join(sizes, list(by))
    else:
        total = positioned.agg(F.sum("_n")).first()[0] or 0
        with_size = positioned.withColumn("_size", F.lit(int(total)).cast("bigint"))
    targets = F.array(*[F.lit(float(q)) for q in qs])
    exploded = with_size.select("*", F.explode(targets).alias(q_col))
    pos = F.col(q_col) * (F.col("_size") - 1)
    lo = F.floor(pos)
    hi = F.ceil(pos)

    def covers(i):
        return (F.col("_before") <= i) & (i < F.col("_before") + F.col("_n"))

    picked = exploded.where(covers(lo) | covers(hi)).groupBy(*by, q_col).agg(
        F.max(F.when(covers(lo), F.col(value))).cast("double").alias("_lo"),
        F.max(F.when(covers(hi), F.col(value))).cast("double").alias("_hi"),
        F.first(pos - lo).alias("_frac"),
    )
    return picked.select(
        *by, q_col, (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))).alias(value_col)
    )


def quantile_value(df: DataFrame, value: str, q: float) -> float | None:
    """One exact quantile as a Python float (a single scalar reaches the driver)."""
    row = exact_quantiles(df, value, [q]).first()
    return None if row is None else row["value"]


def approx_quantiles(df: DataFrame, value: str, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Quantiles from Spark's mergeable sketch; rank error at most ``n / accuracy``.

    Each value returned is an observed value. The sketch is built per task
    and merged, so its memory is independent of the row count.
    """
    arr = F.percentile_approx(F.col(value), [float(q) for q in qs], accuracy)
    row = df.agg(arr.alias("_v"))
    return row.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value")))
    ).select(F.col("q"), F.col("value").cast("double").alias("value"))


def quantile_edges(df: DataFrame, value: str, q: int, exact: bool = True, accuracy: int = 10_000) -> list[float]:
    """The inner ``i / q`` quantiles (i = 1..q-1), duplicates merged, ascending."""
    qs = [i / q for i in range(1, q)]
    table = exact_quantiles(df, value, qs) if exact else approx_quantiles(df, value, qs, accuracy)
    rows = table.orderBy("q").collect()
    return sorted({float(r["value"]) for r in rows if r["value"] is not None})


def bin_by_edges(value, edges: Sequence[float]):
    """Number of edges strictly below the value: right-closed equal-frequency bins."""
    expr = F.lit(0)
    for e in edges:
        expr = expr + F.when(value > F.lit(float(e)), 1).otherwise(0)
    return F.when(value.isNotNull(), expr)
