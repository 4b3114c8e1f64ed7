"""Distribution summaries: the numbers behind histograms, box plots, densities.

Bin edges and ranges are a handful of scalars computed in one aggregate;
counting is a grouped aggregation on small keys with partial aggregation;
densities are evaluated from value histograms, so cost grows with distinct
values rather than rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendwise.operators.quantiles import exact_quantiles, value_histogram

BIN_SCHEMA = T.StructType(
    [
        T.StructField("column", T.StringType()),
        T.StructField("bin", T.IntegerType()),
        T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()),
    ]
)


def value_ranges(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None, int]]:
    """Min, max and non-null count per column, from one aggregate."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.min(F.col(c)).cast("double").alias(f"a{i}"),
            F.max(F.col(c)).cast("double").alias(f"b{i}"),
            F.count(F.col(c)).alias(f"n{i}"),
        ]
    row = df.agg(*aggs).first()
    return {c: (row[f"a{i}"], row[f"b{i}"], row[f"n{i}"]) for i, c in enumerate(cols)}


def bin_frame(a: float, b: float, k: int) -> tuple[float, float]:
    """Lower edge and width of ``k`` equal bins over [a, b]; a point range widens to +-0.5."""
    if a == b:
        a, b = a - 0.5, b + 0.5
    return a, (b - a) / k


def bin_index(value: Column, a: float, width: float, k: int) -> Column:
    """``floor((v - a) / width) + 1`` with the maximum folded into bin ``k``."""
    raw = F.floor((value.cast("double") - F.lit(a)) / F.lit(width)) + 1
    return F.when(value.isNotNull(), F.least(raw, F.lit(k)).cast("int"))


def _bin_grid(spark: SparkSession, frames: Mapping[str, tuple[float, float, int]]) -> DataFrame:
    rows = [
        (c, i, a + (i - 1) * width, a + i * width) for c, (a, width, k) in frames.items() for i in range(1, k + 1)
    ]
    return spark.createDataFrame(rows, BIN_SCHEMA)


def histogram(df: DataFrame, cols: Sequence[str], bins: int | Mapping[str, int] = 10) -> DataFrame:
    """Equal-width counts per column; every bin emitted, empty ones with 0.

    Output: column, bin (1-based), lo, hi, n.
    """
    ranges = value_ranges(df, cols)
    frames = {}
    for c in cols:
        a, b, n = ranges[c]
        if n == 0:
            continue
        k = bins[c] if isinstance(bins, Mapping) else bins
        lo, width = bin_frame(a, b, k)
        frames[c] = (lo, width, k)
    if not frames:
        return df.sparkSession.createDataFrame([], T.StructType([*BIN_SCHEMA.fields, T.StructField("n", T.LongType())]))
    stacked = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), bin_index(F.col(c), *frames[c]).alias("bin"))
                    for c in frames
                ]
            )
        )
    ).where(F.col("bin").isNotNull())
    counts = stacked.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = _bin_grid(df.sparkSession, frames)
    return grid.join(counts, ["column", "bin"], "left").select(
        "column", "bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def freedman_diaconis_bins(n: int, a: float, b: float, iqr: float, cap: int = 50) -> int:
    """Bin count ``min(cap, ceil((b - a) / (2 IQR n^(-1/3))))``; ``floor(sqrt(n))`` if IQR is 0."""
    if iqr == 0 or iqr is None:
        return max(1, min(cap, int(math.floor(math.sqrt(n)))))
    width = 2.0 * iqr * n ** (-1.0 / 3.0)
    return max(1, min(cap, int(math.ceil((b - a) / width))))


def density_histogram(df: DataFrame, col: str, bins: int | None = None, cap: int = 50) -> DataFrame:
    """Unit-area histogram: bin, lo, hi, n and ``density = n / (N * width)``.

    With ``bins=None`` the Freedman-Diaconis rule picks the bin count from the
    exact interquartile range.
    """
    a, b, n = value_ranges(df, [col])[col]
    if n == 0:
        return df.sparkSession.createDataFrame([], "bin int, lo double, hi double, n bigint, density double")
    if bins is None:
        qs = {r["q"]: r["value"] for r in exact_quantiles(df, col, [0.25, 0.75]).collect()}
        bins = freedman_diaconis_bins(n, a, b, qs[0.75] - qs[0.25], cap)
    _, width = bin_frame(a, b, bins)
    hist = histogram(df, [col], bins)
    return hist.select(
        "bin", "lo", "hi", "n", (F.col("n") / F.lit(float(n) * width)).alias("density")
    )


def empty_bars(df: DataFrame, col: str, cap: int = 50) -> DataFrame:
    """Bars of a whole-numbered column's histogram that hold no value: bin, lo, hi and minutes.

    The number of bars follows ``density_histogram``. ``minutes`` counts the whole numbers between the column's
    smallest and largest value that belong in the bar: with 0, the gap comes from the binning and not from
    the data. Bars are found in whole numbers, without rounding.
    """
    values = df.groupBy(F.col(col).cast("bigint").alias("v")).agg(F.count(F.lit(1)).alias("n")).where("v is not null")
    spark = df.sparkSession
    a, b, n = values.agg(F.min("v"), F.max("v"), F.sum("n")).first()
    if not n:
        return spark.createDataFrame([], "bin int, lo double, hi double, minutes int")
    qs = {r["q"]: r["value"] for r in exact_quantiles(df, col, [0.25, 0.75]).collect()}
    k = freedman_diaconis_bins(n, a, b, qs[0.75] - qs[0.25], cap)
    if b > a:
        held = F.least(F.expr(f"{k} * (v - {a}) div {b - a} + 1"), F.lit(k))
        below = [-(-i * (b - a) // k) for i in range(k)] + [b - a + 1]  # whole numbers before each bar
        grid = [(i + 1, a + i * (b - a) / k, a + (i + 1) * (b - a) / k, below[i + 1] - below[i]) for i in range(k)]
    else:  # a single value stands in the middle of a range of 1
        held = F.lit(k // 2 + 1)
        grid = [(i + 1, a - 0.5 + i / k, a - 0.5 + (i + 1) / k, int(i == k // 2)) for i in range(k)]
    bars = spark.createDataFrame(grid, "bin int, lo double, hi double, minutes int")
    return bars.join(values.select(held.cast("int").alias("bin")).distinct(), "bin", "left_anti")


def empty_values(df: DataFrame, col: str) -> DataFrame:
    """Integers between the column's min and max that no row holds.

    The candidate range is generated distributed with ``spark.range`` and
    anti-joined with the distinct values.
    """
    a, b, n = value_ranges(df, [col])[col]
    if n == 0:
        return df.sparkSession.createDataFrame([], f"{col} int")
    present = df.select(F.col(col).cast("bigint").alias("id")).distinct()
    candidates = df.sparkSession.range(int(a), int(b) + 1)
    return candidates.join(present, "id", "left_anti").select(F.col("id").cast("int").alias(col))


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Per group: n, q1, median, q3, 1.5-IQR whiskers and the outlier count."""
    quart = exact_quantiles(df, value, [0.25, 0.5, 0.75], by=by)
    stats = quart.groupBy(*by).agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q3"),
    )
    hist = value_histogram(df, value, by)
    fence_lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    fence_hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    v = F.col(value).cast("double")
    inside = (v >= fence_lo) & (v <= fence_hi)
    whiskers = (
        hist.join(stats, list(by))
        .groupBy(*by)
        .agg(
            F.sum("_n").cast("bigint").alias("n"),
            F.first("q1").alias("q1"),
            F.first("median").alias("median"),
            F.first("q3").alias("q3"),
            F.min(F.when(v >= fence_lo, v)).alias("whisker_lo"),
            F.max(F.when(v <= fence_hi, v)).alias("whisker_hi"),
            F.sum(F.when(~inside, F.col("_n")).otherwise(0)).cast("bigint").alias("n_outliers"),
        )
    )
    return whiskers.select(*by, "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")


def grouped_kde(df: DataFrame, value: str, by: Sequence[str], grid: int = 100) -> DataFrame:
    """Gaussian kernel density per group on a shared grid over the global range.

    Bandwidth is Scott's rule ``s * n^(-1/5)`` with the sample deviation.
    Each distinct value is expanded over the grid points (``grid`` rows per
    distinct value and group), so the cost does not grow with repeated rows.
    Output: by..., point (0-based), x, density; null where the bandwidth is
    zero or undefined.
    """
    a, b, n = value_ranges(df, [value])[value]
    spark = df.sparkSession
    if n == 0:
        return spark.createDataFrame([], "point int, x double, density double")
    step = (b - a) / (grid - 1) if grid > 1 else 0.0
    groups = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("_gn"), F.stddev_samp(F.col(value).cast("double")).alias("_s")
    )
    groups = groups.withColumn("_h", F.col("_s") * F.pow(F.col("_gn").cast("double"), F.lit(-0.2)))
    hist = value_histogram(df, value, by).join(groups, list(by))
    point = F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point")
    expanded = hist.select("*", point).withColumn("x", F.lit(a) + F.col("point") * F.lit(step))
    z = (F.col("x") - F.col(value).cast("double")) / F.col("_h")
    kernel = F.when(F.col("_h") > 0, F.col("_n") * F.exp(-0.5 * z * z))
    summed = expanded.groupBy(*by, "point").agg(
        F.first("x").alias("x"), F.sum(kernel).alias("_k"), F.first("_gn").alias("_gn"), F.first("_h").alias("_h")
    )
    density = F.when(
        F.col("_h") > 0, F.col("_k") / (F.col("_gn") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))
    )
    return summed.select(*by, F.col("point").cast("int"), "x", density.alias("density"))


def pair_density(
    df: DataFrame, cols: Sequence[str], by: Sequence[str], bins: int = 20
) -> DataFrame:
    """Joint counts of each column pair in equal-width bins, per group; occupied cells only."""
    ranges = value_ranges(df, cols)
    frames = {c: (*bin_frame(ranges[c][0], ranges[c][1], bins), bins) for c in cols if ranges[c][2] > 0}
    pairs = [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i + 1, len(cols)) if cols[i] in frames and cols[j] in frames]
    cells = df.select(
        *by,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(ca).alias("col_a"),
                        F.lit(cb).alias("col_b"),
                        bin_index(F.col(ca), *frames[ca]).alias("bin_a"),
                        bin_index(F.col(cb), *frames[cb]).alias("bin_b"),
                    )
                    for ca, cb in pairs
                ]
            )
        ),
    ).where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
    return cells.groupBy(*by, "col_a", "col_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("n"))


def compare_splits(splits: Mapping[str, DataFrame], cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Per split, column and bin: counts on bins shared by all splits, and shares.

    ``splits`` maps a split name to its table. Bin edges come from the range of
    all splits together, so the histograms compare bin for bin; shares sum to
    1 per split and column.
    """
    names = list(splits)
    tagged = None
    for name in names:
        part = splits[name].select(F.lit(name).alias("split"), *cols)
        tagged = part if tagged is None else tagged.unionByName(part)
    ranges = value_ranges(tagged, cols)
    frames = {}
    for c in cols:
        a, b, n = ranges[c]
        if n:
            lo, width = bin_frame(a, b, bins)
            frames[c] = (lo, width, bins)
    stacked = tagged.select(
        "split",
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column"), bin_index(F.col(c), *frames[c]).alias("bin")) for c in frames])
        ),
    ).where(F.col("bin").isNotNull())
    counts = stacked.groupBy("split", "column", "bin").agg(F.count(F.lit(1)).alias("n"))
    sizes = tagged.groupBy("split").agg(F.count(F.lit(1)).alias("_rows"))
    rows = [
        (name, c, i, a + (i - 1) * width, a + i * width)
        for name in names
        for c, (a, width, k) in frames.items()
        for i in range(1, k + 1)
    ]
    grid = tagged.sparkSession.createDataFrame(rows, "split string, column string, bin int, lo double, hi double")
    return (
        grid.join(counts, ["split", "column", "bin"], "left")
        .join(sizes, "split")
        .select(
            "split",
            "column",
            "bin",
            "lo",
            "hi",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            (F.coalesce(F.col("n"), F.lit(0)) / F.col("_rows")).alias("share"),
        )
    )
