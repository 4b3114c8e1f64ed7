"""Global order positions without funnelling rows through one task.

``ordered_positions`` gives each row the number (or total weight) of the rows
before it in a total order, optionally within groups. Rows are shuffled once,
into ranges of the sort key, and sorted and numbered there. A reliable
checkpoint then fixes which rows a range holds, so that its totals and its
rows agree even when an executor is lost. Range totals become offsets, one
row per range and group, which are added to the numbers within the ranges.

Everything that needs a rank builds on it: exact quantiles, ``sort_rank``,
seeded permutations (``hash_rank``) and exact-size splits and samples.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendwise.functions.keyed_random import keyed_uniform
from sendwise.session import ensure_checkpoint_dir

ROWS_PER_RANGE = 2_000_000
ROWS_WORTH_A_TASK = 20_000
ROW_BITS = 33  # of monotonically_increasing_id
COPIES_PER_STEP = 10_000


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def ordered_positions(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    weight: str | None = None,
    before_col: str = "_before",
    rows_per_range: int = ROWS_PER_RANGE,
    total_rows: int | None = None,
) -> DataFrame:
    """Add ``before_col``: the summed weight (or row count) of earlier rows.

    Earlier means smaller in ``order_by`` within the same ``by`` group. Rows
    that are equal in every ordering column get consecutive positions in an
    arbitrary but fixed order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = total_rows if total_rows is not None else df.count()
    at_once = min(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(n / ROWS_WORTH_A_TASK))
    parts = max(1, at_once, math.ceil(n / rows_per_range))
    order = [*(F.col(b) for b in by), *_cols(order_by)]
    # Ids count the rows of each range from 0, in their sorted order, with the range in the bits above.
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    row = F.col("_id").bitwiseAND((1 << ROW_BITS) - 1)
    ranged = ranged.withColumn("_range", F.shiftright("_id", ROW_BITS)).withColumn("_row", row).drop("_id")
    if weight:
        local = Window.partitionBy("_range", *by).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
        ranged = ranged.withColumn("_row", F.coalesce(F.sum(F.col(weight).cast("bigint")).over(local), F.lit(0)))
    amount = F.sum(F.col(weight).cast("bigint")) if weight else F.count(F.lit(1))
    totals = ranged.groupBy("_range", *by).agg(amount.alias("_range_total"), F.min("_row").alias("_first"))
    earlier_ranges = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("_range_total").over(earlier_ranges), F.lit(0))
    offsets = totals.select("_range", *(F.col(b).alias(f"_by_{b}") for b in by), (earlier - F.col("_first")).alias("_offset"))
    same = F.col("_range") == F.col("_of")
    for b in by:
        same &= F.col(b).eqNullSafe(F.col(f"_by_{b}"))
    offsets = offsets.withColumnRenamed("_range", "_of")
    joined = ranged.join(offsets if by else F.broadcast(offsets), same)  # without groups, one row a range
    return joined.select(*df.columns, (F.col("_offset") + F.col("_row")).cast("bigint").alias(before_col))


def sort_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    rank_col: str = "rank",
    by: Sequence[str] = (),
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """1-based rank in ``order_by`` order (within ``by`` groups)."""
    pos = ordered_positions(df, order_by, by=by, before_col="_before", rows_per_range=rows_per_range)
    return pos.withColumn(rank_col, F.col("_before") + 1).drop("_before")


def hash_rank(df: DataFrame, key_cols: Sequence[str], seed: int = 33, rank_col: str = "rank", salt: str = "order") -> DataFrame:
    """Seeded random permutation: rank by a keyed uniform draw, ties by the key.

    The draw depends only on the seed and the key values, so the ranks are the
    same on any partitioning or cluster size.
    """
    draw = keyed_uniform(seed, salt, *key_cols)
    drawn = df.withColumn("_draw", draw)
    return sort_rank(drawn, ["_draw", *key_cols], rank_col).drop("_draw")


def number_copies(df: DataFrame) -> DataFrame:
    """Add ``_content``, a hash of the row, and ``_copy``, its number among equal rows (from 0).

    Together they tell all rows apart, and they stay the same when the table is moved or stored
    in other files. Equal rows are counted on each task, never gathered.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    steps = counted.withColumn("_from", F.explode(F.expr(f"sequence(0L, _n - 1, {COPIES_PER_STEP}L)")))
    copies = F.explode(F.expr(f"sequence(_from, least(_from + {COPIES_PER_STEP}L, _n) - 1)"))
    return steps.select(*df.columns, F.xxhash64(*df.columns).alias("_content"), copies.alias("_copy"))


def lexicographic_at_most(cols: Sequence[Column], bound: Sequence) -> Column:
    """``tuple(cols) <= tuple(bound)`` in lexicographic order."""
    result = None
    for c, b in reversed(list(zip(cols, bound))):
        lit = F.lit(b)
        result = (c <= lit) if result is None else ((c < lit) | ((c == lit) & result))
    return result


def first_share_flag(
    df: DataFrame,
    key_cols: Sequence[str],
    count: int,
    seed: int = 33,
    salt: str = "order",
) -> Column:
    """A Column that is true on exactly ``count`` rows: the first of a seeded permutation.

    Only the slim (draw, key) projection is ranked; the row at position
    ``count`` becomes a threshold of a few scalars, and the flag is a plain
    comparison against it, so the wide table is never shuffled.
    Keys must be unique.
    """
    draw = keyed_uniform(seed, salt, *key_cols)
    if count <= 0:
        return F.lit(False)
    slim = df.select(draw.alias("_draw"), *key_cols)
    n = slim.count()
    if count >= n:
        return F.lit(True)
    pos = ordered_positions(slim, ["_draw", *key_cols], total_rows=n)
    row = pos.where(F.col("_before") == count - 1).select("_draw", *key_cols).first()
    return lexicographic_at_most([draw, *[F.col(k) for k in key_cols]], list(row))
