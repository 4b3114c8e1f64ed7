"""Per-client aggregates over message-grain tables.

Every aggregate is keyed on ``client_id`` and algebraic (counts, bounded
sets), so Spark combines it on each task before the shuffle: a single client
holding a large share of all rows (a monitoring inbox, say) is reduced to one
partial row per task and never overloads one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendwise.functions.clock import level_flag

FAST_WITHIN = 60


def fast_share(df: DataFrame, within: int = FAST_WITHIN) -> DataFrame:
    """Per client: fast opens, all opens and their ratio (0 when none are fast)."""
    counts = df.groupBy("client_id").agg(
        F.count_if(F.col("delay_min") < within).alias("n_fast"),
        F.count(F.lit(1)).alias("n_total"),
    )
    return counts.withColumn("fast_share", F.col("n_fast") / F.col("n_total"))


def block_crosstab(df: DataFrame, within: int = FAST_WITHIN, blocks: Sequence[int] = (0, 1, 2)) -> DataFrame:
    """Per client with fast opens: fast opens per block; an empty cell is null."""
    fast = df.where(F.col("delay_min") < within)
    return fast.groupBy("client_id").agg(
        *[F.nullif(F.count_if(F.col("open_block") == b), F.lit(0)).alias(f"block{b}") for b in blocks]
    )


def distinct_fast_blocks(df: DataFrame, within: int = FAST_WITHIN) -> DataFrame:
    """Per client: number of distinct blocks holding a fast open (0 if none)."""
    blocks = F.collect_set(F.when(F.col("delay_min") < within, F.col("open_block")))
    return df.groupBy("client_id").agg(F.size(blocks).cast("int").alias("n_blocks"))


def client_counts(df: DataFrame) -> DataFrame:
    """Distinct clients, distinct fast responders and rows of a message table."""
    return df.agg(
        F.count_distinct("client_id").alias("clients"),
        F.count_distinct(F.when(F.col("is_fast") == 1, F.col("client_id"))).alias("fast_clients"),
        F.count(F.lit(1)).alias("rows"),
    )


def client_rows(df: DataFrame, levels: Sequence[int] = (0, 3)) -> DataFrame:
    """Client grain for the fast-responder model: (client_id, x1, x3_flag, is_fast)."""
    return df.select("client_id", "x1", level_flag("x3", levels).alias("x3_flag"), "is_fast").distinct()


def morning_share(df: DataFrame) -> DataFrame:
    """Block-1 opens over block-1 and block-2 opens; null when there are none."""
    morning = F.count_if(F.col("open_block") == 1)
    daytime = F.count_if(F.col("open_block").isin(1, 2))
    return df.agg(F.try_divide(morning.cast("double"), daytime).alias("morning_share"))


def daytime(df: DataFrame, start: int = 7, end: int = 24) -> DataFrame:
    """Rows opened in hours ``start`` to ``end - 1``."""
    return df.where((F.col("open_hour") >= start) & (F.col("open_hour") < end))
