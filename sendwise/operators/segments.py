"""Summaries of segments that can be merged, so that any union of segments is answered without its rows.

A segment keeps its number of messages, a KLL sketch of its delays, and its clients as bitmaps, exact
and one for every 32,768 successive ids. Counts add up, sketches merge, and bitmaps are joined bit by bit,
which counts a client of several segments once.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_SIZE = 2000  # rank error of about 0.2%


def summarise(rows: DataFrame, segment: Sequence[str], value: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Per segment: messages and a sketch of ``value``; and per segment and id range: a bitmap of ``key``."""
    values = rows.groupBy(*segment).agg(F.count(F.lit(1)).alias("messages"), F.kll_sketch_agg_bigint(F.col(value).cast("long"), SKETCH_SIZE).alias("sketch"))
    ids = rows.select(*segment, F.bitmap_bucket_number(key).alias("id_range"), F.bitmap_bit_position(key).alias("bit"))
    return values, ids.groupBy(*segment, "id_range").agg(F.bitmap_construct_agg("bit").alias("bitmap"))


def unions(summaries: DataFrame, segment: Sequence[str]) -> DataFrame:
    """Each summary once for every union that it belongs to; null in a segment column stands for all its values."""
    kept = [c for c in summaries.columns if c not in segment]
    keys = [F.struct(*(F.when(F.lit(held), F.col(c)).alias(c) for c, held in zip(segment, chosen, strict=True))) for chosen in product((True, False), repeat=len(segment))]
    return summaries.select(F.explode(F.array(*keys)).alias("_key"), *kept).select("_key.*", *kept)


def merge_unions(values: DataFrame, clients: DataFrame, segment: Sequence[str], quantiles: dict[str, float]) -> DataFrame:
    """clients, messages and the named quantiles of every union of segments, from stored summaries alone."""
    merged = unions(values, segment).groupBy(*segment).agg(F.sum("messages").alias("messages"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    found = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in quantiles.items()]
    ranges = unions(clients, segment).groupBy(*segment, "id_range").agg(F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("n"))
    counted = ranges.groupBy(*segment).agg(F.sum("n").alias("clients")).select(*(F.col(c).alias(f"_{c}") for c in segment), "clients")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in segment]
    return merged.join(counted, same).select(*segment, "clients", "messages", *found)
