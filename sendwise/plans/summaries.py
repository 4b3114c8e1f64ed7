"""Stored segment summaries of the training messages, added to batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwise.operators import segments
from sendwise.plans.tables import features_train
from sendwise.session import scratch_path

SEGMENT = ("x3", "is_fast", "open_block")
QUANTILES = {"p50_delay": 0.5, "p90_delay": 0.9}


def add_messages(messages: DataFrame, store: str, batch: int) -> None:
    """Summarise a batch of messages and add it to ``store``; earlier batches are not read. A repeated batch replaces itself."""
    for name, summary in zip(("delays", "clients"), segments.summarise(messages, SEGMENT, "delay_min", "client_id"), strict=True):
        summary.write.mode("overwrite").parquet(f"{store}/{name}/batch={batch}")


def answer_unions(spark: SparkSession, store: str) -> DataFrame:
    """Distinct clients, messages and delay quantiles of every union of segments; null stands for all values."""
    values, clients = (spark.read.parquet(f"{store}/{name}").drop("batch") for name in ("delays", "clients"))
    merged = segments.merge_unions(values, clients, SEGMENT, QUANTILES)
    return merged.withColumns({name: F.col(name).cast("int") for name in QUANTILES})


def segment_summaries(spark: SparkSession, tables: str, batches: int = 2, store: str | None = None) -> DataFrame:
    """Summarise all training messages in several batches, then answer every union from the stored summaries."""
    store = store or scratch_path(spark, "segments")
    train = features_train(spark, tables)
    for batch in range(batches):
        add_messages(train.where(F.pmod(F.xxhash64("client_id", "slot"), F.lit(batches)) == batch), store, batch)
    return answer_unions(spark, store)
