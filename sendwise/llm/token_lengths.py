"""Exact token totals for every context limit from one histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendwise.llm.encoding import encoder
from sendwise.llm.hashing import text_chunks

BLOCK = 1024


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Number of documents (``n_docs``) of each encoded length (``n_tokens``); a null text has length 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = encoder(tokenizer).counts
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(counts(data, offsets), pa.int64())], ["n_tokens"])

    lengths = docs.select(F.col("text").cast("string")).mapInArrow(count, "n_tokens long")
    return lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What a context limit keeps, for each length that occurs, by suffix sums over the histogram.

    Columns: n_tokens (the limit), n_docs (of just this length), docs_longer, docs_share (of documents
    that fit, so the row where it first reaches q is the q-quantile of lengths), kept_tokens (sum of
    min(length, limit)) and total_tokens. Between two rows, kept_tokens grows by docs_longer a token.
    An empty table gives no rows. The histogram is written once, as it is needed twice. Sums run within blocks of lengths and over the few block totals, so
    no task sorts the whole histogram.
    """
    block = F.floor(F.col("n_tokens") / BLOCK)
    rows = histogram.select("n_tokens", "n_docs", block.alias("_block")).checkpoint()
    tokens = F.sum(F.col("n_tokens") * F.col("n_docs"))
    blocks = rows.groupBy("_block").agg(F.sum("n_docs").alias("_docs"), tokens.alias("_tokens"))
    above, everything = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    blocks = blocks.select(
        "_block",
        F.coalesce(F.sum("_docs").over(above), F.lit(0)).alias("_docs_above"),
        F.coalesce(F.sum("_tokens").over(above), F.lit(0)).alias("_tokens_above"),
        F.sum("_docs").over(everything).alias("_all_docs"),
        F.sum("_tokens").over(everything).alias("total_tokens"),
    )
    longer = Window.partitionBy("_block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    out = rows.join(blocks, "_block").select(
        "n_tokens",
        "n_docs",
        (F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("_docs_above")).alias("docs_longer"),
        (F.coalesce(F.sum(F.col("n_tokens") * F.col("n_docs")).over(longer), F.lit(0)) + F.col("_tokens_above")).alias("_longer_tokens"),
        "_all_docs",
        "total_tokens",
    )
    kept = F.col("total_tokens") - F.col("_longer_tokens") + F.col("docs_longer") * F.col("n_tokens")
    share = 1 - F.col("docs_longer") / F.col("_all_docs")
    return out.select("n_tokens", "n_docs", "docs_longer", share.alias("docs_share"), kept.alias("kept_tokens"), "total_tokens")
