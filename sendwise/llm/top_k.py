"""Exact search for the vectors with the largest inner products, without random access.

Within a block of vectors, each component is a list sorted by value. All lists are read
from their ends, deeper and deeper. What has been read gives every vector a lower and an
upper bound of its score; where a list has not reached a vector, its last value read and
its farthest value stand in. Reading stops for a query once no vector outside its best
ones can still qualify. The open ones then get their full scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096
QUERIES = 512  # queries that are bounded together
QUERY_BLOCK = 65_536  # queries that are sent to all executors at a time


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows, in the quickest type that holds all sums."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1)
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


class SortedLists:
    """The components of a block of vectors as sorted lists."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lists = np.sort(vectors, axis=0)

    def bounds(self, queries: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of all scores after reading ``depth`` entries from the useful end of each list."""
        high, low = self.lists[-depth], self.lists[depth - 1]
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        x = self.vectors
        lower = product(up, np.where(x >= high, x, self.lists[0])) + product(down, np.where(x <= low, x, self.lists[-1]))
        return lower, product(up, np.maximum(x, high)) + product(down, np.minimum(x, low))

    def qualified(self, queries: np.ndarray, own: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, vector and score of all pairs that may belong to a query's ``k`` best.

        ``own`` marks the pairs of a query with itself; ``least`` is a score that a query's k-th best reaches already.
        """
        n = len(self.vectors)
        open_queries, found = np.arange(len(queries)), []
        depth = max(1, n // 4)
        while len(open_queries):
            lower, upper = self.bounds(queries[open_queries], depth)
            mine = own[open_queries]
            lower[mine] = np.iinfo(np.int64).min
            bar = least[open_queries]
            if n > k:
                bar = np.maximum(bar, np.partition(lower, n - k, axis=1)[:, n - k])
            may = (upper >= bar[:, None]) & ~mine
            done = (may.sum(axis=1) <= 2 * k) | (depth == n)
            query, vector = np.nonzero(may[done])
            query = open_queries[done][query]
            if depth == n:
                score = upper[done][may[done]]
            else:
                score = np.einsum("ij,ij->i", queries[query], self.vectors[vector])
            found.append((query, vector, score))
            open_queries = open_queries[~done]
            depth = min(n, 2 * depth)
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Rows of whole numbers, filled up with zeros to ``size`` components."""
    flat, lengths = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = flat
    return out


def _best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best pairs of each query, ties to smaller ids."""
    order = np.lexsort((rows, ids, -score, query))
    q = query[order]
    return order[np.arange(len(q)) - np.searchsorted(q, q) < k]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors with the largest scores for each row of ``vectors`` (vec_id, embedding) where ``is_query`` holds.

    Components x become floor(``scale`` * x); a score is the inner product of two such vectors. Every
    row but the query's own is a candidate; ties go to the smaller vec_id. Rows without id or
    vector, or with a null or non-finite component, take no part. A shorter vector counts as
    if filled up with zeros. Returns query_id, rank (from 1), vec_id, score.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    kept = kept.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("v"), is_query.alias("q"), F.monotonically_increasing_id().alias("row")).checkpoint()
    size, asked = kept.agg(F.max(F.size("v")), F.count(F.when(F.col("q"), 1))).first()
    blocks = -(-asked // QUERY_BLOCK)
    found = None
    for block in range(blocks):
        part = kept.where("q").where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).select("vec_id", "row", "v")
        some = _search(kept, part, size, k)
        found = some if found is None else found.union(some)
    if found is None:
        found = kept.select(F.col("vec_id").alias("query_id"), F.col("row").alias("query_row"), "vec_id", "row", F.lit(0).cast("long").alias("score")).limit(0)
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(vectors: DataFrame, asked: DataFrame, size: int, k: int) -> DataFrame:
    """The best ``k`` of each partition of ``vectors`` for a bounded number of queries."""
    table = asked.toArrow().combine_chunks()
    columns = [table[c].combine_chunks() for c in table.column_names]
    shared = vectors.sparkSession.sparkContext.broadcast((columns[0].to_numpy(), columns[1].to_numpy(), _matrix(columns[2], size)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, query_rows, queries = shared.value
        none = np.zeros(0, np.int64)
        best = [(none, none, none, none)] * -(-len(queries) // QUERIES)  # query, score, id and row of the best pairs so far
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                some = batch.slice(at, BLOCK)
                ids, rows, lists = some.column(0).to_numpy(), some.column(1).to_numpy(), SortedLists(_matrix(some.column(2), size))
                for n, first in enumerate(range(0, len(queries), QUERIES)):
                    mine = queries[first : first + QUERIES]
                    query, score, *_ = best[n]
                    least = np.full(len(mine), np.iinfo(np.int64).min)
                    full = np.flatnonzero(np.bincount(query, minlength=len(mine)) >= k)
                    lowest = np.full(len(mine), np.iinfo(np.int64).max)
                    np.minimum.at(lowest, query, score)
                    least[full] = lowest[full]
                    own = query_rows[first : first + QUERIES, None] == rows
                    q, v, s = lists.qualified(mine, own, least, k)
                    pairs = [np.concatenate(x) for x in zip(best[n], (q, s, ids[v], rows[v]), strict=True)]
                    keep = _best(*pairs, k)
                    best[n] = tuple(x[keep] for x in pairs)
        for n, (query, score, ids, rows) in enumerate(best):
            made = (query_ids[query + n * QUERIES], query_rows[query + n * QUERIES], ids, rows, score)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in made], ["query_id", "query_row", "vec_id", "row", "score"])

    return vectors.select("vec_id", "row", "v").mapInArrow(search, "query_id long, query_row long, vec_id long, row long, score long")
