"""Find benchmark items inside training documents.

Every passage of every document is a query against a BM25 index of the items. Scores
are shares of an item's score for its own text, so one threshold serves all items and
the largest share any item of a block can draw from a word bounds that block: blocks
whose bounds stay below the threshold are never scored. What passes is verified
word for word: both the question and the answer must stand in the passage. Letter case
and marks around words do not count, so an item is found however the text around it touches it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendwise.llm.hashing import HashTable, bare_word_spans, shingle_hashes, span_hashes, text_chunks

BLOCK = 32
SHARD_CHARS = 16 << 20


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    return np.unique(shingle_hashes(words, np.array([len(words)]), size)[0])


@dataclass
class BenchmarkIndex:
    """An inverted index in blocks of items of like length, with the best share of each word in each block."""

    items: list[tuple[object, np.ndarray, np.ndarray, int]]  # id, question words, answer words, bytes of the last answer word
    size: int = 5
    k1: float = 1.2
    b: float = 0.75
    terms: HashTable = field(init=False)

    def __post_init__(self) -> None:
        self.items.sort(key=lambda x: len(x[1]) + len(x[2]))
        texts = [np.concatenate(x[1:3]) for x in self.items]
        lengths = np.array([len(t) for t in texts])
        self.window = 2 * int(lengths.max())
        vocabulary, term = np.unique(np.concatenate(texts), return_inverse=True)
        item = np.repeat(np.arange(len(texts)), lengths)
        posting, tf = np.unique(item * len(vocabulary) + term, return_counts=True)
        item, term = posting // len(vocabulary), posting % len(vocabulary)
        df = np.bincount(term, minlength=len(vocabulary))
        idf = np.log1p((len(texts) - df + 0.5) / (df + 0.5))
        weight = idf[term] * tf * (self.k1 + 1) / (tf + self.k1 * (1 - self.b + self.b * lengths[item] / lengths.mean()))
        share = weight / np.bincount(item, weight, len(texts))[item]
        self.terms = HashTable(vocabulary)
        self.best = np.zeros(len(vocabulary))
        np.maximum.at(self.best, term, share)
        self.blocks = []
        for first in range(0, len(texts), BLOCK):
            own = (item >= first) & (item < first + BLOCK)
            names, local = np.unique(term[own], return_inverse=True)
            shares = np.zeros((len(names) + 1, min(BLOCK, len(texts) - first)), np.float32)
            shares[local, item[own] - first] = share[own]
            self.blocks.append((first, names, shares, shares.max(axis=1)))
        self.parts = [[(_shingles(p, min(self.size, len(p))), min(self.size, len(p))) for p in x[1:3] if len(p)] for x in self.items]

    def search(self, words: np.ndarray, counts: np.ndarray, threshold: float) -> Iterator[tuple[int, int, int, int, float]]:
        """Text, first word, end word, item and share of all (passage, item) from ``threshold`` on."""
        step = self.window // 2
        term = self.terms.find(words)
        bound = np.concatenate([[0.0], np.cumsum(np.where(term >= 0, self.best[term], 0.0))])
        ends = np.cumsum(counts)
        passages = np.maximum(-(-counts // step) - 1, (counts > 0).astype(int))
        text = np.repeat(np.arange(len(counts)), passages)
        start = (ends - counts)[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages))
        end = np.minimum(start + self.window, ends[text])
        near = np.flatnonzero(bound[end] - bound[start] >= threshold)
        if not len(near):
            return
        text, start, end = text[near], start[near], end[near]
        size = end - start
        passage = np.repeat(np.arange(len(near)), size)
        held = term[np.repeat(start - (np.cumsum(size) - size), size) + np.arange(size.sum())]
        query = np.unique(passage[held >= 0] * len(self.best) + held[held >= 0])
        passage, held = query // len(self.best), query % len(self.best)
        for first, names, shares, most in self.blocks:
            at = np.minimum(np.searchsorted(names, held), len(names) - 1)
            inside = names[at] == held
            rows, at = passage[inside], at[inside]
            hopeful = np.bincount(rows, most[at], len(near)) >= threshold
            inside = hopeful[rows]
            rows, at = rows[inside], at[inside]
            if not len(rows):
                continue
            cuts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
            scores = np.add.reduceat(shares[at], cuts, axis=0)
            for r, i in zip(*np.nonzero(scores >= threshold), strict=True):
                p = rows[cuts[r]]
                yield int(text[p]), int(start[p]), int(end[p]), first + int(i), float(scores[r, i])

    def overlaps(self, passage: np.ndarray, item: int) -> tuple[float, float]:
        """Share of the question's and of the answer's shingles that stand in the passage; a missing part is 1."""
        found = [float(np.isin(own, _shingles(passage, size)).mean()) for own, size in self.parts[item]]
        question, answer = (len(p) > 0 for p in self.items[item][1:3])
        return (found[0] if question else 1.0), (found[-1] if answer else 1.0)

    def runs_on(self, passage: np.ndarray, data: np.ndarray, starts: np.ndarray, item: int, overlap: float) -> bool:
        """Whether an answer too short to miss a word stands in the passage with text grown to its end.

        ``starts`` are the places of the passage's words in ``data``.
        """
        (_, _, answer, size), (shingles, _) = self.items[item], self.parts[item][-1]
        if not len(answer) or (len(shingles) - 1) / len(shingles) >= overlap or len(passage) < len(answer):
            return False
        places = len(passage) - len(answer) + 1
        here = np.ones(places, bool)
        for k, word in enumerate(answer[:-1]):
            here &= passage[k : k + places] == word
        last = starts[np.flatnonzero(here) + len(answer) - 1]
        return bool((span_hashes(data, last, np.minimum(last + size, len(data))) == answer[-1]).any())


def split_question_answer(benchmark: DataFrame) -> DataFrame:
    """item_id, question and answer of items that come as one text: the last sentence is the answer."""
    split = benchmark.select("item_id", F.trim(F.col("text").cast("string")).alias("_text"))
    split = split.withColumn("answer", F.regexp_extract("_text", r"(?s)^.*[.!?]\s+(\S.*)$", 1))
    return split.select("item_id", F.expr("substring(_text, 1, length(_text) - length(answer))").alias("question"), "answer")


def find_leaks(docs: DataFrame, items: DataFrame, retrieve: float = 0.5, overlap: float = 0.8, size: int = 5) -> DataFrame:
    """One row per document row and benchmark item that stands in it: doc_id, item_id, score, question_overlap, answer_overlap.

    ``items`` has item_id, question and answer. All passages of every whole text are searched and all
    items from ``retrieve`` on (a share of the item's own BM25 score) are verified: ``overlap`` of the
    ``size``-word shingles of question and answer must occur in the passage. Of an
    answer with only a few shingles, the last word may have run into the text after it; all others must stand there.
    Items and documents that are null or empty match nothing. Items are indexed in shards of bounded size, each broadcast in turn.
    """
    items = items.select("item_id", *(F.lower(F.coalesce(c, F.lit(""))).alias(c) for c in ("question", "answer")))
    chars = items.agg(F.sum(F.length("question") + F.length("answer"))).first()[0] or 0
    shards = -(-chars // SHARD_CHARS)
    item_kind, doc_kind = (d.schema[c].dataType.simpleString() for d, c in ((items, "item_id"), (docs, "doc_id")))
    schema = f"doc_id {doc_kind}, item_id {item_kind}, score double, question_overlap double, answer_overlap double"
    found = [_search_shard(docs, items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(shards)) == k), retrieve, overlap, size, schema) for k in range(shards)]
    out = docs.sparkSession.createDataFrame([], schema)
    for frame in found:
        out = frame if frame is found[0] else out.unionByName(frame)
    return out


def _search_shard(docs: DataFrame, items: DataFrame, retrieve: float, overlap: float, size: int, schema: str) -> DataFrame:
    rows = items.toPandas()
    parts = []
    for name in ("question", "answer"):
        words, last = [], []
        for _, data, offsets in text_chunks(pa.array(rows[name], pa.string())):
            starts, ends, counts = bare_word_spans(data, offsets)
            words += np.split(span_hashes(data, starts, ends), np.cumsum(counts)[:-1])
            last += np.append(ends - starts, 0)[np.where(counts > 0, np.cumsum(counts) - 1, -1)].tolist()
        parts.append(words)
    listed = [(i, q, a, n) for i, q, a, n in zip(rows.item_id, *parts, last, strict=True) if len(q) + len(a)]
    if not listed:
        return docs.sparkSession.createDataFrame([], schema)
    shared = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex(listed, size))
    item_kind = pa.from_numpy_dtype(rows.item_id.dtype) if rows.item_id.dtype != object else None

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            best: dict[tuple[int, int], tuple[float, float, float]] = {}
            for first, data, offsets in text_chunks(batch.column(1)):
                starts, ends, counts = bare_word_spans(data, offsets)
                words = span_hashes(data, starts, ends)
                for text, start, end, item, score in index.search(words, counts, retrieve):
                    passage = words[start:end]
                    question, answer = index.overlaps(passage, item)
                    if question >= overlap and (answer >= overlap or index.runs_on(passage, data, starts[start:end], item, overlap)):
                        key = (first + text, item)
                        best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (score, question, answer))
            if best:
                ids = batch.column(0).take(pa.array([k[0] for k in best]))
                named = pa.array([index.items[k[1]][0] for k in best], item_kind)
                yield pa.RecordBatch.from_arrays([ids, named, *(pa.array([v[j] for v in best.values()]) for j in range(3))], ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return docs.select("doc_id", F.lower(F.col("text").cast("string"))).mapInArrow(search, schema)
