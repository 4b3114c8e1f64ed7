"""Toxicity scores from two Kneser-Ney bigram models, one of toxic and one of ordinary documents.

A document's evidence is the difference of its log-likelihoods under the two models,
divided by its number of words. Both models back off to the same continuation counts.
Only expressions that the classes use at clearly different rates keep counts of their
own; all others, rare ones above all, weigh the same in both models and decide nothing.
Marks around a word do not make it another word. A logistic curve, fitted on training
documents kept out of the counts, turns evidence into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendwise.llm.hashing import U64, HashTable, bare_word_hashes, mix, text_chunks

START = U64(1)
PAIR = U64(0xD6E8FEB86659FD93)


def _pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's predecessor (a start mark for the first), the word, and the words of each text."""
    words, counts = bare_word_hashes(data, offsets)
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[(np.cumsum(counts) - counts)[counts > 0]] = START
    return before, words, counts


@dataclass
class ToxicityModel:
    """Log ratio of the class probabilities of each telling word and bigram, and the curve of the score."""

    words: np.ndarray
    word_ratio: np.ndarray
    bigrams: np.ndarray
    bigram_ratio: np.ndarray
    curve: tuple[float, float] = (0.0, 10.0)

    def __post_init__(self) -> None:
        self.word_table, self.bigram_table = HashTable(self.words), HashTable(self.bigrams)

    def evidence(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log-likelihood ratio per word of each text; 0 for a text without words."""
        before, words, counts = _pairs(data, offsets)
        word, pair = self.word_table.find(words), self.bigram_table.find(mix(before * PAIR + words))
        ratio = np.append(self.word_ratio, 0.0)[word]
        sums = np.concatenate([[0.0], np.cumsum(np.where(pair >= 0, np.append(self.bigram_ratio, 0.0)[pair], ratio))])
        ends = np.cumsum(counts)
        return (sums[ends] - sums[ends - counts]) / np.maximum(counts, 1)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + self.curve[1] * evidence, -40, 40)))


def _count_bigrams(docs: DataFrame) -> DataFrame:
    """Columns before, word, toxic, ordinary: bigram counts of each class, as hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(0)):
                before, words, counts = _pairs(data, offsets)
                toxic = np.repeat(batch.column(1).slice(first, len(counts)).to_numpy(zero_copy_only=False) == 1, counts)
                order = np.lexsort((words, before))
                before, words, toxic = before[order], words[order], toxic[order].astype(np.int64)
                if not len(words):
                    continue
                new = np.flatnonzero(np.concatenate([[True], (before[1:] != before[:-1]) | (words[1:] != words[:-1])]))
                n, bad = np.diff(np.append(new, len(words))), np.add.reduceat(toxic, new)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.astype(np.int64)) for x in (before[new].view(np.int64), words[new].view(np.int64), bad, n - bad)], ["before", "word", "toxic", "ordinary"]
                )

    counts = docs.select("text", "toxic").mapInArrow(count, "before long, word long, toxic long, ordinary long")
    return counts.groupBy("before", "word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _telling(toxic: Column, ordinary: Column, totals: tuple[float, float], significance: float, ratio: float) -> Column:
    """Whether two counts differ, by a log-likelihood test and by the ratio of their rates."""
    n, share = toxic + ordinary, totals[0] / sum(totals)
    terms = [F.when(k > 0, k * F.log(k / (n * q))).otherwise(0.0) for k, q in ((toxic, share), (ordinary, 1 - share))]
    rates = F.log((toxic + 0.5) / totals[0]) - F.log((ordinary + 0.5) / totals[1])
    return (2 * reduce(Column.__add__, terms) >= significance) & (F.abs(rates) >= float(np.log(ratio)))


def _fit_curve(evidence: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one column, by Newton steps with a small penalty."""
    scale = float(np.std(evidence)) or 1.0
    x = np.stack([np.ones(len(evidence)), evidence / scale], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - label) + 0.01 * weights
        weights -= np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + 0.01 * np.eye(2), slope)
    return float(weights[0]), float(max(weights[1], 0) / scale)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 10_000, discount: float = 0.75, significance: float = 20.0, ratio: float = 7.0) -> ToxicityModel:
    """Fit on the labelled documents of ``docs``; ``labels`` has doc_id and toxic (0, 1; others are left out).

    At most ``per_class`` documents of each class are used, those with the smallest hash of
    doc_id; this bounds the model and everything that reaches the driver. A quarter of them
    fits the curve, the rest gives the counts. An expression keeps class counts if the classes
    differ by ``significance`` (of a log-likelihood test) and by a factor of ``ratio`` in rate.
    Without labelled texts of both classes, every score is 0.5.
    """
    order = F.xxhash64("doc_id", F.lit("toxicity"))
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"), order.alias("_order")).dropDuplicates(["doc_id"])
    chosen = known.where("toxic = 1").orderBy("_order").limit(per_class).union(known.where("toxic = 0").orderBy("_order").limit(per_class))
    texts = docs.where("text is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    texts = texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic", (F.pmod("_order", F.lit(4)) == 0).alias("_held")).persist()
    bigrams = _count_bigrams(texts.where("not _held")).persist()

    # A word counts once for each different word before it, so repeated and copied lines do not inflate it.
    kinds = [F.sum((F.col(c) > 0).cast("long")).alias(c) for c in ("toxic", "ordinary")]
    by_word = bigrams.groupBy("word").agg(*kinds)
    sums = [f(F.col(c)).alias(f"{c}_{n}") for c in ("toxic", "ordinary") for n, f in (("sum", F.sum), ("words", lambda x: F.sum((x > 0).cast("long"))))]
    total = by_word.agg(*sums).first()
    tokens = bigrams.agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).first()
    model = ToxicityModel(*(np.zeros(0, t) for t in (U64, float, U64, float)), curve=(0.0, 0.0))
    if total["toxic_sum"] and total["ordinary_sum"]:
        all_types = (total["toxic_sum"], total["ordinary_sum"])
        toxic, ordinary = F.col("toxic"), F.col("ordinary")
        words = by_word.where(_telling(toxic, ordinary, all_types, significance, ratio)).toPandas()
        shared = (words.toxic + words.ordinary) / sum(all_types)
        by_class = [np.maximum(words[c] - discount, 0) / total[f"{c}_sum"] + discount * total[f"{c}_words"] / total[f"{c}_sum"] * shared for c in ("toxic", "ordinary")]
        contexts = bigrams.groupBy("before").agg(*(f(c).alias(f"{c}_{n}") for c in ("toxic", "ordinary") for n, f in (("all", F.sum), ("kinds", lambda x: F.sum((F.col(x) > 0).cast("long"))))))
        pairs = bigrams.where(_telling(toxic, ordinary, tuple(tokens), significance, ratio)).join(contexts, "before").toPandas()
        at = {w: i for i, w in enumerate(words.word)}
        pairs = pairs[pairs.word.isin(at)]
        in_words = pairs.word.map(at).to_numpy(int)
        within = []
        for c, p in zip(("toxic", "ordinary"), by_class, strict=True):
            n = np.maximum(pairs[f"{c}_all"], 1)
            backoff = np.where(pairs[f"{c}_all"] > 0, discount * pairs[f"{c}_kinds"] / n, 1.0)
            within.append(np.maximum(pairs[c] - discount, 0) / n + backoff * p.to_numpy()[in_words])
        hashes = mix(pairs.before.to_numpy(np.int64).view(U64) * PAIR + pairs.word.to_numpy(np.int64).view(U64))
        model = ToxicityModel(words.word.to_numpy(np.int64).view(U64), np.log(by_class[0] / by_class[1]).to_numpy(), hashes, np.log(within[0] / within[1]).to_numpy(float))
        held = _with_evidence(texts.where("_held").select("toxic", "text"), model).select("toxic", "evidence").toPandas()
        if held.toxic.nunique() == 2:
            model.curve = _fit_curve(held.evidence.to_numpy(), held.toxic.to_numpy())
    bigrams.unpersist()
    texts.unpersist()
    return model


def _with_evidence(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` by its evidence and score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in docs.columns if c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.evidence(data, offsets) for _, data, offsets in text_chunks(batch.column("text"))]
            evidence = np.concatenate(found) if found else np.zeros(0)
            made = [pa.array(evidence), pa.array(shared.value.score(evidence))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *made], [*columns, "evidence", "score"])

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in columns)
    return docs.mapInArrow(score, f"{kinds}evidence double, score double")


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from ``threshold`` on) of every row, from its text alone.

    Null and empty texts get the score of no evidence. Repeated rows stay repeated.
    """
    scored = _with_evidence(docs.select("doc_id", F.col("text").cast("string").alias("text")), model)
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
