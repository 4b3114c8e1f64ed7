"""Language identification in two steps: the family first, then the languages within it.

Both steps use one-versus-one linear support vector machines on hashed letter trigrams.
A machine of the second step sees only languages of one family, so it can weigh the
small differences between close relatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendwise.llm.hashing import U64, text_chunks

BUCKETS = 1024
UNKNOWN = "und"
#: Languages by ISO 639-1 code; a language not named here is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa sa si ur",
    "semitic": "am ar he mt",
    "turkic": "az kk ky tr tt ug uz",
    "uralic": "et fi hu",
    "celtic": "br cy ga gd",
    "baltic": "lt lv",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

_LETTER = np.zeros(256, U64)
_LETTER[65:91] = np.arange(1, 27)
_LETTER[97:123] = np.arange(1, 27)
_LETTER[128:] = np.arange(27, 155)


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes that start at each byte; other than letters, all are alike."""
    code = np.concatenate([_LETTER[data], np.zeros(2, U64)])
    value = (code[:-2] * U64(160) + code[1:-1]) * U64(160) + code[2:]
    return ((value * U64(0x9E3779B97F4A7C15)) >> U64(54)).astype(np.int64)


@dataclass
class LanguageModel:
    """``machines[(a, b)]`` holds bucket weights and an offset; a positive margin speaks for ``a``."""

    members: dict[str, list[str]]
    machines: dict[tuple[str, str], tuple[np.ndarray, float]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.order = list(self.machines)
        self.weights = np.stack([self.machines[k][0] for k in self.order], axis=1) if self.order else np.zeros((BUCKETS, 0))
        self.languages = [x for found in self.members.values() for x in found]

    def _choose(self, names: list[str], margins: np.ndarray) -> np.ndarray:
        """Share of each name: how surely it wins its weakest comparison, scaled to a sum of 1."""
        shares = np.ones((len(margins), len(names)))
        for i, j in combinations(range(len(names)), 2):
            a = 1 / (1 + np.exp(-np.clip(3 * margins[:, self.order.index((names[i], names[j]))], -30, 30)))
            shares[:, i], shares[:, j] = np.minimum(shares[:, i], a), np.minimum(shares[:, j], 1 - a)
        return shares / shares.sum(axis=1, keepdims=True)

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index into ``languages`` and score of each text."""
        margins = np.zeros((len(offsets) - 1, len(self.order)))
        buckets, n = _trigrams(data), np.maximum(np.diff(offsets), 1)
        for k, name in enumerate(self.order):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[:, k][buckets])])
            margins[:, k] = (sums[offsets[1:]] - sums[offsets[:-1]]) / n + self.machines[name][1]
        families = self._choose(list(self.members), margins)
        within = [self._choose(found, margins) for found in self.members.values()]
        best = families.argmax(axis=1)
        first = np.cumsum([0, *(x.shape[1] for x in within)])[best]
        own = np.stack([x.argmax(axis=1) for x in within], axis=1)[np.arange(len(best)), best]
        share = np.stack([x.max(axis=1) for x in within], axis=1)[np.arange(len(best)), best]
        return first + own, families.max(axis=1) * share


def _profiles(docs: DataFrame) -> DataFrame:
    """Share of each bucket among the trigrams of each text, with its lang."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(0), rows=256):  # a profile takes 8 KB, however short its text
                rows = len(offsets) - 1
                owner = np.repeat(np.arange(rows), np.diff(offsets))
                counts = np.bincount(owner * BUCKETS + _trigrams(data), minlength=rows * BUCKETS).reshape(rows, BUCKETS)
                shares = counts / np.maximum(np.diff(offsets), 1)[:, None]
                values = pa.FixedSizeListArray.from_arrays(pa.array(shares.ravel()), BUCKETS).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, rows), values], ["lang", "shares"])

    profiles = docs.select(F.col("text").cast("string"), "lang").mapInArrow(profile, "lang string, shares array<double>")
    return profiles.select("lang", array_to_vector("shares").alias("features"))


def fit_languages(docs: DataFrame, per_language: int = 1500, max_iter: int = 25) -> LanguageModel:
    """Fit on rows of ``docs`` with a text and a lang, about ``per_language`` of each, chosen by a hash of doc_id.

    Without such rows the model knows no language and every text is ``und``.
    """
    known = docs.where("text is not null and lang is not null and length(trim(text)) > 0").select("doc_id", "text", F.col("lang").cast("string"))
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}  # one row a language
    members: dict[str, list[str]] = {}
    for lang in sorted(counts):
        members.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
    if not counts:
        return LanguageModel({})
    share = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(min(1.0, per_language / n))) for lang, n in counts.items()))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) / 1_000_000
    profiles = _profiles(known.where(draw < share)).repartition(4).persist()
    machines: dict[tuple[str, str], tuple[np.ndarray, float]] = {}
    in_family = {family: F.col("lang").isin(found) for family, found in members.items()}
    pairs = [(a, b, in_family[a], in_family[b]) for a, b in combinations(members, 2)]
    pairs += [(a, b, F.col("lang") == a, F.col("lang") == b) for found in members.values() for a, b in combinations(found, 2)]
    for a, b, is_a, is_b in pairs:
        rows = profiles.where(is_a | is_b).select("features", is_a.cast("double").alias("label"))
        fitted = LinearSVC(maxIter=max_iter, regParam=0.001).fit(rows)
        machines[(a, b)] = (fitted.coefficients.toArray(), float(fitted.intercept))
    profiles.unpersist()
    return LanguageModel(members, machines)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row, from its whole text alone.

    A null text, or one without any letter, is ``und`` with score 0. Repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                rows = len(offsets) - 1
                lettered = pc.match_substring_regex(batch.column(1).slice(first, rows), r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
                best, score = model.predict(data, offsets) if model.languages else (np.full(rows, -1), np.zeros(rows))
                best, score = np.where(lettered, best, -1), np.where(lettered, score, 0.0)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, rows), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double")
