"""Boosted regression trees under an asymmetric squared loss.

The loss per row is ``w * (y - f)^2`` with ``w = penalty`` where the
prediction ``f`` exceeds the label (sending after the open) and 1 otherwise.
Its gradient is ``-2 w r`` and curvature ``2 w`` with ``r = y - f``, so each
Newton step is a weighted least-squares fit of ``r`` with weights ``w``:
every round grows a regression tree on the current residuals (leaves equal
``sum(w r) / sum(w)``) and adds ``learning_rate`` times its output. The
minimiser of this loss is a low expectile of the open time, so predictions
lean early.

Rows are counted once per cell (a combination of feature bins, so at most
``max_bins`` to the power of the number of features) and label. All rows of a
cell have the same prediction, so each round sends one number a cell to the
tasks, which sum up the counts, and its tree is grown on these sums.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwise.models.binned import add_bins, bin_names, split_points

PENALTY = 100.0
MOST_SCORES = 1 << 18  # scores kept in a table instead of going down the trees for every row


def asymmetric_weight(label: Column, pred: Column, penalty: float = PENALTY) -> Column:
    return F.when(label - pred < 0, F.lit(float(penalty))).otherwise(F.lit(1.0))


def asymmetric_gradients(df: DataFrame, label: str, pred: Column | float, penalty: float = PENALTY) -> DataFrame:
    """Add ``residual``, ``grad`` and ``hess`` of the asymmetric loss per row."""
    p = pred if isinstance(pred, Column) else F.lit(float(pred))
    y = F.col(label).cast("double")
    w = asymmetric_weight(y, p, penalty)
    return df.select(
        "*",
        (y - p).alias("residual"),
        (F.lit(2.0) * w * (p - y)).alias("grad"),
        (F.lit(2.0) * w).alias("hess"),
    )


class Tree:
    """A regression tree. Node 1 is the root, node n has the children 2n and 2n + 1.

    ``splits`` gives the feature and the threshold of each inner node, ``values`` the output of each leaf.
    """

    def __init__(self, splits: dict[int, tuple[int, float]], values: dict[int, float]):
        self.splits = splits
        self.values = values

    def arrays(self) -> tuple[np.ndarray, ...]:
        """Of each node: its feature and threshold, the children below it and from it on, and its value. A leaf is its own child."""
        size = 1 + max(self.values)
        feature, cut, value = np.zeros(size, np.int64), np.zeros(size), np.zeros(size)
        below, above = np.arange(size), np.arange(size)
        for n, (i, threshold) in self.splits.items():
            feature[n], cut[n], below[n], above[n] = i, threshold, 2 * n, 2 * n + 1
        value[list(self.values)] = list(self.values.values())
        return feature, cut, below, above, value


class AsymmetricBoostModel:
    """A fitted ensemble: ``init + learning_rate * sum(tree_i(x))``."""

    def __init__(self, trees: list[Tree], features: Sequence[str], learning_rate: float, init: float):
        self.trees = trees
        self.features = list(features)
        self.learning_rate = learning_rate
        self.init = init

    def after(self, rounds: int) -> AsymmetricBoostModel:
        """The model as it was after its first ``rounds`` rounds."""
        return AsymmetricBoostModel(self.trees[:rounds], self.features, self.learning_rate, self.init)

    def transform(self, df: DataFrame, pred_col: str = "pred") -> DataFrame:
        """Add ``pred``; rows with a null feature get null.

        Whole batches go down the trees at once: as one SQL expression they are too long for the JVM to compile.
        Trees on few features have few thresholds, so each combination of values between them is scored once.
        """
        init, rate = float(self.init), float(self.learning_rate)
        trees = [tree.arrays() for tree in self.trees]
        depth = max((n.bit_length() - 1 for tree in self.trees for n in tree.values), default=0)
        cuts = [np.unique([c for tree in self.trees for i, c in tree.splits.values() if i == k]) for k in range(len(self.features))]

        def descend(x: np.ndarray) -> np.ndarray:
            row, total = np.arange(len(x)), np.full(len(x), init)
            for feature, cut, below, above, value in trees:
                node = np.ones(len(x), np.int64)
                for _ in range(depth):
                    node = np.where(x[row, feature[node]] < cut[node], below[node], above[node])
                total += rate * value[node]
            return total

        table = None
        if np.prod([len(c) + 1.0 for c in cuts]) <= MOST_SCORES:
            lowest = np.meshgrid(*(np.append(-np.inf, c) for c in cuts), indexing="ij")
            table = descend(np.column_stack([v.ravel() for v in lowest])).reshape(lowest[0].shape)

        @F.pandas_udf("double")
        def score(*columns: pd.Series) -> pd.Series:
            values = [c.to_numpy(float) for c in columns]
            if table is None:
                return pd.Series(descend(np.column_stack(values)))
            return pd.Series(table[tuple(np.searchsorted(c, v, side="right") for c, v in zip(cuts, values, strict=True))])

        complete = F.lit(True)
        for f in self.features:
            complete = complete & F.col(f).isNotNull()
        return df.withColumn(pred_col, F.when(complete, score(*(F.col(f).cast("double") for f in self.features))))

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        trees = [{"splits": list(t.splits.items()), "values": list(t.values.items())} for t in self.trees]
        model = {"features": self.features, "learning_rate": self.learning_rate, "init": self.init, "trees": trees}
        spark.createDataFrame([(json.dumps(model),)], "model string").coalesce(1).write.mode("overwrite").json(path)

    @classmethod
    def load(cls, path: str) -> AsymmetricBoostModel:
        model = json.loads(SparkSession.getActiveSession().read.json(path).first()["model"])
        trees = [Tree({n: tuple(s) for n, s in t["splits"]}, dict(t["values"])) for t in model["trees"]]
        return cls(trees, model["features"], model["learning_rate"], model["init"])


def _occupied(counts: DataFrame) -> np.ndarray:
    """The cells that hold rows, in ascending order."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.unique(np.frombuffer(raw.as_py(), np.int64)) for batch in batches for raw in batch["cell"]]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(found)))], ["cell"])

    return np.unique(counts.select("cell").mapInArrow(distinct, "cell long").toPandas()["cell"].to_numpy(np.int64))


def _sums(counts: DataFrame, cells: np.ndarray, pred: np.ndarray, penalty: float) -> np.ndarray:
    """Rows, weight and weighted residual of each cell, whose rows have the prediction ``pred``."""
    shared = counts.sparkSession.sparkContext.broadcast((cells, pred))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, f = shared.value
        total = np.zeros((3, len(known)))
        for batch in batches:
            for raw in zip(*(batch[c] for c in ("cell", "y", "n")), strict=True):
                cell, y, n = (np.frombuffer(r.as_py(), kind) for r, kind in zip(raw, (np.int64, float, np.int64), strict=True))
                at = np.searchsorted(known, cell)
                residual = y - f[at]
                weight = n * np.where(residual < 0, penalty, 1.0)
                total += [np.bincount(at, x, len(known)) for x in (n, weight, weight * residual)]
        at = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(t[at]) for t in total)], ["at", "n", "w", "s"])

    found = counts.mapInArrow(add, "at long, n double, w double, s double").toPandas()
    shared.destroy()
    return np.column_stack([np.bincount(found["at"].to_numpy(np.int64), found[c], len(cells)) for c in "nws"])


class AsymmetricBoost:
    """Estimator for ``AsymmetricBoostModel``.

    Defaults: 10 rounds at rate 0.3 from a start of 0, penalty 100, trees of
    depth 5 (at most 32 leaves), at least 20 rows per leaf, 255 bins.
    """

    def __init__(
        self,
        features: Sequence[str],
        label: str,
        penalty: float = PENALTY,
        rounds: int = 10,
        learning_rate: float = 0.3,
        init: float = 0.0,
        max_depth: int = 5,
        min_rows_per_leaf: int = 20,
        max_bins: int = 255,
        seed: int = 33,
    ):
        self.features = list(features)
        self.label = label
        self.penalty = penalty
        self.rounds = rounds
        self.learning_rate = learning_rate
        self.init = init
        self.max_depth = max_depth
        self.min_rows_per_leaf = min_rows_per_leaf
        self.max_bins = max_bins
        self.seed = seed

    def count(self, df: DataFrame) -> tuple[list[list[float]], DataFrame]:
        """The thresholds of the bins, and the rows per cell and label: all that a fit needs, whatever its penalty.

        Cells are numbered by their bins, the last feature's first. A row holds many cells, labels and counts as packed arrays.
        """
        rows = df.select(*self.features, F.col(self.label).cast("double").alias("_y"))
        points = split_points(rows, self.features, "_y", self.max_bins, self.seed)
        bins = zip(bin_names(self.features), points, strict=True)
        cell = reduce(lambda before, b: before * (len(b[1]) + 1) + F.col(b[0]), bins, F.lit(0).cast("long"))
        counts = add_bins(rows, self.features, points).groupBy(cell.alias("cell"), "_y").agg(F.count(F.lit(1)).alias("n"))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array([c.to_numpy(zero_copy_only=False).tobytes()]) for c in batch.columns], ["cell", "y", "n"])

        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        in_order = counts.where(F.col("_y").isNotNull()).repartitionByRange(partitions, "cell", "_y")  # few cells lie in more than one part
        return points, in_order.mapInArrow(pack, "cell binary, y binary, n binary")

    def fit(self, df: DataFrame) -> AsymmetricBoostModel:
        return self.fit_counts(*self.count(df))

    def fit_counts(self, points: list[list[float]], counts: DataFrame) -> AsymmetricBoostModel:
        """Fit to what ``count`` returned. Unless the caller keeps the counts, they are kept for this fit."""
        kept = counts.is_cached
        if not kept:
            counts.persist(StorageLevel.MEMORY_AND_DISK)
        cells = _occupied(counts)
        bins = np.column_stack(np.unravel_index(cells, [len(p) + 1 for p in points]))
        pred = np.full(len(cells), float(self.init))
        trees: list[Tree] = []
        for _ in range(self.rounds):
            cuts, values, node = self._grow(bins, _sums(counts, cells, pred, self.penalty))
            trees.append(Tree({n: (i, points[i][b]) for n, (i, b) in cuts.items()}, values))
            pred = pred + self.learning_rate * np.array([values[n] for n in node])
        if not kept:
            counts.unpersist()
        return AsymmetricBoostModel(trees, self.features, self.learning_rate, self.init)

    def _grow(self, bins: np.ndarray, sums: np.ndarray) -> tuple[dict[int, tuple[int, int]], dict[int, float], np.ndarray]:
        """One tree on the sums per cell (rows, weight, weighted residual).

        Gives the feature and last bin to the left of each inner node, the mean residual of each leaf, and the leaf of each cell.
        """
        cuts: dict[int, tuple[int, int]] = {}
        values: dict[int, float] = {}
        node = np.ones(len(bins), np.int64)
        for n in range(1, 2 ** (self.max_depth + 1)):
            here = np.flatnonzero(node == n)
            if not len(here):
                continue
            cut = self._best_cut(bins[here], sums[here]) if n < 2**self.max_depth else None
            if cut:
                cuts[n] = cut
                node[here] = 2 * n + (bins[here, cut[0]] > cut[1])
            else:
                values[n] = float(sums[here, 2].sum() / sums[here, 1].sum())
        return cuts, values or {1: 0.0}, node

    def _best_cut(self, bins: np.ndarray, sums: np.ndarray) -> tuple[int, int] | None:
        """The feature and bin after which to cut a node for the largest drop of the weighted squared error, if any."""
        best, cut = 0.0, None
        for i in range(bins.shape[1]):
            n, w, s = (np.bincount(bins[:, i], x).cumsum() for x in sums.T)
            at = np.flatnonzero((n >= self.min_rows_per_leaf) & (n[-1] - n >= self.min_rows_per_leaf))
            if not len(at):
                continue
            whole = s[-1] ** 2 / w[-1]
            gain = s[at] ** 2 / w[at] + (s[-1] - s[at]) ** 2 / (w[-1] - w[at]) - whole
            if gain.max() > max(best, 1e-12 * whole):
                best, cut = gain.max(), (i, int(at[gain.argmax()]))
        return cut
