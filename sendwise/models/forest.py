"""Random forests for the send time: a regression of the open minute and a
morning/afternoon block classifier, plus out-of-bag accuracy for the latter.

Forests use 100 trees, one candidate feature per split and a 10% bootstrap
sample per tree. "No split of nodes under 100 rows" is expressed as at least
50 rows per child, which guarantees that every split node had 100 rows.

Trees grow on sums per cell (a combination of feature bins), each in a task of
its own. The number of cells is bounded by the bins, not by the rows, so a
larger table costs one more scan of its rows and little else.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendwise.functions.clock import BLOCK_EDGES
from sendwise.functions.keyed_random import hash_further, poisson_cdf
from sendwise.models.binned import add_bins, bin_names, split_points
from sendwise.models.evaluation import SLACK
from sendwise.session import ensure_checkpoint_dir, short_lived_shuffles

FOREST_FEATURES = ("x1", "x2", "x3", "p_fast")
TREES = 100
BAG_FRACTION = 0.1
MIN_CHILD_ROWS = 50
MAX_DEPTH = 12
MAX_BINS = 64
BATCH = 1 << 16  # rows whose draws are in memory at once


def block_send_minutes(edges: Sequence[int] = BLOCK_EDGES, slack: int = SLACK) -> tuple[int, int]:
    """Send minutes for blocks 1 and 2: each block's start plus the slack (435, 795)."""
    return edges[0] * 60 + slack, edges[1] * 60 + slack


def _bagged_rows(binned: DataFrame, bins: Sequence[str], trees: int, fraction: float, seed: int) -> DataFrame:
    """Every row as its bins, ``_label`` and ``_bag``: the trees that drew it, once for each time.

    A row is drawn Poisson(``trees * fraction``) times, each time for any tree, which gives each tree
    Poisson(``fraction``) copies of it. Equal rows are numbered, so each has draws of its own. All
    rows of a cell are in one partition, one after the other.
    """
    partitions = int(binned.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = binned.groupBy(*bins, "_label").agg(F.count(F.lit(1)).alias("_n")).repartition(partitions, *bins).sortWithinPartitions(*bins)
    keys = F.xxhash64(F.lit(seed), *bins, "_label").alias("_key"), F.xxhash64(F.lit(seed), F.lit("bag")).alias("_salt")
    keyed = counts.select(*bins, "_label", "_n", *keys)
    mean = trees * fraction
    chances = np.array(poisson_cdf(mean, int(mean + 10 * mean**0.5 + 12)))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stops = batch["_n"].to_numpy().cumsum()
            key, salt = (batch[c].to_numpy().view(np.uint64) for c in ("_key", "_salt"))
            for first in range(0, int(stops[-1]) if len(stops) else 0, BATCH):
                copy = np.arange(first, min(first + BATCH, stops[-1]))
                row = np.searchsorted(stops, copy, side="right")
                own = hash_further(key[row], (stops[row] - copy).astype(np.int32))
                times = np.searchsorted(chances, ((hash_further(salt[row], own) >> np.uint64(11)) + 0.5) / 2.0**53, side="right")
                ends = np.concatenate([[0], times.cumsum()])
                turn = np.arange(1, ends[-1] + 1) - np.repeat(ends[:-1], times)
                drawn = hash_further(np.repeat(hash_further(np.uint64(42), own), times), turn.astype(np.int32))
                tree = drawn.view(np.int64) % trees
                bag = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tree.astype(np.int32)))
                rows = batch.select([*bins, "_label"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*rows.columns, bag], [*bins, "_label", "_bag"])

    return keyed.mapInArrow(draw, ", ".join(f"{b} int" for b in bins) + ", _label double, _bag array<int>")


def _sums_per_tree(bagged: DataFrame, bins: Sequence[str], trees: int) -> DataFrame:
    """Rows ``_w`` and summed labels ``_s`` that each tree drew from each cell.

    As a cell's rows follow each other, a task adds them up as they come, and a cell that a batch ends in goes on in the next.
    """

    def rows(cells: np.ndarray, w: np.ndarray, s: np.ndarray) -> pa.RecordBatch:
        cell, tree = np.nonzero(w)
        columns = [*cells[cell].T, tree.astype(np.int32), w[cell, tree], s[cell, tree]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*bins, "_tree", "_w", "_s"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_w, last_s = np.zeros((0, len(bins)), np.int32), np.zeros((0, trees)), np.zeros((0, trees))
        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.concatenate([last, np.column_stack([batch[b].to_numpy() for b in bins])])
            new = np.concatenate([[True], (values[1:] != values[:-1]).any(axis=1)])
            cells, cell = values[new], (np.cumsum(new) - 1)[len(last) :]
            bag = batch["_bag"]
            times = bag.value_lengths().to_numpy()
            place = np.repeat(cell * trees, times) + bag.flatten().to_numpy()
            w, s = (np.bincount(place, x, len(cells) * trees).reshape(-1, trees) for x in (np.ones(len(place)), np.repeat(batch["_label"].to_numpy(), times)))
            w[: len(last)] += last_w
            s[: len(last)] += last_s
            yield rows(cells[:-1], w[:-1], s[:-1])
            last, last_w, last_s = cells[-1:], w[-1:], s[-1:]
        yield rows(last, last_w, last_s)

    schema = ", ".join(f"{c} int" for c in (*bins, "_tree")) + ", _w double, _s double"
    return bagged.select(*bins, "_label", "_bag").mapInArrow(add, schema)


def _leaf_means(bins: np.ndarray, weight: np.ndarray, total: np.ndarray, max_depth: int, draws: np.random.Generator) -> np.ndarray:
    """Grow one tree on the number of rows and summed labels per cell; the mean label of the leaf that each cell falls into."""
    node = np.zeros(len(bins), np.int64)  # within the level; -1 below a leaf
    mean = np.full(len(bins), total.sum() / max(1, weight.sum()))
    width = int(bins.max()) + 1
    for depth in range(max_depth):
        candidate = draws.integers(bins.shape[1], size=2**depth)
        open_ = np.flatnonzero(node >= 0)
        at = node[open_]
        value = bins[open_, candidate[at]]
        w, s = (np.bincount(at * width + value, x[open_], 2**depth * width).reshape(-1, width).cumsum(axis=1) for x in (weight, total))
        all_w, all_s = w[:, -1:], s[:, -1:]
        fits = (w >= MIN_CHILD_ROWS) & (all_w - w >= MIN_CHILD_ROWS)
        lower, upper, whole = (x**2 / np.maximum(y, 1) for x, y in ((s, w), (all_s - s, all_w - w), (all_s, all_w)))
        gain = np.where(fits & (lower + upper > whole * (1 + 1e-12)), lower + upper - whole, 0)
        cut = np.where(gain.max(axis=1) > 0, gain.argmax(axis=1), -1)
        split = cut[at] >= 0
        right = value > cut[at]
        row = (at, cut[at])
        mean[open_[split]] = np.where(right, (all_s[at, 0] - s[row]) / np.maximum(all_w[at, 0] - w[row], 1), s[row] / np.maximum(w[row], 1))[split]
        node[open_] = np.where(split, 2 * at + right, -1)
    return mean


def _tree_means(bagged: DataFrame, asked: DataFrame, bins: Sequence[str], trees: int, max_depth: int, seed: int) -> DataFrame:
    """Grow the trees on ``bagged`` rows; for each cell in ``asked`` the mean label of its leaf in every tree, ``_means``.

    The cells asked for go down each tree along with its sums, with no weight of their own.
    """
    sums = _sums_per_tree(bagged, bins, trees)
    every = asked.select(*bins, F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("_tree"), F.lit(0.0).alias("_w"), F.lit(0.0).alias("_s"))

    def grow(cells: pa.Table) -> pa.Table:
        values = np.column_stack([cells[b].to_numpy() for b in bins])
        weight, tree = cells["_w"].to_numpy(), cells["_tree"][0].as_py()
        mean = _leaf_means(values, weight, cells["_s"].to_numpy(), max_depth, np.random.default_rng((seed, tree)))
        return cells.select([*bins, "_tree"]).append_column("_mean", pa.array(mean)).filter(pa.array(weight == 0))

    schema = ", ".join(f"{c} int" for c in (*bins, "_tree")) + ", _mean double"
    means = sums.union(every).groupBy("_tree").applyInArrow(grow, schema)
    by_cell = means.groupBy(*bins).agg(F.sort_array(F.collect_list(F.struct("_tree", "_mean"))).alias("_means"))
    ensure_checkpoint_dir(bagged.sparkSession)
    with short_lived_shuffles(bagged.sparkSession):
        return by_cell.select(*bins, F.col("_means._mean").alias("_means")).checkpoint()


def _mean_of_trees(train: DataFrame, test: DataFrame, label: Column, features: Sequence[str], trees: int, max_depth: int, seed: int) -> DataFrame:
    """Fit a forest to ``label`` on ``train``; add ``pred``, the mean of its trees, to every row of ``test``."""
    bins = bin_names(features)
    rows = train.select(*features, label.cast("double").alias("_label"))
    points = split_points(rows, features, "_label", MAX_BINS, seed)
    asked = add_bins(test, features, points)
    bagged = _bagged_rows(add_bins(rows, features, points), bins, trees, BAG_FRACTION, seed)
    means = _tree_means(bagged, asked.select(*bins).distinct(), bins, trees, max_depth, seed)
    mean = F.aggregate("_means", F.lit(0.0), lambda a, x: a + x) / F.size("_means")
    # Cells are few next to rows; without the hint, all rows of ``test`` may be shuffled for the join.
    return asked.join(F.broadcast(means.select(*bins, mean.alias("pred"))), bins, "left").drop(*bins)


def forest_send_time(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str] = FOREST_FEATURES,
    trees: int = TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = 33,
) -> DataFrame:
    """Fit the regression forest on ``train``; add ``pred`` (mean of trees) to ``test``."""
    return _mean_of_trees(train, test, F.col("open_min"), features, trees, max_depth, seed)


def forest_block_send_time(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str] = FOREST_FEATURES,
    trees: int = TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = 33,
) -> DataFrame:
    """Classify block 1 against block 2 on daytime rows; send at 435 or 795.

    With two classes the Gini impurity is twice the variance of a 0/1 label, so the trees are those of a regression.
    """
    morning, afternoon = block_send_minutes()
    day = train.where(F.col("open_block").isin(1, 2))
    scored = _mean_of_trees(day, test, F.col("open_block") - 1, features, trees, max_depth, seed)
    return scored.withColumn("pred", F.when(F.col("pred") > 0.5, F.lit(float(afternoon))).otherwise(F.lit(float(morning))))


def oob_accuracy(
    day: DataFrame,
    features: Sequence[str] = FOREST_FEATURES,
    trees: int = TREES,
    fraction: float = BAG_FRACTION,
    max_depth: int = MAX_DEPTH,
    seed: int = 33,
) -> DataFrame:
    """Out-of-bag accuracy of the block classifier on daytime rows.

    A row's class is the block with the higher mean probability over the trees
    that did not draw it; rows that every tree drew are skipped.
    """
    bins = bin_names(features)
    rows = day.select(*features, (F.col("open_block") - 1).cast("double").alias("_label"))
    binned = add_bins(rows, features, split_points(rows, features, "_label", MAX_BINS, seed))
    bagged = _bagged_rows(binned, bins, trees, fraction, seed)
    means = _tree_means(bagged, binned.select(*bins).distinct(), bins, trees, max_depth, seed)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bag, n = batch["_bag"], batch.num_rows
            out = np.ones((n, trees), bool)
            out[np.repeat(np.arange(n), bag.value_lengths().to_numpy()), bag.flatten().to_numpy()] = False
            voters = out.sum(axis=1)
            total = np.where(out, batch["_means"].flatten().to_numpy().reshape(n, trees), 0).sum(axis=1)
            right = (total > 0.5 * voters) == (batch["_label"].to_numpy() == 1)
            yield pa.RecordBatch.from_arrays([pa.array([int((voters > 0).sum())]), pa.array([int((right & (voters > 0)).sum())])], ["n", "right"])

    # Without the hint, the rows may be taken for the smaller side and sent to all tasks.
    votes = bagged.join(F.broadcast(means), bins).select("_label", "_bag", "_means").mapInArrow(vote, "n long, right long")
    return votes.agg(F.try_divide(F.sum("right").cast("double"), F.sum("n")).alias("oob_accuracy"))
