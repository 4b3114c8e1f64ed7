"""Models on binned features: the same however a table is stored, and right on labels that one threshold tells apart."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sendwise.models import boost, forest
from sendwise.models.binned import add_bins, split_points
from sendwise.models.boost import AsymmetricBoost


@pytest.fixture(scope="module")
def rows(spark):
    numbers = spark.range(3000).withColumn("x", F.pmod(F.xxhash64("id"), F.lit(500)) / 100.0)
    noise = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(50))
    return numbers.withColumn("open_min", (F.when(F.col("x") < 2, 480).otherwise(960) + noise).cast("int")).withColumn("open_block", F.when(F.col("x") < 2, 1).otherwise(2))


def _by_id(df):
    return {r["id"]: r["pred"] for r in df.select("id", "pred").collect()}


def test_models_do_not_depend_on_partitions(rows):
    def fits(train):
        yield _by_id(forest.forest_send_time(train, rows, ["x"], trees=4))
        yield _by_id(AsymmetricBoost(["x"], "open_min", rounds=2).fit(train).transform(rows))

    for few, many in zip(fits(rows.coalesce(1)), fits(rows.repartition(7, "open_min")), strict=True):
        assert few == pytest.approx(many)


def test_boosted_trees_stay_out_of_the_plan(rows):
    """As one expression, many trees are too long for the JVM to compile, and rows are then scored slowly."""
    counted = AsymmetricBoost(["x"], "open_min").count(rows)
    model = AsymmetricBoost(["x"], "open_min", rounds=1, max_depth=4).fit_counts(*counted)
    model.trees *= 40
    scored = model.transform(rows)
    assert len(scored._jdf.queryExecution().executedPlan().toString()) < 5000
    once = _by_id(model.after(1).transform(rows))
    assert _by_id(scored) == pytest.approx({i: 40 * p for i, p in once.items()})


def test_rows_counted_once_serve_all_penalties(rows):
    counted = AsymmetricBoost(["x"], "open_min").count(rows)
    for penalty in (1.0, 100.0):
        boost = AsymmetricBoost(["x"], "open_min", penalty=penalty, rounds=2)
        assert _by_id(boost.fit_counts(*counted).transform(rows)) == _by_id(boost.fit(rows).transform(rows))


def test_forest_tells_blocks_apart(rows):
    sent = forest.forest_block_send_time(rows, rows, ["x"], trees=10)
    assert sent.count() == 3000
    assert sent.where((F.col("x") < 1.9) != (F.col("pred") == 435)).where("x < 1.9 or x > 2.1").count() == 0
    assert forest.oob_accuracy(rows, ["x"], trees=10).first()[0] > 0.97


def test_equal_rows_are_drawn_one_by_one(spark):
    same = spark.range(20_000).select(F.lit(1).alias("_bin_x"), F.lit(1.0).alias("_label"))
    bags = forest._bagged_rows(same, ["_bin_x"], 20, 0.1, 33)
    per_tree = bags.select(F.explode("_bag").alias("t")).groupBy("t").count().toPandas()["count"]
    assert bags.count() == 20_000 and len(per_tree) == 20
    assert per_tree.between(1700, 2300).all() and per_tree.nunique() > 1


def test_sums_per_tree_are_those_of_the_bags(rows):
    binned = rows.select(F.floor("x").cast("int").alias("_bin_x"), F.col("open_min").cast("double").alias("_label"))
    bags = forest._bagged_rows(binned, ["_bin_x"], 20, 0.1, 33)
    drawn = bags.select("_bin_x", "_label", F.explode("_bag").alias("_tree")).groupBy("_bin_x", "_tree")
    expected = drawn.agg(F.count("_label").cast("double").alias("_w"), F.sum("_label").alias("_s"))
    assert set(forest._sums_per_tree(bags, ["_bin_x"], 20).collect()) == set(expected.collect())


def test_leaves_keep_enough_rows():
    bins, weight = np.arange(4)[:, None], np.array([49.0, 60.0, 60.0, 49.0])
    mean = forest._leaf_means(bins, weight, weight * [0, 0, 1, 1], 5, np.random.default_rng(1))
    assert mean.tolist() == [0, 0, 1, 1]
    lone = forest._leaf_means(bins[:2], weight[:2], weight[:2] * [0, 1], 5, np.random.default_rng(1))
    assert lone == pytest.approx([60 / 109] * 2)


def test_bins_of_missing_and_constant_values(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (4.0, 5.0), (None, 5.0)], "a double, b double")
    points = split_points(df, ["a", "b"], "b", 8, 1)
    assert points == [[1.5, 3.0], []]
    assert sorted(r["_bin_a"] for r in add_bins(df, ["a", "b"], points).collect()) == [0, 1, 2, 3]


def test_forest_does_not_shuffle_the_rows_it_scores(rows):
    sent = forest.forest_send_time(rows, rows, ["x"], trees=2)
    assert "Exchange hashpartitioning" not in sent._jdf.queryExecution().executedPlan().toString()


def test_sums_of_a_boosting_round(rows):
    points, counts = AsymmetricBoost(["x"], "open_min", max_bins=8).count(rows)
    cells = boost._occupied(counts)
    pred = 500.0 + 40 * np.arange(len(cells))
    table = add_bins(rows, ["x"], points).select("_bin_x", "open_min").toPandas()
    residual = table["open_min"] - pred[np.searchsorted(cells, table["_bin_x"])]
    weight = np.where(residual < 0, 100.0, 1.0)
    expected = table.assign(n=1.0, w=weight, s=weight * residual).groupby("_bin_x")[["n", "w", "s"]].sum()
    assert cells.tolist() == expected.index.tolist()
    assert boost._sums(counts, cells, pred, 100.0) == pytest.approx(expected.to_numpy())


def test_scores_from_a_table_are_those_of_the_trees(spark, monkeypatch):
    df = spark.range(500).select("id", (F.col("id") % 7).cast("double").alias("a"), (F.col("id") % 11 / 2).alias("b"), (F.col("id") * 37 % 600).alias("y"))
    model = AsymmetricBoost(["a", "b"], "y", rounds=4).fit(df)
    odd = df.union(spark.sql("SELECT -1L, double('nan'), 2.0D, 0L UNION ALL SELECT -2L, null, 2.0D, 0L"))
    quick = _by_id(model.transform(odd))
    monkeypatch.setattr(boost, "MOST_SCORES", 0)
    assert quick == _by_id(model.transform(odd)) and quick[-2] is None
