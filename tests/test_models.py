"""Model invariants: waits, AUC, the asymmetric loss, boosting, forests, baseline."""

import pytest
from pyspark.sql import functions as F

from sendwise.models import baseline, evaluation, fast_model, forest
from sendwise.models.boost import AsymmetricBoost, AsymmetricBoostModel, asymmetric_gradients
from sendwise.plans import modelling as M
from sendwise.plans.tables import features_test, features_train


def test_wait_metrics_example(spark):
    rows = [(1, 540), (1, 1200), (2, 600), (3, 660), (3, 500), (4, 1020), (5, 539)]
    df = spark.createDataFrame(rows, "client_id bigint, open_min int").withColumn("pred", F.lit(555.0))
    waits = {r["client_id"]: r["wait_min"] for r in evaluation.client_wait(df).collect()}
    assert waits == {1: 0.0, 2: 60.0, 3: 120.0, 4: 480.0, 5: 1439.0}
    m = evaluation.wait_metrics(evaluation.client_wait(df)).first()
    assert m["rmse"] == pytest.approx(681.05, abs=0.01)
    assert (m["mae"], m["pct_lt_60"], m["pct_lt_120"], m["pct_gt_480"]) == pytest.approx((419.8, 20, 40, 20))


def test_adding_a_message_never_raises_a_wait(spark):
    base = [(1, 700), (2, 100)]
    more = base + [(1, 560), (2, 1430)]
    a = {r[0]: r[1] for r in evaluation.client_wait(spark.createDataFrame(base, "client_id bigint, open_min int").withColumn("pred", F.lit(555.0))).collect()}
    b = {r[0]: r[1] for r in evaluation.client_wait(spark.createDataFrame(more, "client_id bigint, open_min int").withColumn("pred", F.lit(555.0))).collect()}
    assert all(b[k] <= a[k] for k in a)


def test_auc_with_ties(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, s double")
    assert evaluation.roc_auc(df, "y", "s").first()["auc"] == pytest.approx(0.875)
    one_class = spark.createDataFrame([(1, 0.1), (1, 0.3)], "y int, s double")
    assert evaluation.roc_auc(one_class, "y", "s").first()["auc"] is None


def test_asymmetric_gradients_example(spark):
    df = spark.createDataFrame([(600,)], "open_min int")
    got = [
        (r["grad"], r["hess"])
        for p in (590.0, 600.0, 610.0)
        for r in asymmetric_gradients(df, "open_min", p).collect()
    ]
    assert got == [(-20.0, 2.0), (0.0, 2.0), (2000.0, 200.0)]


def test_gradient_matches_finite_difference(spark):
    df = spark.createDataFrame([(600,), (480,)], "open_min int")
    for p in (550.0, 590.0):
        for r in asymmetric_gradients(df, "open_min", p).collect():
            y = r["open_min"]

            def loss(f):
                return (100.0 if y - f < 0 else 1.0) * (y - f) ** 2

            assert r["grad"] == pytest.approx((loss(p + 1e-3) - loss(p - 1e-3)) / 2e-3, rel=1e-4)


def test_one_round_leaf_is_weighted_mean(spark):
    rows = [(0.0, float(y)) for y in (100, 200, 300, 900)]
    df = spark.createDataFrame(rows, "x double, y double")
    model = AsymmetricBoost(["x"], "y", rounds=1, learning_rate=1.0, init=250.0, max_depth=1, min_rows_per_leaf=1).fit(df)
    pred = model.transform(df).first()["pred"]
    w = [100.0 if y - 250 < 0 else 1.0 for _, y in rows]
    r = [y - 250 for _, y in rows]
    assert pred == pytest.approx(250 + sum(a * b for a, b in zip(w, r)) / sum(w))


def test_higher_penalty_predicts_earlier_and_reloads(spark, scratch):
    rows = [(float(i % 5), float(400 + (i * 37) % 600)) for i in range(300)]
    df = spark.createDataFrame(rows, "x double, y double")
    low = AsymmetricBoost(["x"], "y", penalty=2.0, rounds=5).fit(df)
    high = AsymmetricBoost(["x"], "y", penalty=100.0, rounds=5).fit(df)
    lo = low.transform(df).agg(F.avg("pred")).first()[0]
    hi = high.transform(df).agg(F.avg("pred")).first()[0]
    assert hi < lo
    high.save(f"{scratch}/boost")
    again = AsymmetricBoostModel.load(f"{scratch}/boost")
    a = [r[0] for r in high.transform(df).select("pred").collect()]
    b = [r[0] for r in again.transform(df).select("pred").collect()]
    assert a == b


def test_baseline_clipping(spark):
    df = spark.createDataFrame([(-3.2,), (539.9,), (1440.0,), (1439.99,)], "raw double")
    assert [r[0] for r in df.select(baseline.clip_draw(F.col("raw"))).collect()] == [0.0, 539.0, 0.0, 1439.0]


def test_baseline_is_keyed(spark):
    df = spark.range(200).select(F.col("id").alias("client_id"), F.lit(1).alias("slot"))
    a = sorted(r["pred"] for r in baseline.mixture_send_time(df, 0.6).collect())
    b = sorted(r["pred"] for r in baseline.mixture_send_time(df.repartition(9), 0.6).collect())
    assert a == b and all(0 <= v < 1440 for v in a)


def test_fast_model_gradient_is_zero_at_fit(spark, sf001):
    train = features_train(spark, sf001)
    model = fast_model.fit_fast_model(train)
    clients = fast_model.add_fast_scores(train.select("client_id", "x1", "x3", "is_fast").distinct(), model)
    g = clients.agg(
        F.sum(F.col("p_fast") - F.col("is_fast")).alias("g0"),
        F.sum((F.col("p_fast") - F.col("is_fast")) * F.col("x1")).alias("g1"),
        F.sum((F.col("p_fast") - F.col("is_fast")) * F.col("x3_flag")).alias("g2"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert max(abs(g["g0"]), abs(g["g1"]), abs(g["g2"])) / g["n"] < 1e-5
    scores = M.fast_model_scores(spark, sf001).collect()
    assert all(r["auc"] > 0.85 for r in scores)


def test_block_forest_sends_only_two_minutes(spark, sf001):
    model, train, test = M._scored_splits(features_train(spark, sf001), features_test(spark, sf001))
    preds = forest.forest_block_send_time(train, test, trees=5)
    assert {r[0] for r in preds.select("pred").distinct().collect()} <= {435.0, 795.0}
    assert preds.count() == test.count()


def test_oob_accuracy_in_unit_interval(spark, sf001):
    acc = M.forest_oob_accuracy(spark, sf001, trees=4).first()["oob_accuracy"]
    assert 0.0 <= acc <= 1.0


def test_fast_model_reads_its_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(i, float(i * 37 % 50), i % 4, int(i * 37 % 50 + i % 20 > 35)) for i in range(400)]
    train = spark.createDataFrame(rows, "client_id long, x1 double, x3 int, is_fast int")
    fast_model.fit_fast_model(train.mapInArrow(count, train.schema))
    assert read.value == 400
