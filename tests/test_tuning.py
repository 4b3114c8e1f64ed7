"""Cross-validation: folds by client, and no client scored by a model that saw it."""

import pytest
from pyspark.sql import functions as F

from sendwise.models import evaluation, fast_model
from sendwise.operators import labels
from sendwise.models.boost import AsymmetricBoost
from sendwise.plans import tuning
from sendwise.plans.tables import features_train
from sendwise.session import deal_rows


def test_folds_hold_whole_clients_equally(spark, sf001):
    folded = tuning.client_folds(features_train(spark, sf001), 5)
    assert folded.count() == features_train(spark, sf001).count()
    clients = folded.select("client_id", "fold").distinct().groupBy("fold").count().toPandas()["count"]
    assert len(clients) == 5 and clients.max() - clients.min() <= 1
    assert clients.sum() == folded.select("client_id").distinct().count()


def test_means_equal_separate_fits(spark, data_dir):
    train = features_train(spark, f"{data_dir}/sf0.001")
    got = tuning.cross_validate(train, [10, 100], [1, 2], 2)
    assert set(got) == {(10, 1), (10, 2), (100, 1), (100, 2)}
    folded = deal_rows(tuning.client_folds(train, 2))
    waits = []
    for fold in range(2):
        known, held = folded.where(F.col("fold") != fold), folded.where(F.col("fold") == fold)
        fast = fast_model.fit_fast_model(known)
        model = AsymmetricBoost(["x2", "p_fast"], "open_min", penalty=100.0, rounds=1).fit(labels.daytime(fast_model.add_fast_scores(known, fast)))
        waits += [r["wait_min"] for r in evaluation.client_wait(model.transform(fast_model.add_fast_scores(held, fast))).collect()]
    assert got[100, 1] == pytest.approx(sum(waits) / len(waits))
