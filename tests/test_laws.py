"""Laws of the jobs whose exact output is left open: splits, samples, approximate bins, model outputs."""

import math

from pyspark.sql import functions as F

from sendwise.plans import analysis, modelling, splits
from sendwise.plans.tables import contact_log


def test_split_sizes_and_membership(spark, sf001):
    n = contact_log(spark, sf001).count()
    got = splits.split_clients(spark, sf001)
    counts = {r["split"]: r["count"] for r in got.groupBy("split").count().collect()}
    assert counts["train"] == math.floor(0.7 * n) and counts["test"] == n - counts["train"]
    again = {r["client_id"]: r["split"] for r in splits.split_clients(spark, sf001).collect()}
    assert again == {r["client_id"]: r["split"] for r in got.collect()}


def test_prepared_splits_keep_clients_whole(spark, sf001, scratch):
    tagged = splits.prepare_feature_splits(spark, sf001, output=f"{scratch}/splits")
    per_client = tagged.groupBy("client_id").agg(
        *[F.count_distinct(c).alias(c) for c in ("split", "x1", "x2", "x3", "n_messages", "is_fast")]
    )
    assert per_client.where(" OR ".join(f"{c} > 1" for c in per_client.columns[1:])).count() == 0
    assert tagged.where((F.col("split") == "train") & (F.col("open_hour") < 0)).count() == 0
    negative_test = tagged.where((F.col("split") == "test") & (F.col("open_hour") < 0))
    assert negative_test.where(F.col("open_block") != 0).count() == 0


def test_sample_size_and_membership(spark, sf001):
    day = analysis.daytime_messages(spark, sf001)
    sample = analysis.sample_messages(spark, sf001)
    assert sample.count() == round(0.05 * day.count())
    assert sample.exceptAll(day).count() == 0
    profile = analysis.parallel_profile(spark, sf001)
    stats = profile.agg(F.avg("z_x1"), F.stddev_pop("z_x1"), F.max("rank"), F.count(F.lit(1))).first()
    assert abs(stats[0]) < 1e-9 and abs(stats[1] - 1) < 1e-9 and stats[2] == stats[3]


def test_approximate_bins_are_monotone(spark, sf001):
    rows = analysis.approx_x2_quantile_bins(spark, sf001).orderBy("x2").collect()
    bins = [r["x2_bin"] for r in rows]
    assert bins == sorted(bins) and set(bins) <= {0, 1, 2, 3}


def test_model_comparison_laws(spark, sf001):
    rows = {r["model"]: r for r in modelling.train_and_compare_send_time_models(spark, sf001).collect()}
    assert set(rows) == {"baseline", "forest", "forest_block", "boost"}
    for r in rows.values():
        assert 0 <= r["pct_lt_60"] <= r["pct_lt_120"] <= 100
        assert 0 <= r["pct_gt_480"] <= 100
        assert r["mae"] <= r["rmse"]


def test_boost_prediction_depends_on_its_features_only(spark, sf001):
    preds = modelling.asymmetric_boost_send_time(spark, sf001)
    scored = preds.join(
        spark.read.parquet(f"{sf001}/features_test.parquet").select("client_id", "slot", "x2", "x1", "x3").distinct(),
        ["client_id", "slot"],
    )
    spread_per_input = scored.groupBy("x2", "x1", "x3").agg(F.count_distinct("pred").alias("k"))
    assert spread_per_input.where("k > 1").count() == 0
