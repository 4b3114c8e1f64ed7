"""Samples and models depend on the rows of a table, not on how it is stored."""

import os

import numpy as np
from pyspark.sql import functions as F

from sendwise.functions.keyed_random import hash_further
from sendwise.models import forest
from sendwise.operators import distributions
from sendwise.plans import modelling
from sendwise.plans.analysis import daytime_sample
from sendwise.session import complete_table
from sendwise.sources.features import FEATURE_COLUMNS, read_features


def _moved(spark, tables, scratch):
    """The training table with some rows repeated, and a copy of it in other files."""
    train = read_features(spark, f"{tables}/features_train.parquet")
    train.unionByName(train.where("client_id % 50 = 0")).coalesce(1).write.parquet(f"{scratch}/a")
    read_features(spark, f"{scratch}/a").repartition(5, F.rand(1)).write.parquet(f"{scratch}/b")
    return read_features(spark, f"{scratch}/a"), read_features(spark, f"{scratch}/b")


def test_sample_is_the_same_after_a_move(spark, sf001, scratch):
    a, b = _moved(spark, sf001, scratch)
    one, two = (daytime_sample(t).select(FEATURE_COLUMNS) for t in (a, b))
    assert one.count() == two.count() == round(0.05 * a.where("open_hour between 7 and 23").count())
    assert one.exceptAll(two).count() == 0


def test_forest_is_the_same_after_a_move(spark, sf001, scratch):
    preds = []
    for train in _moved(spark, sf001, scratch):
        _, fit, test = modelling._scored_splits(train, train.where("client_id % 10 = 0"))
        preds.append(forest.forest_send_time(fit, test, trees=3).select("client_id", "slot", F.round("pred", 6)))
    assert preds[0].exceptAll(preds[1]).count() == 0


def test_restart_with_one_table_written(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(modelling, "compare_send_time_models", lambda train, test: train.unionByName(test))
    whole = modelling.send_time_end_to_end(spark, sf001, f"{scratch}/out")
    before = whole.toPandas()
    table = complete_table(spark, f"{scratch}/out/features_test").removeprefix("file:")
    os.remove(f"{table}/_SUCCESS")  # as if the run had stopped while it wrote this table
    after = modelling.send_time_end_to_end(spark, sf001, f"{scratch}/out").toPandas()
    keys = ["client_id", "slot", "open_min"]
    assert before.sort_values(keys, ignore_index=True).equals(after.sort_values(keys, ignore_index=True))


def test_histogram_after_an_empty_one(spark):
    assert distributions.histogram(spark.createDataFrame([(None,)], "x double"), ["x"]).count() == 0
    assert distributions.histogram(spark.createDataFrame([(1.0,), (2.0,)], "x double"), ["x"], 2).count() == 2


def test_hashes_in_tasks_equal_those_of_columns(spark):
    df = spark.range(-3, 50).select("id", F.xxhash64("id").alias("one"), F.xxhash64("id", F.col("id").cast("int")).alias("two")).toPandas()
    one = hash_further(np.uint64(42), df["id"].to_numpy())
    assert one.view(np.int64).tolist() == df["one"].tolist()
    assert hash_further(one, df["id"].to_numpy(np.int32)).view(np.int64).tolist() == df["two"].tolist()


def test_tables_between_steps_are_compressed(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(modelling, "compare_send_time_models", lambda train, test: train.unionByName(test))
    written = modelling.send_time_end_to_end(spark, sf001, f"{scratch}/out").inputFiles()
    assert written and all(f.endswith(".csv.gz") for f in written)
