"""Physical plans: preparation does not shuffle log rows, and no job runs Python per row."""

import pytest
from pyspark.sql import functions as F

from sendwise.plans import analysis, modelling, preparation
from sendwise.plans.tables import features_test, features_train


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_shuffles_only_the_file_offsets(spark, sf001):
    plan = _plan(preparation.feature_table(spark, sf001))
    assert "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange hashpartitioning") <= 1


def test_log_rows_are_not_shuffled_however_large_the_log(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        plan = _plan(preparation.feature_table(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_segment_summary_has_partial_aggregation(spark, sf001):
    plan = _plan(preparation.segment_fast_summary(spark, sf001))
    assert "partial_count" in plan or "partial_sum" in plan


@pytest.mark.parametrize(
    "job",
    [
        preparation.feature_table,
        preparation.quarantined_messages,
        analysis.delay_by_block_box,
        analysis.open_hour_kde_by_segment,
        modelling.stack_fast_scores,
        modelling.mixture_baseline,
    ],
)
def test_no_python_udfs(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(analysis.morning_share(spark, sf001))
    assert "ReadSchema: struct<open_block:int>" in plan


def test_all_models_score_the_same_scan(spark, sf001, monkeypatch):
    for name in ("forest_send_time", "forest_block_send_time"):
        monkeypatch.setattr(modelling.forest, name, lambda train, test: test.withColumn("pred", F.lit(600.0)))
    scored = modelling.predict_send_times(features_train(spark, sf001), features_test(spark, sf001))
    assert _plan(scored).count("FileScan") == 1
