"""Client-key joins: the split-off tables rejoin to the log, flags keep row counts."""

from pyspark.sql import functions as F

from sendwise.operators import joins, reshape
from sendwise.plans.tables import contact_log


def test_feature_and_activity_tables_rejoin_to_the_log(spark, sf001):
    log = contact_log(spark, sf001)
    clients = reshape.client_feature_table(log)
    activity = reshape.client_activity_table(log)
    back = joins.join_activity(clients, activity)
    renamed = back.select(
        "client_id",
        *[F.col(f"client_{c}").alias(c) for c in ("x1", "x2", "x3")],
        *[F.col(f"email_{c}").alias(c) for c in log.columns if c not in ("client_id", "x1", "x2", "x3")],
    )
    assert renamed.count() == log.count()
    assert renamed.exceptAll(log.select(*renamed.columns)).count() == 0


def test_flag_members_and_overlap(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d")], "client_id bigint, v string")
    members = spark.createDataFrame([(1,), (1,), (3,)], "client_id bigint")
    flagged = {r["v"]: r["fast"] for r in joins.flag_members(df, members, "fast").collect()}
    assert flagged == {"a": 1, "b": 1, "c": 0, "d": 1}
    assert sorted(r["v"] for r in joins.holdout_rows(df, members).collect()) == ["c"]
    assert joins.split_overlap(df, members) == 2
    left = joins.attach_by_client(df, spark.createDataFrame([(2, 9.0)], "client_id bigint, w double"))
    assert left.count() == 4 and left.where(F.col("w").isNotNull()).count() == 1
