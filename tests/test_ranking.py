"""Global positions, seeded permutations and exact-size splits."""

from sendwise.operators.ranking import first_share_flag, hash_rank, sort_rank
from sendwise.plans.splits import train_size


def test_train_size_in_double_precision():
    assert train_size(90) == 62
    assert train_size(1498) == 1048
    assert train_size(100_000) == 70_000


def test_hash_rank_is_a_permutation_independent_of_partitioning(spark):
    ids = spark.range(1, 5001).withColumnRenamed("id", "client_id")
    a = {r["client_id"]: r["rank"] for r in hash_rank(ids, ["client_id"], 33).collect()}
    b = {r["client_id"]: r["rank"] for r in hash_rank(ids.repartition(13), ["client_id"], 33).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 5001))
    c = {r["client_id"]: r["rank"] for r in hash_rank(ids, ["client_id"], 34).collect()}
    assert a != c


def test_sort_rank_orders_with_ties_and_repeats(spark):
    rows = [(h, k) for h in (3, 1, 2) for k in (5, 5, 4)]
    df = spark.createDataFrame(rows, "h int, k int").repartition(4)
    ranked = sorted((r["rank"], r["h"], r["k"]) for r in sort_rank(df, ["h", "k"], rows_per_range=2).collect())
    assert [r[0] for r in ranked] == list(range(1, 10))
    assert [(h, k) for _, h, k in ranked] == sorted(rows)


def test_first_share_flag_marks_exact_count(spark):
    ids = spark.range(1, 91).withColumnRenamed("id", "client_id")
    flag = first_share_flag(ids, ["client_id"], train_size(90))
    assert ids.where(flag).count() == 62
    again = ids.repartition(7)
    assert sorted(r[0] for r in again.where(first_share_flag(again, ["client_id"], 62)).collect()) == sorted(
        r[0] for r in ids.where(flag).collect()
    )


def test_ordered_positions_with_weights(spark):
    from sendwise.operators.ranking import ordered_positions

    df = spark.createDataFrame([(1, 3), (2, 1), (5, 2), (9, 4)], "v int, w long")
    got = {r["v"]: r["_before"] for r in ordered_positions(df, ["v"], weight="w").collect()}
    assert got == {1: 0, 2: 3, 5: 4, 9: 6}


def test_positions_within_groups_and_ranges(spark):
    rows = [(g, v) for g in (None, "a", "b") for v in range(40)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(5)
    got = sorted(((r["g"] or "", r["v"], r["rank"]) for r in sort_rank(df, ["v"], by=["g"], rows_per_range=7).collect()))
    assert got == sorted((g or "", v, v + 1) for g, v in rows)


def test_ranking_shuffles_rows_once(spark, sf001):
    from sendwise.plans.analysis import sort_by_open_hour

    plan = sort_by_open_hour(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning(_range" not in plan.split("BroadcastExchange")[0]
