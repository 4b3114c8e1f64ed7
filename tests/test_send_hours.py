"""Send hours, waits per segment, the backtest and histogram gaps, on rows made up for the test."""

import numpy as np
from comparing import assert_same, duck

from sendwise.operators.distributions import empty_bars, freedman_diaconis_bins
from sendwise.plans import analysis_sql, modelling


def _test_table(spark, folder, opens):
    rows = [(client, 0.0, 0.0, 0, m, m // 60, 5, 1, 0, 9, slot) for slot, (client, m) in enumerate(opens, 1)]
    schema = "client_id long, x1 double, x2 double, x3 int, open_min int, open_hour int, delay_min int, open_block int, is_fast int, n_messages int, slot int"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/features_test.parquet")


def test_best_hour_of_each_client(spark, scratch):
    _test_table(spark, scratch, [(1, 530), (2, 524), (3, 540), (3, 1200), (3, 1200), (4, 1430), (5, -20)])
    found = {tuple(r) for r in modelling.best_send_hour_per_client(spark, scratch).collect()}
    assert found == {(1, 9, 5), (2, 8, 59), (3, 9, 15), (4, 23, 65), (5, 23, 55)}


def test_waits_of_fixed_hours(spark, sf001):
    assert_same(modelling.wait_by_send_hour(spark, sf001).toPandas(), duck(sf001).execute(analysis_sql.WAIT_BY_SEND_HOUR_SQL).df())


def test_segments_compare_with_the_baseline(spark):
    rows = [("baseline", 1, 0, 1, 600, 555.0), ("baseline", 2, 0, 1, 600, 595.0), ("boost", 1, 0, 1, 600, 600.0), ("boost", 2, 0, 1, 600, 600.0)]
    rows += [(model, 1, 3, 0, 600, 615.0) for model in ("baseline", "boost")]  # client 1 has rows in two segments
    found = modelling.segment_waits(spark.createDataFrame(rows, "model string, client_id long, x3 int, is_fast int, open_min int, pred double"))
    got = {(r.model, r.x3): (r.clients, r.mae, r.mae_gain) for r in found.collect()}
    assert got == {("baseline", 0): (2, 40.0, 0.0), ("boost", 0): (2, 15.0, 25.0), ("baseline", 3): (1, 0.0, 0.0), ("boost", 3): (1, 0.0, 0.0)}


def test_next_message_is_predicted_from_the_others(spark):
    rows = [(1, 1, 540, 600.0), (1, 1, 540, 600.0), (1, 2, 545, 600.0), (1, 3, 600, 600.0), (2, 4, 1200, 0.0), (2, 7, 1210, 1200.0), (3, 1, 60, 0.0)]
    found = modelling.backtest_own_history(spark.createDataFrame(rows, "client_id long, slot int, open_min int, pred double")).first()
    # Histories: 540 and 545, best at 9; 1200, best at 20. All three together wait least at hour 9.
    assert found.asDict() == {"clients": 2, "common_hour": 9, "own_mae": (75 + 25) / 2, "common_mae": (75 + 685) / 2, "boost_mae": (15 + 25) / 2}


def test_backtest_without_history(spark):
    empty = spark.createDataFrame([], "client_id long, slot int, open_min int, pred double")
    assert tuple(modelling.backtest_own_history(empty).first()) == (0, None, None, None, None)


def _gaps(spark, values):
    return {(r.bin, r.minutes) for r in empty_bars(spark.createDataFrame([(v,) for v in values], "v int"), "v").collect()}


def _brute_gaps(values):
    a, b = min(values), max(values)
    k = freedman_diaconis_bins(len(values), a, b, np.subtract(*np.quantile(values, [0.75, 0.25])))
    bars = [min(k * (v - a) // (b - a) + 1, k) for v in range(a, b + 1)]
    held = {bars[v - a] for v in values}
    return {(i, bars.count(i)) for i in range(1, k + 1) if i not in held}


def test_empty_bars(spark):
    assert _gaps(spark, []) == _gaps(spark, [None]) == _gaps(spark, [7]) == set()
    assert _gaps(spark, [7] * 9) == {(1, 0), (3, 0)}
    for values in ([*range(20), *range(5), 40], [0, 1, 2] * 90 + [9], [3, 3, 3, 3, 8] * 5):
        expected = _brute_gaps(values)
        assert expected and _gaps(spark, values) == expected


def test_segments_are_compared_in_one_pass(spark):
    found = modelling.segment_waits(spark.createDataFrame([], "model string, client_id long, x3 int, is_fast int, open_min int, pred double"))
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
