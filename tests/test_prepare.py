"""Reshaping, cleaning and the fast-responder label on a small hand-made log.

The six client rows below are made up for the test; each pins one rule.
"""

import pytest
from pyspark.sql import functions as F

from sendwise.operators import prepare, reshape
from sendwise.sources.features import FEATURE_COLUMNS

ROWS = [
    (1, 1.5, 0.2, 0, 4, "09:00", "14:00", "10:00", "22:00", "09:10", "14:59", "20:00", "09:00"),
    (2, 0.1, -0.4, 1, 4, "08:00", "09:00", "12:30", "13:00", "08:05", "09:00", "12:59", "14:00"),
    (3, 2.0, 1.1, 3, 3, "06:50", "12:50", "06:00", None, "07:00", "13:00", "06:59", None),
    (4, 0.9, -1.3, 3, 4, "23:50", "20:00", "14:00", "09:01", "00:10", "20:30", "10:00", "09:00"),
    (5, -0.7, 0.0, 2, 3, "10:00", "11:00", "08:00", None, "-1:05", None, "09:00", None),
    (6, None, 0.5, 1, 1, "09:00", None, None, None, "09:30", None, None, None),
]
SCHEMA = (
    "client_id bigint, x1 double, x2 double, x3 int, m int, ts1 string, ts2 string, ts3 string, ts4 string,"
    " to1 string, to2 string, to3 string, to4 string"
)


@pytest.fixture
def log(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_explode_keeps_complete_pairs(log):
    assert reshape.explode_messages(log).count() == 17


def test_feature_table_rules(log):
    rows = prepare.feature_table(log).collect()
    assert len(rows) == 16
    by_client = {}
    for r in rows:
        by_client.setdefault(r["client_id"], []).append(r)
    delays = {c: sorted(r["delay_min"] for r in rs) for c, rs in by_client.items()}
    assert delays == {1: [10, 59, 600, 660], 2: [0, 5, 29, 60], 3: [10, 10, 59], 4: [20, 30, 1200, 1439], 5: [60]}
    blocks = {c: [r["open_block"] for r in sorted(rs, key=lambda r: r["slot"])] for c, rs in by_client.items()}
    assert blocks == {1: [1, 2, 2, 1], 2: [1, 1, 1, 2], 3: [1, 2, 0], 4: [0, 2, 1, 1], 5: [1]}
    fast = {c: {r["is_fast"] for r in rs} for c, rs in by_client.items()}
    assert fast == {1: {1}, 2: {0}, 3: {0}, 4: {1}, 5: {0}}
    assert prepare.feature_table(log).columns == FEATURE_COLUMNS


def test_negative_hours_kept_on_request(log):
    assert prepare.feature_table(log, drop_negative=False).count() == 17
    fields = prepare.message_clock_fields(log).where(F.col("open_hour") < 0).collect()
    assert [(r["client_id"], r["slot"], r["open_min"], r["open_block"]) for r in fields] == [(5, 1, -55, 0)]


def test_quarantine_accounts_for_every_slot(log):
    reasons = {(r["client_id"], r["slot"]): r["reason"] for r in prepare.quarantine_reasons(log).collect()}
    assert reasons == {(5, 1): "negative_hour", (5, 2): "half_pair", (6, 1): "missing_feature"}
    non_empty = sum(1 for r in ROWS for j in range(4) if r[5 + j] is not None or r[9 + j] is not None)
    assert non_empty == len(reasons) + prepare.feature_table(log).count()


def test_segment_summary_counts_clients_once(log):
    rows = prepare.segment_summary(prepare.client_messages(log)).collect()
    assert sum(r["clients"] for r in rows) == 5
    assert sum(r["messages"] for r in rows) == 16


def test_slots_pair_by_number(spark):
    df = spark.createDataFrame([(1, "a1", "a10", "b1", "b10")], "client_id bigint, ts1 string, ts10 string, to1 string, to10 string")
    got = {r["slot"]: (r["sent"], r["opened"]) for r in reshape.pair_slots(df).collect()}
    assert got == {1: ("a1", "b1"), 10: ("a10", "b10")}


def test_select_matching_is_case_sensitive(spark):
    df = spark.createDataFrame([(1, "x", "y", "z")], "client_id bigint, ts1 string, TS2 string, to1 string")
    assert reshape.select_matching(df, "ts").columns == ["client_id", "ts1"]
