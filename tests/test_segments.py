"""Segment summaries: exact counts of every union, and quantiles within their rank error."""

import numpy as np
import pytest

from comparing import assert_same, duck
from sendwise.plans import summaries
from sendwise.plans.summaries_sql import SEGMENT_COUNTS_SQL


@pytest.mark.parametrize("which,batches", [("sf0.01", 1), ("sf0.01", 3), ("odd", 2)])
def test_unions(spark, data_dir, which, batches):
    tables = f"{data_dir}/{which}"
    got = summaries.segment_summaries(spark, tables, batches).toPandas()
    con = duck(tables)
    assert_same(got.drop(columns=["p50_delay", "p90_delay"]), con.sql(SEGMENT_COUNTS_SQL).df())
    rows = con.sql("SELECT x3, is_fast, open_block, delay_min FROM features_train").df()
    for r in got.itertuples():
        held = rows
        for c in summaries.SEGMENT:
            value = getattr(r, c)
            held = held if np.isnan(value) else held[held[c] == value]
        delays = np.sort(held.delay_min)
        for q, value in ((0.5, r.p50_delay), (0.9, r.p90_delay)):
            first, last = np.searchsorted(delays, value), np.searchsorted(delays, value, side="right")
            assert first < last
            assert first - 0.01 * len(delays) - 1 <= q * len(delays) <= last + 0.01 * len(delays) + 1
