"""Every fully determined job equals its DuckDB statement, on normal and on odd tables."""

import pytest

from comparing import assert_same, duck
from sendwise.plans import analysis as A
from sendwise.plans import analysis_sql as AS
from sendwise.plans import modelling as M
from sendwise.plans import preparation as P
from sendwise.plans import preparation_sql as PS
from sendwise.plans import splits as S

CASES = [
    (P.read_log, PS.READ_CONTACT_LOG_SQL),
    (P.log_profile, PS.TABLE_PROFILE_SQL),
    (P.log_null_columns, PS.NULL_COLUMNS_SQL),
    (P.clock_readings, PS.CLOCK_MINUTES_SQL),
    (P.message_clock_fields, PS.MESSAGE_CLOCK_FIELDS_SQL),
    (P.invalid_open_counts, PS.DROP_INVALID_OPENS_SQL),
    (P.clock_range_violations, PS.CLOCK_RANGE_VIOLATIONS_SQL),
    (P.same_day_delays, PS.SAME_DAY_DELAYS_SQL),
    (P.feature_table, PS.FEATURE_TABLE_SQL),
    (P.segment_fast_summary, PS.SEGMENT_FAST_SUMMARY_SQL),
    (P.fast_responders, PS.FAST_RESPONDERS_SQL),
    (P.explode_messages, PS.EXPLODE_MESSAGES_SQL),
    (P.assign_client_ids, PS.ASSIGN_CLIENT_IDS_SQL),
    (P.client_feature_table, PS.CLIENT_FEATURE_TABLE_SQL),
    (P.client_activity_table, PS.CLIENT_ACTIVITY_TABLE_SQL),
    (P.select_send_columns, PS.SELECT_SEND_COLUMNS_SQL),
    (P.melt_clock_columns, PS.MELT_CLOCK_COLUMNS_SQL),
    (P.pair_send_open_slots, PS.PAIR_SEND_OPEN_SLOTS_SQL),
    (P.quarantined_messages, PS.QUARANTINE_BAD_MESSAGES_SQL),
    (P.preview_messages, PS.PREVIEW_MESSAGES_SQL),
    (A.open_hour_counts, AS.OPEN_HOUR_COUNTS_SQL),
    (A.block_counts, AS.BLOCK_COUNTS_SQL),
    (A.delay_quantiles, AS.DELAY_QUANTILES_SQL),
    (A.client_fast_share, AS.CLIENT_FAST_SHARE_SQL),
    (A.fast_block_crosstab, AS.FAST_BLOCK_CROSSTAB_SQL),
    (A.fast_block_spread, AS.FAST_BLOCK_SPREAD_SQL),
    (A.count_clients, AS.COUNT_CLIENTS_SQL),
    (A.client_rows, AS.CLIENT_ROWS_SQL),
    (A.morning_share, AS.MORNING_SHARE_SQL),
    (A.daytime_messages, AS.DAYTIME_MESSAGES_SQL),
    (A.seasonal_cohort, AS.SEASONAL_COHORT_SQL),
    (A.below_delay_quantile, AS.BELOW_DELAY_QUANTILE_SQL),
    (A.x3_flag, AS.X3_FLAG_SQL),
    (A.x2_fast_segment, AS.X2_FAST_SEGMENT_SQL),
    (A.feature_histograms, AS.FEATURE_HISTOGRAMS_SQL),
    (A.delay_density, AS.DELAY_DENSITY_SQL),
    (A.open_hour_density, AS.OPEN_HOUR_DENSITY_SQL),
    (A.sent_time_density, AS.SENT_TIME_DENSITY_SQL),
    (A.delay_gaps, AS.DELAY_GAPS_SQL),
    (A.hour_by_messages_box, AS.HOUR_BY_MESSAGES_BOX_SQL),
    (A.delay_by_block_box, AS.DELAY_BY_BLOCK_BOX_SQL),
    (A.same_day_delay_by_block_box, AS.SAME_DAY_DELAY_BY_BLOCK_BOX_SQL),
    (A.x2_quantile_bins, AS.X2_QUANTILE_BINS_SQL),
    (A.hour_by_x2_quartile_box, AS.HOUR_BY_X2_QUARTILE_BOX_SQL),
    (A.open_hour_kde_by_segment, AS.OPEN_HOUR_KDE_BY_SEGMENT_SQL),
    (A.feature_pair_density, AS.FEATURE_PAIR_DENSITY_SQL),
    (A.compare_split_histograms, AS.COMPARE_SPLIT_HISTOGRAMS_SQL),
    (A.holdout_rows, AS.HOLDOUT_ROWS_SQL),
    (A.split_leakage_check, AS.SPLIT_LEAKAGE_CHECK_SQL),
    (A.sort_by_open_hour, AS.SORT_BY_OPEN_HOUR_SQL),
    (A.standardize_features, AS.STANDARDIZE_FEATURES_SQL),
    (S.feature_splits_round_trip, AS.FEATURE_SPLITS_ROUND_TRIP_SQL),
    (M.asymmetric_gradients_at_540, AS.ASYMMETRIC_GRADIENTS_SQL),
    (M.client_wait_at_555, AS.CLIENT_WAIT_SQL),
    (M.wait_metrics_at_555, AS.WAIT_METRICS_SQL),
    (M.x1_auc, AS.X1_AUC_SQL),
    (M.x3_flag_accuracy, AS.X3_FLAG_ACCURACY_SQL),
    (M.wait_by_send_hour, AS.WAIT_BY_SEND_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, which, job, sql):
    tables = f"{data_dir}/{which}"
    actual = job(spark, tables).toPandas()
    expected = duck(tables).sql(sql).df()
    assert_same(actual, expected)
