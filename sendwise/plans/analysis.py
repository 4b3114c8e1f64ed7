"""Exploratory jobs over the prepared feature tables and the raw log.

These return the numbers behind the analysis charts: frequencies, quantiles,
histograms, box plots, densities, labels per client, and checks on the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendwise.functions.clock import level_flag
from sendwise.operators import distributions as D
from sendwise.operators import labels as L
from sendwise.operators import prepare
from sendwise.operators.profile import frequency_rank, value_counts
from sendwise.operators.quantiles import (
    approx_quantiles,
    bin_by_edges,
    exact_quantiles,
    quantile_edges,
    quantile_value,
)
from sendwise.operators.ranking import first_share_flag, number_copies, sort_rank
from sendwise.plans.tables import contact_log, features_test, features_train, new_clients
from sendwise.sources.features import FEATURE_COLUMNS

DELAY_QS = (0.2, 0.25, 0.5, 0.75, 0.8)
FEATURE_PLOT_COLUMNS = ("x1", "x2", "x3", "open_min", "open_hour", "delay_min", "open_block", "is_fast", "n_messages")


def open_hour_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Training rows per open hour, ranked by frequency (ties by hour)."""
    counts = value_counts(features_train(spark, tables), "open_hour")
    return frequency_rank(counts, "open_hour").select("open_hour", "n", F.col("rank").cast("int"))


def block_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per day block in each split and their share of the split.

    The share's window runs over the aggregated (split, block) counts, a
    table of a few rows per split.
    """
    train = features_train(spark, tables).select(F.lit("train").alias("split"), "open_block")
    test = features_test(spark, tables).select(F.lit("test").alias("split"), "open_block")
    counts = train.unionByName(test).groupBy("split", "open_block").agg(F.count(F.lit(1)).alias("n"))
    per_split = Window.partitionBy("split")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(per_split))


def delay_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Exact interpolated quantiles of the training delay."""
    return exact_quantiles(features_train(spark, tables), "delay_min", DELAY_QS)


def approx_delay_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch-based delay quantiles with rank error at most 1% of the rows."""
    return approx_quantiles(features_train(spark, tables), "delay_min", DELAY_QS, accuracy=10_000)


def client_fast_share(spark: SparkSession, tables: str) -> DataFrame:
    return L.fast_share(features_train(spark, tables))


def fast_block_crosstab(spark: SparkSession, tables: str) -> DataFrame:
    return L.block_crosstab(features_train(spark, tables))


def fast_block_spread(spark: SparkSession, tables: str) -> DataFrame:
    return L.distinct_fast_blocks(features_train(spark, tables))


def count_clients(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct clients, fast responders and rows per split."""
    train = L.client_counts(features_train(spark, tables)).select(F.lit("train").alias("split"), "*")
    test = L.client_counts(features_test(spark, tables)).select(F.lit("test").alias("split"), "*")
    return train.unionByName(test)


def client_rows(spark: SparkSession, tables: str) -> DataFrame:
    return L.client_rows(features_train(spark, tables))


def morning_share(spark: SparkSession, tables: str) -> DataFrame:
    return L.morning_share(features_train(spark, tables))


def daytime_messages(spark: SparkSession, tables: str) -> DataFrame:
    return L.daytime(features_train(spark, tables))


def seasonal_cohort(spark: SparkSession, tables: str) -> DataFrame:
    """Daytime training messages of clients who are not fast responders."""
    return L.daytime(features_train(spark, tables)).where(F.col("is_fast") == 0)


def below_delay_quantile(spark: SparkSession, tables: str, q: float = 0.2) -> DataFrame:
    """Training rows whose delay is strictly below the exact ``q`` quantile."""
    train = features_train(spark, tables)
    cut = quantile_value(train, "delay_min", q)
    if cut is None:
        return train.limit(0)
    return train.where(F.col("delay_min") < F.lit(cut))


def x3_flag(spark: SparkSession, tables: str) -> DataFrame:
    """New clients flagged 1 when their category is level 0 or 3."""
    return new_clients(spark, tables).select("client_id", level_flag("x3").alias("x3_flag"))


def _x2_median(train: DataFrame) -> float | None:
    return quantile_value(train, "x2", 0.5)


def segment_column(train: DataFrame):
    """``2 * (x2 above its message-grain median) + is_fast``."""
    median = _x2_median(train)
    upper = F.when(F.col("x2") > F.lit(median), 1).otherwise(0) if median is not None else F.lit(0)
    return (2 * upper + F.col("is_fast")).cast("int")


def x2_fast_segment(spark: SparkSession, tables: str) -> DataFrame:
    train = features_train(spark, tables)
    return train.select("client_id", segment_column(train).alias("segment")).distinct()


def delay_density(spark: SparkSession, tables: str) -> DataFrame:
    return D.density_histogram(features_train(spark, tables), "delay_min")


def open_hour_density(spark: SparkSession, tables: str) -> DataFrame:
    return D.density_histogram(features_train(spark, tables), "open_hour", bins=24)


def sent_time_density(spark: SparkSession, tables: str) -> DataFrame:
    """Unit-area histogram of send minutes over every kept message of the log."""
    clients = prepare.client_messages(contact_log(spark, tables))
    sends = clients.select(F.inline("messages")).select("sent_min")
    return D.density_histogram(sends, "sent_min")


def feature_histograms(spark: SparkSession, tables: str) -> DataFrame:
    """Equal-width histograms of the log's client features and message count."""
    log = contact_log(spark, tables, with_ids=False)
    return D.histogram(log, ["x1", "x2", "x3", "m"], {"x1": 10, "x2": 10, "x3": 10, "m": 15})


def delay_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return D.empty_values(features_train(spark, tables), "delay_min")


def fast_delay_bar_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Empty bars in the histogram of the fastest fifth of delays, and whether binning alone explains them."""
    return D.empty_bars(below_delay_quantile(spark, tables), "delay_min")


def hour_by_messages_box(spark: SparkSession, tables: str) -> DataFrame:
    return D.box_stats(features_train(spark, tables), "open_hour", ["n_messages"])


def delay_by_block_box(spark: SparkSession, tables: str) -> DataFrame:
    return D.box_stats(features_train(spark, tables), "delay_min", ["open_block"])


def same_day_delay_by_block_box(spark: SparkSession, tables: str) -> DataFrame:
    rows = prepare.same_day_delays(contact_log(spark, tables))
    return D.box_stats(rows, "same_day_delay", ["open_block"])


def x2_bins(train: DataFrame, q: int = 4, exact: bool = True) -> DataFrame:
    """Distinct x2 values with their right-closed equal-frequency bin."""
    edges = quantile_edges(train, "x2", q, exact=exact)
    return train.select("x2").distinct().select("x2", bin_by_edges(F.col("x2"), edges).cast("int").alias("x2_bin"))


def x2_quantile_bins(spark: SparkSession, tables: str, q: int = 4) -> DataFrame:
    return x2_bins(features_train(spark, tables), q, exact=True)


def approx_x2_quantile_bins(spark: SparkSession, tables: str, q: int = 4) -> DataFrame:
    return x2_bins(features_train(spark, tables), q, exact=False)


def hour_by_x2_quartile_box(spark: SparkSession, tables: str) -> DataFrame:
    """Open-hour box numbers within each exact x2 quartile bin."""
    train = features_train(spark, tables)
    edges = quantile_edges(train, "x2", 4)
    binned = train.withColumn("x2_bin", bin_by_edges(F.col("x2"), edges).cast("int"))
    return D.box_stats(binned, "open_hour", ["x2_bin"])


def open_hour_kde_by_segment(spark: SparkSession, tables: str) -> DataFrame:
    train = features_train(spark, tables)
    seg = train.withColumn("segment", segment_column(train))
    return D.grouped_kde(seg, "open_hour", ["segment"], grid=100)


def feature_pair_density(spark: SparkSession, tables: str) -> DataFrame:
    return D.pair_density(features_train(spark, tables), ["x1", "x2", "open_hour"], ["is_fast"], bins=20)


def compare_split_histograms(spark: SparkSession, tables: str) -> DataFrame:
    splits = {"train": features_train(spark, tables), "test": features_test(spark, tables)}
    return D.compare_splits(splits, FEATURE_PLOT_COLUMNS, bins=10)


def holdout_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Test rows whose client never appears in training (an anti join).

    Training ids are made distinct first (combined on each task), so a client
    with very many rows is one row on the join's key side.
    """
    train_ids = features_train(spark, tables).select("client_id").distinct()
    return features_test(spark, tables).join(train_ids, "client_id", "left_anti").select(*FEATURE_COLUMNS)


def split_leakage_check(spark: SparkSession, tables: str) -> DataFrame:
    """Clients present in both splits, and the test rows they hold."""
    train_ids = features_train(spark, tables).select("client_id").distinct()
    test = features_test(spark, tables)
    shared_rows = test.join(train_ids, "client_id", "left_semi")
    return shared_rows.agg(
        F.count_distinct("client_id").alias("shared_clients"), F.count(F.lit(1)).alias("shared_test_rows")
    )


def sort_by_open_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Every training row with its rank by open hour, ties by the other columns."""
    train = features_train(spark, tables)
    order = ["open_hour"] + [c for c in FEATURE_COLUMNS if c != "open_hour"]
    return sort_rank(train, order).select("rank", *FEATURE_COLUMNS)


def standardize_features(spark: SparkSession, tables: str) -> DataFrame:
    """Population z-scores of the new clients' features; constants give 0."""
    from sendwise.operators.transforms import standardize

    return standardize(new_clients(spark, tables), ["x1", "x2", "x3"], keep=["client_id"])


def daytime_sample(train: DataFrame, fraction: float = 0.05, seed: int = 33) -> DataFrame:
    """Exactly ``round(fraction * N)`` daytime rows (halves to even), seeded.

    The draw depends on a row's content and its number among equal rows (``_copy``, kept in the
    result), so a moved or re-partitioned table gives the same sample.
    """
    day = L.daytime(train)
    size = round(fraction * day.count())
    rows = number_copies(day)
    return rows.where(first_share_flag(rows, ["_content", "_copy"], size, seed, salt="sample")).drop("_content")


def sample_messages(spark: SparkSession, tables: str) -> DataFrame:
    return daytime_sample(features_train(spark, tables)).select(*FEATURE_COLUMNS)


def parallel_profile(spark: SparkSession, tables: str) -> DataFrame:
    """The daytime sample with x1, x2 standardised within it, ranked by open hour."""
    from sendwise.operators.transforms import standardize

    sample = daytime_sample(features_train(spark, tables))
    scaled = standardize(sample, ["x1", "x2"], keep=sample.columns)
    first = ["open_hour", "client_id", "slot"]
    ranked = sort_rank(scaled, first + [c for c in sample.columns if c not in first])
    return ranked.select("rank", "client_id", "slot", "open_hour", "x1", "x2", "z_x1", "z_x2")


def client_feature_density(spark: SparkSession, tables: str) -> DataFrame:
    """Density curves of x1 and x2 for each x3 level over all clients of the log."""
    from sendwise.operators.densities import grouped_densities

    return grouped_densities(contact_log(spark, tables, with_ids=False), ["x1", "x2"], "x3")
