"""Scoring send times by how long a message would wait to be opened.

A client's wait is scored on its best observed open: the smallest, over its
messages, of ``open_min - (pred - slack)``, plus one day if negative. The
slack lets a message sent up to ``slack`` minutes before the predicted time
count as on time. Metrics are shares of clients, not of messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendwise.operators.ranking import ordered_positions

SLACK = 15


def wrapped_wait(pred: str, slack: float = SLACK) -> Column:
    """Minutes from sending at ``pred``, less the slack, to the open; the next day's open if that has passed."""
    d = F.col("open_min").cast("double") - (F.col(pred).cast("double") - F.lit(float(slack)))
    return F.when(d < 0, d + 1440.0).otherwise(d)


def client_wait(df: DataFrame, pred: str = "pred", slack: float = SLACK, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per client (within ``by`` groups) with ``wait_min``, a double."""
    return df.groupBy(*by, "client_id").agg(F.min(wrapped_wait(pred, slack)).alias("wait_min"))


def waits_by_hour(open_min: Column, slack: int = 0) -> list[Column]:
    """A message's wait for each send hour 0-23 taken as its predicted minute ``60 * hour``."""
    waits = [open_min - 60 * hour + F.lit(slack) for hour in range(24)]
    return [F.when(d < 0, d + 1440).otherwise(d) for d in waits]


def best_hour(waits: Column) -> Column:
    """Struct (wait, hour) of the smallest of 24 waits; ties go to the earlier hour."""
    return F.array_min(F.transform(waits, lambda w, hour: F.struct(w.alias("wait"), hour.alias("hour"))))


def wait_metrics(waits: DataFrame, by: tuple[str, ...] = (), *more: Column) -> DataFrame:
    """RMSE, mean wait ("mae") and percent of clients under 60, under 120, over 480 minutes, then ``more`` aggregates."""
    w = F.col("wait_min")
    return waits.groupBy(*by).agg(
        F.sqrt(F.avg(w * w)).alias("rmse"),
        F.avg(w).alias("mae"),
        (100.0 * F.avg((w < 60).cast("double"))).alias("pct_lt_60"),
        (100.0 * F.avg((w < 120).cast("double"))).alias("pct_lt_120"),
        (100.0 * F.avg((w > 480).cast("double"))).alias("pct_gt_480"),
        *more,
    )


def roc_auc(df: DataFrame, label: str, score: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Probability that a random positive outscores a random negative, ties half.

    Computed from a (score, positives, negatives) histogram: each score's
    positives beat the negatives at lower scores (running negative count from
    ``ordered_positions``) and tie with those at the same score. Null when a
    group lacks one class.
    """
    hist = df.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg")
    )
    positioned = ordered_positions(hist, [score], by=by, weight="_neg", before_col="_neg_below")
    wins = F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))
    sums = positioned.groupBy(*by).agg(
        F.sum(wins).alias("_wins"), F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n")
    )
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_wins") / (F.col("_p") * F.col("_n")))
    return sums.select(*by, auc.alias("auc"))


def accuracy(df: DataFrame, label: str, pred: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Share of rows whose prediction equals the label."""
    return df.groupBy(*by).agg(F.avg((F.col(label) == F.col(pred)).cast("double")).alias("accuracy"))
