"""Client splits and the preparation of the train and test feature tables.

The split is by client and happens before reshaping: exactly
``floor(fraction * N)`` log rows go to training, chosen by a seeded draw on the
client id, the same on any partitioning. Negative open hours are dropped from
training only and the fast-responder label is computed within each split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwise.operators import prepare
from sendwise.operators.ranking import first_share_flag, hash_rank
from sendwise.plans.tables import contact_log, features_test, features_train
from sendwise.session import scratch_path
from sendwise.sources.features import FEATURE_COLUMNS, read_feature_csv, write_feature_csv

TRAIN_FRACTION = 0.7
SEED = 33


def train_size(n: int, fraction: float = TRAIN_FRACTION) -> int:
    """``floor(fraction * n)`` in double precision (90 clients give 62)."""
    return int(math.floor(fraction * n))


def shuffle_clients(spark: SparkSession, tables: str, seed: int = SEED) -> DataFrame:
    """A seeded permutation of all clients as ranks 1..N."""
    ids = contact_log(spark, tables).select("client_id")
    return hash_rank(ids, ["client_id"], seed, "rank", salt="shuffle")


def split_column(log: DataFrame, fraction: float = TRAIN_FRACTION, seed: int = SEED) -> Column:
    """'train' for exactly ``floor(fraction * N)`` clients of ``log``, else 'test'."""
    n = log.count()
    chosen = first_share_flag(log.select("client_id"), ["client_id"], train_size(n, fraction), seed, salt="split")
    return F.when(chosen, F.lit("train")).otherwise(F.lit("test"))


def split_clients(spark: SparkSession, tables: str, fraction: float = TRAIN_FRACTION, seed: int = SEED) -> DataFrame:
    log = contact_log(spark, tables)
    return log.select("client_id", split_column(log, fraction, seed).alias("split"))


def feature_splits(log: DataFrame, fraction: float = TRAIN_FRACTION, seed: int = SEED, clean_test: bool = False) -> DataFrame:
    """Tagged message features of both splits from a log with client ids.

    With ``clean_test=False`` (the default, as in the original analysis)
    negative open hours stay in the test split, in block 0.
    """
    tagged = log.withColumn("split", split_column(log, fraction, seed))
    drop = F.lit(True) if clean_test else (F.col("split") == "train")
    clients = prepare.client_messages(tagged, drop_negative=drop, extra=["split"])
    return prepare.unnest_messages(clients, extra=["split"])


def write_splits(tagged: DataFrame, output: str) -> dict[str, str]:
    """Write each split as headered CSV without an index column; return the paths."""
    paths = {}
    for name in ("train", "test"):
        path = f"{output}/features_{name}"
        write_feature_csv(tagged.where(F.col("split") == name), path)
        paths[name] = path
    return paths


def read_splits(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read written splits back with the declared schema, tagged by split."""
    out = None
    for name, path in paths.items():
        part = read_feature_csv(spark, path).select(F.lit(name).alias("split"), *FEATURE_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def assert_no_leakage(train: DataFrame, test: DataFrame) -> None:
    """Raise if any client id is in both tables."""
    train_ids = train.select("client_id").distinct()
    test_ids = test.select("client_id").distinct()
    shared = train_ids.join(test_ids, "client_id", "left_semi").limit(1).count()
    if shared:
        raise AssertionError("a client is in both the training and the test split")


def prepare_feature_splits(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Prepare, check and write both feature tables; return them as written.

    ``output`` defaults to a fresh folder below the checkpoint root.
    """
    tagged = feature_splits(contact_log(spark, tables))
    paths = write_splits(tagged, output or scratch_path(spark, "feature-splits"))
    written = read_splits(spark, paths)
    assert_no_leakage(written.where(F.col("split") == "train"), written.where(F.col("split") == "test"))
    return written


def feature_splits_round_trip(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the stored feature tables as CSV, read them back typed, check counts."""
    base = output or scratch_path(spark, "round-trip")
    sources = {"train": features_train(spark, tables), "test": features_test(spark, tables)}
    paths = {}
    for name, df in sources.items():
        paths[name] = f"{base}/features_{name}"
        write_feature_csv(df, paths[name])
    back = read_splits(spark, paths)
    counts = {r["split"]: r["n"] for r in back.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    for name, df in sources.items():
        if counts.get(name, 0) != df.count():
            raise AssertionError(f"row count of the {name} table changed in the round trip")
    return back
