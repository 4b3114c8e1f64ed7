"""Feature rows of clients that are exported again and again.

A store keeps what each batch of exports said, one row a client with its messages inside, so applying
a batch writes that batch alone and never rewrites the rest. Reading takes each client's latest
export: batches may come late, in any order, and more than once. ``merge_batches`` folds
the batches so far into one, so that reading does not slow down as they add up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendwise.functions.keyed_random import keyed_uniform
from sendwise.operators import prepare
from sendwise.plans.tables import table_path
from sendwise.session import scratch_path
from sendwise.sources.contact_log import CONTACT_LOG_SCHEMA
from sendwise.sources.features import FEATURE_COLUMNS

EXPORT_SCHEMA = T.StructType([T.StructField("client_id", T.LongType()), T.StructField("exported_at", T.TimestampNTZType()), *CONTACT_LOG_SCHEMA.fields])


def split_of(client: Column, train: float = 0.7, seed: int = 33) -> Column:
    """'train' or 'test' by a seeded draw for the client alone, so that it never changes."""
    return F.when(keyed_uniform(seed, "export-split", client) < train, "train").otherwise("test")


def latest(clients: DataFrame) -> DataFrame:
    """The row of each client's latest export; copies of it are one."""
    rest = [c for c in clients.columns if c != "client_id"]
    return clients.groupBy("client_id").agg(F.max_by(F.struct(*rest), "exported_at").alias("_row")).select("client_id", "_row.*")


def apply_exports(exports: DataFrame, store: str, batch: int) -> None:
    """Prepare a batch of exports and add it to the store.

    A client whose export yields no message is kept without messages, since that export replaces
    earlier ones. A batch that is applied again replaces itself.
    """
    clients = prepare.client_messages(exports, extra=["exported_at"])
    latest(clients).write.mode("overwrite").parquet(f"{store}/batch={batch}")


def merge_batches(spark: SparkSession, store: str, target: str) -> None:
    """Start a new store at ``target`` whose first batch holds what all batches of ``store`` come to."""
    latest(spark.read.parquet(store).drop("batch")).write.parquet(f"{target}/batch=0")


def current_features(spark: SparkSession, store: str) -> DataFrame:
    """The feature rows of every client's latest export, with the client's split."""
    clients = latest(spark.read.parquet(store).drop("batch"))
    return prepare.unnest_messages(clients).select(split_of(F.col("client_id")).alias("split"), *FEATURE_COLUMNS)


def refresh_feature_table(spark: SparkSession, tables: str, batches: int = 3, store: str | None = None) -> DataFrame:
    """Apply all stored exports in several batches and return the feature rows after the last.

    Exports are dealt over the batches by content, so old ones also arrive after newer ones.
    """
    store = store or scratch_path(spark, "exports")
    exports = spark.read.schema(EXPORT_SCHEMA).parquet(table_path(tables, "client_exports"))
    for batch in range(batches):
        apply_exports(exports.where(F.pmod(F.xxhash64("client_id", "exported_at"), F.lit(batches)) == batch), store, batch)
    return current_features(spark, store)
