"""Locating and loading the stored tables of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sendwise.sources.contact_log import read_contact_log
from sendwise.sources.features import read_features


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def contact_log(spark: SparkSession, tables: str, with_ids: bool = True) -> DataFrame:
    """The wide log; with ``with_ids`` each row gets its file-order client id."""
    return read_contact_log(spark, table_path(tables, "contact_log"), with_ids=with_ids)


def features_train(spark: SparkSession, tables: str) -> DataFrame:
    return read_features(spark, table_path(tables, "features_train"))


def features_test(spark: SparkSession, tables: str) -> DataFrame:
    return read_features(spark, table_path(tables, "features_test"))


def new_clients(spark: SparkSession, tables: str) -> DataFrame:
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("client_id", T.LongType()),
            T.StructField("x1", T.DoubleType()),
            T.StructField("x2", T.DoubleType()),
            T.StructField("x3", T.IntegerType()),
        ]
    )
    return spark.read.schema(schema).parquet(table_path(tables, "new_clients"))
