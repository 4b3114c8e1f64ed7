"""Prepared message feature tables (one row per opened message).

Parquet is the working format; ``write_feature_csv`` / ``read_feature_csv``
give the headered comma-separated hand-off that analysts exchange, read back
with declared types rather than inferred ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("x1", T.DoubleType()),
        T.StructField("x2", T.DoubleType()),
        T.StructField("x3", T.IntegerType()),
        T.StructField("open_min", T.IntegerType()),
        T.StructField("open_hour", T.IntegerType()),
        T.StructField("delay_min", T.IntegerType()),
        T.StructField("open_block", T.IntegerType()),
        T.StructField("is_fast", T.IntegerType()),
        T.StructField("n_messages", T.IntegerType()),
        T.StructField("slot", T.IntegerType()),
    ]
)

FEATURE_COLUMNS = [f.name for f in FEATURE_SCHEMA.fields]


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet feature table with the declared schema."""
    return spark.read.schema(FEATURE_SCHEMA).parquet(path)


def write_feature_csv(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> None:
    """Write a feature table as headered CSV without an index column.

    As plain text, the table takes several times the room of the log it comes from; ``compression="gzip"`` avoids that.

    Doubles are written with Spark's shortest round-trip text, so reading back
    with ``read_feature_csv`` gives the same values bit for bit.
    """
    df.select(*FEATURE_COLUMNS).write.mode(mode).option("header", True).csv(path, compression=compression)


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered CSV feature table with the declared types, not inferred ones."""
    return spark.read.schema(FEATURE_SCHEMA).option("header", True).option("mode", "FAILFAST").csv(path)
