"""Joins on the client key.

Every join here is an equi-join on ``client_id``. Key sides that are used
only for membership are made distinct first, so a client with very many rows
is a single row on that side and cannot skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_activity(clients: DataFrame, activity: DataFrame, key: str = "client_id") -> DataFrame:
    """1:1 inner join of the client feature table and the activity table."""
    return clients.join(activity, key, "inner")


def attach_by_client(left: DataFrame, right: DataFrame, key: str = "client_id") -> DataFrame:
    """Left join: every left row keeps its place, with the right columns or nulls."""
    return left.join(right, key, "left")


def flag_members(df: DataFrame, members: DataFrame, name: str, keys: Sequence[str] = ("client_id",)) -> DataFrame:
    """Add ``name`` = 1 for rows whose keys occur in ``members``, else 0; row count unchanged."""
    marked = members.select(*keys).distinct().withColumn(name, F.lit(1))
    return df.join(marked, list(keys), "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def holdout_rows(df: DataFrame, train: DataFrame, key: str = "client_id") -> DataFrame:
    """Rows of ``df`` whose key never occurs in ``train``."""
    return df.join(train.select(key).distinct(), key, "left_anti")


def split_overlap(train: DataFrame, test: DataFrame, key: str = "client_id") -> int:
    """Number of distinct keys present in both tables (0 when the split is clean)."""
    return train.select(key).distinct().join(test.select(key).distinct(), key, "left_semi").count()
