"""Table profiles: types, non-null and null counts, value frequencies, range checks.

Each profile is one aggregation pass with partial aggregation on every task;
the per-column results are turned into rows with ``stack``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _stack(columns: list[str], names: str) -> Column:
    """Turn the one-row aggregate ``_v0.._vN`` into one row per named column."""
    args = ", ".join(f"'{c}', `_v{i}`" for i, c in enumerate(columns))
    return F.expr(f"stack({len(columns)}, {args}) as ({names})")


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, type name, non-null count and total row count."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs = [F.count(F.col(f"`{c}`")).alias(f"_v{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(F.count(F.lit(1)).alias("total_rows"), *aggs)
    rows = counts.select("total_rows", _stack(df.columns, "column, non_null"))
    type_map = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))])
    return rows.select(
        "column",
        type_map[F.col("column")].alias("data_type"),
        F.col("non_null").cast("bigint").alias("non_null"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
    )


def null_columns(df: DataFrame) -> DataFrame:
    """Columns holding at least one null, with their null counts."""
    aggs = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_v{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(*aggs)
    return (
        counts.select(_stack(df.columns, "column, nulls"))
        .where(F.col("nulls") > 0)
        .select("column", F.col("nulls").cast("bigint").alias("nulls"))
    )


def value_counts(df: DataFrame, col: str, count_col: str = "n") -> DataFrame:
    """Frequency of each value of ``col``."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))


def frequency_rank(counts: DataFrame, col: str, count_col: str = "n", rank_col: str = "rank") -> DataFrame:
    """Rank values by count descending, ties by value ascending.

    The window has no partition key, so it is meant for frequency tables whose
    size is bounded by the value domain (such as hours or blocks), never for
    row-level data.
    """
    w = Window.orderBy(F.col(count_col).desc(), F.col(col).asc())
    return counts.withColumn(rank_col, F.row_number().over(w))


def range_violations(df: DataFrame, col: str, lo: int = 0, hi: int = 1440) -> DataFrame:
    """Counts of values below ``lo``, at or above ``hi``, and nulls."""
    c = F.col(col)
    return df.agg(
        F.count_if(c < lo).alias("below"),
        F.count_if(c >= hi).alias("above"),
        F.count_if(c.isNull()).alias("missing"),
    )
