"""Fitted column transforms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def standardize(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), prefix: str = "z_") -> DataFrame:
    """Z-scores with the population deviation (divide by n) over non-null values.

    The means and deviations are one aggregate row; nulls stay null and a
    constant column scales to 0.
    """
    stats = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols],
    ).first()
    out = []
    for c in cols:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        v = F.col(c).cast("double")
        if mean is None:
            z = F.lit(None).cast("double")
        elif not sd:
            z = F.when(v.isNotNull(), F.lit(0.0))
        else:
            z = (v - F.lit(mean)) / F.lit(sd)
        out.append(z.alias(f"{prefix}{c}"))
    return df.select(*keep, *out)
