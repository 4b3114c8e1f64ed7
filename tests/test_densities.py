"""Binned densities against the exact sum over all values."""

import numpy as np
import pytest

from sendwise.operators.densities import grouped_densities
from sendwise.plans.analysis import client_feature_density


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_curves_are_within_one_percent_of_the_exact_density(spark, data_dir, which):
    got = client_feature_density(spark, f"{data_dir}/{which}").toPandas().sort_values(["feature", "x3", "point"])
    log = spark.read.parquet(f"{data_dir}/{which}/contact_log.parquet").select("x1", "x2", "x3").toPandas().dropna(subset="x3")
    assert len(got) == 200 * log.x3.nunique()
    for (feature, level), curve in got.groupby(["feature", "x3"]):
        x = np.linspace(log[feature].min(), log[feature].max(), 100)
        assert np.allclose(curve.x, x)
        v = log.loc[log.x3 == level, feature].dropna().to_numpy()
        h = v.std(ddof=1) * len(v) ** -0.2
        exact = np.exp(-(((x[:, None] - v) / h) ** 2) / 2).sum(axis=1) / (len(v) * h * np.sqrt(2 * np.pi))
        assert np.abs(curve.density.to_numpy() - exact).max() <= 0.01 * exact.max()


def test_levels_without_a_bandwidth(spark):
    rows = [(0, 1.0), (0, 2.0), (0, 4.0), (1, 3.0), (2, None), (3, 2.0), (3, 2.0), (None, 9.0)]
    got = grouped_densities(spark.createDataFrame(rows, "level int, v double"), ["v"], "level", points=4).toPandas()
    assert len(got) == 16 and got.x.max() == 4.0
    assert got[got.level == 0].density.notna().all() and got[got.level != 0].density.isna().all()
