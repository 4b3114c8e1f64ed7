"""Quantiles, bins, standardisation, histograms and densities on small made-up values."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sendwise.operators import distributions as D
from sendwise.operators.quantiles import approx_quantiles, bin_by_edges, exact_quantiles, quantile_edges
from sendwise.operators.transforms import standardize


def test_interpolated_quantile(spark):
    df = spark.createDataFrame([(v,) for v in (1, 2, 4, 8)], "v int")
    assert exact_quantiles(df, "v", [0.2]).first()["value"] == pytest.approx(1.6)


def test_grouped_quantiles_match_pandas(spark):
    import pandas as pd

    rows = [(g, v) for g in range(3) for v in range(g * 7, g * 7 + 11 + g) for _ in range(1 + v % 3)]
    df = spark.createDataFrame(rows, "g int, v int")
    got = {(r["g"], r["q"]): r["value"] for r in exact_quantiles(df, "v", [0.1, 0.5, 0.9], by=["g"]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    for g, part in pdf.groupby("g"):
        for q in (0.1, 0.5, 0.9):
            assert got[(g, q)] == pytest.approx(part["v"].quantile(q))


def test_right_closed_bins_merge_equal_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 5)], "x double")
    edges = quantile_edges(df, "x", 2)
    assert edges == [3.0]
    assert [r[0] for r in df.select(bin_by_edges(F.col("x"), edges)).orderBy("x").collect()] == [0, 0, 0, 1, 1]
    same = spark.createDataFrame([(1.0,)] * 8 + [(2.0,)], "x double")
    assert quantile_edges(same, "x", 4) == [1.0]


def test_population_standardisation(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 5)] + [(None,)], "x double")
    z = [r[0] for r in standardize(df, ["x"]).collect()]
    assert z[:5] == pytest.approx([(v - 3) / math.sqrt(2) for v in (1, 2, 3, 4, 5)])
    assert z[5] is None
    const = spark.createDataFrame([(7.0,), (7.0,)], "x double")
    assert [r[0] for r in standardize(const, ["x"]).collect()] == [0.0, 0.0]


def test_histogram_edges_and_maximum(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double")
    rows = D.histogram(df, ["v"], 2).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [1, 2]
    point = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = D.histogram(point, ["v"], 4).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [0, 0, 2, 0]
    assert rows[0]["lo"] == pytest.approx(2.5) and rows[-1]["hi"] == pytest.approx(3.5)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=500), min_size=2, max_size=60))
def test_density_integrates_to_one(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    rows = D.density_histogram(df, "v").collect()
    total = sum(r["density"] * (r["hi"] - r["lo"]) for r in rows)
    assert total == pytest.approx(1.0)
    assert sum(r["n"] for r in rows) == len(values)


def test_approx_quantiles_are_observed_values_within_one_percent(spark):
    values = [(i * 7919) % 1000 for i in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = approx_quantiles(df, "v", [0.2, 0.5, 0.8]).orderBy("q").collect()
    ordered = sorted(values)
    for r in got:
        assert int(r["value"]) in set(values)
        ranks = [i for i, v in enumerate(ordered) if v == r["value"]]
        assert min(abs(i - r["q"] * len(values)) for i in ranks) <= 0.01 * len(values) + 1


def test_box_whiskers(spark):
    vals = [1, 2, 3, 4, 5, 6, 7, 8, 100]
    df = spark.createDataFrame([(0, v) for v in vals], "g int, v int")
    r = D.box_stats(df, "v", ["g"]).first()
    assert (r["q1"], r["median"], r["q3"]) == (3.0, 5.0, 7.0)
    assert (r["whisker_lo"], r["whisker_hi"], r["n_outliers"]) == (1.0, 8.0, 1)


def test_empty_values(spark):
    df = spark.createDataFrame([(v,) for v in (3, 5, 5, 9)], "d int")
    assert sorted(r[0] for r in D.empty_values(df, "d").collect()) == [4, 6, 7, 8]
