"""Statistics agree with NumPy and pandas at several partition counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyspark.operators import stats

SETTINGS = dict(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def _long(spark, values, partitions=3, subject="s"):
    df = spark.createDataFrame([(float(v),) if v is not None else (None,) for v in values],
                               "v double").repartition(partitions)
    return stats.long_values(df, {subject: "v"})


def test_quartiles_of_one_two_three_ten(spark):
    q = {r["p"]: r["q"] for r in
         stats.exact_quantiles(stats.value_counts(_long(spark, [1, 2, 3, 10]))).collect()}
    assert q == {0.25: 1.75, 0.5: 2.5, 0.75: 4.75}


@settings(**SETTINGS)
@given(values=st.lists(st.integers(-50, 50), min_size=1, max_size=80),
       partitions=st.sampled_from([1, 3, 7]))
def test_quantiles_match_numpy(spark, values, partitions):
    counts = stats.value_counts(_long(spark, values, partitions))
    got = {r["p"]: r["q"] for r in stats.exact_quantiles(counts, (0.1, 0.25, 0.5, 0.9)).collect()}
    for p, q in got.items():
        assert q == pytest.approx(float(np.quantile(values, p)), abs=1e-9)


@settings(**SETTINGS)
@given(values=st.lists(st.integers(-30, 300), min_size=1, max_size=80),
       bins=st.sampled_from([3, 10, 30]), partitions=st.sampled_from([1, 4]))
def test_histogram_matches_numpy(spark, values, bins, partitions):
    out = stats.histogram(stats.value_counts(_long(spark, values, partitions)), bins)
    rows = out.orderBy("bin").collect()
    counts, edges = np.histogram(values, bins=bins)
    assert [r["count"] for r in rows] == counts.tolist()
    assert [r["lower"] for r in rows] == pytest.approx(edges[:-1].tolist())
    assert rows[-1]["upper"] == pytest.approx(edges[-1])


def test_histogram_integer_range_edge_case(spark):
    values = list(range(63))
    rows = stats.histogram(stats.value_counts(_long(spark, values)), 30).orderBy("bin").collect()
    assert [r["count"] for r in rows] == np.histogram(values, bins=30)[0].tolist()


def test_describe_matches_pandas(spark):
    values = [3, 1, 4, 1, 5, 9, 2, 6, None, 5]
    d = stats.describe(_long(spark, values)).first()
    s = pd.Series([v for v in values if v is not None], dtype=float)
    assert d["count"] == s.count()
    assert d["mean"] == pytest.approx(s.mean())
    assert d["std"] == pytest.approx(s.std())
    assert (d["q25"], d["q50"], d["q75"]) == pytest.approx(
        (s.quantile(0.25), s.quantile(0.5), s.quantile(0.75)))


def test_std_of_one_value_is_null(spark):
    assert stats.describe(_long(spark, [4])).first()["std"] is None


def test_fences_whiskers_and_outliers(spark):
    values = [10, 20, 20, 30, 200]
    box = stats.fence_summary(stats.value_counts(_long(spark, values))).first()
    assert (box["q1"], box["q3"], box["lower"], box["upper"]) == (20.0, 30.0, 5.0, 45.0)
    assert (box["low_whisker"], box["high_whisker"], box["outliers"]) == (10.0, 30.0, 1)


def test_value_on_a_fence_is_not_an_outlier(spark):
    long = _long(spark, [0, 10, 10, 10, 25])
    fences = stats.iqr_fences(stats.value_counts(long))
    f = fences.first()
    assert f["upper"] == 10.0
    got = sorted(r["value"] for r in stats.outlier_rows(long, fences).collect())
    assert got == [0.0, 25.0]


def _frame(spark, columns, partitions=3):
    pdf = pd.DataFrame(columns)
    return spark.createDataFrame(pdf).repartition(partitions), pdf


@settings(**SETTINGS)
@given(xs=st.lists(st.integers(0, 20), min_size=3, max_size=40),
       partitions=st.sampled_from([1, 7]))
def test_correlations_match_pandas(spark, xs, partitions):
    ys = [(x * 3) % 11 for x in xs]
    df, pdf = _frame(spark, {"x": [float(v) for v in xs], "y": [float(v) for v in ys]},
                     partitions)
    for method, fn in (("pearson", stats.pearson_matrix), ("spearman", stats.spearman_matrix)):
        got = {(r["col_x"], r["col_y"]): r["r"] for r in fn(df, ["x", "y"]).collect()}
        want = pdf.corr(method=method)
        for (a, b), r in got.items():
            constant = pdf[a].nunique() < 2 or pdf[b].nunique() < 2
            if constant:
                assert r is None
            else:
                assert r == pytest.approx(float(want.loc[a, b]), abs=1e-9)


def test_constant_column_gives_null_not_noise(spark):
    df, _ = _frame(spark, {"x": [float(v) for v in range(1000)], "c": [7.0] * 1000}, 7)
    got = {(r["col_x"], r["col_y"]): r["r"] for r in stats.pearson_matrix(df, ["x", "c"]).collect()}
    assert got[("x", "c")] is None and got[("c", "c")] is None and got[("x", "x")] == 1.0
    sp = {(r["col_x"], r["col_y"]): r["r"] for r in stats.spearman_matrix(df, ["x", "c"]).collect()}
    assert sp[("x", "c")] is None


def test_correlation_uses_pairwise_complete_rows(spark):
    df, pdf = _frame(spark, {"a": [1.0, 2.0, None, 4.0, 5.0], "b": [2.0, None, 1.0, 8.0, 9.0]})
    got = {(r["col_x"], r["col_y"]): r["r"] for r in stats.pearson_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] == pytest.approx(pdf.corr().loc["a", "b"])
    sp = {(r["col_x"], r["col_y"]): r["r"] for r in stats.spearman_matrix(df, ["a", "b"]).collect()}
    assert sp[("a", "b")] == pytest.approx(pdf.corr(method="spearman").loc["a", "b"])


def test_fewer_than_two_rows_gives_null(spark):
    df, _ = _frame(spark, {"a": [1.0], "b": [2.0]})
    assert all(r["r"] is None for r in stats.pearson_matrix(df, ["a", "b"]).collect())
    assert all(r["r"] is None for r in stats.spearman_matrix(df, ["a", "b"]).collect())


def test_frame_profile(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b")], "n bigint, s string")
    got = {r["column_name"]: (r["data_type"], r["non_null"], r["rows"])
           for r in stats.frame_profile(df).collect()}
    assert got == {"n": ("bigint", 1, 2), "s": ("string", 2, 2)}
