"""Profiling aggregates against pandas and NumPy on the same rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesframe.operators import profiling as P
from salesframe.plans import churn_profile as C
from salesframe.sources.store import read_subscribers


@pytest.fixture(scope="module")
def accounts(spark, sf001):
    return read_subscribers(spark, sf001)


@pytest.fixture(scope="module")
def pdf(accounts):
    return accounts.dropDuplicates().toPandas()


def test_describe_numeric_matches_pandas(accounts, pdf):
    got = {r["column_name"]: r for r in P.describe_numeric(accounts.dropDuplicates(),
                                                            P.numeric_columns(accounts)).collect()}
    for col in P.numeric_columns(accounts):
        s = pdf[col].dropna().astype(float)
        r = got[col]
        assert r["n"] == len(s)
        assert r["mean"] == pytest.approx(s.mean())
        assert r["stddev"] == pytest.approx(s.std(ddof=1))
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert r[name] == pytest.approx(s.quantile(q, interpolation="linear")), (col, name)


def test_exact_quartiles_small_case(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x int")
    got = {r["q"]: r["value"] for r in P.exact_quantiles(df, ["x"], (0.25, 0.5, 0.75)).collect()}
    assert got == {0.25: 1.75, 0.5: 2.5, 0.75: 4.75}


def test_describe_categorical_matches_pandas(accounts, pdf):
    cols = P.text_columns(accounts)
    got = {r["column_name"]: r for r in P.describe_categorical(accounts.dropDuplicates(), cols).collect()}
    for col in cols:
        s = pdf[col].dropna()
        counts = s.value_counts()
        top_count = counts.max()
        top = min(v for v, c in counts.items() if c == top_count)
        assert (got[col]["n"], got[col]["distinct_values"], got[col]["top"], got[col]["freq"]) == (
            len(s), s.nunique(), top, top_count)


def test_histogram_edges_and_counts(spark):
    values = [0.0, 0.1, 1.0, 2.0, 2.9, 3.0] + [None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = P.histogram(df, "v", 3).orderBy("bin").collect()
    assert [r["accounts"] for r in rows] == [2, 1, 3]
    assert rows[0]["lower"] == 0.0 and rows[2]["upper"] == 3.0
    const = P.histogram(spark.createDataFrame([(5.0,), (5.0,)], "v double"), "v", 30).collect()
    assert len(const) == 30 and sum(r["accounts"] for r in const) == 2


def test_histogram_matches_numpy(accounts, pdf):
    got = [r["accounts"] for r in P.histogram(accounts.dropDuplicates(), "monthly_charges", 30).orderBy("bin").collect()]
    want, _ = np.histogram(pdf["monthly_charges"].dropna(), bins=30)
    assert got == list(want)


def test_kde_matches_numpy(spark):
    rng = np.random.default_rng(1)
    data = [("a", float(x)) for x in rng.normal(50, 10, 300)] + [("b", float(x)) for x in rng.normal(80, 5, 200)] \
        + [("c", 1.0), ("c", 1.0)]
    df = spark.createDataFrame(data, "g string, v double")
    got = P.kde_by_group(df, "v", "g", 50).toPandas()
    assert set(got["g"]) == {"a", "b"}
    for g in ("a", "b"):
        x = np.array([v for k, v in data if k == g])
        h = x.std(ddof=1) * len(x) ** -0.2
        grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 50)
        dens = np.exp(-((grid[:, None] - x[None, :]) ** 2) / (2 * h * h)).sum(1) / (len(x) * h * math.sqrt(2 * math.pi))
        part = got[got["g"] == g].sort_values("point")
        assert np.allclose(part["x"], grid) and np.allclose(part["density"], dens)
        assert np.trapezoid(part["density"], part["x"]) == pytest.approx(1.0, abs=1e-3)


def test_correlation_matches_numpy_and_handles_constant(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=200)
    b = a * 0.5 + rng.normal(size=200)
    rows = [(float(x), float(y) if i % 10 else None, 1.0) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r[0], r[1]): r[2] for r in P.correlation_matrix(df, ["a", "b", "c"]).collect()}
    mask = np.array([i % 10 != 0 for i in range(200)])
    assert got[("a", "b")] == pytest.approx(np.corrcoef(a[mask], b[mask])[0, 1])
    assert got[("a", "b")] == got[("b", "a")] and got[("a", "a")] == 1.0
    assert got[("a", "c")] is None and got[("c", "c")] is None and len(got) == 9


def test_categorical_levels_codes(spark):
    df = spark.createDataFrame([("b", "x"), ("a ", "x"), ("A", None), ("b", "y")], "p string, q string")
    got = sorted(tuple(r) for r in P.categorical_levels(df, ["p", "q"]).collect())
    assert got == [("p", "A", 0), ("p", "a ", 1), ("p", "b", 2), ("q", "x", 0), ("q", "y", 1)]


def test_churn_clean_label_and_imputation(spark, accounts):
    clean = C.clean_churn_table(accounts)
    assert clean.count() == accounts.dropDuplicates().count()
    assert dict(clean.dtypes)["total_charges"] == "double" and "ChurnBinary" in clean.columns
    bad = clean.filter((F.col("churn_label") == "yes") & F.col("ChurnBinary").isNotNull()).count()
    assert bad == 0
    assert clean.filter(F.col("total_charges").isNull() & F.col("monthly_charges").isNotNull()
                        & F.col("tenure_months").isNotNull()).count() == 0


def test_label_branches(spark):
    numeric = C.normalize_label(spark.createDataFrame([(1,), (0,)], "Churn_Value int"))
    assert sorted((r["Churn"], r["ChurnBinary"]) for r in numeric.collect()) == [("0", 0), ("1", 1)]
    binary_text = C.normalize_label(spark.createDataFrame([("1.0",), (" 0",), (None,)], "churn string"))
    got = sorted((r["Churn"] or "", -1 if r["ChurnBinary"] is None else r["ChurnBinary"])
                 for r in binary_text.collect())
    assert got == [("", -1), ("No", 0), ("Yes", 1)]
    none = spark.createDataFrame([("x",)], "other string")
    assert C.normalize_label(none).columns == ["other"]


def test_approx_quartiles_rank_error(spark, sf001):
    from salesframe.sources.store import read_store
    items = read_store(spark, sf001).items
    got = P.approx_quartiles(items, ["quantity", "unit_price"]).collect()
    pdf = items.select("quantity", "unit_price").toPandas()
    for r in got:
        s = np.sort(pdf[r["column_name"]].dropna().astype(float).to_numpy())
        n = len(s)
        positions = np.nonzero(s == r["value"])[0] + 1
        assert np.min(np.abs(positions - r["quantile"] * n)) <= 0.01 * n


def test_correlations_of_200_columns_equal_numpy(spark):
    random = np.random.default_rng(4)
    values = random.standard_normal((300, 200)) + 1000 * random.standard_normal(200)
    values[:, 7] = 0.1  # constant
    values[random.random(values.shape) < 0.2] = np.nan
    names = [f"it's `{i}`" for i in range(200)]
    rows = spark.createDataFrame([tuple(None if np.isnan(x) else float(x) for x in row) for row in values],
                                 ", ".join(f"`{n.replace('`', '``')}` double" for n in names))
    found = {(r.column_a, r.column_b): r.correlation for r in P.correlation_matrix(rows, names).collect()}
    assert len(found) == 200 * 200
    for a, b in [(0, 0), (0, 1), (1, 0), (198, 3), (7, 7), (7, 8), (8, 7)]:
        both = ~np.isnan(values[:, a]) & ~np.isnan(values[:, b])
        want = None if 7 in (a, b) else np.corrcoef(values[both, a], values[both, b])[0, 1]
        assert found[names[a], names[b]] == (None if want is None else pytest.approx(want, abs=1e-9))


@pytest.mark.parametrize("size", [1, 2, 5, 50_000])
def test_quantiles_equal_numpy(spark, size):
    random = np.random.default_rng(size)
    values = np.column_stack([random.standard_normal(size), random.integers(0, 5, size), np.zeros(size)])
    rows = spark.createDataFrame(values.tolist(), "a double, `b``'s` double, c double").withColumn("none", F.lit(None).cast("double"))
    found = {(r.column_name, r.q): r.value for r in P.exact_quantiles(rows, rows.columns, (0.0, 0.25, 0.5, 0.999, 1.0)).collect()}
    want = {(name, q): pytest.approx(np.quantile(values[:, i], q)) for i, name in enumerate(["a", "b`'s", "c"]) for q in (0.0, 0.25, 0.5, 0.999, 1.0)}
    assert found == want
