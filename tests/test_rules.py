"""Small hand-built inputs for the rules the jobs must follow.

Every table here is made up for the test; odd rows (NULLs, repeats, ties,
zero denominators) are included on purpose.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendscope.functions.columns import nan_to_null
from lendscope.operators.aggregates import aggregate_by_key, latest_columns, recency_weighted_columns
from lendscope.operators.statistics import (
    corrected_moments,
    correlations_with,
    equal_width_histogram,
    exact_quantiles,
    gaussian_kde,
    roc_auc,
    unpivot,
)
from lendscope.plans import exploratory, profiles
from lendscope.plans.applications import label_encode_strings, monomials, training_medians_and_ranges
from lendscope.plans.features import bureau_balance_features, previous_rows


def test_recency_weighted_mean_example(spark):
    df = spark.createDataFrame(
        [(1, -1, 10.0), (1, -2, 40.0), (2, -1, 5.0), (2, 0, 7.0), (3, -1, None), (3, -3, 9.0), (4, -2, 8.0), (4, -2, 8.0)],
        "SK_ID_CURR long, MONTHS_BALANCE int, x double",
    )
    got = {r["SK_ID_CURR"]: r["x"] for r in aggregate_by_key(df, "SK_ID_CURR", recency_weighted_columns(["x"])).collect()}
    assert got[1] == pytest.approx(20.0)
    assert got[2] is None  # month 0 has no weight
    assert got[3] is None  # a missing value blanks the mean
    assert got[4] == pytest.approx(8.0)  # repeated rows count each time


def test_mode_ties_go_to_smallest_code(spark):
    df = spark.createDataFrame(
        [(1, 10, "b"), (1, 11, "a"), (1, 12, "b"), (1, 13, "a"), (2, 14, None), (2, 15, None), (2, 16, "a")],
        "SK_ID_CURR long, SK_ID_PREV long, S string",
    )
    codes = {r["value"]: r["code"] for r in label_encode_strings(df).collect()}
    assert codes == {"NULL": 0, "a": 1, "b": 2}
    got = {r["SK_ID_CURR"]: r["S"] for r in exploratory.category_modes(df).collect()}
    assert got == {1: "1", 2: "0"}  # NULL can win


def test_latest_strings_break_ties_by_text_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, -2, "Z"), (1, -1, None), (1, -1, "B"), (1, -1, "A "), (2, -5, None)],
        "SK_ID_CURR long, MONTHS_BALANCE int, S string",
    )
    got = {r["SK_ID_CURR"]: r["S"] for r in aggregate_by_key(df, "SK_ID_CURR", latest_columns("MONTHS_BALANCE", ["S"])).collect()}
    assert got == {1: "A ", 2: None}


def test_status_shares_keep_unknown_rows_in_denominator(spark):
    df = spark.createDataFrame(
        [(7, 0, "C"), (7, -1, "1"), (7, -2, None), (7, -2, None), (7, -3, "c")],
        "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string",
    )
    row = bureau_balance_features(df).collect()[0]
    assert row["STATUS_C"] == pytest.approx(0.2)
    assert row["STATUS_1"] == pytest.approx(0.2)
    assert row["MONTHS_BALANCE_SIZE"] == 5
    assert row["MONTHS_BALANCE_MIN"] == -3


def test_ratios_never_divide_by_zero(spark):
    df = spark.createDataFrame(
        [(1, 1, 0.0, 0.0, None, 5.0, 365243.0), (2, 1, 10.0, 4.0, 2.0, None, -3.0)],
        "SK_ID_PREV long, SK_ID_CURR long, AMT_APPLICATION double, AMT_CREDIT double, AMT_ANNUITY double, "
        "AMT_DOWN_PAYMENT double, DAYS_FIRST_DRAWING double",
    )
    df = df.withColumns({c: F.lit(None).cast("double") for c in ("DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION", "DAYS_LAST_DUE", "DAYS_TERMINATION")})
    rows = {r["SK_ID_PREV"]: r for r in previous_rows(df).collect()}
    assert rows[1]["APPLICATION_CREDIT_RATIO"] is None
    assert rows[1]["DOWN_PAYMENT_TO_CREDIT"] is None
    assert rows[1]["DAYS_FIRST_DRAWING"] is None
    assert rows[2]["APPLICATION_CREDIT_RATIO"] == pytest.approx(2.5)
    assert rows[2]["CREDIT_TO_ANNUITY_RATIO"] == pytest.approx(2.0)
    assert rows[2]["APPLICATION_CREDIT_DIFF"] == pytest.approx(6.0)


def test_median_interpolates(spark):
    df = spark.createDataFrame([(1, 0, 1.0), (2, 0, 2.0), (3, 0, 3.0), (4, 1, 10.0), (5, 1, None)], "SK_ID_CURR long, TARGET int, x double")
    row = training_medians_and_ranges(df).collect()[0]
    assert (row["median"], row["min"], row["max"]) == (2.5, 1.0, 10.0)


def test_exact_quantiles_match_numpy_with_repeats(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.normal(size=301), 1).tolist() + [None, None]
    df = spark.createDataFrame([("c", v) for v in values], "column_name string, value double")
    got = exact_quantiles(df, ["column_name"], {"q1": 0.1, "q5": 0.5, "q9": 0.97}).collect()[0]
    arr = np.array([v for v in values if v is not None])
    for name, p in (("q1", 0.1), ("q5", 0.5), ("q9", 0.97)):
        assert got[name] == pytest.approx(float(np.quantile(arr, p)), abs=1e-12)


@pytest.mark.parametrize("kind", ["skewed", "constant", "two values", "repeated"])
def test_exact_quantiles_of_many_values(spark, kind):
    rng = np.random.default_rng(11)
    values = {
        "skewed": rng.lognormal(sigma=3, size=60_001),
        "constant": np.full(50_000, 7.25),
        "two values": (rng.random(50_000) < 0.25) * 1.5,
        "repeated": np.round(rng.normal(size=50_000), 2),
    }[kind]
    df = spark.createDataFrame(pd.DataFrame({"column_name": "c", "value": values})).repartition(6)
    probs = {"q0": 0.0, "q1": 0.25, "q2": 0.5, "q3": 0.75, "q4": 0.9999, "q5": 1.0}
    got = exact_quantiles(df, ["column_name"], probs).collect()[0]
    for name, p in probs.items():
        assert got[name] == pytest.approx(float(np.quantile(values, p)), rel=1e-12)


def test_empty_table_has_a_row_per_column(spark):
    df = spark.createDataFrame([], "a int, b double, c string")
    got = sorted(profiles.missing_counts(df).collect())
    assert [tuple(r) for r in got] == [("a", 0, 0, 0), ("b", 0, 0, 0), ("c", 0, 0, 0)]


def test_correlations_match_numpy(spark):
    rng = np.random.default_rng(2)
    frame = pd.DataFrame({"y": rng.integers(0, 2, 5000).astype(float), "far": 1e9 + rng.normal(size=5000), "flat": 0.1, "none": np.nan})
    frame["near"] = frame["y"] + rng.normal(size=5000)
    frame.loc[::7, "near"] = np.nan
    names = ["far", "flat", "none", "near"]
    df = nan_to_null(spark.createDataFrame(frame).repartition(5))
    got = {r["column_name"]: (r["n"], r["r"]) for r in correlations_with(df, names, "y").collect()}
    assert got["flat"] == (5000, None) and got["none"] == (0, None)
    for name in ("far", "near"):
        n, r = got[name]
        assert n == frame[name].notna().sum() and r == pytest.approx(frame[name].corr(frame["y"]), rel=1e-6)


def test_auc_with_an_extreme_score(spark):
    rng = np.random.default_rng(4)
    score = np.append(rng.normal(size=20_000), 1e12)
    label = (rng.random(20_001) < 1 / (1 + np.exp(1 - score))).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"g": "g", "score": score, "label": label}))
    ranks = pd.Series(score).rank()
    n = label.sum()
    want = (ranks[label == 1].sum() - n * (n + 1) / 2) / (n * (len(label) - n))
    assert roc_auc(df, ["g"]).collect()[0]["auc"] == pytest.approx(want, abs=1e-12)
    assert roc_auc(df, ["g"], approximate_bins=400).collect()[0]["auc"] == pytest.approx(want, abs=0.005)


def test_shape_moments_example(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 2.0), ("x", 3.0), ("x", 10.0), ("k", 4.0), ("k", 4.0), ("k", 4.0), ("k", 4.0)], "column_name string, value double")
    got = {r["column_name"]: r for r in corrected_moments(df, ["column_name"]).collect()}
    assert got["x"]["skewness"] == pytest.approx(1.763633, abs=1e-6)
    assert got["x"]["kurtosis"] == pytest.approx(3.228, abs=1e-3)
    assert got["k"]["skewness"] == 0.0 and got["k"]["kurtosis"] == 0.0


def test_pairwise_correlation_example(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (None, 9.0), (4.0, 4.0), (7.0, None)], "a double, b double")
    full = {(r["col_a"], r["col_b"]): r for r in profiles.correlation_matrix(df, ["a", "b"]).collect()}
    assert full[("a", "b")]["r"] == pytest.approx(0.928571, abs=1e-6)
    assert full[("a", "b")]["n"] == 3
    strict = {(r["col_a"], r["col_b"]): r["r"] for r in profiles.correlation_matrix(df, ["a", "b"], strict=True).collect()}
    assert strict[("a", "b")] is None


def test_auc_example_and_brute_force(spark):
    df = spark.createDataFrame([("g", 0.1, 0), ("g", 0.5, 0), ("g", 0.5, 1), ("g", 0.9, 1)], "g string, score double, label int")
    assert roc_auc(df, ["g"]).collect()[0]["auc"] == pytest.approx(0.875)
    rng = np.random.default_rng(5)
    s = np.round(rng.normal(size=400), 1)
    y = (rng.random(400) < 1 / (1 + np.exp(-s))).astype(int)
    rows = [("g", float(a), int(b)) for a, b in zip(s, y)]
    got = roc_auc(spark.createDataFrame(rows, "g string, score double, label int"), ["g"], buckets=7).collect()[0]["auc"]
    pos, neg = s[y == 1], s[y == 0]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert got == pytest.approx(brute, abs=1e-12)
    approx = roc_auc(spark.createDataFrame(rows, "g string, score double, label int"), ["g"], approximate_bins=20000).collect()[0]["auc"]
    assert abs(approx - brute) <= 0.005


def test_age_brackets_are_right_closed(spark):
    ages = [20, 25, 25.1, 70, 71]
    df = spark.createDataFrame([(int(-a * 365), i % 2) for i, a in enumerate(ages)], "DAYS_BIRTH int, TARGET int")
    got = {r["bin"]: r["applicants"] for r in profiles.age_bin_default_rate(df).collect()}
    assert got[1] == 1 and got[2] == 1 and got[10] == 1
    assert sum(got.values()) == 3 and len(got) == 10


def test_histogram_keeps_empty_bins_and_maximum(spark):
    df = spark.createDataFrame([("c", v) for v in (0.0, 0.0, 1.0, 10.0, None)], "column_name string, value double")
    rows = sorted(equal_width_histogram(df, ["column_name"], 5).collect(), key=lambda r: r["bin"])
    assert [r["count"] for r in rows] == [3, 0, 0, 0, 1]
    assert rows[-1]["hi"] == 10.0
    const = spark.createDataFrame([("c", 3.0), ("c", 3.0)], "column_name string, value double")
    rows = sorted(equal_width_histogram(const, ["column_name"], 2).collect(), key=lambda r: r["bin"])
    assert rows[0]["lo"] == 2.5 and rows[-1]["hi"] == 3.5 and sum(r["count"] for r in rows) == 2


def test_kde_matches_direct_sum(spark):
    rng = np.random.default_rng(9)
    x = np.round(rng.normal(size=120), 2)
    df = spark.createDataFrame([("c", float(v)) for v in x] + [("c", None), ("one", 1.0)], "column_name string, value double")
    got = sorted(gaussian_kde(df, ["column_name"], points=10).collect(), key=lambda r: r["point"])
    assert {r["column_name"] for r in got} == {"c"}
    n, s = len(x), x.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 10)
    want = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert [r["x"] for r in got] == pytest.approx(grid.tolist(), rel=1e-12)
    assert [r["density"] for r in got] == pytest.approx(want.tolist(), rel=1e-9)


def test_monomials_count_and_names():
    terms = monomials(["A", "B", "C", "D"], 3)
    assert len(terms) == 35
    names = [n for n, _ in terms]
    assert names[:6] == ["ONE", "A", "B", "C", "D", "A_POW2"]
    assert "A_POW2__D" in names and "D_POW3" in names and "A__B__C" in names


def test_unpivot_keeps_every_row(spark):
    df = spark.createDataFrame([(1, None, 2.0), (2, 3, None)], "k long, a int, b double")
    assert unpivot(df, ["a", "b"], keep=["k"]).count() == 4


def test_first_rows_by_id_are_exact_every_time(spark, tmp_path):
    from lendscope.operators.relational import first_rows

    path = str(tmp_path / "ids")
    spark.range(0, 900_000, 3, 8).selectExpr("id * 7919 % 900001 AS k").write.parquet(path)
    want = sorted(i * 7919 % 900001 for i in range(0, 900_000, 3))[:100_001]
    for _ in range(3):
        assert sorted(r["k"] for r in first_rows(spark.read.parquet(path), "k", 100_001).collect()) == want
    assert first_rows(spark.range(5), "id", 100).count() == 5
    assert first_rows(spark.range(0), "id", 100).count() == 0


def test_kde_pairs_match_direct_sum(spark):
    from lendscope.operators.statistics import gaussian_kde_pairs

    rng = np.random.default_rng(11)
    n = 60
    data = rng.normal(size=(n, 3))
    labels = (rng.random(n) < 0.4).astype(int)
    rows = [(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(data, labels)]
    rows.append((None, 1.0, 1.0, 0))  # incomplete rows are left out
    df = spark.createDataFrame(rows, "a double, b double, c double, TARGET int").repartition(3)
    got = {(r["col_a"], r["col_b"], r["TARGET"], r["i"], r["j"]): r for r in gaussian_kde_pairs(df, ["a", "b", "c"], "TARGET", points=5).collect()}
    assert len(got) == 3 * 2 * 25
    for t in (0, 1):
        sub = data[labels == t]
        m = len(sub)
        for ia, ib in ((0, 1), (0, 2), (1, 2)):
            x, y = sub[:, ia], sub[:, ib]
            hx, hy = x.std(ddof=1) * m ** (-1 / 6), y.std(ddof=1) * m ** (-1 / 6)
            gx = np.linspace(x.min() - 3 * hx, x.max() + 3 * hx, 5)
            gy = np.linspace(y.min() - 3 * hy, y.max() + 3 * hy, 5)
            kx = np.exp(-0.5 * ((gx[:, None] - x[None, :]) / hx) ** 2)
            ky = np.exp(-0.5 * ((gy[:, None] - y[None, :]) / hy) ** 2)
            dens = kx @ ky.T / (m * hx * hy * 2 * math.pi)
            name_a, name_b = "abc"[ia], "abc"[ib]
            for i in range(5):
                for j in range(5):
                    r = got[(name_a, name_b, t, i, j)]
                    assert r["x_a"] == pytest.approx(gx[i], rel=1e-9, abs=1e-12)
                    assert r["density"] == pytest.approx(dens[i, j], rel=1e-9, abs=1e-15)


def test_density_histogram_has_unit_area(spark):
    rng = np.random.default_rng(2)
    rows = [(int(t), float(v), float(w)) for t, v, w in zip(rng.random(500) < 0.3, rng.lognormal(size=500), np.ones(500))]
    df = spark.createDataFrame(rows, "TARGET int, x double, k double")
    out = profiles.density_histogram(df, ["x", "k"]).toPandas()
    for (_, _), g in out.groupby(["cohort", "column_name"]):
        assert (g["density"] * (g["hi"] - g["lo"])).sum() == pytest.approx(1.0)
        assert list(g.sort_values("bin")["bin"]) == list(range(1, len(g) + 1)) and len(g) <= 50


def test_profiles_keep_columns_without_values(spark):
    from lendscope.operators.statistics import summary

    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("empty", None)], "column_name string, value double")
    rows = {r["column_name"]: r for r in summary(df, ["column_name"]).collect()}
    assert rows["empty"]["count"] == 0 and rows["empty"]["mean"] is None and rows["empty"]["p50"] is None
    assert rows["a"]["p50"] == 1.5
    approx = {r["column_name"]: r for r in summary(df, ["column_name"], approximate=True).collect()}
    assert approx["empty"]["count"] == 0
    moments = {r["column_name"]: r for r in corrected_moments(df, ["column_name"]).collect()}
    assert moments["empty"]["n"] == 0 and moments["empty"]["skewness"] is None


def test_approximate_profiles_keep_their_error_bounds(spark, small_dir):
    from lendscope.plans import applications
    from lendscope.sources.tables import read_table

    train = read_table(spark, small_dir, "application_train")
    approx = {r["column_name"]: r for r in profiles.describe_columns(train, approximate=True).collect()}
    medians = {r["column_name"]: r for r in applications.training_medians_and_ranges(train, approximate=True).collect()}
    pdf = train.toPandas()
    for column, row in approx.items():
        values = pdf[column].dropna().to_numpy(dtype=float)
        n = len(values)
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            v = row[name]
            assert v in set(values)
            assert (values < v).sum() <= (p + 0.01) * n and (values <= v).sum() >= (p - 0.01) * n
        if column in medians:
            m = medians[column]["median"]
            assert (values < m).sum() <= 0.51 * n and (values <= m).sum() >= 0.49 * n


def test_approximate_distinct_loans_error(spark, small_dir):
    from lendscope.sources.tables import read_table

    got = profiles.run_approximate_distinct_loans(spark, small_dir).toPandas().set_index("SK_ID_CURR")
    pdf = read_table(spark, small_dir, "installments_payments").toPandas()
    exact = pdf.groupby("SK_ID_CURR")["SK_ID_PREV"].nunique()
    rows = pdf.groupby("SK_ID_CURR").size()
    assert (got["exact_rows"] == rows.reindex(got.index)).all()
    err = (got["distinct_loans"] - exact.reindex(got.index)).abs()
    assert (err <= np.maximum(1, 0.1 * exact.reindex(got.index))).all()
    assert (err / exact.reindex(got.index)).mean() <= 0.05


def test_histogram_by_label_matches_numpy(spark, small_dir):
    from lendscope.sources.tables import read_table

    train = read_table(spark, small_dir, "application_train")
    got = profiles.histogram_by_label(train).toPandas()
    pdf = train.toPandas()
    ratio = (pdf["AMT_CREDIT"] / pdf["AMT_ANNUITY"].where(pdf["AMT_ANNUITY"] != 0)).astype(float)
    ok = ratio.notna()
    edges = np.linspace(ratio[ok].min(), ratio[ok].max(), 21)
    sub = got[got["column_name"] == "ANNUITY LENGTH"]
    assert len(sub) == 40
    for t in (0, 1):
        values = ratio[ok & (pdf["TARGET"] == t)].to_numpy()
        counts, _ = np.histogram(values, bins=edges)
        mine = sub[sub["TARGET"] == t].sort_values("bin")["count"].to_numpy()
        assert list(mine) == list(counts)


def test_codes_of_small_and_large_vocabularies(spark):
    from lendscope.operators.encoding import apply_codes, fit_vocabularies, sorted_codes

    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None), (4, "b")], "k long, s string")
    codes = sorted_codes(df, ["s"], null_text="NULL")
    assert {r["k"]: r["s"] for r in apply_codes(df, codes, ["s"], missing_code=None, null_text="NULL").collect()} == {1: 2, 2: 1, 3: 0, 4: 2}
    assert fit_vocabularies({"t": (df, ["s"])}, keep_nulls=True) == {"t": {"s": [None, "a", "b"]}}
    many = spark.range(30_000).selectExpr("id AS k", "lpad(id, 6, '0') AS s")
    coded = apply_codes(many, sorted_codes(many, ["s"]), ["s"])
    assert coded.where("k = s").count() == 30_000
    assert len(fit_vocabularies({"t": (many, ["s"])})["t"]["s"]) == 30_000


def checked_keys(child, parents):
    return profiles.key_validation(child, "k", parents)


@pytest.mark.parametrize("few", [500_000, 0])
def test_repeated_rows_compare_missing_and_odd_numbers(spark, monkeypatch, few):
    monkeypatch.setattr(profiles, "SHARED_HASHES", few)
    nan = float("nan")
    rows = [(1, None, 0.0, "a")] * 3 + [(1, None, -0.0, "a"), (1, 0.0, None, "a"), (2, nan, 1.0, None), (2, nan, 1.0, None)]
    rows += [(None, 1.0, 1.0, ""), (None, 1.0, 1.0, ""), (None, 1.0, 1.0, None), (3, 2.0, 2.0, "b")]
    child = spark.createDataFrame(rows, "k long, x double, y double, t string")
    parents = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    assert checked_keys(child, parents).collect() == [(11, 5, 1, 3)]
    assert checked_keys(child.limit(0), parents).collect() == [(0, 0, 0, 0)]
    assert checked_keys(child, parents.limit(0)).collect() == [(11, 5, 8, 3)]


def test_whole_rows_are_compared_only_if_their_hashes_are_shared(spark):
    child = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k long, t string")
    plan = checked_keys(child, child.select("k"))._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[k#\w+, t#\w+\].*\n.*Join LeftSemi, \(xxhash64\(k#\w+, t#\w+", plan)


def test_rows_are_counted_by_key_once(spark):
    child = spark.createDataFrame([(1, "a"), (2, "b")], "k long, t string")
    plan = checked_keys(child, child.select("k"))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Aggregate \[k#\w+\], \[.*count\(1\)", plan)) == 1


def test_many_shared_hashes_are_not_joined(spark, monkeypatch):
    monkeypatch.setattr(profiles, "SHARED_HASHES", 1)
    child = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "b")], "k long, t string")
    checked = checked_keys(child, child.select("k"))
    assert "LeftSemi" not in checked._jdf.queryExecution().optimizedPlan().toString()
    assert checked.collect() == [(4, 2, 0, 0)]
