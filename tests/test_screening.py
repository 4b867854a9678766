"""Drift, information value and correlation extremes, compared with direct computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendscope.operators.encoding import first_appearance_codes, sorted_codes
from lendscope.operators.relational import running_totals
from lendscope.plans import screening
from lendscope.sources.tables import read_tables


def applications(spark, folder):
    t = read_tables(spark, folder, ("application_train", "application_test"))
    return t["application_train"], t["application_test"]


def drift_of(a: pd.Series, b: pd.Series, text: bool):
    a, b = a.dropna(), b.dropna()
    if not len(a) or not len(b):
        return None
    if text:
        shares = a.value_counts(normalize=True).subtract(b.value_counts(normalize=True), fill_value=0)
        return shares.abs().sum() / 2
    values = np.union1d(a, b)
    upto = lambda x: np.searchsorted(np.sort(x), values, side="right") / len(x)
    return np.abs(upto(a) - upto(b)).max()


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_drift_equals_direct_shares(spark, request, scale):
    train, test = applications(spark, request.getfixturevalue(scale))
    a, b = train.toPandas(), test.toPandas()
    got = {r["column_name"]: r for r in screening.train_test_drift(train, test).collect()}
    swapped = {r["column_name"]: r["drift"] for r in screening.train_test_drift(test, train.drop("TARGET")).collect()}
    assert set(got) == set(b.columns) - {"SK_ID_CURR"}
    for c, r in got.items():
        text = dict(test.dtypes)[c] == "string"
        assert r["drift"] == pytest.approx(drift_of(a[c], b[c], text)) == swapped[c]
        assert (r["train_missing_share"], r["test_missing_share"]) == pytest.approx((a[c].isna().mean(), b[c].isna().mean()))
        assert r["unseen_values"] == (len(set(b[c].dropna()) - set(a[c].dropna())) if text else None)


def test_drift_of_odd_columns(spark):
    schema = "SK_ID_CURR long, same double, apart int, none double, t string, tied double"
    train = spark.createDataFrame([(1, 0.0, 1, None, "a", 1.0), (2, 5.0, 2, None, "a ", 1.0), (3, None, 2, None, None, 2.0)], schema)
    test = spark.createDataFrame([(4, -0.0, 3, 1.0, "A", 1.0), (5, 5.0, 4, None, "a", 2.0)], schema)
    got = {r["column_name"]: (r["drift"], r["unseen_values"]) for r in screening.train_test_drift(train, test).collect()}
    assert got == {"same": (0.0, None), "apart": (1.0, None), "none": (None, None), "t": (0.5, 1), "tied": (pytest.approx(1 / 6), None)}


@pytest.mark.parametrize("scale", ["small_dir", "odd_dir"])
def test_information_value_equals_direct_groups(spark, request, scale):
    train, _ = applications(spark, request.getfixturevalue(scale))
    frame = train.toPandas()
    rows = screening.information_value_ranking(train).collect()
    assert {r["column_name"] for r in rows} == set(frame.columns) - {"SK_ID_CURR", "TARGET"}
    assert [r["column_name"] for r in sorted(rows, key=lambda r: r["rank"])] == [
        r["column_name"] for r in sorted(rows, key=lambda r: (-round(r["information_value"], 9), r["column_name"]))
    ]
    for r in rows:
        values = frame[r["column_name"]]
        groups = values.astype(object).where(values.notna(), "missing group")
        if dict(train.dtypes)[r["column_name"]] != "string":
            present = np.sort(values.dropna().to_numpy(dtype=float))
            upto = np.searchsorted(present, values.dropna().to_numpy(dtype=float), side="right")
            groups[values.notna()] = -(-10 * upto // len(present))
        bad, good = (frame["TARGET"] == 1).groupby(groups).sum(), (frame["TARGET"] == 0).groupby(groups).sum()
        p, q = (bad + 0.5) / (bad.sum() + len(bad) / 2), (good + 0.5) / (good.sum() + len(bad) / 2)
        assert r["groups"] == len(bad)
        assert r["information_value"] == pytest.approx(((p - q) * np.log(p / q)).sum(), abs=1e-12)


def test_correlation_extremes(spark, small_dir):
    train, test = applications(spark, small_dir)
    rows = screening.target_correlation_extremes(train, test).toPandas()
    frame = screening.encoded_applications(train, test)[0].toPandas().astype(float)
    frame["DAYS_BIRTH"] *= -1
    r = frame.drop(columns="TARGET").corrwith(frame["TARGET"]).dropna()
    for side, sign in (("positive", -1), ("negative", 1)):
        want = sorted(r.items(), key=lambda x: (sign * round(x[1], 9), x[0]))[:15]
        got = rows[rows["side"] == side].sort_values("rank")
        assert got["rank"].tolist() == list(range(1, 16))
        assert got["feature"].tolist() == [name for name, _ in want]
        assert got["r"].tolist() == pytest.approx([value for _, value in want])


def test_running_totals_over_many_ranges(spark):
    n = 5000
    df = spark.range(n).select((F.col("id") % 2).alias("g"), (F.col("id") * 7919 % n).alias("x"))
    rows = running_totals(df, ["g"], "x", {"upto": F.col("x"), "place": F.lit(1)}).collect()
    assert len(rows) == n
    frame = pd.DataFrame(rows, columns=["g", "x", "upto", "place"]).sort_values(["g", "x"])
    assert (frame["upto"] == frame.groupby("g")["x"].cumsum()).all()
    assert (frame["place"] == frame.groupby("g").cumcount() + 1).all()


def test_codes_of_many_values_over_several_ranges(spark):
    n = 3000
    df = spark.range(n).select("id", F.concat(F.lit("v"), (F.col("id") * 7919 % n).cast("string")).alias("a"), F.when(F.col("id") % 3 > 0, F.lit("x")).alias("b"))
    values = [f"v{i * 7919 % n}" for i in range(n)]
    by_text = {r["value"]: r["code"] for r in sorted_codes(df, ["a", "b"]).where("column_name = 'a'").collect()}
    assert by_text == {v: i for i, v in enumerate(sorted(values))}
    by_row = {(r["column_name"], r["value"]): (r["code"], r["first_id"]) for r in first_appearance_codes(df, ["a", "b"], [], "id").collect()}
    assert by_row == {("b", "x"): (0, 1), **{("a", v): (i, i) for i, v in enumerate(values)}}
