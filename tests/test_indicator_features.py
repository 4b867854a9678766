"""Rollups whose indicator columns depend on the data, checked against a
direct pandas computation over the raw rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
import pandas as pd
import pytest

from compare import assert_frames_match
from lendscope.plans import features
from lendscope.sources.tables import read_table

PANDAS_FUNCS = {
    "MIN": lambda s: s.min(),
    "MAX": lambda s: s.max(),
    "MEAN": lambda s: s.mean(),
    "SUM": lambda s: s.sum(min_count=0),
    "VAR": lambda s: s.var(ddof=1),
    "SIZE": lambda s: len(s),
    "NUNIQUE": lambda s: s.nunique(),
}


def expected(rows: pd.DataFrame, spec, prefix: str, vocab_cols, funcs) -> pd.DataFrame:
    rows = rows[rows["SK_ID_CURR"].notna()]
    out = {}
    for key, group in rows.groupby("SK_ID_CURR"):
        rec = {"SK_ID_CURR": key}
        for col, fs in spec:
            for f in fs:
                rec[f"{prefix}{col}_{f}"] = PANDAS_FUNCS[f](group[col])
        for col in vocab_cols:
            for v in sorted(rows[col].dropna().unique()):
                hit = (group[col] == v).astype(int)
                for f in funcs:
                    rec[f"{prefix}{col}_{v}_{f}"] = hit.mean() if f == "MEAN" else hit.sum()
        out[key] = rec
    return pd.DataFrame(list(out.values()))


def as_pandas(df):
    frame = df.toPandas()
    return frame.replace([np.inf, -np.inf], np.nan)


def test_previous_application_features(spark, small_dir):
    prev = read_table(spark, small_dir, "previous_application")
    rows = as_pandas(features.previous_rows(prev))
    strings = [f.name for f in prev.schema.fields if f.dataType.simpleString() == "string"]
    want = expected(rows, features.PREVIOUS_SPEC, "PREV_", strings, ("MEAN",))
    got = features.previous_application_features(prev).toPandas()
    assert_frames_match(got, want, "SK_ID_CURR", rel=1e-9, abs_tol=1e-9)


def test_credit_card_features(spark, small_dir):
    cards = read_table(spark, small_dir, "credit_card_balance")
    rows = as_pandas(features.credit_card_rows(cards))
    want = expected(rows, features.CREDIT_CARD_SPEC, "CREDIT_", ["NAME_CONTRACT_STATUS"], ("MEAN",))
    got = features.credit_card_features(cards).toPandas()
    assert "CREDIT_DRAWING_LIMIT_RATIO_MEAN" not in got.columns
    assert_frames_match(got, want, "SK_ID_CURR", rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pos_cash_features(spark, scale):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    pos = read_table(spark, folder, "pos_cash_balance")
    rows = as_pandas(pos)
    want = expected(rows, features.POS_CASH_SPEC, "PCB_", ["NAME_CONTRACT_STATUS"], ("MEAN", "SUM"))
    got = features.pos_cash_features(pos).toPandas()
    assert (got["PCB_CNT_INSTALMENT_SIZE"] == got["PCB_MONTHS_BALANCE_SIZE"]).all()
    assert_frames_match(got, want, "SK_ID_CURR", rel=1e-9, abs_tol=1e-9)


def test_model_matrix_keeps_every_application(spark, small_dir):
    from lendscope.sources.tables import read_tables

    tables = read_tables(spark, small_dir)
    matrix = features.model_matrix(tables)
    apps = tables["application_train"].unionByName(tables["application_test"], allowMissingColumns=True)
    kept = apps.where("CODE_GENDER IS NULL OR CODE_GENDER <> 'XNA'").count()
    assert matrix.count() == kept
    assert matrix.select("SK_ID_CURR").distinct().count() == kept
    assert len(matrix.columns) == len(set(c.lower() for c in matrix.columns))


def test_csv_round_trip_is_lossless(spark, small_dir):
    from lendscope.sources.tables import read_tables

    got = features.run_bureau_features_csv_round_trip(spark, small_dir)
    t = read_tables(spark, small_dir, ("bureau", "bureau_balance"))
    want = features.bureau_features(t["bureau"], t["bureau_balance"])
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in want.schema]
    assert_frames_match(got.toPandas(), want.toPandas(), "SK_ID_CURR", rel=1e-12, abs_tol=0)


def test_exploratory_matrix_joins_its_pieces(spark, small_dir):
    from lendscope.plans import exploratory
    from lendscope.sources.tables import read_tables

    tables = read_tables(spark, small_dir)
    matrix = exploratory.exploratory_matrix(tables).cache()
    train = tables["application_train"]
    assert matrix.count() == train.count()
    assert matrix.select("SK_ID_CURR").distinct().count() == train.count()
    cols = matrix.columns
    assert len(cols) == len({c.lower() for c in cols})
    for name in ("LOAN_INCOME_RATIO", "ANNUITY LENGTH", "PREV_APP_COUNT", "AMT_ANNUITY_PAVG", "NAME_CONTRACT_STATUS",
                 "NAME_CONTRACT_STATUS_CCAVG", "MONTHS_BALANCE_B_B", "NAME_CONTRACT_STATUS_CAVG", "SK_ID_CURR_CNT_INSTALL"):
        assert name in cols
    # A joined piece keeps its values: the bureau-credit means arrive unchanged.
    means = exploratory.numeric_means(tables["bureau"]).select("SK_ID_CURR", F.col("DAYS_CREDIT").alias("want"))
    joined = matrix.select("SK_ID_CURR", "DAYS_CREDIT").join(means, "SK_ID_CURR")
    assert joined.where(~F.col("DAYS_CREDIT").eqNullSafe(F.col("want"))).count() == 0
    assert not any(c.startswith("SK_ID_PREV") or c.startswith("SK_ID_BUREAU") for c in cols)


def test_schema_profile_laws(spark, small_dir):
    from lendscope.plans import profiles

    train = read_table(spark, small_dir, "application_train")
    prof = profiles.schema_profile(train).toPandas()
    assert list(prof["column_name"]) == train.columns or set(prof["column_name"]) == set(train.columns)
    assert prof.set_index("column_name").loc["SK_ID_CURR", "non_missing"] == train.count()
    per_type = prof.groupby("data_type")["type_column_count"].first()
    assert per_type.sum() == len(train.columns)
    assert set(prof["data_type"]) == {"bigint", "int", "double", "string"}


def test_previous_features_are_not_kept_for_each_loan(spark, small_dir):
    prev = read_table(spark, small_dir, "previous_application")
    plan = features.previous_application_features(prev, {})._jdf.queryExecution().sparkPlan().toString()
    means = [line for line in plan.splitlines() if "Aggregate" in line and "avg(" in line]
    assert means and not any("SK_ID_PREV" in line.partition("functions=")[0] for line in means)
