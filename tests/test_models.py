"""Laws of the bag splits, the model scores and the importance tables."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from lendscope.plans.features import model_matrix
from lendscope.sources.tables import read_table, read_tables


def made_up_rows(n=1500, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 6))
    y = (rng.random(n) < 1 / (1 + np.exp(-2 * x[:, 0] * (x[:, 1] > 0)))).astype(float)
    return x, y, rng.random(n) < 0.8


def roc_auc_of_pairs(score, label):
    apart = score[label == 1][:, None] - score[label == 0]
    return float(((apart > 0) + 0.5 * (apart == 0)).mean())


def test_baseline_matrix_laws(spark, small_dir):
    from lendscope.plans.applications import baseline_matrix

    t = read_tables(spark, small_dir, ("application_train", "application_test"))
    matrix = baseline_matrix(t["application_train"], t["application_test"]).cache()
    feats = [c for c in matrix.columns if c not in ("SK_ID_CURR", "TARGET")]
    assert all(dict(matrix.dtypes)[c] == "double" for c in feats)
    for c in ("DAYS_EMPLOYED_ANOM", "DAYS_BIRTH", "NAME_CONTRACT_TYPE", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "EXT_SOURCE_1"):
        assert c in feats
    train = matrix.where("TARGET IS NOT NULL")
    bounds = train.agg(*[F.min(f"`{c}`").alias(f"lo{i}") for i, c in enumerate(feats)], *[F.max(f"`{c}`").alias(f"hi{i}") for i, c in enumerate(feats)]).collect()[0]
    for i, _ in enumerate(feats):
        assert 0.0 <= bounds[f"lo{i}"] and bounds[f"hi{i}"] <= 1.0
    assert matrix.select(*[F.count_if(F.col(f"`{c}`").isNull()) for c in feats]).collect()[0] == tuple([0] * len(feats))
    assert matrix.count() == t["application_train"].count() + t["application_test"].count()


@pytest.fixture(scope="module")
def large_dir():
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
