"""Stored scoring models: a scoring run fits nothing, and scores don't depend on the batch."""

from __future__ import annotations

import os
import tempfile

import pytest
from lendscope.plans import ablation
from lendscope.plans.features import model_matrix
from lendscope.sources.tables import read_tables


@pytest.fixture(scope="module")
def large():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_ablation_laws(spark, large):
    tables = read_tables(spark, large)
    matrix = model_matrix(tables)
    rows = {r["left_out"]: r for r in ablation.feature_source_ablation(spark, matrix, trees=20).collect()}
    everything = rows.pop("none")
    assert set(rows) == {"application", "bureau", "previous_application", "installments_payments", "credit_card_balance", "pos_cash_balance"}
    assert everything["feature_count"] == len(matrix.columns) - 2
    assert sum(everything["feature_count"] - r["feature_count"] for r in rows.values()) == everything["feature_count"]
    assert everything["auc"] >= 0.62 and everything["auc_loss"] == 0
    assert all(r["auc_loss"] == pytest.approx(everything["auc"] - r["auc"]) for r in rows.values())
