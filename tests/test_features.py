"""Per-applicant feature rollups checked against SQL over the raw tables."""

from __future__ import annotations

import re
from pathlib import Path

import pandas as pd
import pytest

from compare import assert_frames_match
from lendscope.plans import features
from lendscope.sources.tables import read_table, read_tables

SQL_DIR = Path(features.__file__).parent / "sql"


def sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


@pytest.mark.parametrize(
    "name,build,key",
    [
        ("bureau_balance_features", lambda t: features.bureau_balance_features(t["bureau_balance"]), "SK_ID_BUREAU"),
        ("bureau_features", lambda t: features.bureau_features(t["bureau"], t["bureau_balance"]), "SK_ID_CURR"),
        ("installment_features", lambda t: features.installment_features(t["installments_payments"]), "SK_ID_CURR"),
    ],
)
def test_feature_rollup_matches_sql(spark, small_dir, duck_small, name, build, key):
    tables = read_tables(spark, small_dir)
    got = build(tables).toPandas()
    want = duck_small.execute(sql(name)).df()
    assert_frames_match(got, want, key)


def test_bureau_aggregates_are_not_kept_for_each_credit(spark, tiny_dir):
    tables = read_tables(spark, tiny_dir, ("bureau", "bureau_balance"))
    plan = features.bureau_features(tables["bureau"], tables["bureau_balance"])._jdf.queryExecution().executedPlan().toString()
    by_credit = re.findall(r"Aggregate\(keys=\[SK_ID_CURR#\w+, [^\]]*\], functions=\[(.*)", plan)
    assert by_credit and all(functions.startswith("]") for functions in by_credit)
