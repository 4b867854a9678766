"""Comparing a Spark result with an expected pandas frame."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if pd.isna(v) if not isinstance(v, (list, tuple, dict)) else False:
        return None
    return v


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key, rel=1e-9, abs_tol=1e-9, check_names=True):
    """Same columns (in order), same rows by key, values equal up to float tolerance."""
    key = [key] if isinstance(key, str) else list(key)
    if check_names:
        assert list(actual.columns) == list(expected.columns), (
            set(actual.columns) ^ set(expected.columns),
            list(actual.columns)[:10],
        )
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.sort_values(key).reset_index(drop=True)
    e = expected[list(actual.columns)].sort_values(key).reset_index(drop=True)
    bad = []
    for col in actual.columns:
        for i, (x, y) in enumerate(zip(a[col].tolist(), e[col].tolist())):
            x, y = _norm(x), _norm(y)
            if x is None or y is None:
                if not (x is None and y is None):
                    bad.append((col, a.loc[i, key[0]], x, y))
                continue
            if isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    bad.append((col, a.loc[i, key[0]], x, y))
            elif x != y:
                bad.append((col, a.loc[i, key[0]], x, y))
    assert not bad, bad[:10]
