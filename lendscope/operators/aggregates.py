"""Grouped aggregations: named aggregate specs, weighted means, latest rows.

Every aggregate here is a declarative Spark aggregate, so Spark combines it on
the map side before the shuffle.  That keeps one very large group (a single
applicant holding a tenth of a table) from landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import qcol, safe_divide

# Aggregate functions of a spec, by the upper-case name used in output columns.
# SUM is 0 for a group with no value; VAR is the sample variance; SIZE counts
# rows, missing values included; NUNIQUE counts distinct non-missing values.
AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "MIN": F.min,
    "MAX": F.max,
    "MEAN": F.avg,
    "SUM": lambda c: F.coalesce(F.sum(c), F.lit(0)),
    "VAR": F.var_samp,
    "SIZE": lambda c: F.count(F.lit(1)),
    "NUNIQUE": F.count_distinct,
}

Spec = Sequence[tuple[str, Sequence[str]]]


def spec_columns(spec: Spec, prefix: str = "", casts: Mapping[str, str] | None = None) -> list[Column]:
    """Aggregate expressions named ``<prefix><column>_<FUNC>`` for a spec."""
    casts = casts or {}
    out = []
    for column, funcs in spec:
        for func in funcs:
            name = f"{prefix}{column}_{func}"
            expr = AGGREGATES[func](qcol(column))
            if name in casts:
                expr = expr.cast(casts[name])
            out.append(expr.alias(name))
    return out


def indicator_aggregates(
    vocabulary: Mapping[str, Sequence[str]], prefix: str, funcs: Sequence[str] = ("MEAN",)
) -> list[Column]:
    """Share (MEAN) and count (SUM) of a group's rows holding each category.

    Rows whose value is NULL, or any value outside the vocabulary, count as 0
    and stay in the denominator.
    """
    out = []
    for column, values in vocabulary.items():
        for value in values:
            hits = F.count_if(qcol(column).eqNullSafe(F.lit(value)))
            for func in funcs:
                expr = hits / F.count(F.lit(1)) if func == "MEAN" else hits
                out.append(expr.alias(f"{prefix}{column}_{value}_{func}"))
    return out


def aggregate_by_key(df: DataFrame, key: str, columns: Sequence[Column]) -> DataFrame:
    """One row per non-NULL key with the given aggregate expressions."""
    return df.where(qcol(key).isNotNull()).groupBy(qcol(key).alias(key)).agg(*columns)


def aggregate_wide(df: DataFrame, key: str, columns: Sequence[Column], distinct: Mapping[str, str]) -> DataFrame:
    """``aggregate_by_key`` for hundreds of aggregates, after the distinct counts of ``distinct``
    (result name to column).

    A row of aggregates is far larger than a row of ``df``.  The rows are therefore brought
    together by key in parts of bounded size first, so that a task holds few unfinished
    aggregates, and distinct values are counted apart, since together with them every aggregate
    would be kept for each value.  A key with very many rows is spread over several parts.
    """
    out = aggregate_by_key(df.hint("rebalance", key), key, columns)
    for name, column in reversed(distinct.items()):
        pairs = df.select(qcol(key), qcol(column).alias("_counted")).distinct()
        out = aggregate_by_key(pairs, key, [F.count("_counted").alias(name)]).join(out, key)
    return out


def aggregate_spec(
    df: DataFrame,
    key: str,
    spec: Spec,
    prefix: str = "",
    casts: Mapping[str, str] | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Apply a ``[(column, [FUNC, ...]), ...]`` spec per key."""
    return aggregate_by_key(df, key, spec_columns(spec, prefix, casts) + list(extra))


def mean_columns(columns: Iterable[str]) -> list[Column]:
    """Mean of each column, as DOUBLE, NULL when a group has no value."""
    return [F.avg(qcol(c)).cast("double").alias(c) for c in columns]


def recency_weighted_columns(columns: Iterable[str], month: str = "MONTHS_BALANCE") -> list[Column]:
    """Weighted mean of each column with weight ``-1 / month``.

    The mean is NULL for a group in which any row lacks the value or has month
    0 (whose weight is undefined), so a missing value is never silently
    dropped from the numerator while its weight stays in the denominator.
    """
    w = safe_divide(F.lit(-1.0), qcol(month))
    out = []
    for c in columns:
        wx = w * qcol(c).cast("double")
        complete = F.count(wx) == F.count(F.lit(1))
        out.append(F.when(complete, safe_divide(F.sum(wx), F.sum(w))).alias(c))
    return out


def latest_columns(month: str, columns: Sequence[str]) -> list[Column]:
    """Columns of a group's latest row.

    Among rows with the greatest ``month`` the row whose values are smallest,
    column by column with NULL last, wins, so the result does not depend on
    row order.  ``min`` over a struct is an ordinary aggregate, combined on the
    map side, so a key with very many rows costs no more than any other.
    """
    parts = [F.struct(qcol(c).isNull().alias("n"), qcol(c).alias("v")).alias(f"c{i}") for i, c in enumerate(columns)]
    best = F.min(F.struct(qcol(month).isNull().alias("m0"), (-qcol(month)).alias("m"), *parts))
    return [best[f"c{i}"]["v"].alias(c) for i, c in enumerate(columns)]


def row_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    return aggregate_by_key(df, key, [F.count(F.lit(1)).alias(name)])
