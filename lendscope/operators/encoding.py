"""Category vocabularies and the encoders built on them.

Fitting is always a Spark aggregate (one pass over the table for all string
columns at once).  A vocabulary comes to the driver only when its values become
columns of the result; codes are looked up by joins, whatever their number.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import qcol
from lendscope.operators.relational import running_totals
from lendscope.sources.tables import store_table


def long_values(df: DataFrame, columns: Sequence[str], extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Unpivot columns to ``(column_name, value, *extra)`` rows, values as text."""
    extra = dict(extra or {})
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), qcol(c).cast("string").alias("value")) for c in columns]
    )
    kept = [e.alias(n) for n, e in extra.items()]
    return df.select(F.explode(pairs).alias("p"), *kept).select("p.column_name", "p.value", *extra)


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, row_count)`` for every non-NULL value, in one pass."""
    return (
        long_values(df, columns)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def collect_vocabulary(vocab: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Sorted values per column, for values that become columns of a result: a table
    can't have more of them than columns, so their number needs no other bound."""
    out: dict[str, list[str]] = {c: [] for c in columns}
    for r in vocab.select("column_name", "value").collect():
        out[r["column_name"]].append(r["value"])
    return {c: sorted(v) for c, v in out.items()}


def fit_vocabularies(
    frames: Mapping[str, tuple[DataFrame, Sequence[str]]], keep_nulls: bool = False
) -> dict[str, dict[str, list]]:
    """Vocabularies of several tables in one job: ``{tag: {column: values}}``.

    Values are sorted; with ``keep_nulls`` a NULL value is listed (first) when
    the column has one.
    """
    parts = []
    for tag, (df, columns) in frames.items():
        if columns:
            parts.append(long_values(df, columns).withColumn("tag", F.lit(tag)))
    out: dict[str, dict[str, list]] = {tag: {c: [] for c in cols} for tag, (_, cols) in frames.items()}
    if not parts:
        return out
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    if not keep_nulls:
        union = union.where(F.col("value").isNotNull())
    for r in union.select("tag", "column_name", "value").distinct().collect():
        out[r["tag"]][r["column_name"]].append(r["value"])
    return {
        tag: {c: sorted(v, key=lambda x: (x is not None, x or "")) for c, v in cols.items()} for tag, cols in out.items()
    }


def _numbered(values: DataFrame, order: str) -> DataFrame:
    """``values`` with ``code``, counting from 0 within each column by ``order``."""
    counted = running_totals(values, ["column_name"], order, {"code": F.lit(1)})
    return counted.withColumn("code", (F.col("code") - 1).cast("int"))


def sorted_codes(df: DataFrame, columns: Sequence[str], null_text: str | None = "NULL") -> DataFrame:
    """``(column_name, value, code)``: values of each column coded 0..k-1 in
    code-point order.  With ``null_text`` a NULL is first replaced by that text
    and coded like any value."""
    values = long_values(df, columns)
    if null_text is not None:
        values = values.withColumn("value", F.coalesce("value", F.lit(null_text)))
    distinct = values.where(F.col("value").isNotNull()).select("column_name", "value").distinct()
    return _numbered(distinct, "value")


def first_appearance_codes(df: DataFrame, columns: Sequence[str], order: Sequence[Column], id_col: str) -> DataFrame:
    """``(column_name, value, code, first_id)``: each value's code is the rank of
    its first appearance under ``order``; NULL gets no code."""
    first = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], qcol(id_col).alias("id"))
    values = long_values(df, columns, {"first": first})
    firsts = values.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.min("first").alias("first"))
    # The value itself tells values apart that appear first in the same row.
    firsts = firsts.withColumn("place", F.struct("first", "value"))
    return _numbered(firsts, "place").select("column_name", "value", "code", F.col("first.id").alias("first_id"))


def apply_codes(
    df: DataFrame, codes: DataFrame, columns: Sequence[str], missing_code: int | None = -1, null_text: str | None = None
) -> DataFrame:
    """Replace each string column by its integer code, one join per column.

    The codes are stored first, so that they are computed once and Spark knows
    their size: it sends small vocabularies to every task and shuffles large ones.
    """
    codes = store_table(df.sparkSession, codes.select("column_name", "value", "code"), "category_codes")
    out = df
    for c in columns:
        lookup = codes.where(F.col("column_name") == c).select(F.col("value").alias("__v"), F.col("code").alias("__code"))
        key = qcol(c) if null_text is None else F.coalesce(qcol(c), F.lit(null_text))
        out = out.join(lookup, key == F.col("__v"), "left").drop("__v")
        code = F.col("__code") if missing_code is None else F.coalesce("__code", F.lit(missing_code))
        out = out.withColumn(c, code.cast("int")).drop("__code")
    return out
