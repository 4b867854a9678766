"""Joins and set operations on keyed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import qcol
from lendscope.sources.tables import store_table


def join_pieces(left: DataFrame, right: DataFrame, key: str, suffixes: Sequence[str]) -> DataFrame:
    """Left join on ``key`` with the fields of the structs piece0, piece1, ... of ``right``.

    A field whose name is already taken (case-insensitively, as Spark resolves names)
    gets the suffix of its piece."""
    taken = {c.lower() for c in left.columns}
    fields = []
    for i, suffix in enumerate(suffixes):
        for field in right.schema[f"piece{i}"].dataType.names:
            name = field
            while name.lower() in taken:
                name += suffix
            taken.add(name.lower())
            fields.append(F.col(f"piece{i}").getField(field).alias(name))
    return left.join(right, key, "left").select(*[qcol(c) for c in left.columns], *fields)


def first_rows(df: DataFrame, order_col: str, n: int, ranges: int = 256) -> DataFrame:
    """The ``n`` rows with the smallest values of a unique numeric column.

    The column is cut into ranges at fixed edges.  Whole ranges before the cut are
    kept as they are, and only the range that holds it is put in order.
    """
    found = df.approxQuantile(order_col, [k / ranges for k in range(1, ranges)], 1 / ranges / 4)
    edges = F.array(*[F.lit(e) for e in sorted(set(found))]) if found else F.array(F.lit(0.0))
    placed = df.withColumn("_range", F.size(F.filter(edges, lambda e: e < qcol(order_col))))
    before, cut = 0, -1
    # One row per range.
    for r in placed.groupBy("_range").count().orderBy("_range").collect():
        cut = r["_range"]
        if before + r["count"] > n:
            break
        before, cut = before + r["count"], cut + 1
    last = placed.where(F.col("_range") == cut).orderBy(qcol(order_col)).limit(n - before)
    return placed.where(F.col("_range") < cut).unionByName(last).drop("_range")


def running_totals(df: DataFrame, groups: Sequence[str], order: str, values: Mapping[str, Column]) -> DataFrame:
    """``df`` with running totals of ``values`` within each group, by ascending ``order``,
    the row itself included.  Rows of a group must differ in ``order``.

    The rows are dealt out in ranges of the order, so a group with many rows has many
    ranges, which are added up side by side; a range starts from the totals of the ranges
    before it.  The ranges are stored, because drawing them again could cut elsewhere.
    """
    ranged = df.withColumns(dict(values)).repartitionByRange(*groups, order).withColumn("_range", F.spark_partition_id())
    ranged = store_table(df.sparkSession, ranged, "ordered_ranges")
    inside = Window.partitionBy(*groups, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per group and range.
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*groups, "_range").agg(*[F.sum(v).alias(v) for v in values])
    offsets = totals.select(*groups, "_range", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values])
    summed = ranged.withColumns({v: F.sum(v).over(inside) for v in values}).join(offsets, [*groups, "_range"])
    return summed.withColumns({v: F.col(v) + F.col(f"_before_{v}") for v in values}).select(*groups, *[c for c in ranged.columns if c not in (*groups, "_range")])


def select_matching(df: DataFrame, dtype: str | None = None, contains: str | None = None) -> DataFrame:
    """Columns of a given SQL type name and/or whose name contains a fragment."""
    names = [
        f.name
        for f in df.schema.fields
        if (dtype is None or f.dataType.simpleString() == dtype) and (contains is None or contains in f.name)
    ]
    return df.select(*[qcol(c) for c in names])


def exclude_value(df: DataFrame, column: str, value) -> DataFrame:
    """Drop rows equal to ``value``; rows with a missing value are kept."""
    return df.where(~qcol(column).eqNullSafe(F.lit(value)))


def top_and_bottom(df: DataFrame, by: str, name: str, top: int = 0, bottom: int = 0) -> DataFrame:
    """The ``top`` largest and ``bottom`` smallest rows by a measure (NULL
    measures never qualify), ties broken by ``name``, tagged with their end."""
    present = df.where(qcol(by).isNotNull())
    parts = []
    if top:
        parts.append(present.orderBy(qcol(by).desc(), qcol(name)).limit(top).withColumn("end", F.lit("top")))
    if bottom:
        parts.append(present.orderBy(qcol(by).asc(), qcol(name)).limit(bottom).withColumn("end", F.lit("bottom")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
