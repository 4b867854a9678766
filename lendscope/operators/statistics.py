"""Distributed statistics over long ``(group..., value)`` tables.

Profiles unpivot a wide table into ``(column_name, value)`` rows and group by
the column name, so the cost is linear in the number of columns and every
statistic is an ordinary grouped aggregate.  Nothing here collects the data:
exact quantiles and AUC sort distinct values inside window partitions,
correlations merge moments, and densities add up kernel contributions per grid point.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from lendscope.functions.columns import qcol, quoted


def unpivot(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (), value_type: str = "double") -> DataFrame:
    """``(*keep, column_name, value)`` rows, one per input row and column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), qcol(c).cast(value_type).alias("value")) for c in columns])
    return df.select(*[qcol(k) for k in keep], F.explode(pairs).alias("p")).select(*keep, "p.column_name", "p.value")


def exact_quantiles(
    long: DataFrame, groups: Sequence[str], probs: Mapping[str, float], value: str = "value", accuracy: int = 10_000
) -> DataFrame:
    """Linearly interpolated quantiles (position ``(n-1)p``) per group.

    A selection, not a sort of everything.  A mergeable sketch gives a narrow band of
    values around each quantile, three times as wide as the sketch's error of
    ``1 / accuracy`` of the ranks.  Values inside the bands are counted one by one; those
    between bands only as a whole, so less than a thousandth of the ranks per quantile
    is shuffled and put in order.
    """
    present = long.where(F.col(value).isNotNull())
    margin = 3 / accuracy
    cuts = [min(1.0, max(0.0, p + side * margin)) for p in probs.values() for side in (-1, 1)]
    # One row per group: bounded by the number of profiled columns.
    bands = present.groupBy(*groups).agg(F.percentile_approx(value, cuts, accuracy).alias("_cuts"))
    placed = present.join(F.broadcast(bands), list(groups), "inner")
    v, slot, inside = F.col(value), F.lit(0), F.lit(False)
    for i in range(len(probs)):
        lo, hi = F.col("_cuts")[2 * i], F.col("_cuts")[2 * i + 1]
        slot = slot + (v >= lo).cast("int") + (v > hi).cast("int")
        inside = inside | ((v >= lo) & (v <= hi))
    counts = (
        placed.select(*groups, v.alias("_v"), slot.alias("_slot"), F.when(inside, v).alias("_own"))
        .groupBy(*groups, "_slot", "_own")
        .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    )
    running = Window.partitionBy(*groups).orderBy("_slot", "_own").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = (
        counts.withColumn("_end", F.sum("_c").over(running))
        .withColumn("_start", F.col("_end") - F.col("_c"))
        .withColumn("_n", F.sum("_c").over(Window.partitionBy(*groups)))
    )

    def value_at(rank: Column) -> Column:
        # Between bands only the first and the last value are known, which is enough:
        # a wanted rank outside its band is next to it.
        own = F.coalesce("_own", F.raise_error(F.lit("a quantile lies outside its band; raise the accuracy")).cast("double"))
        found = F.when(rank == F.col("_start"), F.col("_min")).when(rank == F.col("_end") - 1, F.col("_max"))
        return F.min(found.when((F.col("_start") < rank) & (rank < F.col("_end")), own))

    aggs = []
    for name, p in probs.items():
        position = (F.col("_n") - 1) * F.lit(float(p))
        low, high = value_at(F.floor(position)), value_at(F.ceil(position))
        aggs.append((low + (high - low) * F.max(position - F.floor(position))).cast("double").alias(name))
    return located.groupBy(*groups).agg(*aggs)


QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def summary(long: DataFrame, groups: Sequence[str], approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """count, mean, std, min, quartiles and max of ``value`` per group.

    Missing values are skipped; a group with no value still gets a row with
    count 0 and NULL statistics.  Exact quartiles interpolate between order
    statistics; approximate ones come from mergeable quantile sketches and are
    always values of the data.
    """
    base = [
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]
    if approximate:
        q = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
        stats = long.groupBy(*groups).agg(*base, q.alias("_q"))
        quartiles = [F.col("_q")[i].alias(n) for i, n in enumerate(QUARTILES)]
        return stats.select(*groups, "count", "mean", "std", "min", *quartiles, "max")
    stats = long.groupBy(*groups).agg(*base)
    quart = exact_quantiles(long, groups, QUARTILES)
    return stats.join(quart, list(groups), "left").select(*groups, "count", "mean", "std", "min", *QUARTILES, "max")


def corrected_moments(long: DataFrame, groups: Sequence[str]) -> DataFrame:
    """n, bias-corrected skewness and excess kurtosis per group (0 for a constant)."""
    raw = long.groupBy(*groups).agg(
        F.count("value").alias("n"),
        F.skewness("value").alias("g1"),
        F.kurtosis("value").alias("g2"),
        F.var_pop("value").alias("m2"),
    )
    n = F.col("n").cast("double")
    constant = F.col("m2") == 0
    skew = F.when(n < 3, None).when(constant, 0.0).otherwise(F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = (
        F.when(n < 4, None)
        .when(constant, 0.0)
        .otherwise(((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    )
    return raw.select(*groups, "n", skew.alias("skewness"), kurt.alias("kurtosis"))


def pearson(x: Column, y: Column) -> dict[str, Column]:
    """Aggregates for the correlation of two columns over rows where both are present."""
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return {"n": F.regr_count(y, x), "r": F.when(F.regr_count(y, x) >= 2, r)}


def correlations_with(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """``(column_name, n, r)``: correlation of each column with ``target`` over
    pairwise-complete rows; r is NULL for fewer than two rows or a constant.

    Every task adds up the moments of all columns at once, batch by batch, and returns one
    row per column.  Those rows are merged around the common mean."""
    names = list(columns)
    parts = ("n", "mx", "my", "sxx", "syy", "sxy", "x_lo", "x_hi", "y_lo", "y_hi")

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch.to_numpy(dtype=np.float64, na_value=np.nan)
            x, y = rows[:, :-1], rows[:, -1:]
            both = ~(np.isnan(x) | np.isnan(y))
            n = both.sum(axis=0)
            some = np.maximum(n, 1)
            mx, my = np.where(both, x, 0).sum(axis=0) / some, np.where(both, y, 0).sum(axis=0) / some
            dx, dy = np.where(both, x - mx, 0), np.where(both, y - my, 0)
            edges = [f(np.where(both, z, fill), axis=0) for z in (x, y) for f, fill in ((np.min, np.inf), (np.max, -np.inf))]
            found = (n, mx, my, (dx * dx).sum(axis=0), (dy * dy).sum(axis=0), (dx * dy).sum(axis=0), *edges)
            yield pd.DataFrame({"column_name": names, **dict(zip(parts, found, strict=True))})[n > 0]

    wide = df.selectExpr(*[f"cast({quoted(c)} as double) as c{i}" for i, c in enumerate([*names, target])])
    partial = wide.mapInPandas(moments, "column_name string, n long, " + ", ".join(f"{c} double" for c in parts[1:]))
    own = Window.partitionBy("column_name")
    total = F.sum("n").over(own)
    x_off, y_off = (F.col(m) - F.sum(F.col("n") * F.col(m)).over(own) / total for m in ("mx", "my"))
    merged = partial.withColumns({"dx": x_off, "dy": y_off}).groupBy("column_name").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("sxx") + F.col("n") * F.col("dx") * F.col("dx")).alias("sxx"),
        F.sum(F.col("syy") + F.col("n") * F.col("dy") * F.col("dy")).alias("syy"),
        F.sum(F.col("sxy") + F.col("n") * F.col("dx") * F.col("dy")).alias("sxy"),
        ((F.min("x_lo") < F.max("x_hi")) & (F.min("y_lo") < F.max("y_hi"))).alias("varies"),
    )
    r = F.when(F.col("varies"), F.try_divide(F.col("sxy"), F.sqrt("sxx") * F.sqrt("syy")))
    listed = df.sparkSession.createDataFrame([(c,) for c in names], "column_name string")
    return listed.join(merged.select("column_name", "n", r.alias("r")), "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "r"
    )


def rank_by(df: DataFrame, value: str, name: str, rank_col: str = "rank") -> DataFrame:
    """Rank non-NULL ``value`` descending, ties by ``name``; NULL gets no rank.
    The input is a small per-column table, so a global window is fine."""
    order = Window.orderBy(F.col(value).desc(), F.col(name))
    ranked = df.where(F.col(value).isNotNull()).withColumn(rank_col, F.row_number().over(order).cast("int"))
    unranked = df.where(F.col(value).isNull()).withColumn(rank_col, F.lit(None).cast("int"))
    return ranked.unionByName(unranked)


def roc_auc(
    scored: DataFrame,
    groups: Sequence[str],
    score: str = "score",
    label: str = "label",
    buckets: int = 64,
    approximate_bins: int | None = None,
) -> DataFrame:
    """ROC AUC per group (``groups`` must name at least one column): the
    probability that a positive outscores a negative, ties counting one half;
    higher score means positive.

    Scores are counted per distinct value.  Approximate quantiles cut them into ranges of
    similar size, whatever their distribution, so the running count of negatives is
    computed range by range in parallel, with each range's offset taken from a small
    table of totals.  With ``approximate_bins`` every score is first replaced by its
    range, so the work no longer depends on the number of distinct scores; ties inside a
    range then count one half, an error of at most about ``1 / approximate_bins``
    divided by the share of negatives.
    """
    s = F.col(score).cast("double")
    y = F.col(label)
    data = scored.where(s.isNotNull() & y.isNotNull()).select(*groups, s.alias("s"), y.cast("int").alias("y"))
    n_ranges = approximate_bins or buckets
    cuts = [k / n_ranges for k in range(1, n_ranges)]
    # One row per group (a profiled column, a boosting round): a bounded table.
    rng = data.groupBy(*groups).agg(
        F.array_distinct(F.percentile_approx("s", cuts, 10 * n_ranges)).alias("_edges"),
        F.count(F.lit(1)).alias("n"),
        F.sum("y").cast("bigint").alias("positives"),
    )
    edges = F.broadcast(rng.select(*groups, "_edges"))
    range_of = F.size(F.filter("_edges", lambda e: e < F.col("s")))
    tally = (F.sum("y").alias("pos"), (F.count(F.lit(1)) - F.sum("y")).alias("neg"))
    if approximate_bins:
        data = data.join(edges, list(groups), "inner").select(*groups, range_of.cast("double").alias("s"), "y")
        counts = data.groupBy(*groups, "s").agg(*tally).withColumn("b", F.col("s").cast("int"))
    else:
        counts = data.groupBy(*groups, "s").agg(*tally).join(edges, list(groups), "inner").withColumn("b", range_of).drop("_edges")
    totals = counts.groupBy(*groups, "b").agg(F.sum("neg").alias("bneg"))
    before = Window.partitionBy(*groups).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("off", F.coalesce(F.sum("bneg").over(before), F.lit(0))).select(*groups, "b", "off")
    inner = Window.partitionBy(*groups, "b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    below = counts.withColumn("nb", F.coalesce(F.sum("neg").over(inner), F.lit(0)))
    below = below.join(offsets, [*groups, "b"], "inner")
    contrib = below.groupBy(*groups).agg(
        F.sum(F.col("pos") * (F.col("off") + F.col("nb")) + 0.5 * F.col("pos") * F.col("neg")).alias("_w")
    )
    out = rng.join(contrib, list(groups), "left")
    negatives = F.col("n") - F.col("positives")
    auc = F.when((F.col("positives") > 0) & (negatives > 0), F.col("_w") / (F.col("positives") * negatives))
    return out.select(*groups, "n", "positives", auc.cast("double").alias("auc"))


def equal_width_histogram(
    long: DataFrame, groups: Sequence[str], bins: int, split: tuple[str, Sequence] | None = None
) -> DataFrame:
    """Equal-width bins from min to max per group, left-closed except the last,
    which also holds the maximum; a zero range is widened by 0.5 each way.

    With ``split = (column, values)`` the edges are shared by all rows and the
    counts are split by the column's listed values.  Every (group, bin[,
    value]) row is returned, empty bins with count 0."""
    present = long.where(F.col("value").isNotNull())
    rng = present.groupBy(*groups).agg(F.min("value").alias("_mn"), F.max("value").alias("_mx"))
    same = F.col("_mn") == F.col("_mx")
    rng = rng.select(
        *groups,
        F.when(same, F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(same, F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    )
    width = (F.col("_hi") - F.col("_lo")) / bins
    # One row per group: bounded by the number of profiled columns.
    binned = present.join(F.broadcast(rng), list(groups), "inner").withColumn(
        "bin", F.least(F.floor((F.col("value") - F.col("_lo")) / width) + 1, F.lit(bins)).cast("int")
    )
    keys = [*groups, "bin"] + ([split[0]] if split else [])
    counts = binned.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    if split:
        grid = grid.withColumn(split[0], F.explode(F.array(*[F.lit(v) for v in split[1]])))
    grid = grid.select(
        *keys,
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lo"),
        F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * width).alias("hi"),
    )
    return grid.join(counts, keys, "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))


def gaussian_kde(long: DataFrame, groups: Sequence[str], points: int = 100) -> DataFrame:
    """Gaussian density per group on ``points`` grid points.

    Bandwidth ``h = s n^(-1/5)`` (s the sample standard deviation); the grid
    runs from min - 3h to max + 3h inclusive.  Rows are first counted per
    distinct value, and each distinct value adds its kernel to every grid
    point, so the cost is distinct values x grid points.  Groups with fewer
    than two values or zero spread give no rows.
    """
    present = long.where(F.col("value").isNotNull())
    params = present.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("value").alias("_s"),
        F.min("value").alias("_mn"),
        F.max("value").alias("_mx"),
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    params = params.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    params = params.withColumn("_start", F.col("_mn") - 3 * F.col("_h")).withColumn(
        "_step", (F.col("_mx") - F.col("_mn") + 6 * F.col("_h")) / (points - 1)
    )
    counts = present.groupBy(*groups, "value").agg(F.count(F.lit(1)).alias("_c"))
    x = F.col("_start") + F.col("point") * F.col("_step")
    kernel = F.col("_c") * F.exp(-0.5 * F.pow((x - F.col("value")) / F.col("_h"), 2))
    contrib = (
        counts.join(F.broadcast(params), list(groups), "inner")
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .groupBy(*groups, "point")
        .agg(F.sum(kernel).alias("_k"), F.first(x).alias("x"), F.first("_n").alias("_n"), F.first("_h").alias("_h"))
    )
    density = F.col("_k") / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi))
    return contrib.select(*groups, F.col("point").cast("int").alias("point"), "x", density.alias("density"))


KDE2_SCHEMA = StructType(
    [
        StructField("pair", IntegerType()),
        StructField("TARGET", IntegerType()),
        StructField("i", IntegerType()),
        StructField("j", IntegerType()),
        StructField("k", DoubleType()),
    ]
)


def gaussian_kde_pairs(df: DataFrame, columns: Sequence[str], label: str, points: int = 50) -> DataFrame:
    """Two-dimensional Gaussian densities per label for every column pair.

    Bandwidth ``s n^(-1/6)`` per axis; a ``points`` x ``points`` grid from
    min - 3h to max + 3h per axis.  Each task multiplies its rows' kernel
    matrices (numpy, per Arrow batch) into partial grid sums, and Spark adds
    the partial sums up per grid cell, so no pair of rows is ever formed.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    rows = df.select(*[qcol(c).cast("double").alias(c) for c in columns], qcol(label).cast("int").alias("TARGET"))
    rows = rows.dropna()
    stat_cols = [F.count(F.lit(1)).alias("n")]
    for c in columns:
        stat_cols += [F.stddev_samp(c).alias(f"s_{c}"), F.min(c).alias(f"mn_{c}"), F.max(c).alias(f"mx_{c}")]
    # One row per label: a size that does not grow with the data.
    stats = {r["TARGET"]: r.asDict() for r in rows.groupBy("TARGET").agg(*stat_cols).collect()}
    grids = {}
    for t, st in stats.items():
        n = st["n"]
        for c in columns:
            s = st[f"s_{c}"]
            if n < 2 or not s or s <= 0:
                continue
            h = s * n ** (-1.0 / 6.0)
            lo = st[f"mn_{c}"] - 3 * h
            step = (st[f"mx_{c}"] - st[f"mn_{c}"] + 6 * h) / (points - 1)
            grids[(t, c)] = (h, lo, step)

    def partial_sums(batches):
        acc: dict = {}
        for pdf in batches:
            for t, part in pdf.groupby("TARGET"):
                for p, (a, b) in enumerate(pairs):
                    if (t, a) not in grids or (t, b) not in grids:
                        continue
                    ka = _kernel_matrix(part[a].to_numpy(), grids[(t, a)], points)
                    kb = _kernel_matrix(part[b].to_numpy(), grids[(t, b)], points)
                    m = ka.T @ kb
                    acc[(p, t)] = acc.get((p, t), 0) + m
        for (p, t), m in acc.items():
            i, j = np.meshgrid(np.arange(points), np.arange(points), indexing="ij")
            yield pd.DataFrame(
                {"pair": p, "TARGET": t, "i": i.ravel(), "j": j.ravel(), "k": m.ravel()}
            ).astype({"pair": "int32", "TARGET": "int32", "i": "int32", "j": "int32"})

    sums = rows.mapInPandas(partial_sums, KDE2_SCHEMA).groupBy("pair", "TARGET", "i", "j").agg(F.sum("k").alias("k"))
    meta = []
    for p, (a, b) in enumerate(pairs):
        for t, st in stats.items():
            if (t, a) in grids and (t, b) in grids:
                ha, loa, sa = grids[(t, a)]
                hb, lob, sb = grids[(t, b)]
                meta.append((p, t, a, b, float(st["n"]), ha, loa, sa, hb, lob, sb))
    meta_schema = "pair int, TARGET int, col_a string, col_b string, n double, ha double, loa double, sa double, hb double, lob double, sb double"
    meta_df = df.sparkSession.createDataFrame(meta, meta_schema)
    out = sums.join(F.broadcast(meta_df), ["pair", "TARGET"], "inner")
    density = F.col("k") / (F.col("n") * F.col("ha") * F.col("hb") * 2 * math.pi)
    return out.select(
        "col_a",
        "col_b",
        "TARGET",
        "i",
        "j",
        (F.col("loa") + F.col("i") * F.col("sa")).alias("x_a"),
        (F.col("lob") + F.col("j") * F.col("sb")).alias("x_b"),
        density.alias("density"),
    )


def _kernel_matrix(values, grid, points):
    h, lo, step = grid
    xs = lo + step * np.arange(points)
    u = (xs[None, :] - values[:, None]) / h
    return np.exp(-0.5 * u * u)


def string_or_number_text(df: DataFrame, name: str) -> Column:
    """A column's values as text: strings unchanged, numbers in decimal."""
    c = qcol(name)
    return c if isinstance(df.schema[name].dataType, StringType) else c.cast("string")
