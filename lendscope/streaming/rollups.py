"""Per-key feature rollups maintained while a history table arrives as a stream.

Each micro-batch is reduced to mergeable partial aggregates per key (row and
value counts, sums, extremes and sums of squared deviations) and merged into
the stored state of the keys it touches; only those keys' feature rows are
recomputed, the others are carried over.  State and results are written as versions named by
the micro-batch id, and a version counts only once it is listed in a small
commit table, so a batch replayed after a failure rewrites the same version
from the same inputs: every row counts exactly once across restarts.
Late rows are simply merged into their key's state; nothing is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lendscope.functions.columns import nan_to_null, qcol
from lendscope.plans.features import BUREAU_STATUSES, INSTALLMENT_SPEC, POS_CASH_SPEC
from lendscope.sources.schemas import table_schema
from lendscope.sources.tables import is_directory, output_path, table_path, write_parquet


@dataclass
class RollupSpec:
    """What a stream rollup keeps per key.

    ``spec`` lists ``(column, [FUNC, ...])`` as the batch jobs do; NUNIQUE of
    ``distinct_of`` is kept as a state of distinct (key, value) pairs, and
    ``category`` as a state of (key, value, count) rows.
    """

    key: str
    spec: Sequence[tuple[str, Sequence[str]]]
    prefix: str = ""
    distinct_of: str | None = None
    category: str | None = None
    category_funcs: Sequence[str] = ()

    def value_columns(self) -> list[str]:
        return [c for c, funcs in self.spec if c != self.distinct_of]


def partial_state(batch: DataFrame, rs: RollupSpec) -> DataFrame:
    """Mergeable aggregates of one batch per key."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in rs.value_columns():
        aggs += [
            F.count(qcol(c)).alias(f"n__{c}"),
            F.sum(qcol(c)).alias(f"s__{c}"),
            F.min(qcol(c)).alias(f"mn__{c}"),
            F.max(qcol(c)).alias(f"mx__{c}"),
            (F.var_pop(qcol(c)) * F.count(qcol(c))).alias(f"m2__{c}"),
        ]
    return batch.where(qcol(rs.key).isNotNull()).groupBy(qcol(rs.key).alias(rs.key)).agg(*aggs)


def merge_states(old: DataFrame, new: DataFrame, rs: RollupSpec) -> DataFrame:
    """Combine two partial states key by key (Chan's formula for the squared
    deviations, so variances match a single pass)."""
    a, b = old.alias("a"), new.alias("b")
    joined = a.join(b, rs.key, "full_outer")

    def pick(side, name):
        return F.col(f"{side}.`{name}`")

    cols: list[Column] = [
        (F.coalesce(pick("a", "_rows"), F.lit(0)) + F.coalesce(pick("b", "_rows"), F.lit(0))).alias("_rows")
    ]
    for c in rs.value_columns():
        na = F.coalesce(pick("a", f"n__{c}"), F.lit(0))
        nb = F.coalesce(pick("b", f"n__{c}"), F.lit(0))
        sa, sb = pick("a", f"s__{c}"), pick("b", f"s__{c}")
        ma, mb = pick("a", f"m2__{c}"), pick("b", f"m2__{c}")
        n = na + nb
        mean_a = sa / na
        mean_b = sb / nb
        m2 = (
            F.when(na == 0, mb)
            .when(nb == 0, ma)
            .otherwise(ma + mb + F.pow(mean_b - mean_a, 2) * na * nb / n)
        )
        cols += [
            n.alias(f"n__{c}"),
            F.when(sa.isNull(), sb).when(sb.isNull(), sa).otherwise(sa + sb).alias(f"s__{c}"),
            F.least(pick("a", f"mn__{c}"), pick("b", f"mn__{c}")).alias(f"mn__{c}"),
            F.greatest(pick("a", f"mx__{c}"), pick("b", f"mx__{c}")).alias(f"mx__{c}"),
            m2.alias(f"m2__{c}"),
        ]
    return joined.select(rs.key, *cols)


def finalize(
    state: DataFrame,
    rs: RollupSpec,
    distinct: DataFrame | None,
    categories: DataFrame | None,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Feature columns ``<prefix><column>_<FUNC>`` from a merged state.

    ``values`` is the category vocabulary; when omitted it is read from
    ``categories`` (one row per category value)."""
    out = state
    if distinct is not None:
        counts = distinct.groupBy(rs.key).agg(F.count(F.lit(1)).alias("_distinct"))
        out = out.join(counts, rs.key, "left")
    cols = [F.col(rs.key)]
    for c, funcs in rs.spec:
        for func in funcs:
            name = f"{rs.prefix}{c}_{func}"
            n, s = F.col(f"`n__{c}`"), F.col(f"`s__{c}`")
            if func == "NUNIQUE":
                expr = F.coalesce(F.col("_distinct"), F.lit(0)).cast("bigint")
            elif func == "SIZE":
                expr = F.col("_rows").cast("bigint")
            elif func == "MIN":
                expr = F.col(f"`mn__{c}`")
            elif func == "MAX":
                expr = F.col(f"`mx__{c}`")
            elif func == "MEAN":
                expr = F.when(n > 0, s / n).cast("double")
            elif func == "SUM":
                expr = F.coalesce(s, F.lit(0))
            elif func == "VAR":
                expr = F.when(n >= 2, F.col(f"`m2__{c}`") / (n - 1)).cast("double")
            else:
                raise ValueError(func)
            cols.append(expr.alias(name))
    result = out.select(*cols)
    if categories is not None and rs.category:
        if values is None:
            # Vocabulary of the whole state so far: one row per category value.
            values = sorted(r["v"] for r in categories.select(F.col("v")).distinct().collect())
        pivot_aggs = []
        for v in values:
            hit = F.when(F.col("v") == F.lit(v), F.col("c")).otherwise(F.lit(0))
            pivot_aggs.append(F.sum(hit).alias(f"c__{v}"))
        if values:
            wide = categories.groupBy(rs.key).agg(*pivot_aggs)
            result = result.join(wide, rs.key, "left").join(state.select(rs.key, "_rows"), rs.key, "left")
            extra = []
            for v in values:
                cnt = F.coalesce(F.col(f"`c__{v}`"), F.lit(0))
                for func in rs.category_funcs:
                    name = f"{rs.prefix}{rs.category}_{v}_{func}"
                    expr = (cnt / F.col("_rows")).cast("double") if func == "MEAN" else cnt.cast("bigint")
                    extra.append(expr.alias(name))
            keep = [F.col(f"`{c}`") for c in result.columns if not c.startswith("c__") and c != "_rows"]
            result = result.select(*keep, *extra)
    return result


def category_state(batch: DataFrame, rs: RollupSpec) -> DataFrame:
    """Rows per (key, category value) of one batch."""
    return (
        batch.where(qcol(rs.key).isNotNull() & qcol(rs.category).isNotNull())
        .groupBy(qcol(rs.key).alias(rs.key), qcol(rs.category).alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
    )


def merge_categories(old: DataFrame | None, new: DataFrame, key: str) -> DataFrame:
    """Add up category counts of two states."""
    both = new if old is None else old.unionByName(new)
    return both.groupBy(key, "v").agg(F.sum("c").alias("c"))


def distinct_state(batch: DataFrame, rs: RollupSpec) -> DataFrame:
    """Distinct (key, value) pairs of one batch."""
    return batch.where(qcol(rs.key).isNotNull() & qcol(rs.distinct_of).isNotNull()).select(
        qcol(rs.key).alias(rs.key), qcol(rs.distinct_of).alias("d")
    ).distinct()


class VersionedRollup:
    """Applies micro-batches to versioned state under ``root``."""

    def __init__(self, spark: SparkSession, root: str, rs: RollupSpec):
        self.spark, self.root, self.rs = spark, root.rstrip("/"), rs

    def latest(self) -> int | None:
        """The newest committed version, or None before the first batch."""
        return self._committed()

    def _committed(self, before: int | None = None) -> int | None:
        try:
            log = self.spark.read.parquet(f"{self.root}/commits")
        except AnalysisException:
            return None
        if before is not None:
            log = log.where(F.col("version") < before)
        row = log.agg(F.max("version").alias("v")).collect()[0]
        return row["v"]

    def _read(self, part: str, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{part}/v={version:012d}")

    def _write(self, df: DataFrame, part: str, version: int) -> DataFrame:
        return write_parquet(df, f"{self.root}/{part}/v={version:012d}")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch and commit it as version ``batch_id``.

        Only the keys present in the batch are merged and have their feature
        rows recomputed; all other rows are carried over unchanged.  When the
        batch brings a category value never seen before, every row gets the
        new columns, so the whole result is recomputed once.
        """
        rs, key = self.rs, self.rs.key
        batch = nan_to_null(batch)
        prev = self._committed(before=batch_id)
        part = partial_state(batch, rs)
        touched = part.select(key)

        def refreshed(old: DataFrame, new: DataFrame, combine) -> DataFrame:
            return old.join(touched, key, "left_anti").unionByName(combine(old.join(touched, key, "left_semi"), new))

        if prev is None:
            state = part
        else:
            state = refreshed(self._read("state", prev), part, lambda o, n: merge_states(o, n, rs))
        state = self._write(state, "state", batch_id)
        distinct = None
        if rs.distinct_of:
            pairs = distinct_state(batch, rs)
            if prev is not None:
                pairs = refreshed(self._read("distinct", prev), pairs, lambda o, n: o.unionByName(n).distinct())
            distinct = self._write(pairs, "distinct", batch_id)
        categories, values, grew = None, None, prev is None
        if rs.category:
            cats = category_state(batch, rs)
            old_values = [] if prev is None else [r["v"] for r in self._read("vocabulary", prev).collect()]
            # New values of this batch: bounded by the category vocabulary.
            new_values = [r["v"] for r in cats.select("v").distinct().collect()]
            values = sorted(set(old_values) | set(new_values))
            grew = grew or len(values) > len(old_values)
            if prev is not None:
                cats = refreshed(self._read("categories", prev), cats, lambda o, n: merge_categories(o, n, key))
            categories = self._write(cats, "categories", batch_id)
            self._write(self.spark.createDataFrame([(v,) for v in values], "v string"), "vocabulary", batch_id)
        if grew:
            result = finalize(state, rs, distinct, categories, values)
        else:
            only = lambda df: df.join(touched, key, "left_semi") if df is not None else None
            fresh = finalize(only(state), rs, only(distinct), only(categories), values)
            result = self._read("result", prev).join(touched, key, "left_anti").unionByName(fresh)
        self._write(result, "result", batch_id)
        commit = self.spark.createDataFrame([(batch_id,)], "version bigint")
        commit.write.mode("append").parquet(f"{self.root}/commits")

    def result(self) -> DataFrame:
        latest = self._committed()
        if latest is None:
            raise RuntimeError("no batch has been committed yet")
        return self._read("result", latest)


def run_rollup_stream(
    spark: SparkSession,
    stream: DataFrame,
    rs: RollupSpec,
    root: str,
    trigger_once: bool = True,
) -> VersionedRollup:
    """Run a stream through the rollup until the available input is consumed.

    ``root`` holds the stream checkpoint, the state versions and the results;
    running again with the same ``root`` resumes where the last run stopped.
    """
    rollup = VersionedRollup(spark, root, rs)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: rollup.apply(df, bid))
        .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
    )
    query = writer.start()
    query.awaitTermination()
    if rollup.latest() is None:
        # Nothing has arrived yet: commit an empty first version.
        rollup.apply(spark.createDataFrame([], stream.schema), 0)
    return rollup


def table_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A raw table read as a stream of files, with its declared schema.

    The table is either a folder ``<table>.parquet`` of part files, or files
    named ``<table>*.parquet`` directly in ``folder``."""
    reader = spark.readStream.schema(table_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table_folder = table_path(folder, table)
    if is_directory(spark, table_folder):
        return reader.parquet(table_folder)
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(folder)


INSTALLMENT_ROLLUP = RollupSpec(key="SK_ID_CURR", spec=INSTALLMENT_SPEC, prefix="IP_", distinct_of="SK_ID_PREV")

POS_CASH_ROLLUP = RollupSpec(
    key="SK_ID_CURR",
    spec=POS_CASH_SPEC,
    prefix="PCB_",
    distinct_of="SK_ID_PREV",
    category="NAME_CONTRACT_STATUS",
    category_funcs=("MEAN", "SUM"),
)


def bureau_balance_rollup_spec() -> RollupSpec:
    """Status shares are kept as counts of rows per status value."""
    return RollupSpec(
        key="SK_ID_BUREAU",
        spec=(("MONTHS_BALANCE", ("MIN", "MAX", "MEAN", "SIZE")),),
        category="STATUS",
        category_funcs=("MEAN",),
    )


def bureau_balance_result(rollup: VersionedRollup) -> DataFrame:
    """Shape the rollup like the batch per-credit table: one share per status
    code (0 when the credit never had it), then the month statistics."""
    res = rollup.result()
    shares = []
    for s in BUREAU_STATUSES:
        name = f"STATUS_{s}_MEAN"
        col = F.col(name) if name in res.columns else F.lit(0.0)
        shares.append(F.coalesce(col, F.lit(0.0)).cast("double").alias(f"STATUS_{s}"))
    return res.select(
        "SK_ID_BUREAU",
        *shares,
        F.col("MONTHS_BALANCE_MIN"),
        F.col("MONTHS_BALANCE_MAX"),
        F.col("MONTHS_BALANCE_MEAN"),
        F.col("MONTHS_BALANCE_SIZE"),
    )


def run_installment_features_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repayment features maintained from ``installments_payments`` read as a stream."""
    rollup = run_rollup_stream(
        spark, table_stream(spark, source_dir, "installments_payments"), INSTALLMENT_ROLLUP, output_path(spark, "installment_features_stream")
    )
    return rollup.result()


def run_pos_cash_features_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Point-of-sale features maintained from ``pos_cash_balance`` read as a stream."""
    rollup = run_rollup_stream(
        spark, table_stream(spark, source_dir, "pos_cash_balance"), POS_CASH_ROLLUP, output_path(spark, "pos_cash_features_stream")
    )
    return rollup.result()


def run_bureau_balance_stream_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-credit status shares maintained from ``bureau_balance`` read as a stream."""
    rs = bureau_balance_rollup_spec()
    rollup = run_rollup_stream(
        spark, table_stream(spark, source_dir, "bureau_balance"), rs, output_path(spark, "bureau_balance_stream_rollup")
    )
    return bureau_balance_result(rollup)
