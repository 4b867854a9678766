"""Refreshing a stored per-applicant feature table with a new batch of rows.

The table is stored together with its mergeable state.  A new batch touches
only the applicants it contains: their state is merged with the batch and
their feature rows are replaced; every other row is copied unchanged.  Each
refresh writes a new version and then records it in a commit table, so
running the same refresh again after a failure produces the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lendscope.functions.columns import nan_to_null
from lendscope.streaming.rollups import (
    RollupSpec,
    distinct_state,
    finalize,
    merge_states,
    partial_state,
)
from lendscope.sources.tables import write_parquet


class FeatureTable:
    """A stored feature table under ``root`` with versions and state."""

    def __init__(self, spark: SparkSession, root: str, rs: RollupSpec):
        self.spark, self.root, self.rs = spark, root.rstrip("/"), rs

    def latest(self, before: int | None = None) -> int | None:
        try:
            log = self.spark.read.parquet(f"{self.root}/commits")
        except AnalysisException:
            return None
        if before is not None:
            log = log.where(F.col("version") < before)
        return log.agg(F.max("version").alias("v")).collect()[0]["v"]

    def _path(self, part: str, version: int) -> str:
        return f"{self.root}/{part}/v={version:012d}"

    def read(self, part: str = "result", version: int | None = None) -> DataFrame:
        version = self.latest() if version is None else version
        if version is None:
            raise RuntimeError("the table has no committed version")
        return self.spark.read.parquet(self._path(part, version))

    def _commit(self, version: int) -> None:
        self.spark.createDataFrame([(version,)], "version bigint").write.mode("append").parquet(f"{self.root}/commits")

    def upsert(self, batch: DataFrame, version: int) -> DataFrame:
        """Merge ``batch`` as ``version``; applicants absent from it keep their rows."""
        rs, key = self.rs, self.rs.key
        batch = nan_to_null(batch)
        prev = self.latest(before=version)
        part = partial_state(batch, rs)
        pairs = distinct_state(batch, rs) if rs.distinct_of else None
        if prev is None:
            state, distinct = part, pairs
            result = finalize(state, rs, distinct, None)
        else:
            touched = part.select(key)
            old_state = self.read("state", prev)
            merged = merge_states(old_state.join(touched, key, "left_semi"), part, rs)
            state = old_state.join(touched, key, "left_anti").unionByName(merged)
            distinct = None
            touched_pairs = None
            if rs.distinct_of:
                old_pairs = self.read("distinct", prev)
                touched_pairs = old_pairs.join(touched, key, "left_semi").unionByName(pairs).distinct()
                distinct = old_pairs.join(touched, key, "left_anti").unionByName(touched_pairs)
            refreshed = finalize(merged, rs, touched_pairs, None)
            result = self.read("result", prev).join(touched, key, "left_anti").unionByName(refreshed)
        write_parquet(state, self._path("state", version))
        if distinct is not None:
            write_parquet(distinct, self._path("distinct", version))
        stored = write_parquet(result, self._path("result", version))
        self._commit(version)
        return stored
