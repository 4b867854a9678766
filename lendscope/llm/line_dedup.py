"""Removal of lines that many documents share, kept reversible.

A line index holds two tables in the shared folder:

* ``counts``: for every line key, the exact number of documents that hold it.
  Inserting documents adds to the counts, deleting them subtracts.
* ``filters``: one cuckoo filter per shard with the keys whose count reached
  the threshold.  Keys enter and leave the filter as their counts cross it, so
  deleting documents brings back the lines that only they made frequent.

Cleaning sends the hashes of all lines to the filter of their shard.  Only lines that
a filter reports are looked up in the exact counts, so false positives never drop a line.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.texts import WHITE_SPACE, ascii_lower, read_corpus, row_key
from lendscope.sources.tables import store_table

SLOTS = 4
MAX_KICKS = 500
FILTER_SCHEMA = "shard int, slots binary"
#: Tasks that the lines of a shard are dealt to.
SHARD_TASKS = 8


def _spread(values: np.ndarray) -> np.ndarray:
    return (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)


def _places(keys: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint (never 0) and both candidate buckets of each 64-bit key."""
    keys = keys.astype(np.int64, copy=False).view(np.uint64)
    prints = (keys >> np.uint64(48)) | np.uint64(1)
    mask = np.uint64(n_buckets - 1)
    first = _spread(keys) & mask
    return prints, first, first ^ (_spread(prints) & mask)


class CuckooFilter:
    """Set of 64-bit keys with deletion: 16-bit fingerprints, four per bucket."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots.reshape(-1, SLOTS)

    @classmethod
    def sized_for(cls, n_keys: int) -> CuckooFilter:
        n_buckets = 1 << max(4, int(np.ceil(np.log2(max(1, n_keys) / SLOTS / 0.8))))
        return cls(np.zeros(n_buckets * SLOTS, dtype=np.uint16))

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter that holds all the keys, doubled until each has a place."""
        room = len(keys)
        while not (made := cls.sized_for(room)).insert(keys):
            room = 2 * max(room, SLOTS)
        return made

    def insert(self, keys: np.ndarray) -> bool:
        """False when some key found no place; the filter is then not usable."""
        n_buckets = len(self.slots)
        mask = n_buckets - 1
        for print_, a, b in zip(*(x.tolist() for x in _places(keys, n_buckets)), strict=True):
            at = a
            for kick in range(MAX_KICKS):
                free = np.flatnonzero(self.slots[at] == 0)
                if not len(free) and not kick:
                    at = b
                    free = np.flatnonzero(self.slots[at] == 0)
                if len(free):
                    self.slots[at, free[0]] = print_
                    break
                victim = kick % SLOTS
                print_, self.slots[at, victim] = int(self.slots[at, victim]), print_
                at ^= int(_spread(np.array([print_], dtype=np.uint64))[0]) & mask
            else:
                return False
        return True

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys that were inserted before."""
        for print_, a, b in zip(*(x.tolist() for x in _places(keys, len(self.slots))), strict=True):
            for at in (a, b):
                held = np.flatnonzero(self.slots[at] == print_)
                if len(held):
                    self.slots[at, held[0]] = 0
                    break

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.slots):
            return np.ones(len(keys), dtype=bool)
        prints, a, b = _places(keys, len(self.slots))
        prints = prints.astype(np.uint16)[:, None]
        return (self.slots[a.astype(np.int64)] == prints).any(1) | (self.slots[b.astype(np.int64)] == prints).any(1)


@dataclass(frozen=True)
class LineIndex:
    """counts: shard, h1, h2, documents, was (the count before the last change)."""

    counts: DataFrame
    filters: DataFrame
    min_documents: int
    shards: int


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_hash(line: Column) -> Column:
    """128 bits for a line's key (trimmed, A-Z lower-cased); NULL if the key is empty."""
    key = ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))
    return F.when(key != "", F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")))


def hash_lines(docs: DataFrame) -> DataFrame:
    """row_key and the hashes of the document's lines, in order."""
    return docs.select(
        row_key("doc_id", "text").alias("row_key"), F.transform(text_lines(F.col("text")), _line_hash).alias("hashes")
    )


def _changes(hashed: DataFrame, sign: int, shards: int) -> DataFrame:
    keys = hashed.select(F.explode(F.array_distinct("hashes")).alias("key")).where("key is not null").select("key.*")
    counted = keys.groupBy("h1", "h2").agg((F.count("*") * sign).alias("change"))
    return counted.select(F.pmod("h1", F.lit(shards)).cast("int").alias("shard"), "h1", "h2", "change")


def build_line_index(docs: DataFrame, min_documents: int = 10, shards: int = 64) -> LineIndex:
    """Index all lines of ``docs``.  More shards keep each filter small on a
    large corpus: a shard's filter takes about 2.5 bytes per frequent line."""
    return _build(hash_lines(docs), min_documents, shards)


def _build(hashed: DataFrame, min_documents: int, shards: int) -> LineIndex:
    spark = hashed.sparkSession
    empty = LineIndex(
        spark.createDataFrame([], "shard int, h1 long, h2 long, documents long, was long"),
        spark.createDataFrame([], FILTER_SCHEMA),
        min_documents,
        shards,
    )
    return _apply(empty, hashed, 1)


def insert_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """A new version of the index that also counts ``docs``."""
    return _apply(index, hash_lines(docs), 1)


def delete_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """A new version of the index without ``docs``, which must have been inserted."""
    return _apply(index, hash_lines(docs), -1)


def _apply(index: LineIndex, hashed: DataFrame, sign: int) -> LineIndex:
    spark = hashed.sparkSession
    old = index.counts.select("shard", "h1", "h2", F.col("documents").alias("was"), F.lit(0).cast("long").alias("change"))
    new = _changes(hashed, sign, index.shards).select("shard", "h1", "h2", F.lit(0).cast("long").alias("was"), "change")
    merged = (
        old.unionByName(new)
        .groupBy("shard", "h1", "h2")
        .agg(F.sum("was").alias("was"), F.sum("change").alias("change"))
        .select("shard", "h1", "h2", (F.col("was") + F.col("change")).alias("documents"), "was")
    )
    # Lines without documents stay for this version, so that filters can drop them.
    counts = store_table(spark, merged.where("documents > 0 or was > 0"), "line_counts")
    least = index.min_documents
    crossing = counts.where((F.col("documents") >= least) != (F.col("was") >= least))
    frequent = counts.where(F.col("documents") >= least).groupBy("shard").agg(F.count("*").alias("n_keys"))
    room = index.filters.select("shard", (F.octet_length("slots") / 2 * 0.9).alias("room"))
    crowded = frequent.join(room, "shard", "left").where("room is null or n_keys > room").select("shard")
    # A crowded shard is filled anew from the exact counts; others take only what changed.
    full = counts.where(F.col("documents") >= least).join(F.broadcast(crowded), "shard", "left_semi")
    partial = crossing.join(F.broadcast(crowded), "shard", "left_anti")
    keys = full.select("shard", "h1", F.lit(1).alias("step")).unionByName(
        partial.select("shard", "h1", F.when(F.col("documents") >= least, 1).otherwise(-1).alias("step"))
    )
    kept = index.filters.join(F.broadcast(crowded), "shard", "left_anti")

    def update(held: pd.DataFrame, changed: pd.DataFrame) -> pd.DataFrame:
        shard = int((held if len(held) else changed)["shard"].iloc[0])
        added = changed.loc[changed["step"] > 0, "h1"].to_numpy(dtype=np.int64)
        if len(held):
            made = CuckooFilter(np.frombuffer(held["slots"].iloc[0], dtype=np.uint16).copy())
            made.delete(changed.loc[changed["step"] < 0, "h1"].to_numpy(dtype=np.int64))
            if not made.insert(added):
                # Reports every line, which the exact counts then settle, until the next
                # change finds no room in it and fills it anew.
                made = CuckooFilter(np.zeros(0, dtype=np.uint16))
        else:
            made = CuckooFilter.of(added)
        return pd.DataFrame({"shard": [shard], "slots": [made.slots.tobytes()]})

    filters = kept.groupBy("shard").cogroup(keys.groupBy("shard")).applyInPandas(update, FILTER_SCHEMA)
    return LineIndex(counts, store_table(spark, filters, "line_filters"), least, index.shards)


def _suspects(index: LineIndex, hashed: DataFrame) -> DataFrame:
    """row_key, position and hashes of the lines that may be frequent.

    Lines go to their shard's filter, so a task needs only one filter at a time.  A shard is
    dealt to several tasks, because one very common line can fill it."""
    key = F.explode(F.sequence(F.lit(0), F.lit(SHARD_TASKS - 1)))
    filters = index.filters.select("shard", key.alias("part"), "slots")
    lines = hashed.select("row_key", F.posexplode("hashes").alias("line", "key")).where("key is not null").select("row_key", "line", "key.*")
    dealt = lines.withColumns({"shard": F.pmod("h1", F.lit(index.shards)).cast("int"), "part": F.pmod("row_key", F.lit(SHARD_TASKS)).cast("int")})
    # A filter comes before the lines of its shard.
    both = dealt.unionByName(filters, allowMissingColumns=True)
    ordered = both.repartition("shard", "part").sortWithinPartitions("shard", "part", F.col("slots").isNull())

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, one = None, None
        for batch in batches:
            place = batch.column("shard").to_numpy() * SHARD_TASKS + batch.column("part").to_numpy()
            for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(place)) + 1):
                part = batch.slice(rows[0], len(rows))
                if place[rows[0]] != at:
                    at, one = place[rows[0]], None
                if (slots := part.column("slots")[0]).is_valid:
                    one, part = CuckooFilter(np.frombuffer(slots.as_py(), dtype=np.uint16)), part.slice(1)
                if one is not None and len(part):
                    hit = one.may_hold(part.column("h1").to_numpy())
                    yield part.select(["row_key", "line", "h1", "h2"]).filter(pa.array(hit))

    return ordered.mapInArrow(probe, "row_key long, line int, h1 long, h2 long")


def _drop(index: LineIndex, docs: DataFrame, hashed: DataFrame) -> DataFrame:
    frequent = index.counts.where(F.col("documents") >= index.min_documents).select("h1", "h2")
    found = _suspects(index, hashed).join(frequent, ["h1", "h2"], "left_semi")
    dropped = found.groupBy("row_key").agg(F.sort_array(F.collect_set("line")).alias("_dropped"))
    # The same row twice gives the same key and the same lines.
    rows = docs.withColumn("_row_key", row_key("doc_id", "text")).join(
        dropped.withColumnRenamed("row_key", "_row_key"), "_row_key", "left"
    )
    lines, n = text_lines(F.col("text")), F.size("_dropped")
    edges = F.concat(F.array(F.lit(-1)), F.col("_dropped"), F.array(F.size(lines)))
    runs = F.transform(
        F.sequence(F.lit(0), n), lambda i: F.slice(lines, edges[i] + 2, edges[i + 1] - edges[i] - 1)
    )
    return rows.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped", "kept_text")],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.when(n > 0, n), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("_dropped").isNull(), F.coalesce("text", F.lit("")))
        .otherwise(F.array_join(F.flatten(runs), "\n"))
        .alias("kept_text"),
    )


def drop_frequent_lines(index: LineIndex, docs: DataFrame) -> DataFrame:
    """``docs`` with n_lines, n_dropped and kept_text, the text without the
    lines that the index counts in at least ``min_documents`` documents.

    Lines are split at newlines; a NULL or empty text is one empty line.  Lines
    that are empty after trimming always stay.  Every row counts as a document,
    also a repeated one.  Columns of ``docs`` named like the new ones are replaced.
    """
    return _drop(index, docs, hash_lines(docs))


def dedup_lines(docs: DataFrame, min_documents: int = 10, shards: int = 64) -> DataFrame:
    """Index ``docs`` and drop their frequent lines in one go."""
    hashed = store_table(docs.sparkSession, hash_lines(docs), "line_hashes")
    return _drop(_build(hashed, min_documents, shards), docs, hashed)


def run_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: lines, dropped lines and the SHA-256 of the text that stays."""
    return dedup_lines(read_corpus(spark, sf_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256")
    )
