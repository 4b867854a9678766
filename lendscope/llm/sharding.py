"""Placement of documents on shards through fixed virtual slots.

Records are hashed into a few thousand slots, once and for all.  A small,
versioned table says on which shard each slot lies.  Rebalancing edits that
table: only slots of overfull shards (or of shards that are given up) move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lendscope.llm.texts import read_corpus
from lendscope.sources.tables import store_table

SLOTS = 4096
RECORD_BYTES = 16
#: Records numbered together; larger slots are numbered in several parts.
ROWS_PER_PART = 20_000


def size_documents(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size (UTF-8 bytes plus a fixed overhead), text_crc32 and virtual_slot.

    A NULL text counts as empty.  The slot depends on id and text, so equal ids
    spread; only exact repeats of a row share a slot by necessity.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    sized = docs.select("doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sized.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def weigh_slots(sized: DataFrame) -> DataFrame:
    return sized.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n_rows"))


def _lightest_first(items: Column, loads: Column) -> Column:
    """The shard for each item in turn: always the one with the least load so far."""

    def place(state: Column, item: Column) -> Column:
        def on(low: Column) -> Column:
            heavier = F.struct((low["load"] + item["bytes"]).alias("load"), low["shard"].alias("shard"))
            return F.struct(
                F.transform(state["loads"], lambda one: F.when(one["shard"] == low["shard"], heavier).otherwise(one)).alias("loads"),
                F.concat(state["shards"], F.array(low["shard"])).alias("shards"),
            )

        return F.transform(F.array(F.array_min(state["loads"])), on)[0]

    start = F.struct(loads.alias("loads"), F.expr("cast(array() as array<int>)").alias("shards"))
    return F.aggregate(items, start, place, lambda state: state["shards"])


def assign_slots(weights: DataFrame, shards: int, slot_map: DataFrame | None = None) -> DataFrame:
    """A new version of the slot map: version, virtual_slot, shard, bytes.

    Without ``slot_map`` every slot is placed.  With it, a slot stays unless its
    shard is beyond ``shards`` or holds more than its equal share.  The slots to
    place go, heaviest first, to the lightest shard.  The work is bounded by the
    number of slots, whatever the corpus holds.
    """
    if slot_map is None:
        placed = weights.select("virtual_slot", "bytes", F.lit(None).cast("int").alias("shard"), F.lit(0).alias("version"))
    else:
        old = slot_map.select("virtual_slot", "shard", "version")
        placed = weights.select("virtual_slot", "bytes").join(old, "virtual_slot", "left")
    held = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot").rowsBetween(Window.unboundedPreceding, 0)
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    stays = (F.col("shard") < shards) & (F.sum("bytes").over(held) <= F.col("share"))
    marked = placed.withColumn("share", share).withColumn("shard", F.when(stays, F.col("shard")))
    version = F.coalesce(F.max("version"), F.lit(0)) + 1
    item = F.struct((-F.col("bytes")).alias("order"), "virtual_slot", "bytes")
    grouped = marked.groupBy().agg(
        version.alias("version"),
        F.array_sort(F.collect_list(F.when(F.col("shard").isNull(), item))).alias("moving"),
        F.collect_list(F.when(F.col("shard").isNotNull(), F.struct("virtual_slot", "bytes", "shard"))).alias("staying"),
    )
    load = F.aggregate(
        "staying", F.array_repeat(F.lit(0).cast("long"), shards),
        lambda sums, one: F.transform(sums, lambda x, i: F.when(i == one["shard"], x + one["bytes"]).otherwise(x)),
    )
    loads = F.transform(load, lambda x, i: F.struct(x.alias("load"), i.alias("shard")))
    moved = F.transform(
        F.arrays_zip("moving", "targets"),
        lambda x: F.struct(x["moving"]["virtual_slot"].alias("virtual_slot"), x["moving"]["bytes"].alias("bytes"), x["targets"].alias("shard")),
    )
    return (
        grouped.withColumn("targets", _lightest_first(F.col("moving"), loads))
        .select("version", F.explode(F.concat("staying", moved)).alias("one"))
        .select("version", "one.virtual_slot", "one.shard", "one.bytes")
    )


def place_documents(sized: DataFrame, weights: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``sized`` with each record's shard and its place there, gapless from 0.

    Records are numbered within parts of slots, and parts start where the ones
    before them on the shard end, so no task sees a whole shard.
    """
    parts = F.greatest(F.lit(1), F.ceil(F.col("n_rows") / ROWS_PER_PART))
    mapped = F.broadcast(weights.select("virtual_slot", parts.alias("parts")).join(slot_map, "virtual_slot"))
    rows = sized.join(mapped.select("virtual_slot", "shard", "parts"), "virtual_slot").withColumn(
        "part", F.pmod(F.xxhash64("text_crc32", "doc_id", F.lit(1)), "parts").cast("int")
    )
    order = Window.partitionBy("shard").orderBy("virtual_slot", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "virtual_slot", "part").agg(F.count("*").alias("n"))
        .select("virtual_slot", "part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("virtual_slot", "part").orderBy("doc_id", "text_crc32")
    return (
        rows.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["virtual_slot", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("place"), "virtual_slot")
    )


def shard_documents(docs: DataFrame, shards: int = 40, slots: int = SLOTS) -> DataFrame:
    """Place all documents so that the shards hold nearly equal bytes.

    Take at least a hundred slots per shard for shares within about a percent.
    """
    spark = docs.sparkSession
    sized = store_table(spark, size_documents(docs, slots), "sized_documents")
    weights = store_table(spark, weigh_slots(sized), "slot_weights")
    slot_map = store_table(spark, assign_slots(weights, shards), "slot_map")
    return place_documents(sized, weights, slot_map)


def run_sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its shard (0 to 39), its place there and its virtual slot."""
    return shard_documents(read_corpus(spark, sf_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
