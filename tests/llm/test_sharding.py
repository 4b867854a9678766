from __future__ import annotations

import zlib
from collections import defaultdict

from lendscope.llm import sharding


def check_places(rows):
    places = defaultdict(list)
    for r in rows:
        places[r["shard"]].append(r["place"])
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_every_document_once_and_shares_near_equal(spark, small_dir):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = sharding.run_sharding(spark, small_dir).withColumnRenamed("slot", "place").collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    assert all(r["size"] == len(texts[r["doc_id"]]) + 16 and r["text_crc32"] == zlib.crc32(texts[r["doc_id"]]) for r in rows)
    check_places(rows)
    loads = defaultdict(int)
    for r in rows:
        loads[r["shard"]] += r["size"]
    assert set(loads) == set(range(40))
    assert max(loads.values()) <= sum(loads.values()) / 40 + max(r["size"] for r in rows)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_PART", 3)
    rows = [(1, None, "x"), (1, "a", "x"), (None, "a", "x"), (None, None, None), (2, "", "x")] + [(3, "same", "x")] * 20 + [(i, "b", "y") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = sharding.shard_documents(docs, shards=3, slots=8).collect()
    assert len(got) == len(rows)
    check_places(got)
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_rebalancing_moves_few_slots(spark):
    weights = spark.createDataFrame([(i, 100 + i % 7, 1) for i in range(400)], "virtual_slot int, bytes long, n_rows long")
    first = sharding.assign_slots(weights, 4).cache()
    grown = sharding.assign_slots(weights, 5, first).cache()
    before = {r["virtual_slot"]: r["shard"] for r in first.collect()}
    after = {r["virtual_slot"]: r for r in grown.collect()}
    assert {r["version"] for r in after.values()} == {2} and len(after) == 400
    moved = [s for s, r in after.items() if r["shard"] != before[s]]
    assert 75 <= len(moved) <= 90
    loads = defaultdict(int)
    for r in after.values():
        loads[r["shard"]] += r["bytes"]
    assert len(loads) == 5 and max(loads.values()) - min(loads.values()) <= 110
    shrunk = {r["shard"] for r in sharding.assign_slots(weights, 3, grown).collect()}
    assert shrunk == {0, 1, 2}
