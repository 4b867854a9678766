from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendscope.llm import packing


@pytest.fixture(scope="module")
def reference():
    made = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    made.encode_special_tokens = True
    return made


def check(rows, room):
    """No gaps, no overlaps, no overfull sequence; returns the number of sequences."""
    held = defaultdict(list)
    for r in rows:
        held[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in held.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= room
    return len(held)


def test_whole_corpus_in_few_sequences(spark, small_dir, reference):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = packing.run_packing(spark, small_dir).collect()
    n = check(rows, 1024)
    by_doc = defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
    assert set(by_doc) == set(texts)
    total = 0
    for doc_id, text in texts.items():
        ids = np.array([*reference.encode(text, add_special_tokens=False).ids, 2], dtype="<u4")
        total += len(ids)
        at = 0
        for k, r in enumerate(sorted(by_doc[doc_id], key=lambda r: r["piece"])):
            assert (r["piece"], r["start"]) == (k, at) and (k == 0 or r["length"] == 1024)
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    assert n <= 1.01 * total / 1024 + 1


def test_odd_rows_small_groups_and_sequences(spark):
    texts = [None, "", "word", "many words in a row " * 400, " \n ", "é" * 50]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(3, "copy", 1)] * 40 + [(None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    packed = packing.pack_documents(docs, room=16, group_pieces=10).collect()
    check(packed, 16)
    assert sum(r["doc_id"] == 3 and r["length"] < 16 for r in packed) >= 40
    assert sum(r["doc_id"] is None for r in packed) == 1
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_crossover_keeps_every_piece_once():
    packer = packing.Packer([7, 5, 5, 4, 3, 3, 3, 2, 9, 1] * 30, 10, 1)
    a, b = packer.fresh(0.0), packer.fresh(0.5)
    for child in (packer.cross(a, b), packer.cross(b, a), packer.evolve([])):
        assert sorted(i for held in child for i in held) == list(range(300))
        assert max(map(packer.fill, child)) <= 10
    assert 126 <= len(packer.evolve([])) <= len(packer.fresh(0.0))


def test_evolving_improves_on_its_first_packings():
    """Pieces of a quarter to a half of the room fill bins in threes, where best fit does badly."""
    saved = []
    for group in range(20):
        draw, sizes = random.Random(group), []
        for _ in range(40):
            a = draw.randint(38, 47)
            b = draw.randint(26, (100 - a) // 2)
            sizes += [a, b, 100 - a - b]
        start = packing.Packer(sizes, 100, group)
        first = min(len(start.fresh(0.1 * k)) for k in range(packing.POPULATION))
        saved.append(first - len(packing.Packer(sizes, 100, group).evolve([])))
    assert min(saved) >= 0 and sum(saved) > 0


def test_sequences_hold_the_documents(spark, reference):
    docs = spark.createDataFrame([(i, f"text number {i} " * (i * 40)) for i in range(12)], "doc_id long, text string")
    packed = packing.pack_documents(docs)
    ids = [i for r in packing.packed_sequences(docs, packed).collect() for i in np.frombuffer(r["ids"], dtype="<u4").tolist()]
    assert sorted(ids) == sorted(i for r in docs.collect() for i in [*reference.encode(r["text"]).ids, 2])
