from __future__ import annotations

import base64
import hashlib
import os
import random
import sys

import numpy as np
import pytest
import regex
import tiktoken

from lendscope.llm import byte_pair

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [
    "", " ", "  ", "\n\n a", "don't we'll 'tis 'really they're I've", "!'s 's '''s a's's", "x  \n y\t\tz  ", "١٢ ⅷ 漢字 é́",
    "\x1c \x85\xa0　a", "a" * 5000, "'" * 300, " " * 3000 + "b", "<|endoftext|>", "\0a\0", "'r 'v 'l 'RE",
]


@pytest.fixture(scope="module")
def reference():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, byte_pair.read_ranks().splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_pieces_equal_the_pattern():
    rng = random.Random(5)
    alphabet = "'' stmdrevl  \n\t\xa0ab1٣!é漢"
    texts = ODD + ["".join(rng.choices(alphabet, k=rng.randrange(1, 90))) for _ in range(3000)]
    pieces, counts = byte_pair.split_pieces(texts)
    want = [regex.findall(PATTERN, t) for t in texts]
    assert counts.tolist() == [len(w) for w in want]
    assert pieces == [p for w in want for p in w]


def test_classes_of_all_characters(reference):
    # Newer Unicode versions name more letters; the characters assigned in both agree.
    own = byte_pair.Encoder(byte_pair.read_ranks())
    texts = ["".join(f"a{chr(i)}1{chr(i)} " for i in range(a, a + 256) if not 0xD800 <= i < 0xE000) for a in range(0, 0x3000, 256)]
    got = [np.frombuffer(x, dtype="<u4").tolist() for x in own.encode(texts)]
    assert got == [reference.encode_ordinary(t) for t in texts]
    assert len(byte_pair._class_of_code_point()) == sys.maxunicode + 1


def test_round_trip_of_odd_texts(spark, reference):
    rows = [(i, t, 1) for i, t in enumerate([None, *ODD])] + [(1, "twice", 1), (1, "twice", 1), (None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    decoded = byte_pair.decode_documents(byte_pair.encode_documents(docs)).collect()
    assert len(decoded) == len(rows)
    for r in decoded:
        assert np.frombuffer(r["ids"], dtype="<u4").tolist() == reference.encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]).decode() == (r["text"] or "")
    assert byte_pair.encode_documents(docs.limit(0)).count() == 0


def test_whole_corpus(spark, small_dir, reference):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()}
    for r in byte_pair.run_byte_pair_round_trip(spark, small_dir).collect():
        ids = np.array(reference.encode_ordinary(texts[r["doc_id"]] or ""), dtype="<u4")
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest()


def test_large_ids_next_to_a_missing_one(spark):
    docs = spark.createDataFrame([(None, "a b"), ((1 << 60) + 1, "c")], "doc_id long, text string").coalesce(1)
    back = byte_pair.decode_documents(byte_pair.encode_documents(docs)).collect()
    assert {(r["doc_id"], bytes(r["decoded"])) for r in back} == {(None, b"a b"), ((1 << 60) + 1, b"c")}
