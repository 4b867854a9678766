from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from lendscope.llm import line_dedup
from lendscope.llm.line_dedup import CuckooFilter

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, n_lines string"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(texts, least):
    seen = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} - {""})
    out = []
    for t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if seen[key(x)] < least]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


ROWS = (
    ["Shared line\nown %d\n\n  shared LINE \t" % i for i in range(5)]
    + [None, "", "\n", "École\nécole", "ÉCOLE\nÉcole", "shared line", "\n".join(["shared line"] * 3000 + ["tail"])]
    + ["same"] * 4
)


@pytest.mark.parametrize("shards", [4, 1, 500])
def test_matches_direct_computation(spark, shards):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ROWS)] , SCHEMA)
    got = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_text"]) for r in line_dedup.dedup_lines(docs, 3, shards).collect()}
    assert [got[i] for i in range(len(ROWS))] == expected(ROWS, 3)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a\nb", "x")] * 3 + [(1, None, "x"), (1, "b", "x")], SCHEMA)
    got = sorted((r["n_dropped"], r["kept_text"]) for r in line_dedup.dedup_lines(docs, 3, 2).collect())
    assert got == [(0, ""), (1, "")] + [(2, "")] * 3
    assert line_dedup.dedup_lines(docs.limit(0), 3, 2).count() == 0


def test_deleting_documents_brings_lines_back(spark):
    docs = spark.createDataFrame([(i, f"common\nown {i}", "x") for i in range(4)], SCHEMA)
    first, rest = docs.where("doc_id < 2"), docs.where("doc_id >= 2")
    index = line_dedup.build_line_index(first, 3, 2)
    assert {r["n_dropped"] for r in line_dedup.drop_frequent_lines(index, docs).collect()} == {0}
    grown = line_dedup.insert_documents(index, rest)
    assert {r["n_dropped"] for r in line_dedup.drop_frequent_lines(grown, docs).collect()} == {1}
    back = line_dedup.delete_documents(grown, rest)
    assert {r["n_dropped"] for r in line_dedup.drop_frequent_lines(back, docs).collect()} == {0}
    again = line_dedup.insert_documents(back, rest)
    assert {r["kept_text"] for r in line_dedup.drop_frequent_lines(again, docs).collect()} == {f"own {i}" for i in range(4)}


def test_a_full_filter_drops_the_same_lines(spark):
    docs = spark.createDataFrame([(i, f"common\nown {i}", "x") for i in range(4)], SCHEMA)
    index = line_dedup.build_line_index(docs, 3, 1)
    full = line_dedup.LineIndex(index.counts, spark.createDataFrame([(0, bytearray())], line_dedup.FILTER_SCHEMA), 3, 1)
    grown = line_dedup.insert_documents(full, docs)
    assert grown.filters.where("octet_length(slots) > 0").count() == 1
    for one in (full, grown):
        assert {r["kept_text"] for r in line_dedup.drop_frequent_lines(one, docs.where("doc_id < 2")).collect()} == (
            {"own 0", "own 1"}
        )


def test_cuckoo_filter_holds_and_forgets():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 20_000)
    held = CuckooFilter.of(keys[:10_000])
    assert held.may_hold(keys[:10_000]).all()
    assert held.may_hold(keys[10_000:]).mean() < 0.01
    held.delete(keys[:5_000])
    assert held.may_hold(keys[5_000:10_000]).all()
    assert held.may_hold(keys[:5_000]).mean() < 0.01


def test_whole_corpus(spark, small_dir):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    want = dict(zip(docs, expected(list(docs.values()), 10), strict=True))
    for r in line_dedup.run_line_dedup(spark, small_dir).collect():
        n, dropped, kept = want[r["doc_id"]]
        assert (r["n_lines"], r["n_dropped"], r["kept_sha256"]) == (n, dropped, hashlib.sha256(kept.encode()).hexdigest())
