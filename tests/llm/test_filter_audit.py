"""Filter audits, compared with applying the filters document by document."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.llm import term_matrix
from lendscope.llm.filter_audit import audit_orders, failed_filters, run_filter_audit

SCHEMA = "doc_id long, text string, source string, shard int, failed string"
PROSE = " ".join(f"word{i}" for i in range(60))
ROWS = [
    (1, PROSE, "a"),
    (2, PROSE, "a"),
    (2, PROSE, "b"),
    (1 << 60, PROSE + " LOUD LETTERS", None),
    (None, PROSE, "b"),
    (4, None, "a"),
    (5, "", "a"),
    (6, "one two\x0btwo\xa0three $", "b"),
    (7, "the " * 30_000, "b"),
    (8, "x" * 5000, "a"),
]


def expected(rows):
    """The letters of the failed filters of each row, in order of the rows."""
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows),
        }
        out.append("".join(k for k, v in failed.items() if v))
    return out


def applied(failed_of_part, order):
    """(kept, removed, redundant, unique_fails) after each step of one order."""
    left, steps = list(failed_of_part), []
    for letter in order:
        gone = [f for f in left if letter in f]
        left = [f for f in left if letter not in f]
        failing = sum(letter in f for f in failed_of_part)
        steps.append((len(left), len(gone), failing - len(gone), failed_of_part.count(letter)))
    return steps


@pytest.fixture
def docs(spark):
    # The last two columns bear names that the audit uses itself.
    return spark.createDataFrame([(*r, 7, "x") for r in ROWS], SCHEMA)


def test_failed_filters(docs, monkeypatch):
    monkeypatch.setattr(term_matrix, "BUCKET_WORDS", 50)
    got = [(r["doc_id"], r["part"], r["failed"]) for r in failed_filters(docs.repartition(3)).collect()]
    want = [(i, s or "", f) for (i, _, s), f in zip(ROWS, expected(ROWS), strict=True)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_every_order_equals_its_application(spark):
    patterns = ["", "A", "AB", "BC", "ABC", "C", "C", "ABC"]
    failed = spark.createDataFrame([("p", f, f == "C") for f in patterns] + [("q", "", None)], "part string, failed string, marked boolean")
    got = {(r["part"], r["filter_order"], r["step"]): r for r in audit_orders(failed, "ABC", {"marked_lost": F.col("marked")}).collect()}
    assert len(got) == 2 * 6 * 3
    orders = ["".join(p) for p in permutations("ABC")]
    removed_by = dict.fromkeys("ABC", 0)
    for order in orders:
        for step, want in enumerate(applied(patterns, order), 1):
            r = got["p", order, step]
            assert (r["kept"], r["removed"], r["redundant"], r["unique_fails"]) == want
            removed_by[order[step - 1]] += want[1]
            assert (r["marked_lost"] == 2) == (order[step - 1] == "C")
            assert got["q", order, step]["kept"] == 1 and got["q", order, step]["shapley"] == 0
    assert all(got["p", o, k]["shapley"] == removed_by[o[k - 1]] for o in orders for k in (1, 2, 3))


def test_terms_mean_the_same_word_in_all_shards(spark, monkeypatch):
    monkeypatch.setattr(term_matrix, "BUCKET_WORDS", 2)
    texts = ["b a b", "a c", "c c c b", "", "d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(2)
    shards = term_matrix.document_term_shards(docs, "text", [F.col("id"), F.col("text").alias("own")], block_bytes=8).collect()
    assert len(shards) > 2
    words = {}
    for shard in shards:
        ends = np.frombuffer(shard["row_ends"], dtype="<i8")
        terms, counts = np.frombuffer(shard["terms"], dtype="<i8"), np.frombuffer(shard["counts"], dtype="<i4")
        for document, row in zip(shard["documents"], np.split(np.arange(len(terms)), ends[:-1]), strict=True):
            own = document["own"].split()
            assert sorted(counts[row]) == sorted(own.count(w) for w in set(own))
            words[document["id"]] = {int(t): int(c) for t, c in zip(terms[row], counts[row], strict=True)}
    b, a = (next(t for t, c in words[0].items() if c == n) for n in (2, 1))
    assert a in words[1] and words[2][b] == 1 and words[2][next(t for t in words[1] if t != a)] == 3
    assert len(set().union(*words.values())) == 4


def test_no_documents(spark):
    assert failed_filters(spark.createDataFrame([], SCHEMA)).count() == 0


def test_parts_add_up_on_a_corpus(spark, tiny_dir):
    rows = run_filter_audit(spark, tiny_dir).collect()
    parts = {r["part"] for r in rows}
    assert len(rows) == 600 * len(parts)
    n = spark.read.parquet(f"{tiny_dir}/documents.parquet").count()
    assert sum(r["kept"] + r["removed"] for r in rows if r["step"] == 1 and r["filter_order"] == "ABCDE") == n
