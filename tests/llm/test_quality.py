from __future__ import annotations

import numpy as np

from lendscope.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string, quality string"


def test_unseen_labels_are_predicted(spark, monkeypatch):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality.fit_quality(docs, labels.where("doc_id % 5 != 0"))
    truth = {r["doc_id"]: r["quality"] for r in labels.where("doc_id % 5 = 0").collect()}
    asked = docs.where("doc_id % 5 = 0")
    left = {r["doc_id"] for r in quality.good_documents(asked, model).select("doc_id").collect()}
    kept = {r["doc_id"]: r["doc_id"] in left for r in asked.select("doc_id").collect()}
    good, bad = [d for d in truth if truth[d] == 1], [d for d in truth if truth[d] == 0]
    assert np.mean([kept[d] for d in good]) > 0.98
    assert np.mean([kept[d] for d in bad]) < 0.1


def test_views_teach_each_other():
    # Both views carry the class; few rows are labelled.
    rng = np.random.default_rng(4)
    y = rng.integers(0, 2, 2000).astype(float)
    views = [np.column_stack([3 * y + rng.normal(size=2000), rng.normal(size=(2000, 5))]) for _ in range(2)]
    few = slice(0, 24)

    def find_sure(models, turn):
        margins = [m.margin(v[100:1000]) for m, v in zip(models, views, strict=True)]
        sure = np.abs(margins[0] + margins[1]) > 5
        return [v[100:1000][sure] for v in views], (margins[0] + margins[1])[sure] > 0

    model = quality.co_train([v[few] for v in views], y[few], find_sure)
    alone = quality.co_train([v[few] for v in views], y[few], find_sure, rounds=0)
    hit = lambda m: ((m.score([v[1000:] for v in views])[:, 0] > 0.5) == y[1000:]).mean()
    assert hit(model) > 0.9 and hit(model) >= hit(alone) - 0.01


def test_surest_rows_equal_a_direct_search(spark):
    rng = np.random.default_rng(8)
    x, z = rng.normal(size=(3000, 2)) * 4, rng.normal(size=(3000, 3)) * 4
    views = [quality.Logistic(np.zeros(n), np.ones(n), np.array([1.0] + [0.0] * n)) for n in (2, 3)]
    rows = spark.createDataFrame([(i, a.tolist(), b.tolist()) for i, (a, b) in enumerate(zip(x, z, strict=True))], "draw long, words array<double>, page array<double>")
    found = quality.surest_rows(rows.repartition(7), views, 50)
    want, sure = {}, np.log(19)
    for own, other in ((x[:, 0], z[:, 0]), (z[:, 0], x[:, 0])):
        for sign in (1, -1):
            able = np.flatnonzero((sign * own >= sure) & (sign * other > -sure))
            best = able[np.lexsort((able, -sign * np.clip(own[able], -15, 15)))][:50]
            want |= dict.fromkeys(best.tolist(), float(sign > 0))
    assert dict(zip(found["draw"], found["y"], strict=True)) == want


def test_odd_rows_and_missing_labels(spark):
    # The documents have a column of their own named like a score, a large id and a missing one.
    rows = [(None, None, None, None, "x"), (1, "", "en", "a", "x"), (1, "", "en", "a", "x"), (2, "word " * 50_000, None, "b", "x"), ((1 << 60) + 1, "ok text", "en", None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(1, 0), (2, 1), (2, 1), (3, None), (None, 1), (9, 0)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scored = docs.select("doc_id", quality.quality_scores(docs, model).alias("s")).collect()
    assert len(scored) == len(rows) and all(0 <= r["s"]["quality"] <= 1 for r in scored)
    assert {r["doc_id"] for r in scored} == {r[0] for r in rows}
    left = quality.good_documents(docs, quality.fit_quality(docs, labels.limit(0)))
    assert left.columns == docs.columns and sorted(left.collect(), key=str) == sorted(docs.collect(), key=str)
    assert quality.good_documents(docs.limit(0), quality.fit_quality(docs.limit(0), labels)).count() == 0
    assert quality.good_documents(docs.limit(0), model).count() == 0
