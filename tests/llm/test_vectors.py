from __future__ import annotations

import numpy as np
import pytest

from lendscope.llm import nearest_neighbours, vector_dedup

ODD = [None, [0.0, 0.0, 0.0], [1.0, None, 0.0], [float("nan"), 1.0, 0.0], [float("inf"), 1.0, 0.0], []]


def read(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    return np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], dtype=np.float64), [r["label"] for r in rows]


def expected_links(ids, vectors, labels, least=0.93):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= least) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(linked, False)
    component = ids.copy()
    while True:
        lower = np.array([min(component[i], *component[x]) if x.any() else component[i] for i, x in enumerate(linked)])
        if (lower == component).all():
            return {i: (int(n), int(c), bool(i == c)) for i, n, c in zip(ids.tolist(), linked.sum(1), component, strict=True)}
        component = lower


def result(df):
    return {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in df.collect()}


@pytest.mark.parametrize("rows", [512, 40])
def test_links_of_groups_and_copies(spark, monkeypatch, rows):
    monkeypatch.setattr(vector_dedup, "LEAF_ROWS", rows)
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", rows)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(100, 24))
    vectors = np.concatenate([base, base[:20] + 0.05 * rng.normal(size=(20, 24)), base[0] + 0.3 * rng.normal(size=(150, 24)), base[[1] * 60]])
    labels = [i % 3 for i in range(120)] + [0] * 210
    data = [(i, v.tolist(), label, "x") for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int, unit string")
    assert result(vector_dedup.link_similar_vectors(df)) == expected_links(np.arange(len(data)), vectors, labels)


def test_pairs_just_above_the_least_cosine_meet_in_deep_trees(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "LEAF_ROWS", 16)
    rng = np.random.default_rng(4)
    units = rng.normal(size=(3000, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    cosine = rng.uniform(0.93, 0.95, (1000, 1))
    aside = rng.normal(size=(1000, 64))
    aside -= (aside * units[:1000]).sum(1, keepdims=True) * units[:1000]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    both = np.concatenate([units, cosine * units[:1000] + np.sqrt(1 - cosine**2) * aside])
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(both)], "vec_id long, embedding array<double>, label int")
    found = result(vector_dedup.link_similar_vectors(df))
    assert sum(found[3000 + i][1] == i for i in range(1000)) >= 990
    assert all(found[i] == (0, i, True) for i in range(1000, 3000))


def test_vectors_of_one_direction_stay_together(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "LEAF_ROWS", 20)
    rng = np.random.default_rng(6)
    line = np.outer(rng.uniform(1, 9, 150), rng.normal(size=12))
    vectors = np.concatenate([line, rng.normal(size=(100, 12))])
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    assert result(vector_dedup.link_similar_vectors(df)) == expected_links(np.arange(250), vectors, [1] * 250)
    assert result(vector_dedup.link_similar_vectors(df.where("vec_id < 150")))[149] == (149, 0, False)


def test_vectors_that_link_with_nothing(spark):
    odd = [(i, v, 1) for i, v in enumerate(ODD)] + [(10, [1.0, 1.0, 0.0], None), (11, [1.0, 1.0, 0.0], None), (12, [1.0, 1.0, 0.0], 1)]
    df = spark.createDataFrame(odd, "vec_id long, embedding array<double>, label int")
    assert result(vector_dedup.link_similar_vectors(df)) == {i: (0, i, True) for i, *_ in odd}
    assert vector_dedup.link_similar_vectors(df.limit(0)).count() == 0


def test_links_of_whole_table(spark, small_dir):
    assert result(vector_dedup.run_vector_dedup(spark, small_dir)) == expected_links(*read(spark, small_dir))


def test_neighbours_reach_the_recall(spark, small_dir, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "BLOCK_ROWS", 100)
    ids, vectors, _ = read(spark, small_dir)
    df = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    found = nearest_neighbours.search_neighbours(df, df.where("vec_id % 10 = 0")).collect()
    hits = 0
    for q in ids[ids % 10 == 0]:
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        exact = np.sqrt(((vectors - vectors[ids == q]) ** 2).sum(1))
        order = [i for i in ids[np.lexsort((ids, exact))] if i != q][:10]
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(r["score"] == exact[ids == r["vec_id"]][0] for r in own)
        assert own == sorted(own, key=lambda r: (r["score"], r["vec_id"]))
        hits += len({r["vec_id"] for r in own} & set(order))
    assert hits >= 0.9 * 10 * (ids % 10 == 0).sum()


def test_few_and_odd_vectors(spark):
    data = [(i, v, "x") for i, v in enumerate(ODD)] + [(10, [1.0, 0.0, 0.0], "x"), (11, [1.0, 0.0, 3.0], "x"), (12, [1.0, 0.0, -3.0], "x"), (13, [1.0, 0.0, 3.0], "x")]
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>, leaf string")
    found = nearest_neighbours.search_neighbours(df, df.where("vec_id in (1, 10)")).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found) == [(10, 1, 11, 3.0), (10, 2, 12, 3.0), (10, 3, 13, 3.0)]
    assert nearest_neighbours.search_neighbours(df.limit(0), df).count() == 0


def test_sparse_leaves_still_give_all_neighbours(spark):
    rng = np.random.default_rng(5)
    centres = 50 * rng.normal(size=(40, 8))
    dense = (centres[:, None] + rng.normal(size=(40, 50, 8))).reshape(-1, 8)
    lonely = 5000 * rng.normal(size=(12, 8))
    vectors = np.concatenate([dense, lonely])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours.search_neighbours(df, df.where("vec_id % 4 = 0 or vec_id >= 2000"), recall=0.1)
    assert {r["count"] for r in found.groupBy("query_id").count().collect()} == {10}
