"""Approximate nearest neighbours through a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed under a leaf.
A search walks the tree best bin first: a priority queue holds the branches seen so
far, and the nearest one is opened next.  How many leaves a search visits is
calibrated: for some queries the true neighbours are found by comparing them with all
rows, and the visits widen until the wanted share of those neighbours is reached.
A search among sparse leaves goes on until it has met enough vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lendscope.llm.texts import read_corpus
from lendscope.llm.vectors import matrix, usable
from lendscope.sources.tables import store_table

#: Vectors that the tree is fitted on, children of a node, and sample vectors of a leaf.
SAMPLE_ROWS, BRANCHES, LEAF_SAMPLE = 20_000, 8, 64
#: Queries compared with all rows to calibrate the visits, and the share of neighbours wanted.
CALIBRATION_QUERIES, RECALL = 64, 0.97
#: Vectors, and queries, that meet in one task.
BLOCK_ROWS = 8192


@dataclass
class Tree:
    """Node k has centre ``centres[k]``, and ``children[k]`` or else leaf number ``leaf[k]``."""

    centres: np.ndarray
    children: list[list[int]]
    leaf: list[int]

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest child at every node."""
        out = np.zeros(len(vectors), dtype=np.int64)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if not self.children[node]:
                out[rows] = self.leaf[node]
            elif len(rows):
                nearest = _distances(vectors[rows], self.centres[self.children[node]]).argmin(axis=1)
                todo += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node])]
        return out

    def visit_enough(self, query: np.ndarray, visits: int, counts: dict[int, int], least: int) -> Iterator[int]:
        """``visits`` leaves, and more until they hold ``least`` vectors by ``counts``."""
        held = 0
        for i, leaf in enumerate(self.visit(query)):
            if i >= visits and held >= least:
                return
            held += counts.get(leaf, 0)
            yield leaf

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            children = self.children[node]
            if not children:
                yield self.leaf[node]
            else:
                for distance, child in zip(_distances(query[None], self.centres[children])[0].tolist(), children, strict=True):
                    heapq.heappush(queue, (distance, child))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances, good enough to rank centres."""
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T


def fit_tree(sample: np.ndarray, branches: int = BRANCHES, leaf_sample: int = LEAF_SAMPLE, seed: int = 11) -> Tree:
    rng, tree = np.random.default_rng(seed), Tree(sample.mean(axis=0, keepdims=True), [[]], [-1])
    centres, todo, leaves = [tree.centres[0]], [(0, sample)], 0
    while todo:
        node, rows = todo.pop()
        parts = []
        if len(rows) > leaf_sample:
            means = rows[rng.choice(len(rows), min(branches, len(rows)), replace=False)]
            for _ in range(10):
                nearest = _distances(rows, means).argmin(axis=1)
                held = np.unique(nearest)
                means = np.stack([rows[nearest == k].mean(axis=0) for k in held])
            nearest = _distances(rows, means).argmin(axis=1)
            parts = [(means[k], rows[nearest == k]) for k in np.unique(nearest)]
        if len(parts) < 2:  # few vectors, or copies of one
            tree.leaf[node], leaves = leaves, leaves + 1
            continue
        for centre, part in parts:
            child = len(centres)
            centres.append(centre)
            tree.children.append([])
            tree.leaf.append(-1)
            tree.children[node].append(child)
            todo.append((child, part))
    tree.centres = np.stack(centres)
    return tree


def _nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int, allowed=None) -> pd.DataFrame:
    """The k nearest rows of each query but itself; exact distances, ties to smaller ids."""
    parts = []
    for i, query in enumerate(queries):
        use = ids != query_ids[i]
        if allowed is not None:
            use &= allowed(i)
        at = np.flatnonzero(use)
        # Candidates by the fast formula, with a margin, then exact distances.
        rough = _distances(query[None], rows[at])[0]
        if len(at) > k:
            edge = np.partition(rough, k - 1)[k - 1]
            at = at[rough <= edge + 1e-9 * (1 + abs(edge) + (query * query).sum())]
        exact = np.sqrt(((rows[at] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[at], exact))[:k]
        parts.append(pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[at[best]], "score": exact[best]}))
    return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def calibrate_visits(filed: DataFrame, queries: pd.DataFrame, tree: Tree, k: int, recall: float) -> int:
    """Leaves to visit so that ``queries`` find the wanted share of their true neighbours."""
    shared = filed.sparkSession.sparkContext.broadcast((queries["vec_id"].to_numpy(), matrix(queries["vector"])))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = _nearest(*shared.value, batch["vec_id"].to_numpy(), matrix(batch["vector"]), k)
            yield near.merge(batch[["vec_id", "leaf"]], on="vec_id")

    schema = "query_id long, vec_id long, score double, leaf int"
    truth = _top(filed.select("vec_id", "vector", "leaf").mapInPandas(compare, schema), k).select("query_id", "leaf").toPandas()
    place = {q: {leaf: i for i, leaf in enumerate(tree.visit(v))} for q, v in zip(*shared.value, strict=True)}
    places = np.array([place[q][leaf] for q, leaf in truth.itertuples(index=False)])
    visits = 1
    while len(places) and (places < visits).mean() < recall:
        visits += max(1, visits // 8)
    return visits


def search_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = RECALL) -> DataFrame:
    """query_id, rank, vec_id, score: the nearest of ``vectors`` to each of ``queries``.

    Both have vec_id (unique, not NULL) and embedding.  The score is the Euclidean distance
    in double precision; ties go to the smaller vec_id; a query does not find itself.
    Vectors that are NULL, zero or hold a NULL or non-finite component take no part.  Usable
    vectors must have one length.
    """
    spark = vectors.sparkSession
    clean = lambda df: df.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    rows, asked = clean(vectors), clean(queries)
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toPandas()
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = fit_tree(matrix(sample["vector"]))
    shared = spark.sparkContext.broadcast(tree)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=shared.value.file(matrix(batch["vector"])))

    filed = store_table(spark, rows.mapInPandas(file, "vec_id long, vector array<double>, leaf int"), "filed_vectors")
    some = asked.orderBy(F.xxhash64("vec_id", F.lit(1))).limit(CALIBRATION_QUERIES).toPandas()
    visits = calibrate_visits(filed, some, tree, k, recall)

    # Neighbouring leaves share a block; a large leaf has several. At most one row per leaf.
    counts = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}
    blocks, used, room = {}, 0, 0
    for leaf in range(max(tree.leaf) + 1):
        n = -(-counts.get(leaf, 0) // BLOCK_ROWS)
        if n > 1 or counts.get(leaf, 0) > room:
            used, room = used + max(1, n), 0 if n > 1 else BLOCK_ROWS
        blocks[leaf] = (used - max(1, n), max(1, n))
        room -= counts.get(leaf, 0) if n <= 1 else 0
    shared_places = spark.sparkContext.broadcast((blocks, counts))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block_of, held = shared_places.value
        for batch in batches:
            out = []
            for query_id, vector in zip(batch["vec_id"], matrix(batch["vector"]), strict=True):
                wanted: dict[int, list[int]] = {}
                # One more than k, as the query may be among them.
                for leaf in shared.value.visit_enough(vector, visits, held, k + 1):
                    first, n = block_of[leaf]
                    for block in range(first, first + n):
                        wanted.setdefault(block, []).append(leaf)
                out += [(query_id, vector, block, leaves) for block, leaves in wanted.items()]
            yield pd.DataFrame(out, columns=["query_id", "query", "block", "leaves"])

    walks = store_table(spark, asked.mapInPandas(walk, "query_id long, query array<double>, block int, leaves array<int>"), "leaf_visits")
    crowds = walks.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("crowds"))
    walkers = walks.join(crowds, "block").withColumn("crowd", F.pmod(F.xxhash64("query_id"), "crowds").cast("int")).drop("crowds")
    places = spark.createDataFrame([(leaf, *place) for leaf, place in blocks.items()], "leaf int, first int, n int")
    block = (F.col("first") + F.pmod(F.xxhash64("vec_id"), "n")).cast("int")
    placed = filed.join(F.broadcast(places), "leaf").withColumn("block", block).join(crowds, "block")
    members = placed.withColumn("crowd", F.explode(F.sequence(F.lit(0), F.col("crowds") - 1))).select("block", "crowd", "vec_id", "vector", "leaf")

    def meet(own: pd.DataFrame, walkers: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(walkers):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        leaf, visited = own["leaf"].to_numpy(), walkers["leaves"].to_numpy()
        return _nearest(
            walkers["query_id"].to_numpy(), matrix(walkers["query"]), own["vec_id"].to_numpy(), matrix(own["vector"]), k,
            lambda i: np.isin(leaf, visited[i]),
        )

    found = members.groupBy("block", "crowd").cogroup(walkers.groupBy("block", "crowd")).applyInPandas(meet, "query_id long, vec_id long, score double")
    return _top(found, k).select("query_id", "rank", "vec_id", "score")


def run_nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest vectors to every vector whose id is divisible by 100."""
    vectors = read_corpus(spark, sf_dir, "embeddings")
    return search_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
