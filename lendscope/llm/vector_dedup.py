"""Near-duplicate vectors by a forest of random-projection trees.

In every tree the vectors of a label are split again and again, each node at the median of
its own random projection, until few are left together.  Vectors close to a split go to both
sides, so close pairs rarely part, and several trees make it unlikely that a pair parts in
all of them.  Vectors are compared only within leaves; their links are united over all
trees.  Links are then counted once more within each component, where no pair can be missed
or counted twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.components import CELL, comparison_cells, connected_components, spanning_links
from lendscope.llm.texts import read_corpus
from lendscope.llm.vectors import matrix, usable
from lendscope.sources.tables import store_table

TREES = 8
#: Vectors in a leaf, at most, unless they are too close to be split.
LEAF_ROWS = 1024
#: Half the width of the band around a split in which vectors go to both sides: in
#: standard deviations of the projection, and at most as a share of the node's vectors.
SPILL, SPILL_SHARE = 0.15, 0.12
#: Levels that a node is split by before its parts are counted again, and vectors of the
#: node, on average, that these splits are taken from.
LEVELS, SAMPLE_ROWS = 4, 4096
CELL_ROWS = 1024


def _directions(node: int, length: int) -> np.ndarray:
    """A random direction for each split below a node; the same ones in every task."""
    return np.random.default_rng(node % (1 << 63)).normal(size=((1 << LEVELS) - 1, length))


def _splits(sample: np.ndarray, directions: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """For split k of a complete tree (children 2k+1 and 2k+2): vectors up to ``upto[k]`` go
    left, those from ``down_to[k]`` on go right.  Splits that aren't needed send all left."""
    upto, down_to = np.full(len(directions), np.inf), np.full(len(directions), np.inf)
    held = {0: sample}
    for k in range((1 << levels) - 1):
        rows = held.pop(k)
        place = rows @ directions[k]
        if len(place) and place.std() > 1e-9:
            low, middle, high = np.quantile(place, [0.5 - SPILL_SHARE, 0.5, 0.5 + SPILL_SHARE])
            band = SPILL * place.std()
            upto[k], down_to[k] = min(middle + band, high), max(middle - band, low)
            if low == high:  # many vectors at one place stay together
                down_to[k] = np.nextafter(high, np.inf)
        held[2 * k + 1], held[2 * k + 2] = rows[place <= upto[k]], rows[place >= down_to[k]]
    return upto, down_to


def _fit(sample: pd.DataFrame) -> pd.DataFrame:
    """The splits of one node, or nothing if its vectors are too close to be split."""
    node, units = int(sample["node"].iloc[0]), matrix(sample["unit"])
    upto, down_to = _splits(units, _directions(node, units.shape[1]), int(sample["levels"].iloc[0]))
    found = [(node, upto, down_to)] if np.isfinite(upto[0]) else []
    return pd.DataFrame(found, columns=["node", "upto", "down_to"])


def _descend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors with the splits of their node, to a row for each part that a vector falls in."""
    for batch in batches:
        units, nodes = matrix(batch["unit"]), batch["node"].to_numpy()
        upto, down_to = batch["upto"].to_numpy(), batch["down_to"].to_numpy()
        order = np.argsort(nodes, kind="stable")
        rows, parts = [], []
        for own in np.split(order, np.flatnonzero(np.diff(nodes[order])) + 1) if len(order) else ():
            places = units[own] @ _directions(int(nodes[own[0]]), units.shape[1]).T
            row, at = np.arange(len(own)), np.zeros(len(own), dtype=np.int64)
            for _ in range(LEVELS):
                place = places[row, at]
                right = place >= down_to[own[0]][at]
                left = (place <= upto[own[0]][at]) | ~right
                row, at = np.concatenate([row[left], row[right]]), np.concatenate([2 * at[left] + 1, 2 * at[right] + 2])
            rows.append(own[row])
            parts.append(at)
        if rows:
            yield batch[["node", "id", "copies", "unit"]].iloc[np.concatenate(rows)].assign(part=np.concatenate(parts))


def projection_leaves(units: DataFrame) -> DataFrame:
    """node, id, copies, unit: a row for each leaf that a vector of ``units`` (id, label, copies, unit) falls in.

    Splits are kept in a table beside the vectors, so neither the number of nodes nor that of
    labels is bounded by one machine.
    """
    spark = units.sparkSession
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    open_rows = units.withColumn("tree", tree).select(F.xxhash64("label", "tree").alias("node"), "id", "copies", "unit")
    largest = units.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    # A split leaves at most this share of a node together.
    shrink = math.log(1 / (0.5 + SPILL_SHARE))
    passes = math.ceil(math.log(max(1, largest / LEAF_ROWS)) / shrink / LEVELS)
    leaves = []
    for _ in range(passes):
        large = open_rows.groupBy("node").agg(F.count("*").alias("n")).where(F.col("n") > LEAF_ROWS)
        levels = F.least(F.lit(LEVELS), F.ceil(F.log2(F.col("n") / LEAF_ROWS))).cast("int")
        drawn = F.pmod(F.xxhash64("id", "node"), F.lit(1 << 31)) * F.col("n") < SAMPLE_ROWS * (1 << 31)
        sample = open_rows.join(large, "node").where(drawn).select("node", levels.alias("levels"), "unit")
        fitted = sample.groupBy("node").applyInPandas(_fit, "node long, upto array<double>, down_to array<double>")
        splits = store_table(spark, fitted, "projection_splits")
        if splits.isEmpty():
            break
        leaves.append(open_rows.join(splits, "node", "left_anti"))
        parts = open_rows.join(splits, "node").mapInPandas(_descend, "node long, id long, copies long, unit array<double>, part int")
        open_rows = store_table(spark, parts.select(F.xxhash64("node", "part").alias("node"), "id", "copies", "unit"), "projection_parts")
    for done in leaves:
        open_rows = open_rows.unionByName(done)
    return open_rows


def _compare(cells: DataFrame, least: float) -> DataFrame:
    """Per cell: links that span what is similar, and the rows that each vector links with."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        across = rows["cell_i"].iloc[0] != rows["cell_j"].iloc[0]
        out = []
        for _, group in rows.groupby("component", sort=False):
            if len(group) < 2:
                continue
            ids, part, copies, units = group["id"].to_numpy(), group["part"].to_numpy(), group["copies"].to_numpy(), matrix(group["unit"])
            near = []
            for start in range(0, len(units), 512):
                linked = units[start : start + 512] @ units.T >= least
                linked[np.arange(len(linked)), np.arange(start, start + len(linked))] = False
                if across:
                    linked &= part[start : start + 512, None] != part
                near += [np.flatnonzero(x) for x in linked]
            out += [(a, b, 0) for a, b in spanning_links(ids, near.__getitem__)]
            out += [(i, i, int(copies[x].sum())) for i, x in zip(ids, near, strict=True) if len(x)]
        return pd.DataFrame(out, columns=["a", "b", "n_links"])

    return cells.groupBy(*CELL).applyInPandas(compare, "a long, b long, n_links long")


def link_similar_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Vectors of equal label link when their cosine is at least ``least``.  n_links counts
    the rows linked directly, exact copies included.  Vectors that are NULL, zero or hold
    a NULL or non-finite component, or have no label, link with nothing.  Usable
    vectors must have one length; ids must be unique and not NULL.
    """
    spark = vectors.sparkSession
    good = vectors.where(usable(F.col("embedding")) & F.col("label").isNotNull()).select(
        "vec_id", F.col("label").cast("string"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    # Exact copies are compared once.
    shape = F.struct("label", "embedding")
    classes = good.groupBy(shape.alias("shape")).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    norm = F.sqrt(F.aggregate("shape.embedding", F.lit(0.0), lambda s, x: s + x * x))
    scaled = classes.withColumn("norm", norm).select(
        "id", "copies", "shape.label", F.expr("transform(shape.embedding, x -> x / norm)").alias("unit")
    )
    units = store_table(spark, scaled, "unit_vectors")
    if units.isEmpty():
        found = spark.createDataFrame([], "id long, component long, n_links long, copies long")
    else:
        columns = [F.col("node").alias("component"), "id", F.lit(1).alias("weight"), "copies", "unit"]
        leaves = store_table(spark, projection_leaves(units).select(columns), "projection_leaves")
        links = _compare(comparison_cells(leaves, CELL_ROWS), least).where("a != b")
        components = store_table(spark, connected_components(links.select("a", "b")), "vector_components")
        together = units.join(components, "id").select("component", "id", F.lit(1).alias("weight"), "copies", "unit")
        counted = _compare(comparison_cells(together, CELL_ROWS), least).where("a = b")
        counts = counted.groupBy(F.col("a").alias("id")).agg(F.sum("n_links").alias("n_links"))
        found = units.select("id", "copies").join(components, "id", "left").join(counts, "id", "left")
    member = good.select("vec_id", F.struct("label", "embedding").alias("shape")).join(classes.select("shape", "id"), "shape")
    of_row = member.join(found, "id").select(
        "vec_id", F.coalesce("component", "id").alias("component_id"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return vectors.select("vec_id").join(of_row, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def run_vector_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links, component and whether it stays, for every vector of the embeddings table."""
    return link_similar_vectors(read_corpus(spark, sf_dir, "embeddings"))
