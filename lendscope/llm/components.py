"""Connected components of links, and bounded cells for comparing their members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.sources.tables import store_table


def _stars(links: DataFrame) -> DataFrame:
    """One round: everything tied to a node is tied to the smallest node it knows.

    ``links`` has a > b. First the larger neighbours of each node move to its
    smallest neighbour, then the smaller ones; chains halve in length each time.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    lowest = large.groupBy("a").agg(F.min("b").alias("low"))
    return (
        large.join(lowest, "a")
        .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("one"))
        .select("one.*").where("a > b").distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """id and component (the smallest id reachable) for every id in ``links`` (a, b).

    Links may repeat and point either way; a row that links an id with itself is ignored.
    Every round is stored, so a lost executor costs at most the work of one.
    """
    spark = links.sparkSession
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    seen = None
    while True:
        links = store_table(spark, links, "component_links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen, links = state, _stars(links)
    # Every node now hangs directly on the smallest of its component.
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return roots.unionByName(links.select(F.col("a").alias("id"), F.col("b").alias("component")))


CELL = ["cell", "cell_i", "cell_j"]


def comparison_cells(members: DataFrame, limit: int) -> DataFrame:
    """Copies of ``members`` (component, id, weight, ...) dealt into cells (CELL, part), such
    that any two members of a component meet in exactly one cell.

    Small components share cells of about ``limit`` weight.  A larger one is split into
    parts of that weight, and every two parts have a cell: there, only members with
    different ``part`` are to be compared, unless the cell is of one part alone.
    """
    spark = members.sparkSession
    parts = F.ceil(F.sum("weight") / limit).cast("int")
    sizes = store_table(spark, members.groupBy("component").agg(parts.alias("parts"), F.sum("weight").alias("total")), "component_sizes")
    small = sizes.where("parts = 1").agg(F.sum("total")).first()[0] or 0
    n_shared = max(1, -(-int(small) // limit))
    part = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("id"), "parts")).otherwise(0).cast("int")
    dealt = members.join(sizes.select("component", "parts"), "component").withColumn("part", part)
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return dealt.withColumn("other", other).select(
        *members.columns,
        "part",
        F.when(F.col("parts") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(n_shared))).alias("cell"),
        F.when(F.col("parts") > 1, F.least("part", "other")).otherwise(-1).alias("cell_i"),
        F.when(F.col("parts") > 1, F.greatest("part", "other")).otherwise(-1).alias("cell_j"),
    )


def spanning_links(ids, linked) -> list[tuple[int, int]]:
    """Fewest pairs that connect what ``linked(k)`` (indexes linked with k) connects."""
    seen, out = [False] * len(ids), []
    for root in range(len(ids)):
        if seen[root]:
            continue
        seen[root], todo = True, [root]
        while todo:
            k = todo.pop()
            for other in linked(k):
                if not seen[other]:
                    seen[other] = True
                    todo.append(other)
                    out.append((ids[k], ids[other]))
    return out
