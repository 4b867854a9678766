"""Packing of tokenised documents into training sequences of fixed length.

Documents longer than a sequence are cut; everything else stays whole.  The
remaining pieces are dealt evenly into groups of bounded size, and each group
is packed by a grouping genetic algorithm: a child takes some of the best-filled
sequences of one parent whole, drops the other parent's sequences that hold any
of their pieces, and best-fits the pieces displaced by that.  Each group evolves
on several islands, in separate tasks; between epochs every island sends its best
packing to the next one.
"""

from __future__ import annotations

import functools
import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.byte_pair import blocks_of, encoder, read_ranks
from lendscope.llm.texts import read_corpus
from lendscope.sources.tables import store_table

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
#: Pieces packed together. More waste less at the edges and need more memory per task.
GROUP_PIECES = 16_384
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 2, 2, 6, 4
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def tokenizer(rank_lines: bytes) -> tiktoken.Encoding:
    """The same ids as ``byte_pair.encode_documents``, from compiled code."""
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=encoder(rank_lines).ranks, special_tokens={})


def cut(length: int, room: int = SEQUENCE_TOKENS) -> list[int]:
    """Where the pieces of a document start, and its end: all but the first piece are full."""
    first = length % room or room
    return [0, *range(first, length + 1, room)]


def document_pieces(docs: DataFrame, rank_file: str | None = None, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """Per piece: doc_id, piece, start, length, ids (little-endian 32-bit integers).

    A document's ids end with an end-of-text id, so that a NULL or empty text is one
    piece of one id.
    """
    lines = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = tokenizer(lines.value)
        for batch in batches:
            for rows in blocks_of(batch):
                out = []
                for doc_id, text in zip(rows["doc_id"], rows["text"].fillna(""), strict=True):
                    ids = np.append(own.encode_to_numpy(text, disallowed_special=()), END_OF_TEXT).astype("<u4")
                    edges = cut(len(ids), room)
                    out += [(doc_id, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
                made = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids"])
                yield made

    # Ids travel as text, because pandas would round large ones next to a missing one.
    named = docs.select(F.col("doc_id").cast("long").cast("string"), "text")
    return named.mapInPandas(pieces, "doc_id string, piece int, start long, length long, ids binary").withColumn("doc_id", F.col("doc_id").cast("long"))


class Packer:
    """Packings of one group.  A packing is a list of bins, a bin a list of pieces."""

    def __init__(self, sizes: list[int], room: int, seed: int):
        self.sizes, self.room, self.random = sizes, room, random.Random(seed)

    def best_fit(self, items: list[int], bins: list[list[int]]) -> list[list[int]]:
        """Put each item into the fullest bin that still takes it."""
        sizes, room = self.sizes, self.room
        by_space: list[list[int]] = [[] for _ in range(room + 1)]
        spaces = 0  # bit s: some bin has s tokens left
        for k, held in enumerate(bins):
            space = room - sum(map(sizes.__getitem__, held))
            by_space[space].append(k)
            spaces |= 1 << space
        for item in items:
            size = sizes[item]
            fitting = spaces >> size
            if fitting:
                space = size + (fitting & -fitting).bit_length() - 1
                k = by_space[space].pop()
                if not by_space[space]:
                    spaces ^= 1 << space
            else:
                space, k = room, len(bins)
                bins.append([])
            bins[k].append(item)
            by_space[space - size].append(k)
            spaces |= 1 << (space - size)
        return bins

    def fresh(self, noise: float) -> list[list[int]]:
        """Best fit in order of size, disturbed by up to ``noise`` of each size."""
        order = sorted(range(len(self.sizes)), key=lambda i: -self.sizes[i] * (1 + noise * self.random.random()))
        return self.best_fit(order, [])

    def fill(self, held: list[int]) -> int:
        return sum(map(self.sizes.__getitem__, held))

    def fitness(self, bins: list[list[int]]) -> tuple[int, int]:
        """Fewer bins first, then more unequal ones, which leave room in one place."""
        return -len(bins), sum(self.fill(b) ** 2 for b in bins)

    def cross(self, donor: list[list[int]], other: list[list[int]]) -> list[list[int]]:
        best = sorted(donor, key=self.fill, reverse=True)[: max(1, len(donor) // 2)]
        taken = self.random.sample(best, max(1, len(best) // 3))
        injected = {i for held in taken for i in held}
        kept, displaced = [], []
        for held in other:
            if injected.isdisjoint(held):
                kept.append(list(held))
            else:
                displaced += [i for i in held if i not in injected]
        # The emptiest bins are emptied too, so that others can take their pieces.
        kept.sort(key=self.fill)
        n_freed = len(kept) // 50 + 1
        displaced += [i for held in kept[:n_freed] for i in held]
        displaced.sort(key=lambda i: -self.sizes[i])
        return self.best_fit(displaced, [list(h) for h in taken] + kept[n_freed:])

    def evolve(self, elites: list[list[list[int]]], generations: int = GENERATIONS, population: int = POPULATION) -> list[list[int]]:
        least = -(-sum(self.sizes) // self.room)
        judged = lambda bins: (self.fitness(bins), bins)
        rank = lambda living: sorted(living, key=lambda one: one[0], reverse=True)[:population]
        living = rank([judged(b) for b in elites + [self.fresh(0.1 * k) for k in range(population - len(elites))]])
        for _ in range(generations):
            if len(living[0][1]) <= least:
                break  # no packing has fewer bins
            pairs = (self.random.sample(living, 2) for _ in range(population // 2))
            living = rank(living + [judged(self.cross(a[1], b[1])) for a, b in pairs])
        return living[0][1]


def _bins_of(numbers: np.ndarray) -> list[list[int]]:
    order = np.argsort(numbers, kind="stable")
    return [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1)]


def _epoch(problems: DataFrame, room: int) -> DataFrame:
    """Evolve every island once, from its own best packing and its visitor, if it has them."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                packer = Packer(row.sizes.tolist(), room, hash((row.pack, row.island, row.epoch)))
                elites = [_bins_of(x) for x in (row.own, row.visitor) if x is not None and len(x)]
                bins = packer.evolve(elites)
                numbers, offsets = np.zeros(len(row.sizes), dtype=np.int64), np.zeros(len(row.sizes), dtype=np.int64)
                for k, held in enumerate(bins):
                    numbers[held] = k
                    offsets[held] = np.cumsum([0, *row.sizes[held][:-1]])
                n, squares = packer.fitness(bins)
                made = (row.pack, row.island, row.epoch + 1, row.uids, row.sizes, numbers, offsets, -n, squares)
                yield pd.DataFrame([made], columns=["pack", "island", "epoch", "uids", "sizes", "own", "offsets", "n_bins", "squares"])

    schema = (
        "pack long, island int, epoch int, uids array<long>, sizes array<long>, own array<long>, "
        "offsets array<long>, n_bins long, squares long"
    )
    columns = ["pack", "island", "epoch", "uids", "sizes", "own", "visitor"]
    return problems.select(columns).repartition("pack", "island").mapInPandas(run, schema)


def pack_pieces(pieces: DataFrame, room: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """uid, sequence_id and offset for each row of ``pieces`` (uid, length).

    Full pieces have a sequence of their own.  Equal lengths, repeated rows and
    any share of one document are dealt evenly, since groups are formed by uid.
    """
    spark = pieces.sparkSession
    whole = pieces.where(F.col("length") == room).select("uid", (-1 - F.col("uid")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    part = pieces.where(F.col("length") < room)
    groups = max(1, -(-part.count() // group_pieces))
    member = F.struct("uid", "length")
    state = (
        part.groupBy(F.pmod(F.xxhash64("uid"), F.lit(groups)).alias("pack"))
        .agg(F.array_sort(F.collect_list(member)).alias("members"))
        .select("pack", F.col("members.uid").alias("uids"), F.col("members.length").alias("sizes"))
        .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
        .withColumns({"epoch": F.lit(0), "own": F.lit(None).cast("array<long>"), "visitor": F.lit(None).cast("array<long>")})
    )
    for epoch in range(EPOCHS):
        if epoch:
            visitors = state.select("pack", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("own").alias("visitor"))
            state = state.join(visitors, ["pack", "island"])
        state = store_table(spark, _epoch(state, room), "packing_epoch")
    best = state.groupBy("pack").agg(
        F.min_by(F.struct("uids", "own", "offsets"), F.struct("n_bins", -F.col("squares"), "island")).alias("best")
    )
    placed = best.select("pack", F.explode(F.arrays_zip("best.uids", "best.own", "best.offsets")).alias("one"))
    return whole.unionByName(
        placed.select("one.uids", (F.col("pack") * (1 << 32) + F.col("one.own")).alias("sequence_id"), F.col("one.offsets").alias("offset"))
        .withColumnRenamed("uids", "uid")
    )


def pack_documents(docs: DataFrame, rank_file: str | None = None, room: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Every row of ``docs`` is packed, repeated ones too; other columns are ignored.
    """
    crc = F.crc32("ids").alias("ids_crc32")
    numbered = document_pieces(docs, rank_file, room).select(
        F.monotonically_increasing_id().alias("uid"), "doc_id", "piece", "start", "length", crc
    )
    pieces = store_table(docs.sparkSession, numbered, "document_pieces")
    return pieces.join(pack_pieces(pieces.select("uid", "length"), room, group_pieces), "uid").drop("uid")


def packed_sequences(docs: DataFrame, packed: DataFrame, rank_file: str | None = None) -> DataFrame:
    """The training rows: sequence_id and its ids, from documents with unique ids and their packing."""
    ids = document_pieces(docs, rank_file).select("doc_id", "piece", "ids")
    parts = packed.join(ids, ["doc_id", "piece"]).groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return parts.select("sequence_id", joined.alias("ids"))


def run_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens."""
    return pack_documents(read_corpus(spark, sf_dir))
