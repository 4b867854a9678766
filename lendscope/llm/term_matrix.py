"""A sparse document-term matrix in shards of compressed rows (CSR).

A task cuts its documents into blocks and codes the words of a block by a dictionary of the
block's own.  Only these dictionaries, which hold each word once, are shuffled: the words of
all blocks meet in buckets by their hash, each bucket numbers its words, and the blocks' codes
are then replaced by these numbers.  So a word that every document uses is sent once per block.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.texts import text_slices
from lendscope.sources.tables import store_table

#: Bytes of text in a block; a longer document is a block of its own.
BLOCK_BYTES = 1 << 22
#: Words that meet in one task to be numbered, on average; there are as many buckets as that takes.
BUCKET_WORDS = 1 << 20

# Little-endian integers of the arrays: places in a block's dictionary and counts, and the ends
# of rows and numbers of words in the whole matrix.
SMALL, LARGE = np.dtype("<i4"), np.dtype("<i8")


def _blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // block_bytes
        starts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(block)]
        yield from (batch.slice(a, b - a) for a, b in itertools.pairwise(starts) if b > a)


def _numbering() -> dict[bytes, int]:
    """Gives each new word the next number."""
    return defaultdict(itertools.count().__next__)


def _hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), dtype=LARGE, count=len(words))


def compress_rows(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Row ends, terms, counts and dictionary of some texts; terms are places in the
    dictionary, which is in order of the words' hashes."""
    places = _numbering()
    sizes, terms, counts = [], [np.zeros(0, dtype=SMALL)], [np.zeros(0, dtype=SMALL)]
    for text in texts:
        # Without arguments, split() of bytes knows just the six ASCII white-space characters.
        words = (map(places.__getitem__, some.encode().split()) for some in text_slices(text or ""))
        found, n = np.unique(np.fromiter(itertools.chain.from_iterable(words), dtype=SMALL), return_counts=True)
        terms.append(found)
        counts.append(n.astype(SMALL))
        sizes.append(len(found))
    words, order = list(places), np.argsort(_hashes(list(places)), kind="stable")
    place = np.empty(len(order), dtype=SMALL)
    place[order] = np.arange(len(order))
    return np.cumsum(sizes, dtype=LARGE), place[np.concatenate(terms)], np.concatenate(counts), [words[i] for i in order]


def number_words(blocks: DataFrame) -> DataFrame:
    """(shard, numbers) from (shard, n, words): the numbers of each of a block's ``n`` words
    within their bucket, for each bucket in turn."""
    buckets = 1 + (blocks.agg(F.sum("n")).first()[0] or 0) // BUCKET_WORDS

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, joined in zip(batch.column("shard").to_pylist(), batch.column("words"), strict=True):
                words = joined.as_py().split(b" ")
                held, first = np.unique(_hashes(words) * buckets >> 32, return_index=True)
                ends = [*first[1:].tolist(), len(words)]
                rows = zip(held.tolist(), first.tolist(), ends, strict=True)
                yield pa.RecordBatch.from_pylist([{"bucket": k, "shard": shard, "words": b" ".join(words[i:j])} for k, i, j in rows])

    def number(group: pa.Table) -> pa.Table:
        numbers = _numbering()
        # In order of shards, so that a repeated task gives the same numbers.
        group = group.sort_by("shard")
        found = (np.fromiter(map(numbers.__getitem__, w.as_py().split(b" ")), dtype=SMALL).tobytes() for w in group.column("words"))
        return group.select(["shard", "bucket"]).append_column("numbers", pa.array(found, pa.binary()))

    dealt = blocks.where("n > 0").select("shard", "words").mapInArrow(deal, "bucket long, shard long, words binary")
    numbered = dealt.groupBy("bucket").applyInArrow(number, "shard long, bucket long, numbers binary")
    return numbered.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("bucket", "numbers"))).alias("numbers"))


def document_term_shards(docs: DataFrame, text: str, keep: Sequence[Column], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """shard, documents (an array with the columns ``keep`` of each document), row_ends, terms
    and counts, where a term is a number that means the same word in every shard.  The arrays
    row_sums and row_entries hold each row's sum of counts and number of entries.

    Words are runs of characters other than the six ASCII white-space characters; case
    matters.  A NULL or empty text has an empty row.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, block in enumerate(_blocks(batches, block_bytes)):
            ends, terms, counts, words = compress_rows(block.column("text").to_pylist())
            documents = pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block.column("document"))
            arrays = [pa.array([x]) for x in (ends.tobytes(), terms.tobytes(), counts.tobytes(), len(words), b" ".join(words))]
            names = ["shard", "documents", "row_ends", "terms", "counts", "n", "words"]
            yield pa.RecordBatch.from_arrays([pa.array([first + number]), documents, *arrays], names)

    rows = docs.select(F.struct(*keep).alias("document"), F.col(text).alias("text"))
    arrays = f"shard long, documents array<{rows.schema['document'].dataType.simpleString()}>, row_ends binary, terms binary, counts binary"
    blocks = store_table(docs.sparkSession, rows.mapInArrow(shards, f"{arrays}, n long, words binary"), "document_blocks")

    def renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One shard at a time, as a shard is large.
        for shard in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            parts = shard.column("numbers")[0].as_py() or ()
            numbers = [np.frombuffer(part["numbers"], dtype=SMALL).astype(LARGE) + (part["bucket"] << 32) for part in parts]
            number_of = np.concatenate([np.zeros(0, dtype=LARGE), *numbers])
            row_ends, terms, counts = (np.frombuffer(shard.column(c)[0].as_buffer(), dtype=t) for c, t in (("row_ends", LARGE), ("terms", SMALL), ("counts", SMALL)))
            ends, upto = np.append(0, row_ends), np.append(0, np.cumsum(counts, dtype=LARGE))
            shard = shard.select(["shard", "documents", "row_ends", "terms", "counts"])
            shard = shard.set_column(3, "terms", pa.array([number_of[terms].tobytes()]))
            shard = shard.append_column("row_sums", pa.array([np.diff(upto[ends])]))
            yield shard.append_column("row_entries", pa.array([np.diff(ends)]))

    # Blocks without a single word have no numbers.
    numbered = blocks.drop("words").join(number_words(blocks), "shard", "left")
    return numbered.mapInArrow(renumber, f"{arrays}, row_sums array<long>, row_entries array<long>")


def row_totals(shards: DataFrame) -> DataFrame:
    """The documents of the shards with n_words, the sum of each row, and n_distinct, its
    number of entries."""
    zipped = F.arrays_zip("documents", "row_sums", "row_entries")
    return shards.select(F.explode(zipped).alias("row")).select(
        "row.documents.*", F.col("row.row_sums").alias("n_words"), F.col("row.row_entries").alias("n_distinct")
    )
