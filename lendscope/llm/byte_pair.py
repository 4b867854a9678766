"""Byte-level byte-pair encoding and decoding of whole documents.

Pre-tokenisation works on arrays: every code point gets a class, and a small
automaton over the classes says where a piece starts.  The automaton is run by
an associative scan: each block of characters is reduced to the function from
the state before it to the state after it, the functions are chained, and the
blocks are then filled in.  The pieces are merged into tokens once each and
remembered, because most pieces repeat.

The pieces equal the matches of the usual pattern of such vocabularies::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
import sys
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.llm.texts import read_corpus

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Code points handled at once; bounds a task's memory whatever the documents' lengths.
BLOCK_CHARS = 1 << 20
#: Merged pieces remembered by a Python worker.
CACHE_PIECES = 1 << 19

# The code points with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(map(chr, range(0x2000, 0x200B))) + "    　"

LETTER, NUMBER, OTHER, SHORT, LONG, SPACE, LAST_BLANK, BLANK, END = range(9)
# States: what the piece in progress is. FRESH: none; JOINER: one space, which the next
# run joins; SUFFIX_1 and SUFFIX_2: a contraction that takes so many more letters.
FRESH, LETTERS, NUMBERS, OTHERS, JOINER, BLANKS, SUFFIX_1, SUFFIX_2 = range(8)
STARTS = 8  # flag of a transition that starts a piece


def _automaton() -> np.ndarray:
    """Next state, plus STARTS, by class and state."""
    table = np.empty((9, 8), dtype=np.uint8)
    for kind, run in ((LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS)):
        table[kind] = run | STARTS
        table[kind, [run, JOINER]] = run
    table[LETTER, [SUFFIX_1, SUFFIX_2]] = FRESH, SUFFIX_1
    for kind, state in ((SHORT, SUFFIX_1), (LONG, SUFFIX_2)):
        table[kind] = state | STARTS
        table[kind, [OTHERS, JOINER]] = OTHERS
    table[SPACE] = JOINER | STARTS
    table[LAST_BLANK] = FRESH | STARTS
    table[BLANK] = BLANKS | STARTS
    table[BLANK, BLANKS] = BLANKS
    table[END] = FRESH
    return table


TRANSITIONS = _automaton()


@functools.cache
def _class_of_code_point() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter(
        (kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(sys.maxunicode + 1)), dtype=np.uint8, count=sys.maxunicode + 1
    )
    table[[ord(c) for c in WHITE_SPACE]] = BLANK
    return table


def _classes(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Class of each character, as far as it depends on what follows."""
    kinds = _class_of_code_point()[points]
    kinds[ends] = END
    following = np.append(kinds[1:], END)
    last = (kinds == BLANK) & (following != BLANK) & (following != END)
    kinds[last] = np.where(points[last] == 0x20, SPACE, LAST_BLANK)
    at = np.flatnonzero(points == 0x27)
    padded = np.append(points, [0, 0])
    one, two = padded[at + 1], padded[at + 2]
    kinds[at[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pair = one.astype(np.int64) << 32 | two
    kinds[at[np.isin(pair, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    return kinds


def _run(kinds: np.ndarray, width: int = 64) -> np.ndarray:
    """Whether each character starts a piece, by a scan over transition functions."""
    n = len(kinds)
    blocks = np.full((-(-n // width), width), END, dtype=np.uint8)
    blocks.ravel()[:n] = kinds
    columns = np.ascontiguousarray(blocks.T)
    table = TRANSITIONS.ravel()
    # The function of each block: its last state for every state before it.
    after = np.repeat(np.arange(8, dtype=np.uint8)[:, None], len(blocks), axis=1)
    for column in columns:
        after = table[(column << 3) | after] & 7
    before, state = np.empty(len(blocks), dtype=np.uint8), FRESH
    for i, function in enumerate(after.T.tolist()):
        before[i] = state
        state = function[state]
    starts = np.empty(columns.shape, dtype=bool)
    for i, column in enumerate(columns):
        step = table[(column << 3) | before]
        starts[i] = step >= STARTS
        before = step & 7
    return starts.T.ravel()[:n]


def split_pieces(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """All pieces of the texts in order, and how many each text has."""
    joined = "\0".join(texts) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    starts = np.flatnonzero(_run(_classes(points, ends)))
    until = np.append(starts[1:], len(joined))
    # The last piece of a text stops before the mark at its end.
    text_of = np.searchsorted(ends, starts)
    until = np.minimum(until, ends[text_of])
    pieces = [joined[a:b] for a, b in zip(starts.tolist(), until.tolist(), strict=True)]
    return pieces, np.bincount(text_of, minlength=len(texts))


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge neighbours, lowest rank first and leftmost among equals, until none merge."""
    if piece in ranks:
        return [ranks[piece]]
    parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
    right, left = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    heap = [(rank, i, pair) for i in range(len(parts) - 1) if (rank := ranks.get(pair := piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = right[i]
        if parts[i] is None or j == len(parts) or parts[i] + parts[j] != pair:
            continue  # one side has been merged meanwhile
        parts[i], parts[j], right[i] = pair, None, right[j]
        if right[i] < len(parts):
            left[right[i]] = i
            if (rank := ranks.get(new := pair + parts[right[i]])) is not None:
                heapq.heappush(heap, (rank, i, new))
        if left[i] >= 0 and (rank := ranks.get(new := parts[left[i]] + pair)) is not None:
            heapq.heappush(heap, (rank, left[i], new))
    return [ranks[p] for p in parts if p is not None]


class Encoder(dict):
    """Ids of pieces as little-endian 32-bit integers, merged at first sight."""

    def __init__(self, rank_lines: bytes):
        super().__init__()
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_lines.splitlines())}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHE_PIECES:
            self.clear()
        ids = merge_piece(piece.encode("utf-8", "surrogatepass"), self.ranks)
        made = np.array(ids, dtype="<u4").tobytes()
        if len(piece) <= 64:
            self[piece] = made
        return made

    def encode(self, texts: list[str]) -> list[bytes]:
        pieces, counts = split_pieces(texts)
        encoded, at, out = list(map(self.__getitem__, pieces)), 0, []
        for n in counts.tolist():
            out.append(b"".join(encoded[at : at + n]))
            at += n
        return out


def read_ranks(path: str | None = None) -> bytes:
    """The vocabulary file: one base64 token and its rank per line."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def encoder(rank_lines: bytes) -> Encoder:
    """One encoder per Python worker, so that its memory of pieces outlives a task."""
    return Encoder(rank_lines)


def blocks_of(batch: pd.DataFrame, text: str = "text", limit: int = BLOCK_CHARS) -> Iterator[pd.DataFrame]:
    """Slices of a batch of about ``limit`` characters of text, at least one row each."""
    block = batch[text].str.len().fillna(0).cumsum() // limit
    for _, rows in batch.groupby(block.to_numpy(), sort=False):
        yield rows


def _with(schema: T.StructType, **new: T.DataType) -> T.StructType:
    kept = [f for f in schema.fields if f.name not in new]
    return T.StructType(kept + [T.StructField(k, v) for k, v in new.items()])


def encode_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``docs`` with ``ids`` and ``offsets``: for each token its id and the byte of the
    UTF-8 text at which it starts, both as little-endian 32-bit integers.

    A NULL or empty text has no tokens.  No string is taken for a special token.
    Columns of ``docs`` named like the new ones are replaced.
    """
    lines = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    plain = docs.drop("ids", "offsets")
    schema = _with(plain.schema, ids=T.BinaryType(), offsets=T.BinaryType())
    return plain.mapInArrow(lambda batches: _appended(batches, ["text"], ["ids", "offsets"], lambda rows: encode_batches(rows, lines.value)), schema)


def _appended(
    batches: Iterator[pa.RecordBatch], read: list[str], made: list[str], step: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]
) -> Iterator[pa.RecordBatch]:
    """The batches with the columns ``made`` by a step, which gets the columns ``read`` only and
    returns its rows in order, in blocks.  So other columns don't pass through pandas, which
    would round large numbers next to a NULL."""
    for batch in batches:
        at = 0
        for rows in step(iter([batch.select(read).to_pandas()])):
            part = batch.slice(at, len(rows))
            at += len(rows)
            for name in made:
                part = part.append_column(name, pa.array(rows[name], pa.binary()))
            yield part


def encode_batches(batches: Iterator[pd.DataFrame], rank_lines: bytes) -> Iterator[pd.DataFrame]:
    """``encode_documents`` within a task."""
    own, lengths = encoder(rank_lines), _token_table(rank_lines)[1]
    for batch in batches:
        for rows in blocks_of(batch):
            ids = own.encode(rows["text"].fillna("").tolist())
            sizes = (lengths[np.frombuffer(x, dtype="<u4")] for x in ids)
            offsets = [(np.cumsum(s) - s).astype("<u4").tobytes() for s in sizes]
            yield rows.assign(ids=ids, offsets=offsets)


@functools.lru_cache(maxsize=2)
def _token_table(rank_lines: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all tokens in a row, and each token's length and place there."""
    by_id = {int(b): base64.b64decode(a) for a, b in map(bytes.split, rank_lines.splitlines())}
    tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
    lengths = np.array([len(t) for t in tokens], dtype=np.int64)
    return np.frombuffer(b"".join(tokens), dtype=np.uint8), lengths, np.cumsum(lengths) - lengths


def decode_documents(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ids stand for.

    Each token's bytes are copied to its offset, for all tokens of a document at
    once; any slice of ids and offsets decodes on its own.
    """
    lines = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    plain = encoded.drop("decoded")
    decode = lambda rows: decode_batches(rows, lines.value)
    return plain.mapInArrow(lambda batches: _appended(batches, ["ids", "offsets"], ["decoded"], decode), _with(plain.schema, decoded=T.BinaryType()))


def decode_batches(batches: Iterator[pd.DataFrame], rank_lines: bytes) -> Iterator[pd.DataFrame]:
    """``decode_documents`` within a task."""
    table, lengths, places = _token_table(rank_lines)

    def one(ids: bytes, offsets: bytes) -> bytes:
        which, at = np.frombuffer(ids, dtype="<u4"), np.frombuffer(offsets, dtype="<u4").astype(np.int64)
        if not len(which):
            return b""
        sizes = lengths[which]
        source = np.arange(sizes.sum()) + np.repeat(places[which] - at + at[0], sizes)
        return table[source].tobytes()

    for batch in batches:
        yield batch.assign(decoded=[one(i, o) for i, o in zip(batch["ids"], batch["offsets"], strict=True)])


def run_byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    docs = read_corpus(spark, sf_dir).select("doc_id", "text")
    lines = spark.sparkContext.broadcast(read_ranks())

    # In one task, so that a block's ids are dropped before the next block comes.
    both = lambda rows: decode_batches(encode_batches(rows, lines.value), lines.value)

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _appended(batches, ["text"], ["ids", "decoded"], both):
            yield batch.select(["doc_id", "ids", "decoded"])

    return docs.mapInArrow(round_trip, "doc_id long, ids binary, decoded binary").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
