"""Token counts of whole documents, without building the tokens.

Most words of ordinary text are one token each.  Which vocabulary strings encode alone as
one token is proved once, by encoding all of them.  A document is then cut into the pieces
that the vocabulary never merges across; a piece that equals such a string counts one, and
only the others are merged.  Their counts are remembered, because they repeat too.
"""

from __future__ import annotations

import functools
import json
import os
import sys
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendscope.llm.texts import read_corpus, text_slices

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Tokens that a training sequence holds.
SEQUENCE_TOKENS = 1024
#: Merged pieces remembered by a Python worker.
CACHE_PIECES = 1 << 19

# The pieces that byte-level vocabularies of this kind merge within.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary strings that, encoded alone, give just their own token."""
    ids = range(tokenizer.get_vocab_size(with_added_tokens=False))
    texts = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    found = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [text for i, text, made in zip(ids, texts, found, strict=True) if made.ids == [i]]


def check_supported(definition: dict) -> None:
    """Refuse vocabularies that cut texts in another way than this module."""
    split = definition["pre_tokenizer"] or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    if definition["model"]["type"] != "BPE" or definition["normalizer"] or not plain:
        raise ValueError("token counts need a byte-level BPE vocabulary without normaliser and prefix space")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in definition["added_tokens"]):
        raise ValueError("token counts don't support special tokens that take in white space or need word ends")


@functools.cache
def _recent_characters() -> np.ndarray:
    """Of all code points, those whose class Unicode tables may disagree on: letters and
    numbers newer than Python's table."""
    every = [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]
    recent = np.zeros(sys.maxunicode + 1, dtype=bool)
    recent[[ord(c) for c in regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, every))) if unicodedata.category(c) == "Cn"]] = True
    return recent


def has_recent_characters(text: str) -> bool:
    return not text.isascii() and bool(_recent_characters()[np.frombuffer(text.encode("utf-32-le"), dtype="<u4")].any())


class PieceCounts(dict):
    """Tokens of each piece: one for whole tokens, and merged at first sight for others."""

    def __init__(self, definition: str, whole: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.tokenizer, self.whole = Tokenizer.from_str(definition), whole
        # The longest special string wins where several start at one place.
        special = sorted((t["content"] for t in json.loads(definition)["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHE_PIECES + len(self.whole):
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        n = len(self.tokenizer.encode(piece, add_special_tokens=False))
        if len(piece) <= 64:
            self[piece] = n
        return n

    def pieces(self, text: str) -> list[str]:
        if has_recent_characters(text):
            return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return PIECES.findall(text)

    def count(self, text: str) -> int:
        parts = self.special.split(text)
        inside = (sum(map(self.__getitem__, self.pieces(some))) for part in parts for some in text_slices(part))
        return len(parts) - 1 + sum(inside)


@functools.lru_cache(maxsize=2)
def piece_counts(definition: str, whole: tuple[str, ...]) -> PieceCounts:
    """One table per Python worker, so that what it has learned outlives a task."""
    return PieceCounts(definition, list(whole))


def token_counter(spark: SparkSession, tokenizer_file: str | None = None) -> Callable[[Column], Column]:
    """A function that turns a text column into its number of tokens.

    The numbers are those of the ``tokenizers`` library for a byte-level BPE file, without
    begin and end tokens.  The special strings of the vocabulary count one token each.  A
    NULL or empty text has none.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    check_supported(json.loads(definition))
    shared = spark.sparkContext.broadcast((definition, tuple(whole_tokens(Tokenizer.from_str(definition)))))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = piece_counts(*shared.value)
        for texts in batches:
            yield pa.array((counts.count(t.as_py() or "") for t in texts), pa.int64(), size=len(texts))

    return count


def run_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence."""
    docs = read_corpus(spark, sf_dir)
    n_tokens = token_counter(spark)(F.col("text"))
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)
