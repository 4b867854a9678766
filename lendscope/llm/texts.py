"""Column expressions that several text operators share."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.sources.tables import table_path

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_corpus(spark: SparkSession, source_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.  Texts without other letters take the fast built-in."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ASCII_UPPER, ASCII_UPPER.lower()))


def row_key(*columns: str) -> Column:
    """A join key that spreads NULL and repeated ids: rows share a key only
    when all the given columns agree (or, harmlessly, when 64-bit hashes do)."""
    return F.xxhash64(*columns)


# A place where a text can be cut: a space after something that isn't white space.
_CUT = re.compile(r"(?<=\S) ")


def text_slices(text: str, limit: int = 1 << 20) -> Iterator[str]:
    """The text in slices of about ``limit`` characters, so that its words never lie in
    memory all at once.  A slice ends before a space that follows a word."""
    start = 0
    while len(text) - start > limit and (cut := _CUT.search(text, start + limit)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]
