"""Token counts, compared with the tokenizer library itself."""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendscope.llm import token_counts
from lendscope.llm.texts import text_slices

# Ᲊ and ՘ are newer than some Unicode tables.
ODD = [
    None, "", " ", "\n\n a", "don't we'll 'tis 'S", "x  \n y\t\tz  ", "١٢ ⅷ 漢字 é́", "\x1c \x85\xa0　a", "a" * 5000, " " * 3000 + "b",
    "<|endoftext|>", " <|endoftext|><|endoftext|>a<|endof", "\0a\0", "aᲉb ՘c 1՘", "� �",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE))


def test_odd_texts(spark, tokenizer):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices("'' stmdrevl  \n\t\xa0ab1٣!é漢Ᲊ", k=rng.randrange(1, 90))) for _ in range(500)]
    docs = spark.createDataFrame([(None if i == 1 else (1 << 60) + i, i, t, "own") for i, t in enumerate(texts)], "doc_id long, i int, text string, n_tokens string")
    got = docs.withColumn("counted", token_counts.token_counter(spark)(F.col("text"))).orderBy("i").collect()
    assert [r["counted"] for r in got] == [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]
    assert [r["doc_id"] for r in got] == [None if i == 1 else (1 << 60) + i for i in range(len(texts))]
    assert {r["n_tokens"] for r in got} == {"own"}


def test_whole_tokens_are_proved(tokenizer):
    whole = token_counts.whole_tokens(tokenizer)
    assert len(whole) > 45_000 and " the" in whole and "<|endoftext|>" not in whole


def test_forgetting_pieces_changes_nothing(tokenizer, monkeypatch):
    monkeypatch.setattr(token_counts, "CACHE_PIECES", 3)
    counts = token_counts.PieceCounts(tokenizer.to_str(), token_counts.whole_tokens(tokenizer))
    text = " ".join(f"qzx{i}vv" for i in range(50))
    assert counts.count(text) == counts.count(text) == len(tokenizer.encode(text).ids)


def test_slices_of_long_texts(tokenizer):
    text = "one  two\n three " * 40 + "x" * 100 + "  end"
    slices = list(text_slices(text, 20))
    assert "".join(slices) == text and len(slices) > 20
    assert sum(len(tokenizer.encode(s)) for s in slices) == len(tokenizer.encode(text))


def test_other_kinds_of_vocabulary_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = json.load(file)
    with pytest.raises(ValueError):
        token_counts.check_supported(definition)


def test_corpus(spark, tiny_dir, tokenizer):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}
    rows = token_counts.run_token_counts(spark, tiny_dir).collect()
    assert len(rows) == len(docs)
    for r in rows:
        text = docs[r["doc_id"]]
        n = len(tokenizer.encode(text, add_special_tokens=False))
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 1024)
