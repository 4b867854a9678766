"""Licence notices in documents, found by exact set similarity.

A notice is known by the set of its words.  A block of text holds it when it
contains a given share of those words.  To find all such blocks without comparing
every text with every notice, the notices' words are ordered by how many
documents hold them, rarest first:

* prefix filter: a block with the wanted share must hold one of the first few words;
* length filter: the document must hold enough of the notice's words at all;
* positional filter: from the first common word on, enough words must be left.

What remains is verified block by block.  Short phrases are found exactly.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.texts import ascii_lower, read_corpus, row_key
from lendscope.sources.tables import store_table

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Wording of common notices, and the label of each.
NOTICES = (
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to "
        "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http www apache org licenses LICENSE 2.0",
    ),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version",
    ),
    (
        "bsd",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
)
CONTAINMENT = 0.85
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def notice_words(notice: str) -> list[str]:
    return [w for w in re.split(SEPARATORS, notice.lower()) if w]


def _spaced(text: Column) -> Column:
    """The text's words with one space before, between and after them."""
    plain = F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS, " ")
    return F.concat(F.lit(" "), F.btrim(plain), F.lit(" "))


def _places(words: Column, phrase: str, label: str) -> Column:
    """Where the phrase's words stand in a row."""
    parts = phrase.split()
    first = F.array_compact(F.transform(words, lambda w, i: F.when(w == parts[0], i)))
    follows = lambda i: F.forall(
        F.array(*[F.struct(F.lit(k).alias("k"), F.lit(p).alias("p")) for k, p in enumerate(parts)]),
        lambda one: F.get(words, i + one["k"]) == one["p"],
    )
    found = F.filter(first, lambda i: F.coalesce(follows(i), F.lit(False)))
    return F.transform(found, lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))


def _read_words(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Per document: key, number of words, places of the phrases, notice words held."""
    spaced = docs.select("doc_id", row_key("doc_id", "text").alias("row_key"), _spaced(F.col("text")).alias("spaced"))
    words = F.split(F.btrim("spaced"), " ")
    n_words = F.when(F.length("spaced") > 2, F.size("words")).otherwise(0)
    hit = F.lit(False)
    for phrase in PHRASES:
        hit = hit | F.col("spaced").contains(f" {phrase} ")
    places = F.concat(*[_places(F.col("words"), p, label) for p, label in PHRASES.items()])
    nothing = F.expr("cast(array() as array<struct<start:bigint,label:string>>)")
    return spaced.withColumn("words", words).select(
        "doc_id", "row_key", n_words.cast("long").alias("n_words"), F.when(hit, places).otherwise(nothing).alias("places"),
        F.array_intersect(F.array(*map(F.lit, vocabulary)), "words").alias("held"),
    )


def _notice_table(seen: dict[str, int], containment: float) -> tuple[list[str], list[dict]]:
    """Notice words, rarest first, and each notice's words in that order."""
    notices = [(label, notice_words(text)) for label, text in NOTICES]
    order = sorted({w for _, words in notices for w in words}, key=lambda w: (seen.get(w, 0), w))
    table = []
    for k, (label, words) in enumerate(notices):
        tokens = [w for w in order if w in set(words)]
        need = math.ceil(containment * len(tokens) - 1e-9)
        table.append({"notice": k, "label": label, "span": len(words), "tokens": tokens, "need": need})
    return order, table


def scan_licences(docs: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Per document: doc_id, n_words, places (start, label) of exact phrases, and
    notices (label, share of its words, first word of the block) found by similarity.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.  A NULL
    or empty text has none.  A notice of n words is looked for in blocks of 2n words
    that start every n words, so no notice falls between blocks.
    """
    spark = docs.sparkSession
    vocabulary = sorted({w for _, text in NOTICES for w in notice_words(text)})
    read = store_table(spark, _read_words(docs, vocabulary), "licence_words")
    # At most one row per notice word.
    counts = read.select(F.explode("held").alias("word")).groupBy("word").count().collect()
    order, notices = _notice_table({r["word"]: r["count"] for r in counts}, containment)
    schema = "notice int, label string, span int, tokens array<string>, need int"
    table = spark.createDataFrame([tuple(n.values()) for n in notices], schema).withColumn("n_tokens", F.size("tokens"))
    prefixes = table.select("notice", "n_tokens", "need", F.posexplode("tokens").alias("at", "word")).where(
        F.col("at") <= F.col("n_tokens") - F.col("need")
    )
    ordered = F.array_intersect(F.array(*map(F.lit, order)), "held")
    possible = (
        read.select("row_key", F.size("held").alias("n_held"), F.posexplode(ordered).alias("place", "word"))
        .join(F.broadcast(prefixes), "word")
        .where(F.col("n_held") >= F.col("need"))
        .where(F.least(F.col("n_tokens") - F.col("at"), F.col("n_held") - F.col("place")) >= F.col("need"))
        .select("row_key", "notice")
        .distinct()
    )
    texts = (
        docs.select(row_key("doc_id", "text").alias("row_key"), "text")
        .join(possible.select("row_key").distinct(), "row_key", "left_semi")
        .dropDuplicates(["row_key"])
    )
    words = texts.select("row_key", F.split(F.btrim(_spaced(F.col("text"))), " ").alias("words"))
    blocks = (
        possible.join(F.broadcast(table), "notice")
        .join(words, "row_key")
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.size("words") - 1, F.col("span"))))
        .withColumn("common", F.size(F.array_intersect("tokens", F.slice("words", F.col("start") + 1, 2 * F.col("span")))))
        .where("common >= need")
    )
    found = F.struct("label", (F.col("common") / F.col("n_tokens")).alias("share"), F.col("start").cast("long").alias("start"))
    notices_of = blocks.groupBy("row_key").agg(F.array_sort(F.collect_set(found)).alias("notices"))
    return (
        read.join(notices_of, "row_key", "left")
        .withColumn("notices", F.coalesce("notices", F.expr("cast(array() as array<struct<label:string,share:double,start:bigint>>)")))
        .select("doc_id", "n_words", "places", "notices")
    )


def run_licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the exact phrases."""
    starts, base = F.transform("places", lambda p: p["start"]), F.transform("places", lambda p: p["label"])
    similar = F.transform("notices", lambda n: n["label"])
    best = F.array_max(F.transform("notices", lambda n: n["share"]))
    return scan_licences(read_corpus(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, similar)), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"),
    )
