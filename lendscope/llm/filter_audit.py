"""What each document filter removes, in every order in which the filters can be applied.

Two filters look at the words of a document: their numbers are row sums and entry counts of a
sparse document-term matrix.  A document's result under any order follows from the set of
filters that it fails, so documents are counted by that set first, and only these few counts
meet the orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.term_matrix import document_term_shards, row_totals
from lendscope.llm.texts import read_corpus
from lendscope.sources.tables import store_table

#: Fewest words, and fewest distinct words in a hundred.
LEAST_WORDS, LEAST_DISTINCT_PERCENT = 50, 65
#: Most capital letters in a hundred characters.
MOST_CAPITALS_PERCENT = 5
SYMBOLS = r"[#$%&*|]"


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, part and ``failed``, the letters of the filters that the document fails:

    A: too few words; B: too few distinct words; C: too many capital letters; D: holds a symbol
    of markup or code; E: repeats the text of a document with a smaller id.

    Reads doc_id, text and source; other columns are ignored.  A NULL text is an empty one,
    and a NULL source an empty string.  A document without id fails E never, nor makes others
    fail it; rows with equal ids don't make each other fail it.
    """
    text = F.coalesce("text", F.lit(""))
    keep = [
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.char_length(text)).alias("capitals"),
        text.rlike(SYMBOLS).alias("symbols"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    ]
    rows = store_table(docs.sparkSession, row_totals(document_term_shards(docs, "text", keep)), "audited_documents")
    # The first document of each text, found again by its id: no join key is frequent.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    rows = rows.join(firsts, ["doc_id", "digest"], "left")
    fails = {
        "A": F.col("n_words") < LEAST_WORDS,
        "B": 100 * F.col("n_distinct") < LEAST_DISTINCT_PERCENT * F.col("n_words"),
        "C": F.col("capitals"),
        "D": F.col("symbols"),
        "E": F.col("doc_id").isNotNull() & F.col("first").isNull(),
    }
    return rows.select("doc_id", "part", F.concat_ws("", *(F.when(c, F.lit(k)) for k, c in fails.items())).alias("failed"))


def audit_orders(failed: DataFrame, filters: Sequence[str], tallies: dict[str, Column]) -> DataFrame:
    """Per part, order of the filters and step: what the step's filter does.

    ``failed`` has part and ``failed``, the one-letter names of the filters that a document
    fails.  ``tallies`` names conditions on its rows; the documents that meet one and are removed
    in a step are counted under its name.
    """
    counts = [F.count("*").alias("n"), *(F.count_if(c).alias(name) for name, c in tallies.items())]
    patterns = failed.groupBy("part", "failed").agg(*counts)
    orders = ["".join(p) for p in permutations(filters)]
    steps = patterns.withColumn("filter_order", F.explode(F.array(*map(F.lit, orders)))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(filters))))
    )
    letter = F.expr("substring(filter_order, step, 1)")
    # A document is still there if no earlier step's filter is among those that it fails.
    there = F.expr("translate(failed, substring(filter_order, 1, step - 1), '') = failed")
    fails = F.contains(F.col("failed"), letter)
    total = lambda condition, value="n": F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0))
    # Each filter that a document fails removes it in an equal share of the orders.
    share = F.expr(f"n * {len(orders)} div length(failed)")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(there & ~fails).alias("kept"),
        total(there & fails).alias("removed"),
        total(~there & fails).alias("redundant"),
        total(F.col("failed") == letter).alias("unique_fails"),
        *(total(there & fails, name).alias(name) for name in tallies),
        F.coalesce(F.sum(F.when(fails, share)), F.lit(0)).alias("shapley"),
    )


def run_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five document filters in all 120 orders, by source, with the labelled good and
    toxic documents that each step removes."""
    failed = failed_filters(read_corpus(spark, sf_dir))
    is_one = lambda column: F.max(F.coalesce(F.col(column) == 1, F.lit(False)))
    labels = read_corpus(spark, sf_dir, "labels").groupBy("doc_id").agg(is_one("quality").alias("good"), is_one("toxic").alias("toxic"))
    tallies = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    return audit_orders(failed.join(labels, "doc_id", "left"), "ABCDE", tallies)
