"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and works on all documents that the stage before
it kept.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm import line_dedup, packing, quality, secret_scan, shingle_join
from lendscope.llm.texts import WHITE_SPACE, read_corpus
from lendscope.sources.tables import store_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the quality classifier rejects.

    NULL and empty texts are judged as texts without words, and repeated rows alike.  Without
    labels of both kinds every document stays.
    """
    return quality.good_documents(docs, quality.fit_quality(docs, read_corpus(spark, sf_dir, "labels")))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the lines that ten or more documents share.

    A text made of such lines only would vanish with all its copies.  One document
    keeps it whole: of those with the same text, the one with the smallest id.
    NULL and empty texts stay as they are.
    """
    cleaned = line_dedup.dedup_lines(_set_aside(docs))
    emptied = (F.col("n_dropped") > 0) & (F.btrim("kept_text", F.lit(WHITE_SPACE)) == "")
    text = F.when((F.col("n_dropped") > 0) & ~F.col("emptied"), F.col("kept_text")).otherwise(F.col("text"))
    marked = cleaned.withColumn("emptied", emptied).withColumn("text", text).select("doc_id", "text", "others", "emptied")
    marked = store_table(spark, marked, "shared_lines_dropped")
    first = F.min_by(F.struct("doc_id", "text", "others"), F.struct(F.col("doc_id").isNull(), "doc_id")).alias("first")
    whole = marked.where("emptied").groupBy(F.sha2(F.encode("text", "UTF-8"), 256)).agg(first).select("first.*")
    return _with_text(docs, marked.where("not emptied").drop("emptied").unionByName(whole))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group whose 5-word shingles agree to 80 percent or more.

    Documents without words, NULL texts among them, all stay; of rows with equal ids and
    texts one stays.
    """
    return shingle_join.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with every secret replaced; the documents stay, those without text too."""
    return _with_text(docs, secret_scan.mask_secrets(secret_scan.scan_secrets(_set_aside(docs))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of a document lies in the training sequences.

    A NULL or empty text is a piece of one token, which ends it; repeated rows are packed each.
    """
    return packing.pack_documents(docs)


def _set_aside(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``others``, which holds the other columns, so that an operator's new
    columns can't replace them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0), *others).alias("others"))


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of the documents again, with the length of the new text."""
    known = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return changed.select(*[known.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near copies", keep_one_of_near_copies),
    ("secret scan", mask_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table, storing each result."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = store_table(spark, stage(spark, docs, sf_dir), "pipeline_" + name.replace(" ", "_"))
    return docs
