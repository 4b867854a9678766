"""Document quality by co-training on two views of each document.

One classifier reads the text's words, the other what is known about the page: its
source, language, length and layout.  In every round each classifier scores all
unlabelled documents and labels those it is surest about, and both learn from these labels.
In the end the two are calibrated on labelled documents held out from training, combined,
and used to score all documents in one pass.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.llm.texts import read_corpus
from lendscope.sources.tables import store_table

#: Labelled documents that the classifiers are fitted on: about so many at most.
LABELLED_ROWS = 12_000
ROUNDS = 4
#: Documents of each kind that a view labels in the first round, at most: in round n it is n
#: times as many.  And how sure it must be.
ADOPTED, SURE = 400, 0.95
#: Parts of the documents that are searched side by side for the surest ones.
PARTS = 64
#: Sources and languages are hashed into so many columns.
HASHED = 32
LOWER, UPPER, DIGIT, SPACE, BREAK, STOP, SIGN = range(7)


@functools.cache
def _kinds() -> np.ndarray:
    """Kind of each code point of the basic plane; rarer scripts count as lower case."""
    table = np.full(1 << 16, LOWER, dtype=np.uint8)
    for i in range(1 << 16):
        c = chr(i)
        if c.isupper():
            table[i] = UPPER
        elif c.isdigit():
            table[i] = DIGIT
        elif c == "\n":
            table[i] = BREAK
        elif c.isspace():
            table[i] = SPACE
        elif c in ".,;:'\"?-()":
            table[i] = STOP
        elif not c.isalpha():
            table[i] = SIGN
    return table


def _shares(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.bincount(_kinds()[np.minimum(points, 0xFFFF)], minlength=7) / max(1, len(points))


def text_view(text: str) -> list[float]:
    """How varied and how clean the words are."""
    words = text.split()
    n = max(1, len(words))
    repeats = sum(a == b for a, b in zip(words, words[1:], strict=False)) / n
    marked = sum(not w[-1].isalnum() and w[-1] not in ".,;:'\"?)" for w in words) / n
    loud = sum(map(str.isupper, words)) / n
    alone = sum(len(w) == 1 and not w.isalnum() for w in words) / n
    return [len(set(words)) / n**0.75, repeats, marked, loud, alone, sum(map(len, words)) / n / 10]


def page_view(text: str, source: str, lang: str) -> list[float]:
    """Where the page is from, and how long and in what layout it is."""
    shares = _shares(text)
    hashed = np.zeros(HASHED)
    for name in (f"source {source}", f"lang {lang}"):
        hashed[zlib.crc32(name.encode()) % HASHED] += 0.3
    layout = [np.log1p(len(text)) / 10, np.log1p(text.count("\n")) / 5, *shares[[UPPER, DIGIT, SPACE, STOP, SIGN]]]
    return [*layout, *hashed]


@dataclass
class Logistic:
    """Logistic regression on standardised columns, with a ridge penalty."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> Logistic:
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
        weights, penalty = np.zeros(z.shape[1]), np.diag([ridge] * (z.shape[1] - 1) + [1e-6])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
            step = np.linalg.solve(z.T @ (z * (p * (1 - p) + 1e-9)[:, None]) + penalty, z.T @ (y - p) - penalty @ weights)
            weights += step / max(1.0, np.abs(step).max() / 5)
            if np.abs(step).max() < 1e-6:
                break
        return cls(mean, scale, weights)

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log odds, bounded."""
        return np.clip((x - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1], -15, 15)


@dataclass
class QualityModel:
    views: list[Logistic]
    combined: Logistic

    def score(self, views: list[np.ndarray]) -> np.ndarray:
        """Probability of good quality, and each view's own opinion."""
        margins = np.column_stack([v.margin(x) for v, x in zip(self.views, views, strict=True)])
        logits = np.column_stack([self.combined.margin(margins), margins])
        return 1 / (1 + np.exp(-logits))


#: Finds documents that either view is sure about: their two views, and their labels.
FindSure = Callable[[list[Logistic], int], tuple[list[np.ndarray], np.ndarray]]


def co_train(labelled: list[np.ndarray], y: np.ndarray, find_sure: FindSure, rounds: int = ROUNDS) -> QualityModel:
    """Fit both views; each learns from the other's surest labels too, which are given anew
    in every round.

    Every fourth labelled row is held out to calibrate and combine the views.
    """
    held = np.arange(len(y)) % 4 == 3
    if len(np.unique(y[held])) < 2 or len(np.unique(y[~held])) < 2:
        held[:] = False
    train = ~held
    views = [Logistic.fit(x[train], y[train]) for x in labelled]
    for turn in range(1, rounds + 1):
        found, given = find_sure(views, turn)
        target = np.concatenate([y[train], given])
        views = [Logistic.fit(np.concatenate([x[train], u]), target) for x, u in zip(labelled, found, strict=True)]
    judge = held if held.any() else train
    margins = np.column_stack([v.margin(x[judge]) for v, x in zip(views, labelled, strict=True)])
    return QualityModel(views, Logistic.fit(margins, y[judge]))


def _stacked(vectors: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(vectors, pd.Series):
        return np.stack(vectors.to_numpy())
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


@F.arrow_udf(T.StructType([T.StructField(name, T.ArrayType(T.DoubleType())) for name in ("words", "page")]))
def _views(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> pa.Array:
    words, pages = [], []
    for text, source, lang in zip(texts, sources, langs, strict=True):
        words.append(text_view(text.as_py() or ""))
        pages.append(page_view(text.as_py() or "", source.as_py(), lang.as_py()))
    kind = pa.list_(pa.float64())
    return pa.StructArray.from_arrays([pa.array(words, kind), pa.array(pages, kind)], ["words", "page"])


def surest_rows(rows: DataFrame, views: list[Logistic], most: int) -> pd.DataFrame:
    """Of all ``rows`` (draw, words, page), those that a view is surest about: at most ``most``
    of each kind and view, and none about which the other view is as sure of the opposite."""
    shared = rows.sparkSession.sparkContext.broadcast(views)

    @F.arrow_udf("words double, page double")
    def margins(words: pa.Array, pages: pa.Array) -> pa.Array:
        found = [pa.array(view.margin(_stacked(x))) for view, x in zip(shared.value, (words, pages), strict=True)]
        return pa.StructArray.from_arrays(found, ["words", "page"])

    sure = float(np.log(SURE / (1 - SURE)))
    asked = rows.withColumn("margin", margins("words", "page"))
    opinions = []
    for own, other in (("words", "page"), ("page", "words")):
        for sign in (1, -1):
            agreed = (sign * F.col(f"margin.{own}") >= sure) & (sign * F.col(f"margin.{other}") > -sure)
            opinion = F.struct(F.lit(f"{own} {sign}").alias("kind"), F.lit((sign + 1) / 2).alias("y"), (-sign * F.col(f"margin.{own}")).alias("order"))
            opinions.append(F.when(agreed, opinion))
    each = asked.withColumn("opinion", F.explode(F.array_compact(F.array(*opinions)))).select("draw", "words", "page", "opinion.*")
    # The first rows of each part of a kind, and of these the first of the kind, so that
    # however many rows there are, few meet in one task.
    each = each.withColumn("part", F.pmod("draw", F.lit(PARTS)))
    for group in (["kind", "part"], ["kind"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("order", "draw"))
        each = each.withColumn("place", place).where(F.col("place") <= most)
    return each.toPandas().drop_duplicates("draw").sort_values("draw")


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit on about LABELLED_ROWS labelled documents at most and on all others.

    ``labels`` has doc_id and quality (1 good, 0 bad; NULL is no label; repeated ones are
    averaged).  Returns None if the labels found don't hold both kinds.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.round(F.avg("quality")).cast("double").alias("y"))
    viewed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("draw"), _views("text", "source", "lang").alias("views"))
    viewed = viewed.select("doc_id", "draw", "views.*").join(known, "doc_id", "left")
    rows = store_table(docs.sparkSession, viewed, "document_views")
    labelled = rows.where("y is not null")
    # By a share of the hashes, as the first rows of every task would add up.
    share = min(1.0, LABELLED_ROWS / max(1, labelled.count()))
    some = labelled.where(F.pmod("draw", F.lit(1 << 20)) < share * (1 << 20)).toPandas().drop_duplicates("draw").sort_values("draw")
    if some["y"].nunique() < 2:
        return None
    others = rows.where("y is null").select("draw", "words", "page")

    def find_sure(views: list[Logistic], turn: int) -> tuple[list[np.ndarray], np.ndarray]:
        found = surest_rows(others, views, ADOPTED * turn)
        empty = [np.empty((0, len(v.mean))) for v in views]
        return [_stacked(found[c]) for c in ("words", "page")] if len(found) else empty, found["y"].to_numpy(dtype=float)

    return co_train([_stacked(some[c]) for c in ("words", "page")], some["y"].to_numpy(), find_sure)


def quality_scores(docs: DataFrame, model: QualityModel | None) -> Column:
    """A struct of quality, text_quality and page_quality, probabilities from 0 to 1, for the
    rows of ``docs``.

    Without a model all are NULL.  A NULL or empty text is scored like any other, as a text
    without words.
    """
    fields = "quality double, text_quality double, page_quality double"
    if model is None:
        return F.from_json(F.lit("{}"), fields)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(fields)
    def score(views: pa.Array) -> pa.Array:
        scores = shared.value.score([_stacked(views.field(name)) for name in ("words", "page")])
        return pa.StructArray.from_arrays([pa.array(column) for column in scores.T], [f.split()[0] for f in fields.split(", ")])

    return score(_views("text", "source", "lang"))


def good_documents(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The documents that the model finds good enough, or all without a model; other columns
    stay as they are, whatever their names."""
    scored = docs.select(F.struct("*").alias("document"), quality_scores(docs, model).alias("scores"))
    return scored.where(is_good("scores.quality")).select("document.*")


def is_good(quality: str = "quality", threshold: float = 0.5) -> Column:
    """Documents that stay; without a score all do."""
    return F.coalesce(F.col(quality) >= threshold, F.lit(True))


def run_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, and whether it is good enough to keep."""
    docs = read_corpus(spark, sf_dir)
    model = fit_quality(docs, read_corpus(spark, sf_dir, "labels"))
    scored = docs.select("doc_id", quality_scores(docs, model).alias("scores"))
    return scored.select("doc_id", "scores.*").withColumn("kept", is_good())
