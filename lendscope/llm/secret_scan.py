"""Secrets in documents: known formats, and strings that look random.

Known formats are found by patterns.  Beyond them, every long string of key
characters is a candidate.  A window slides over it while the counts of its
characters are updated for the one that enters and the one that leaves, which
gives the Shannon entropy of each window.  A candidate is reported when a window
reaches the threshold of its character class, unless it is a path or name of several
words.  Placeholder words clear only the part between separators that holds them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.texts import read_corpus

#: Kind, pattern, the group that is the secret, and its least length.
FORMATS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
ENTROPY = "entropy"
WINDOW = 20
#: Candidates hold a digit and a letter, which rules out words of any language.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Least bits per character, by class: (pattern of the class, threshold), first match decides.
CLASSES = ((r"^[0-9a-fA-F-]+$", 3.0), (r"^[A-Z0-9=]+$", 3.4), (r"", 3.7))
#: Parts of a candidate that only look like secrets: placeholders and runs of the alphabet.
PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|changeme|x{6}|0{8}|123456789|abcdefgh"
AFTER_SEPARATOR = r"(?<=[/_=-])"
#: Paths and names of several words.
# Possessive: a repeated group that can backtrack needs stack for every word of a long path.
NAMES = r"^[A-Za-z]++(?:[/_-]++[A-Za-z]++)++[/_-]*+[0-9]{0,4}$"
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def _found(text: Column, pattern: str, group: int) -> Column:
    """Matches, left to right without overlap: start, end (code points) and the group's text."""
    expression = F.lit(pattern)
    pieces = F.arrays_zip(
        F.transform(F.split(text, pattern), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, expression, F.lit(0)), F.length).alias("size"),
        F.regexp_extract_all(text, expression, F.lit(group)).alias("value"),
    )

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        span = F.struct(start.alias("start"), (start + piece["size"]).alias("end"), piece["value"].alias("value"))
        return F.struct((start + piece["size"]).alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    # The gap after the last match comes without a match.
    matched = F.filter(pieces, lambda p: p["size"].isNotNull())
    none = F.expr("cast(array() as array<struct<start:bigint,end:bigint,value:string>>)")
    return F.aggregate(matched, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), add, lambda s: s["spans"])


def _format_spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    long_enough = F.filter(_found(text, pattern, group), lambda s: F.length(s["value"]) >= least)
    spans = F.transform(long_enough, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"]))
    return F.when(text.rlike(pattern), spans).otherwise(F.expr(f"cast(array() as {SPANS})"))


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Greatest Shannon entropy, in bits per character, of any ``window`` neighbours.

    The state holds the count of every character in the window and the sum of
    c * log2(c) over the counts; a step changes two counts and two terms.
    """

    def log_count(c: Column) -> Column:
        return F.when(c > 1, c * F.log2(c)).otherwise(0.0)

    def shift(state: Column, char: Column, by: int) -> Column:
        at = F.instr(F.lit(ALPHABET), char)
        count = state["counts"][at - 1]
        counts = F.concat(
            F.slice(state["counts"], F.lit(1), at - 1), F.array(count + by), F.slice(state["counts"], at + 1, F.lit(len(ALPHABET)))
        )
        return F.struct(
            counts.alias("counts"), (state["total"] + log_count(count + by) - log_count(count)).alias("total"), state["least"].alias("least")
        )

    def bound(column: Column, use) -> Column:
        """``use`` of a value that is computed once."""
        return F.transform(F.array(column), use)[0]

    def slide(chars: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            def leave(s: Column) -> Column:
                return F.when(i >= window, shift(s, F.get(chars, i - window), -1)).otherwise(s)

            def judge(s: Column) -> Column:
                least = F.when(i >= window - 1, F.least(s["least"], s["total"])).otherwise(s["least"])
                return F.struct(s["counts"].alias("counts"), s["total"].alias("total"), least.alias("least"))

            return bound(bound(shift(state, chars[i], 1), leave), judge)

        end = lambda s: F.lit(math.log2(window)) - s["least"] / window
        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), start, step, end)

    start = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"), F.lit(window * math.log2(window)).alias("least")
    )
    return bound(F.split(value, ""), slide)


def _without_placeholders(span: Column) -> Column:
    """The candidates that are left of one when its placeholder parts are blanked."""
    parts = F.transform(
        F.split(span["value"], AFTER_SEPARATOR), lambda p: F.when(p.rlike(PLACEHOLDER), F.repeat(F.lit(" "), F.length(p))).otherwise(p)
    )
    # The separator before a blanked part goes with it.
    blanked = F.regexp_replace(F.array_join(parts, ""), "[/_-] ", "  ")
    move = lambda s: F.struct((span["start"] + s["start"]).alias("start"), (span["start"] + s["end"]).alias("end"), s["value"].alias("value"))
    return F.when(span["value"].rlike(PLACEHOLDER), F.transform(_found(blanked, CANDIDATE, 0), move)).otherwise(F.array(span))


def _random_spans(text: Column) -> Column:
    def suspicious(span: Column) -> Column:
        least = F.lit(CLASSES[-1][1])
        for pattern, bits in reversed(CLASSES[:-1]):
            least = F.when(span["value"].rlike(pattern), bits).otherwise(least)
        return F.when(span["value"].rlike(NAMES), False).otherwise(window_entropy(span["value"]) >= least)

    candidates = F.flatten(F.transform(_found(text, CANDIDATE, 0), _without_placeholders))
    random = F.filter(candidates, suspicious)
    spans = F.transform(random, lambda s: F.struct(F.lit(ENTROPY).alias("kind"), s["start"], s["end"]))
    return F.when(text.rlike(CANDIDATE), spans).otherwise(F.expr(f"cast(array() as {SPANS})"))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (code points, end exclusive).

    Ordered by start, then by kind: assign, access, hex, entropy.  A NULL or empty
    text has none.  A column of ``docs`` named secrets is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    spans = F.concat(*[_format_spans(text, *one) for one in FORMATS], _random_spans(text))
    kinds = F.array(*[F.lit(k) for k, *_ in FORMATS], F.lit(ENTROPY))
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]).alias("at"), s["kind"], s["end"]))
    ordered = F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return docs.withColumn("secrets", ordered)


def mask_secrets(scanned: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Scanned documents with every secret in their text replaced; overlapping ones by one mask."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
    between = lambda a, b: F.substr("text", (a + 1).cast("int"), (b - a).cast("int"))

    def cut(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        new = F.array(between(state["at"], span["start"]), F.lit(mask))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, F.concat(state["parts"], new)).otherwise(state["parts"]).alias("parts")
        )

    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substr("text", (s["at"] + 1).cast("int")))
    return scanned.withColumn("text", F.when(F.size("secrets") > 0, F.aggregate("secrets", start, cut, rest)).otherwise(F.col("text")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by format, digest of those, and all spans."""
    scanned = scan_secrets(read_corpus(spark, sf_dir)).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"] != ENTROPY)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return scanned.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind, *_ in FORMATS],
        F.sha2(F.encode(_listed(base), "UTF-8"), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
