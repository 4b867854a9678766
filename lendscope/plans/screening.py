"""Screening of columns for default models: drift between training and scoring
applications, separating power, and correlation with default.

Number columns are compared through running counts over their distinct values, which are
computed for all columns at once and range by range, so no task orders a whole column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.columns import numeric_columns, qcol, string_columns
from lendscope.operators.encoding import long_values
from lendscope.operators.relational import running_totals, top_and_bottom
from lendscope.operators.statistics import correlations_with, unpivot
from lendscope.plans.applications import encoded_applications
from lendscope.sources.tables import read_table, read_tables

KEY = "SK_ID_CURR"
LABEL = "TARGET"


def _long(df: DataFrame, columns: list[str], **tags) -> DataFrame:
    """(column_name, number, text, *tags): one row per row and column, the value as a number or
    as text; -0.0 is 0.0."""
    numbers = [c for c in numeric_columns(df) if c in columns]
    strings = [c for c in string_columns(df) if c in columns]
    keep = df.withColumns(tags)
    parts = []
    if numbers:
        parts.append(unpivot(keep, numbers, list(tags)).select("column_name", (F.col("value") + 0.0).alias("number"), F.lit(None).cast("string").alias("text"), *tags))
    if strings:
        long = long_values(keep, strings, {name: F.col(name) for name in tags})
        parts.append(long.select("column_name", F.lit(None).cast("double").alias("number"), F.col("value").alias("text"), *tags))
    return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]


def train_test_drift(train: DataFrame, test: DataFrame) -> DataFrame:
    """Per column of ``test`` but the key: missing shares, drift and unseen values.

    Drift is 0 for equal distributions and 1 for disjoint ones.  For numbers it is the greatest
    distance of the cumulative shares, for text half the sum of the differences of the shares;
    it is NULL if a table has no value.  Unseen values are counted for text only.
    """
    columns = [c for c in test.columns if c != KEY]
    strings = string_columns(test)
    both = _long(train, columns, in_test=F.lit(0)).unionByName(_long(test, columns, in_test=F.lit(1)))
    sides = [F.count_if(F.col("in_test") == side).alias(name) for side, name in ((0, "a"), (1, "b"))]
    counts = both.groupBy("column_name", "number", "text").agg(*sides)
    present = F.coalesce(F.col("number").isNotNull() | F.col("text").isNotNull(), F.lit(False))
    # One row per column.
    totals = counts.groupBy("column_name").agg(
        *[F.sum(c).alias(f"{c}_rows") for c in "ab"], *[F.coalesce(F.sum(F.when(present, F.col(c))), F.lit(0)).alias(f"{c}_all") for c in "ab"]
    )
    distance = F.abs(F.try_divide("a", "a_all") - F.try_divide("b", "b_all"))
    of_numbers = running_totals(counts.where(F.col("number").isNotNull()), ["column_name"], "number", {"a": F.col("a"), "b": F.col("b")})
    of_numbers = of_numbers.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(
        F.max(distance).alias("drift"), F.lit(None).cast("bigint").alias("unseen_values")
    )
    of_text = counts.where(F.col("text").isNotNull()).join(F.broadcast(totals), "column_name").groupBy("column_name").agg(
        (F.sum(distance) / 2).alias("drift"), F.count_if((F.col("a") == 0) & (F.col("b") > 0)).cast("bigint").alias("unseen_values")
    )
    unseen = F.when(F.col("column_name").isin(strings), F.coalesce("unseen_values", F.lit(0)))
    return totals.join(of_numbers.unionByName(of_text), "column_name", "left").select(
        "column_name",
        F.try_divide(F.col("a_rows") - F.col("a_all"), "a_rows").alias("train_missing_share"),
        F.try_divide(F.col("b_rows") - F.col("b_all"), "b_rows").alias("test_missing_share"),
        F.when((F.col("a_all") > 0) & (F.col("b_all") > 0), F.col("drift")).alias("drift"),
        unseen.alias("unseen_values"),
    )


def information_value_ranking(train: DataFrame, bins: int = 10) -> DataFrame:
    """All columns ranked by how well their groups separate defaulters from others.

    Text forms a group per value, numbers form ``bins`` groups of similar size, cut between
    values, and missing values form a group of their own."""
    labelled = train.where(qcol(LABEL).isNotNull())
    columns = [c for c in train.columns if c not in (KEY, LABEL)]
    long = _long(labelled, columns, bad=F.col(LABEL))
    counts = long.groupBy("column_name", "number", "text").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    # The share of values up to this one, in steps of 1 / bins, rounded up in whole numbers.
    upto = running_totals(counts.where(F.col("number").isNotNull()), ["column_name"], "number", {"upto": F.col("n")})
    sizes = upto.groupBy("column_name").agg(F.sum("n").alias("size"))
    step = F.expr(f"({bins} * upto + size - 1) div size")
    groups = upto.join(F.broadcast(sizes), "column_name").select("column_name", F.concat(F.lit("="), step.cast("string")).alias("part"), "n", "bad")
    others = counts.where(F.col("number").isNull()).select("column_name", F.concat(F.lit("="), "text").alias("part"), "n", "bad")
    tallies = groups.unionByName(others).groupBy("column_name", "part").agg(F.sum("bad").alias("bad"), (F.sum("n") - F.sum("bad")).alias("good"))
    own = tallies.groupBy("column_name").agg(F.count("*").alias("groups"), F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good"))
    share = lambda of: (F.col(of) + 0.5) / (F.col(f"all_{of}") + F.col("groups") / 2)
    value = F.sum((share("bad") - share("good")) * F.ln(share("bad") / share("good")))
    found = tallies.join(F.broadcast(own), "column_name").groupBy("column_name").agg(F.first("groups").alias("groups"), value.alias("information_value"))
    # One row per column.
    order = Window.orderBy(F.round("information_value", 9).desc(), "column_name")
    return found.withColumn("rank", F.row_number().over(order).cast("int"))


def target_correlation_extremes(train: DataFrame, test: DataFrame, each: int = 15) -> DataFrame:
    """The encoded application features most positively and most negatively correlated with
    default, before gaps are filled.  Equal correlations rank by name on both sides."""
    encoded, _ = encoded_applications(train, test)
    # Ages are negative here, as in the applications.
    encoded = encoded.withColumn("DAYS_BIRTH", -F.col("DAYS_BIRTH"))
    found = correlations_with(encoded, [c for c in encoded.columns if c != LABEL], LABEL)
    rounded = found.select(F.col("column_name").alias("feature"), "r", F.round("r", 9).alias("measure"))
    ends = top_and_bottom(rounded, "measure", "feature", top=each, bottom=each)
    positive = F.col("end") == "top"
    # A fixed number of rows on each side.
    order = Window.partitionBy("end").orderBy(F.when(positive, -F.col("measure")).otherwise(F.col("measure")), "feature")
    return ends.select(F.when(positive, "positive").otherwise("negative").alias("side"), F.row_number().over(order).cast("int").alias("rank"), "feature", "r")


def run_train_test_drift(spark, source_dir: str) -> DataFrame:
    """How far the scoring applications differ from the training applications, column by column."""
    t = read_tables(spark, source_dir, ("application_train", "application_test"))
    return train_test_drift(t["application_train"], t["application_test"])


def run_information_value_ranking(spark, source_dir: str) -> DataFrame:
    """All application columns ranked by their information value."""
    return information_value_ranking(read_table(spark, source_dir, "application_train"))


def run_target_correlation_extremes(spark, source_dir: str) -> DataFrame:
    """The 15 features most positively and the 15 most negatively correlated with default."""
    t = read_tables(spark, source_dir, ("application_train", "application_test"))
    return target_correlation_extremes(t["application_train"], t["application_test"])
