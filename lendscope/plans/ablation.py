"""What each source table adds to default prediction."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.models import MISSING_FEATURE_VALUE, assemble, holdout_flag, positive_probability
from lendscope.operators.statistics import roc_auc
from lendscope.plans.features import stored_model_matrix
from lendscope.sources.tables import output_path, write_parquet

KEY = "SK_ID_CURR"
LABEL = "TARGET"
EVERYTHING = "none"
APPLICATION = "application"

# The source of a feature by the start of its name; all other features are the application's own.
SOURCE_PREFIXES = {
    "BUREAU_": "bureau",
    "PREV_": "previous_application",
    "IP_": "installments_payments",
    "CREDIT_": "credit_card_balance",
    "PCB_": "pos_cash_balance",
}
# Ratios of the application that start like a card feature.
APPLICATION_FEATURES = ("CREDIT_TO_ANNUITY", "CREDIT_TO_GOODS", "CREDIT_TO_INCOME")


def source_of(feature: str) -> str:
    found = [source for prefix, source in SOURCE_PREFIXES.items() if feature.startswith(prefix)]
    return found[0] if found and feature not in APPLICATION_FEATURES else APPLICATION


def feature_source_ablation(spark: SparkSession, matrix: DataFrame, holdout: float = 0.2, seed: int = 5, trees: int = 60, depth: int = 6) -> DataFrame:
    """Hold-out AUC of a random forest with all features, and without those of each source.

    The labelled rows become vectors once, and every fit takes its columns from them.  The same
    rows are held out of all fits."""
    features = [c for c in matrix.columns if c not in (KEY, LABEL)]
    rows = assemble(matrix.where(F.col(LABEL).isNotNull()), features, fill=MISSING_FEATURE_VALUE)
    rows = write_parquet(rows.withColumnRenamed("features", "all").withColumn("held", holdout_flag(KEY, holdout, seed)), output_path(spark, "ablation_rows"))
    counts, scored = [], []
    for left_out in (EVERYTHING, APPLICATION, *SOURCE_PREFIXES.values()):
        used = [i for i, f in enumerate(features) if source_of(f) != left_out]
        counts.append((left_out, len(used)))
        sliced = VectorSlicer(inputCol="all", outputCol="features", indices=used).transform(rows)
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, minInstancesPerNode=10)
        model = forest.fit(sliced.where("not held"))
        found = positive_probability(model.transform(sliced.where("held").withColumnRenamed(KEY, "row")), "label")
        scored.append(found.withColumn("left_out", F.lit(left_out)))
    auc = roc_auc(reduce(DataFrame.unionByName, scored), ["left_out"], score=LABEL)
    # Seven rows, so the result with all features can be put beside each.
    found = {r["left_out"]: r["auc"] for r in auc.collect()}
    full = found.get(EVERYTHING)
    result = [(name, n, own := found.get(name), None if own is None else full - own) for name, n in counts]
    return spark.createDataFrame(result, "left_out string, feature_count int, auc double, auc_loss double")


def run_feature_source_ablation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hold-out AUC lost without the features of each source table."""
    return feature_source_ablation(spark, stored_model_matrix(spark, source_dir))
