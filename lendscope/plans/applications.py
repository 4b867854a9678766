"""Application-level preparation for the baseline models: affordability
ratios, polynomial terms of the external scores, category encoders, and the
imputed and scaled baseline matrix.

Fitted state (vocabularies, medians, ranges) always comes from the training
applications only and is a small table: one row per column or category value.
It is collected to the driver as literals behind that bound, so applying it to
scoring rows is a projection, never a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import (
    DAYS_PLACEHOLDER,
    numeric_columns,
    qcol,
    safe_divide,
    sentinel_flag,
    sentinel_to_null,
    string_columns,
)
from lendscope.operators.encoding import first_appearance_codes, fit_vocabularies, fit_vocabulary, sorted_codes
from lendscope.operators.statistics import correlations_with, exact_quantiles, rank_by, unpivot
from lendscope.plans.features import cleaned_applications
from lendscope.sources.schemas import HISTORY_TABLES
from lendscope.sources.tables import read_table, read_tables, store_table

KEY = "SK_ID_CURR"
LABEL = "TARGET"
POLYNOMIAL_INPUTS = ("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_BIRTH")
# Columns the baseline matrix lists first, in this order; the others follow in
# table order, then the category indicators.
BASELINE_LEADING = (
    KEY,
    LABEL,
    "DAYS_EMPLOYED_ANOM",
    "DAYS_BIRTH",
    "DAYS_EMPLOYED",
    "AMT_INCOME_TOTAL",
    "AMT_CREDIT",
    "EXT_SOURCE_1",
    "EXT_SOURCE_2",
    "EXT_SOURCE_3",
    "NAME_CONTRACT_TYPE",
    "FLAG_OWN_CAR",
    "FLAG_OWN_REALTY",
)
DOMAIN_RATIOS = ("CREDIT_INCOME_PERCENT", "ANNUITY_INCOME_PERCENT", "CREDIT_TERM", "DAYS_EMPLOYED_PERCENT")


def stacked(train: DataFrame, test: DataFrame) -> DataFrame:
    """Training and scoring applications in one table with ``is_train``."""
    return train.withColumn("is_train", F.lit(True)).unionByName(
        test.withColumn("is_train", F.lit(False)), allowMissingColumns=True
    )


def domain_ratio_columns() -> dict:
    """The four affordability and employment ratios as column expressions."""
    employed = sentinel_to_null(F.col("DAYS_EMPLOYED"), DAYS_PLACEHOLDER)
    birth = F.abs(F.col("DAYS_BIRTH"))
    return {
        "CREDIT_INCOME_PERCENT": safe_divide(F.col("AMT_CREDIT"), F.col("AMT_INCOME_TOTAL")),
        "ANNUITY_INCOME_PERCENT": safe_divide(F.col("AMT_ANNUITY"), F.col("AMT_INCOME_TOTAL")),
        "CREDIT_TERM": safe_divide(F.col("AMT_ANNUITY"), F.col("AMT_CREDIT")),
        "DAYS_EMPLOYED_PERCENT": safe_divide(employed, birth),
    }


def domain_features(train: DataFrame, test: DataFrame) -> DataFrame:
    """Four affordability and employment ratios for every application."""
    both = stacked(train, test)
    ratios = domain_ratio_columns()
    return both.select(KEY, "is_train", F.col(LABEL).cast("int").alias(LABEL), *[v.alias(k) for k, v in ratios.items()])


def fitted_medians(train: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact interpolated median of each column over the training rows."""
    med = exact_quantiles(unpivot(train, columns), ["column_name"], {"median": 0.5})
    # One row per column: bounded by the schema, not the data.
    found = {r["column_name"]: r["median"] for r in med.collect()}
    return {c: found.get(c) for c in columns}


def monomial_name(inputs: Sequence[str], combo: Sequence[int]) -> str:
    """Column name of a monomial: factors joined by '__', powers as _POW2/_POW3, constant 'ONE'."""
    if not combo:
        return "ONE"
    parts = []
    for i in sorted(set(combo)):
        power = combo.count(i)
        parts.append(inputs[i] + ("" if power == 1 else f"_POW{power}"))
    return "__".join(parts)


def monomials(inputs: Sequence[str], degree: int = 3) -> list[tuple[str, tuple[int, ...]]]:
    """Every monomial up to ``degree`` in graded order, constant first."""
    out = []
    for d in range(degree + 1):
        for combo in combinations_with_replacement(range(len(inputs)), d):
            out.append((monomial_name(inputs, list(combo)), combo))
    return out


def polynomial_terms(columns: Sequence, names: Sequence[str], degree: int = 3) -> list:
    """Named products of the input columns for every monomial up to ``degree``."""
    terms = []
    for name, combo in monomials(names, degree):
        expr = F.lit(1.0)
        for i in combo:
            expr = expr * columns[i]
        terms.append(expr.alias(name))
    return terms


def polynomial_features(train: DataFrame, test: DataFrame, degree: int = 3) -> DataFrame:
    """All monomials up to ``degree`` of the external scores and absolute age,
    after filling gaps with the training medians."""
    prep = lambda df: df.withColumn("DAYS_BIRTH", F.abs(F.col("DAYS_BIRTH")).cast("double"))
    tr, te = prep(train), prep(test)
    medians = fitted_medians(tr, POLYNOMIAL_INPUTS)
    both = stacked(tr, te)
    filled = [F.coalesce(qcol(c).cast("double"), F.lit(medians[c])) for c in POLYNOMIAL_INPUTS]
    terms = polynomial_terms(filled, POLYNOMIAL_INPUTS, degree)
    return both.select(KEY, F.col(LABEL).cast("int").alias(LABEL), *terms)


def polynomial_term_correlations(poly: DataFrame) -> DataFrame:
    """Correlation of each term with the label over training rows, ranked."""
    terms = [c for c in poly.columns if c not in (KEY, LABEL)]
    train = poly.where(F.col(LABEL).isNotNull())
    corr = correlations_with(train, terms, LABEL).select(F.col("column_name").alias("term"), "r")
    return rank_by(corr, "r", "term")


def training_medians_and_ranges(
    train: DataFrame, approximate: bool = False, accuracy: int = 10000, exclude: Sequence[str] = (KEY, LABEL)
) -> DataFrame:
    """Median, min and max of every non-string feature over training rows;
    columns with no value at all are absent."""
    cols = numeric_columns(train, exclude=exclude)
    long = unpivot(train, cols).where(F.col("value").isNotNull())
    ranges = long.groupBy("column_name").agg(F.min("value").alias("min"), F.max("value").alias("max"))
    if approximate:
        med = long.groupBy("column_name").agg(F.percentile_approx("value", 0.5, accuracy).alias("median"))
    else:
        med = exact_quantiles(long, ["column_name"], {"median": 0.5})
    return med.join(ranges, "column_name").select("column_name", "median", "min", "max")


def factorize_vocabulary(train: DataFrame, test: DataFrame) -> DataFrame:
    """Codes of every application string value in order of first appearance."""
    apps = cleaned_applications(train, test)
    return first_appearance_codes(apps, string_columns(apps), [F.col("is_test")], KEY)


def label_encode_strings(df: DataFrame) -> DataFrame:
    """Sorted codes of every string column, NULL coded as the text 'NULL'."""
    return sorted_codes(df, string_columns(df), null_text="NULL")


def category_vocabulary(tables: dict[str, DataFrame]) -> DataFrame:
    """Every category value of every string column of the history tables."""
    parts = []
    for name in HISTORY_TABLES:
        df = tables[name]
        cols = string_columns(df)
        if not cols:
            continue
        vocab = fit_vocabulary(df, cols)
        parts.append(
            vocab.select(
                F.lit(name).alias("table_name"),
                "column_name",
                "value",
                F.concat(F.col("column_name"), F.lit("_"), F.col("value")).alias("indicator_name"),
                "row_count",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _placeholder_flagged(df: DataFrame) -> DataFrame:
    """Flag and remove the employment placeholder and make age positive."""
    return df.withColumns(
        {
            "DAYS_EMPLOYED_ANOM": sentinel_flag(F.col("DAYS_EMPLOYED")).cast("double"),
            "DAYS_EMPLOYED": sentinel_to_null(F.col("DAYS_EMPLOYED"), DAYS_PLACEHOLDER),
            "DAYS_BIRTH": F.abs(F.col("DAYS_BIRTH")),
        }
    )


def encode_by_cardinality(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Encode string columns: at most two values in train (NULL counting as
    one) gives 0/1 codes in sorted order fitted on train; any other string
    column becomes one indicator per value present in both tables."""
    strings = string_columns(train)
    vocab = fit_vocabularies({"train": (train, strings), "test": (test, strings)}, keep_nulls=True)
    train_vocab = {c: [v for v in vals if v is not None] for c, vals in vocab["train"].items()}
    test_vocab = {c: [v for v in vals if v is not None] for c, vals in vocab["test"].items()}
    small = {c for c in strings if len(vocab["train"][c]) <= 2}
    wide = [c for c in strings if c not in small]
    coded = {}
    for c in strings:
        if c in small:
            values = train_vocab[c]
            expr = F.lit(None).cast("double")
            for code, v in reversed(list(enumerate(values))):
                expr = F.when(qcol(c) == F.lit(v), F.lit(float(code))).otherwise(expr)
            coded[c] = expr
    indicators = []
    for c in wide:
        shared = sorted(set(train_vocab[c]) & set(test_vocab.get(c, [])))
        indicators += [(f"{c}_{v}", qcol(c).eqNullSafe(F.lit(v)).cast("double")) for v in shared]

    def apply(df: DataFrame) -> DataFrame:
        keep = [qcol(c) if c not in coded else coded[c].alias(c) for c in df.columns if c not in wide]
        return df.select(*keep, *[e.alias(n) for n, e in indicators])

    return apply(train), apply(test), [n for n, _ in indicators]


def encoded_applications(train: DataFrame, test: DataFrame, extra: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Both tables as numbers with the same columns, missing values still missing: the
    placeholder flagged and removed, age positive, and strings encoded by cardinality."""
    tr, te = _placeholder_flagged(train), _placeholder_flagged(test)
    if extra:
        tr = tr.withColumns(extra)
        te = te.withColumns(extra)
    tr, te, _ = encode_by_cardinality(tr, te)
    shared = [c for c in tr.columns if c in set(te.columns) or c == LABEL]
    first = [c for c in BASELINE_LEADING if c in shared or c == LABEL]
    ordered = first + [c for c in shared if c not in first]
    te = te.select(*[qcol(c) for c in ordered if c != LABEL]).withColumn(LABEL, F.lit(None).cast("int"))
    return tr.select(*[qcol(c) for c in ordered]), te.select(*[qcol(c) for c in ordered])


def baseline_matrix(train: DataFrame, test: DataFrame, extra: dict | None = None) -> DataFrame:
    """Numeric matrix for the baseline models, one row per application.

    The employment placeholder is flagged and removed, age made positive,
    strings encoded by cardinality, the tables aligned to their shared
    columns (plus the label), optional ``extra`` feature expressions added,
    then every feature imputed with its training median and scaled by the
    training range (a zero range counts as 1; scoring rows are not clipped).
    """
    tr, te = encoded_applications(train, test, extra)
    features = [c for c in tr.columns if c not in (KEY, LABEL)]
    fitted = fit_column_stats(tr, features)
    kept = [c for c in features if c in fitted]
    both = tr.unionByName(te)
    both = scale_min_max(impute_median(both, fitted, kept), fitted, kept)
    return both.select(KEY, F.col(LABEL).cast("int").alias(LABEL), *[qcol(c) for c in kept])


def fit_column_stats(train: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    """``{column: (median, min, max)}`` over the training rows; columns with no
    value are absent.  One row per column comes back to the driver."""
    cast = train.select(*[qcol(c).cast("double").alias(c) for c in columns])
    rows = training_medians_and_ranges(cast, exclude=()).collect()
    return {r["column_name"]: (r["median"], r["min"], r["max"]) for r in rows}


def impute_median(df: DataFrame, fitted: dict[str, tuple], columns: Sequence[str]) -> DataFrame:
    """Fill missing values with the fitted training medians."""
    return df.withColumns({c: F.coalesce(qcol(c).cast("double"), F.lit(fitted[c][0])) for c in columns})


def scale_min_max(df: DataFrame, fitted: dict[str, tuple], columns: Sequence[str]) -> DataFrame:
    """``(x - min) / (max - min)`` with the fitted training range; a zero range
    counts as 1, and values outside the training range are not clipped."""
    out = {}
    for c in columns:
        _, lo, hi = fitted[c]
        span = (hi - lo) if hi != lo else 1.0
        out[c] = (qcol(c).cast("double") - F.lit(lo)) / F.lit(span)
    return df.withColumns(out)


# Jobs.


def _apps(spark, source_dir: str):
    """The training and scoring applications."""
    t = read_tables(spark, source_dir, ("application_train", "application_test"))
    return t["application_train"], t["application_test"]


def run_domain_features(spark, source_dir: str) -> DataFrame:
    """Four affordability and employment ratios for every application."""
    return domain_features(*_apps(spark, source_dir))


def run_polynomial_features(spark, source_dir: str) -> DataFrame:
    """Polynomial terms; the ranking of the terms by correlation with the label
    is stored beside them as a side table."""
    poly = store_table(spark, polynomial_features(*_apps(spark, source_dir)), "polynomial_features")
    store_table(spark, polynomial_term_correlations(poly), "polynomial_term_ranking")
    return poly


def run_polynomial_term_correlations(spark, source_dir: str) -> DataFrame:
    """The polynomial terms ranked by correlation with default on training rows."""
    return polynomial_term_correlations(polynomial_features(*_apps(spark, source_dir)))


def run_training_medians_and_ranges(spark, source_dir: str) -> DataFrame:
    """Median, minimum and maximum of every training feature: the state imputation and scaling reuse."""
    return training_medians_and_ranges(read_table(spark, source_dir, "application_train"))


def run_approximate_training_medians(spark, source_dir: str) -> DataFrame:
    """Approximate training medians from mergeable quantile sketches, with exact ranges."""
    return training_medians_and_ranges(read_table(spark, source_dir, "application_train"), approximate=True)


def run_factorize_vocabulary(spark, source_dir: str) -> DataFrame:
    """First-appearance codes of every application string value, as a reusable vocabulary."""
    return factorize_vocabulary(*_apps(spark, source_dir))


def run_label_encode_strings(spark, source_dir: str) -> DataFrame:
    """Sorted codes of every string column of earlier applications ('NULL' coded as text)."""
    return label_encode_strings(read_table(spark, source_dir, "previous_application"))


def run_category_vocabulary(spark, source_dir: str) -> DataFrame:
    """Vocabulary of every history string column, stored for reuse."""
    return store_table(spark, category_vocabulary(read_tables(spark, source_dir, HISTORY_TABLES)), "category_vocabulary")


def run_baseline_matrix(spark, source_dir: str) -> DataFrame:
    """The imputed and scaled baseline matrix of all applications, stored."""
    return store_table(spark, baseline_matrix(*_apps(spark, source_dir)), "baseline_matrix")
